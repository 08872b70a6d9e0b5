"""Graph algorithms as iterative joins. Each iteration is materialized to keep plans small and avoid recomputation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rentframe.functions import ColumnOrName
from rentframe.operators.joins import join_lookup
from rentframe.session import shuffle_partitions
from rentframe.sources.scratch import (
    pin,
    pin_counted,
    materialize_with_metrics,
    drop_scratch_table,
)
from rentframe.sources.sizes import fits_broadcast

# When the links can be broadcast, startup overhead dominates an iteration, so each one makes several pointer jumps.
JUMPS_PER_BROADCAST_PASS = 3
# BFS compacts its levels into one table at least this often to keep the final union small.
BFS_LEVELS_PER_TABLE = 16


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow links (``node``, ``next``) and return each node's terminal node (``ends``) and hop count (``steps``).

    Each node must have at most one outgoing link, with no cycles. Pointer jumping collapses two or more
    consecutive links per iteration, so the iteration count is logarithmic in the length of the longest chain.
    """
    state, active_count = pin_counted(
        links.selectExpr("node", "next AS ends", "1L AS steps", "false AS done")
    )
    while active_count:
        successors = state.toDF("ends", "further", "more_steps", "then_done")
        active = state.where("NOT done")
        # Chains converge, so large tables make one jump per iteration and detect their hot keys again each time.
        for _ in range(JUMPS_PER_BROADCAST_PASS if fits_broadcast(state) else 1):
            active = join_lookup(
                active, successors, "ends", "left", spread_by="node", keys_like=state
            ).selectExpr(
                "node",
                "coalesce(further, ends) AS ends",
                "steps + coalesce(more_steps, 0) AS steps",
                "coalesce(then_done, true) AS done",
            )
        previous, (state, active_count) = state, pin_counted(
            active.union(state.where("done")), ~col("done")
        )
        drop_scratch_table(previous)
    return state.drop("done")


def build_edges_by_key(df: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``node`` values that share a key: one edge per row, not all pairs.

    Rows that differ only in ``node`` are salted into buckets, and each is linked to its bucket's minimum node.
    Only those minimum nodes are partitioned by the key, which may be a coarser expression such as a collated string.
    """
    salt = pmod(xxhash64("node"), lit(shuffle_partitions(df.sparkSession)))
    salted_window = Window.partitionBy(*df.drop("node").columns, salt)
    with_leader = df.withColumn("leader", F.min("node").over(salted_window))
    leaders = with_leader.where("node = leader").withColumn(
        "leader", F.min("node").over(Window.partitionBy(*key))
    )
    return (
        with_leader.union(leaders)
        .where("node != leader")
        .selectExpr("node AS a", "leader AS b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the minimum node of its connected ``component``.

    The minimum nodes themselves are omitted. Each iteration links every node to its smallest neighbour and
    contracts the resulting trees to their roots, which at least halves the node count every two iterations.
    """
    root_mappings = []
    edges, edge_count = pin_counted(_canonicalize_edges(edges))
    while edge_count:
        parent_links = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("next")
        )
        root_mappings.append(resolve_chains(parent_links).select("node", "ends"))
        previous, (edges, edge_count) = edges, pin_counted(
            _canonicalize_edges(_relabel_nodes(edges, ["a", "b"], root_mappings[-1]))
        )
        drop_scratch_table(previous)

    components = root_mappings.pop() if root_mappings else edges
    for mapping in reversed(root_mappings):
        components = pin(
            _relabel_nodes(mapping, ["ends"], components).union(components)
        )
    return components.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its higher node to its lower one, dropping duplicates and self-loops."""
    return (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], roots: DataFrame
) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots, using the (node, root) mapping in ``roots``."""
    relabelled, row_struct = df, struct(*df.columns)
    for column in columns:
        lookup = roots.toDF(column, "_root")
        joined = join_lookup(
            relabelled, lookup, column, "left", spread_by=row_struct, keys_like=df
        )
        relabelled = joined.withColumn(column, coalesce("_root", column)).select(
            *df.columns
        )
    return relabelled


def compute_bfs_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` of each ``member`` reachable from ``sources``, where sharing a group is one hop.

    ``memberships`` has ``member`` and ``group``. The breadth-first search alternates between members and
    groups, so a large group is never expanded into pairs.
    """
    member_count = approx_count_distinct("member")
    memberships, metrics = materialize_with_metrics(memberships, members=member_count)
    frontier, frontier_size = pin_counted(
        sources.select("member").distinct().withColumn("distance", lit(0))
    )
    compacted_levels = []
    recent_levels = [frontier]
    visited_count = 0
    distance = 0
    while frontier_size:
        visited_count = visited_count + frontier_size
        distance = distance + 1
        groups = join_lookup(
            memberships, frontier, "member", "left_semi", spread_by="group"
        ).select("group")
        neighbours = join_lookup(
            memberships, groups.distinct(), "group", "left_semi", spread_by="member"
        )
        # A neighbour of the frontier is unvisited unless it is in one of the last two levels.
        unvisited = (
            neighbours.select("member")
            .distinct()
            .join(reduce(DataFrame.union, recent_levels[-2:]), "member", "left_anti")
        )
        frontier, frontier_size = pin_counted(
            unvisited.withColumn("distance", lit(distance))
        )

        should_prune = 2 * visited_count > metrics["members"] and not fits_broadcast(
            memberships
        )
        if frontier_size and (
            should_prune or len(recent_levels) == BFS_LEVELS_PER_TABLE
        ):
            # These levels are fully explored, so prune their members to avoid rescanning them in later iterations.
            compacted_levels.append(pin(reduce(DataFrame.union, recent_levels)))
            remaining = join_lookup(
                memberships,
                compacted_levels[-1],
                "member",
                "left_anti",
                spread_by="group",
            )
            previous, (memberships, metrics) = memberships, materialize_with_metrics(
                remaining, members=member_count
            )
            drop_scratch_table(previous)
            recent_levels, visited_count = [], 0
        recent_levels.append(frontier)
    return reduce(DataFrame.union, [*compacted_levels, *recent_levels])
