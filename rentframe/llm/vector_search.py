"""Exact top-k maximum inner product search, for any number of queries and vectors.

Vectors are partitioned into regions around pivots, each with a covering radius. A query first searches its home region,
the one with the highest-scoring pivot, and is then routed only to regions whose upper bound reaches the k-th score found
there. Within a region, each query block is paired with each vector block for a dual cover tree search. Regions are split
evenly into blocks by a hash of the id, which handles skew such as a third of all rows sharing the same vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from rentframe.llm.batches import lengths_to_offsets, distribute_package
from rentframe.llm.corpus import sample_by_hash
from rentframe.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    inner_product_upper_bounds,
)
from rentframe.sources.scratch import pin, materialize_with_metrics

# Limits the number of pivots, radii and counts collected to the driver.
MAX_REGIONS = 512


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector`` using floor(scale * x).

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """
    values = col("embedding").cast("array<double>")
    all_finite = forall(values, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return embeddings.where(col("vec_id").isNotNull() & all_finite).select(
        col("vec_id").cast("long"),
        transform(values, lambda x: floor(scale * x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``, as produced by ``quantize``. A query never matches the row with
    its own id, and ties are broken by the smaller id. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the smallest vector. Scores are clamped to the range of a long. The result is empty if either input is
    empty. Each task holds about ``block_rows`` queries and as many vectors.
    """
    if k < 1:
        raise ValueError(f"A search returns at least one row for each query, not {k}.")
    distribute_package(vectors.sparkSession)
    (queries, query_stats), (vectors, vector_stats) = _deduplicate_by_id(
        queries
    ), _deduplicate_by_id(vectors)
    if not query_stats["count"] or not vector_stats["count"]:
        return _top_k_per_query(
            queries.selectExpr("vec_id AS query_id", "vec_id", "0L AS score").limit(0),
            k,
        )
    index = _RegionIndex.of(
        vectors,
        vector_stats["count"],
        max(query_stats["width"], vector_stats["width"]),
        block_rows,
    )

    home_top_k = pin(
        _top_k_per_query(
            index.search(queries.withColumn("floor", lit(int(NO_SCORE))), k, home=True),
            k,
        )
    )
    thresholds = home_top_k.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(int(NO_SCORE)))
    )
    return _top_k_per_query(
        home_top_k.drop("rank").union(index.search(bounded_queries, k, home=False)), k
    )


def _deduplicate_by_id(df: DataFrame) -> tuple[DataFrame, dict]:
    deduplicated = df.groupBy("vec_id").agg(
        F.min("vector").cast("array<long>").alias("vector")
    )
    return materialize_with_metrics(
        deduplicated, count=F.count("*"), width=F.max(F.size("vector"))
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark applies the limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _RegionIndex:
    """Vectors with their assigned ``region``, plus the pivot, covering radius and size of each region."""

    vectors: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    block_rows: int

    @classmethod
    def of(
        cls, vectors: DataFrame, count: int, width: int, block_rows: int
    ) -> _RegionIndex:
        pivot_sample = sample_by_hash(
            vectors, "vec_id", count, min(MAX_REGIONS, -(-2 * count // block_rows))
        )
        pivots = np.unique(
            _to_padded_matrix(pivot_sample.toArrow()["vector"].combine_chunks(), width),
            axis=0,
        ).astype(float)

        def find_nearest_pivot(batch: pa.Array) -> pa.Array:
            points = _to_padded_matrix(batch, width).astype(float)
            region = (points @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)
            distance = np.linalg.norm(points - pivots[region], axis=1)
            return pa.StructArray.from_arrays(
                [region.astype(np.int32), distance], ["region", "distance"]
            )

        assignment = arrow_udf(find_nearest_pivot, "region int, distance double")(
            "vector"
        )
        assigned = pin(
            vectors.withColumn("place", assignment).select(
                "vec_id", "vector", "place.*"
            )
        )
        radii = np.zeros(len(pivots))
        sizes = np.zeros(len(pivots), np.int64)
        for region, radius, size in (
            assigned.groupBy("region").agg(F.max("distance"), F.count("*")).collect()
        ):
            radii[region], sizes[region] = radius, size
        return cls(assigned.drop("distance"), pivots, radii, sizes, block_rows)

    def search(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        """Return candidates from each query's home region, or from all others whose upper bound reaches its ``floor``."""
        pivots = self.pivots
        radii = self.radii
        non_empty = self.sizes > 0

        def route_queries(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
            points = _to_padded_matrix(batch, pivots.shape[1]).astype(float)
            is_home = np.where(non_empty, points @ pivots.T, -np.inf).argmax(axis=1)[
                :, None
            ] == np.arange(len(pivots))
            bounds = np.maximum(
                inner_product_upper_bounds(
                    points, np.zeros(len(points)), pivots, radii
                ),
                NO_SCORE,
            )
            probe_mask = (
                (is_home == home)
                & non_empty
                & (bounds >= thresholds.to_numpy()[:, None])
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)),
                np.nonzero(probe_mask)[1].astype(np.int32),
            )

        def search_blocks(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
            return _search_blocks(query_block, vector_block, pivots.shape[1], k)

        routes = pin(
            queries.withColumn(
                "region", arrow_udf(route_queries, "array<int>")("vector", "floor")
            )
        )
        routed = routes.withColumn("region", explode("region"))
        query_counts = np.zeros_like(self.sizes)
        for region, count in routed.groupBy("region").count().collect():
            query_counts[region] = count

        num_query_blocks = self._block_count(query_counts)
        num_vector_blocks = self._block_count(self.sizes)
        query_side = _replicate_across_blocks(
            routed, "query_block", num_query_blocks, "vector_block", num_vector_blocks
        )
        vector_side = _replicate_across_blocks(
            self.vectors,
            "vector_block",
            num_vector_blocks,
            "query_block",
            num_query_blocks,
        )
        tile_keys = ["region", "query_block", "vector_block"]
        num_tiles = int(
            (
                -(-query_counts // self.block_rows) * -(-self.sizes // self.block_rows)
            ).sum()
        )
        # Blocks are small but expensive to search, so set the partition count explicitly to prevent size-based coalescing.
        num_partitions = min(
            max(num_tiles, 1), 16 * queries.sparkSession.sparkContext.defaultParallelism
        )
        left, right = (
            side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for side in (query_side, vector_side)
        )
        return left.cogroup(right).applyInArrow(
            search_blocks, "query_id long, vec_id long, score long"
        )

    def _block_count(self, rows_by_region: np.ndarray) -> Column:
        return lit((-(-rows_by_region // self.block_rows)).tolist())[col("region")]


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row into a block and replicate it once per block of the other side in the same region."""
    return (
        df.where(num_other_blocks > 0)
        .withColumn(block_col, pmod(F.hash("vec_id"), num_blocks))
        .withColumn(other_block_col, explode(sequence(lit(0), num_other_blocks - 1)))
    )


def _search_blocks(
    query_block: pa.Table, vector_block: pa.Table, width: int, k: int
) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not query_block.num_rows or not vector_block.num_rows:
        return pa.table([np.empty(0, np.int64)] * 3, names)
    query_ids = query_block["vec_id"].to_numpy().astype(np.int64)
    thresholds = query_block["floor"].to_numpy()
    queries, points = (
        _to_padded_matrix(side["vector"].combine_chunks(), width)
        for side in (query_block, vector_block)
    )
    search = DualTreeSearch(
        query_ids, queries, thresholds, vector_block["vec_id"].to_numpy(), points, k
    )
    hits = np.nonzero(
        (search.scores > NO_SCORE) & (search.scores >= thresholds[:, None])
    )
    return pa.table([query_ids[hits[0]], search.ids[hits], search.scores[hits]], names)


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
