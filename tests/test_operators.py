"""Compare the generic operators with brute-force results on small random datasets with ties, nulls and hot keys."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from math import sqrt
from random import Random

import pytest
from pyspark.sql.functions import col

from rentframe.functions.text import collate_ci_ai
from rentframe.operators import graph, groups, lists
from rentframe.operators.baskets import find_frequent_pairs
from rentframe.operators.claims import deduplicate_in_order, get_earliest_per_key
from rentframe.operators.nearest import find_nearest_site
from rentframe.operators.periods import compute_coverage_changes, find_overlapping_pairs
from rentframe.operators.ranges import (
    NUMBERS_PER_TASK,
    RangeAxis,
    expand_ranges,
    join_ranges,
)
from rentframe.sources.sizes import create_literal_table
from tests.support.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.support.plans import find_antipatterns, get_physical_plan

INFINITY, NAN = float("inf"), float("nan")
PERIOD_SCHEMA = (
    "copy bigint, period_id bigint, starts timestamp_ntz, ends timestamp_ntz"
)


@pytest.fixture(params=["spark", "cluster"])
def either(request):
    """Provide each session type, for operators that use a different code path when broadcasting is disabled."""
    return request.getfixturevalue(request.param)


def hour_to_timestamp(hour):
    return None if hour is None else datetime(2024, 1, 1) + timedelta(hours=hour)


def test_range_join_handles_gaps_and_overlaps(spark):
    values_df = create_literal_table(
        spark, [(value,) for value in (0, 19, 20, 25, 30, 10**6, None)], "value bigint"
    )
    bands = [
        ("low", 0, 19),
        ("middle", 25, 30),
        ("high", 30, 99999),
        ("reversed", 5, 1),
        ("unknown", None, 50),
    ]
    ranges_df = create_literal_table(
        spark, bands, "band string, low bigint, high bigint"
    )
    joined_df = join_ranges(
        values_df, ranges_df, RangeAxis("value", "low", "high"), point_id="value"
    )
    assert collect_sorted_rows(joined_df, "value", "band") == [
        (0, "low"),
        (19, "low"),
        (25, "middle"),
        (30, "high"),
        (30, "middle"),
    ]


def test_range_join_handles_bounding_boxes_of_any_size(cluster):
    rng = Random(1)
    edge_values = [0.0, -0.0, 1e300, -1e300, 5e-324, INFINITY, -INFINITY, NAN]

    def generate_coordinate():
        return (
            rng.choice(edge_values)
            if rng.random() < 0.15
            else rng.randrange(-40, 40) / 4
        )

    points = [(i, generate_coordinate(), generate_coordinate()) for i in range(150)]
    boxes = [(i, *(generate_coordinate() for _ in range(4))) for i in range(300)]
    boxes += [(300 + i, x, x, y, y + 0.25) for i, x, y in points[:40]]
    joined_df = join_ranges(
        create_literal_table(cluster, points, "point int, x double, y double"),
        create_literal_table(
            cluster,
            boxes,
            "box int, west double, east double, south double, north double",
        ),
        RangeAxis("x", "west", "east"),
        RangeAxis("y", "south", "north"),
        point_id="point",
    )
    expected = [
        (point, box)
        for point, x, y in points
        for box, west, east, south, north in boxes
        if west <= x <= east and south <= y <= north
    ]
    assert collect_sorted_rows(joined_df, "point", "box") == expected
    assert find_antipatterns(get_physical_plan(joined_df)) == []


def test_expand_ranges_emits_each_number_once(spark):
    ranges = [(1, 2 * NUMBERS_PER_TASK + 1), (5, 5), (3, 2), (None, 4)]
    expanded_df = expand_ranges(
        create_literal_table(spark, ranges, "a bigint, b bigint"),
        col("a"),
        col("b"),
        "n",
    )
    assert collect_sorted_rows(expanded_df, "a", "n") == [
        (a, n) for a, b in ranges[:2] for n in range(a, b + 1)
    ]


@pytest.mark.parametrize("site_count", [0, 3, 60])
def test_find_nearest_site(cluster, site_count):
    rng = Random(site_count)
    sites = [
        (i, float(rng.randrange(9)), float(rng.randrange(9))) for i in range(site_count)
    ]
    points = [
        (i, rng.randrange(-4, 24) / 2, rng.randrange(-4, 24) / 2) for i in range(200)
    ]
    nearest_df = find_nearest_site(
        create_literal_table(cluster, points, "point int, x double, y double"),
        create_literal_table(cluster, sites, "site_id bigint, x double, y double"),
        fan_out=4,
    )
    expected = [
        (
            point,
            *min(
                (sqrt((x - site_x) ** 2 + (y - site_y) ** 2), site)
                for site, site_x, site_y in sites
            ),
        )
        for point, x, y in (points if sites else [])
    ]
    assert collect_sorted_rows(nearest_df, "point", "distance", "site_id") == expected


def test_resolve_chains(either):
    edges = [(node, node + 1) for node in range(20)] + [(100, 7), (200, 201)]
    resolved_df = graph.resolve_chains(
        create_literal_table(either, edges, "node bigint, next bigint")
    )
    expected = [(node, 20, 20 - node) for node in range(20)] + [
        (100, 20, 14),
        (200, 201, 1),
    ]
    assert collect_sorted_rows(resolved_df, "node", "ends", "steps") == expected


def test_connected_components(spark):
    rng = Random(2)
    path = rng.sample(range(40), 40)
    edges = (
        list(zip(path, path[1:]))
        + [(100, leaf) for leaf in range(60, 100)]
        + [(200, 200), (301, 300), (300, 301)]
    )
    components_df = graph.connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    )
    expected = (
        [(node, 0) for node in range(1, 40)]
        + [(node, 60) for node in range(61, 101)]
        + [(301, 300)]
    )
    assert collect_sorted_rows(components_df) == expected


def test_build_edges_by_key_connects_groups_with_linear_edge_count(spark):
    nodes_df = spark.range(90).selectExpr(
        "id AS node", "array('day', 'DÁY', 'ito')[int(id % 3)] AS name"
    )
    edges_df = graph.build_edges_by_key(nodes_df, [collate_ci_ai("name")])
    assert edges_df.count() == 88
    expected = [
        (node, 2 if node % 3 == 2 else 0) for node in range(90) if node not in (0, 2)
    ]
    assert collect_sorted_rows(graph.connected_components(edges_df)) == expected


def test_bfs_distances_on_long_branch(either):
    length = graph.BFS_LEVELS_PER_TABLE + 2
    large_group = [(member, -1) for member in (0, *range(100, 140))]
    branch = [
        (member, group_id)
        for group_id in range(length)
        for member in (group_id, group_id + 1)
    ]
    memberships_df = create_literal_table(
        either,
        [*large_group, *branch, (500, 500), (501, 500)],
        "member bigint, group bigint",
    )
    distances_df = graph.compute_bfs_distances(
        memberships_df, either.range(1).toDF("member")
    )
    assert collect_sorted_rows(distances_df) == [
        (depth, depth) for depth in range(length + 1)
    ] + [(member, 1) for member in range(100, 140)]


@pytest.fixture
def periods():
    """Generate periods with about half on one copy. Many are adjacent, tied or nested, and a few are open-ended."""
    rng = Random(3)
    starts = [rng.randrange(400) for _ in range(300)]
    return [
        (
            rng.choice([0, rng.randrange(20)]),
            period_id,
            start,
            None if period_id < 4 else start + rng.randint(1, 6),
        )
        for period_id, start in enumerate(starts)
    ]


def create_periods_df(spark, periods):
    return create_literal_table(
        spark,
        [
            (copy_id, period_id, hour_to_timestamp(start), hour_to_timestamp(end))
            for copy_id, period_id, start, end in periods
        ],
        PERIOD_SCHEMA,
    )


def test_find_overlapping_pairs(spark, periods):
    df = create_periods_df(spark, periods)
    sorted_periods = sorted(periods, key=lambda period: (period[2], period[1]))
    expected = [
        (earlier_id, later_id)
        for (copy_id, earlier_id, _, earlier_end), (
            other_copy_id,
            later_id,
            later_start,
            _,
        ) in combinations(sorted_periods, 2)
        if copy_id == other_copy_id
        and (earlier_end is None or later_start < earlier_end)
    ]
    assert collect_sorted_rows(
        find_overlapping_pairs(df, "copy", df), "earlier.period_id", "later.period_id"
    ) == sorted(expected)


def test_compute_coverage_changes(spark, periods):
    df = create_periods_df(spark, periods)
    covered = {
        (copy_id, hour)
        for copy_id, _, start, end in periods
        for hour in range(start, end or 500)
    }
    expected = [
        (copy_id, hour_to_timestamp(hour), change)
        for copy_id in range(20)
        for hour in range(500)
        if (change := ((copy_id, hour) in covered) - ((copy_id, hour - 1) in covered))
    ]
    assert collect_sorted_rows(compute_coverage_changes(df, "copy", df)) == expected


@pytest.mark.parametrize("block", [3, 64])
def test_find_frequent_pairs(cluster, block):
    rng = Random(4)
    baskets = [
        set(rng.sample(range(30), size))
        for size in [30, 12, 12, 9, 5, 4] + [1, 2, 3] * 10
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_literal_table(cluster, basket_items * 2, "basket int, item int"),
        ["basket"],
        "item",
        block,
    )

    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, n * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_single_large_basket_is_not_expanded_into_pairs(spark):
    large_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = spark.range(2).selectExpr("1L", "id")
    assert collect_sorted_rows(
        find_frequent_pairs(large_df.union(small_df), ["basket"], "item"),
        "item_a",
        "item_b",
        "baskets",
    ) == [(0, 1, 2)]


def test_get_earliest_per_key_keeps_all_null_key_rows(spark):
    df = create_literal_table(
        spark,
        [(3, 7, "c"), (1, 7, None), (2, None, "b"), (4, None, "d")],
        "at int, id int, x string",
    )
    assert collect_sorted_rows(get_earliest_per_key(df, ["id"], "at")) == [
        (1, 7, None),
        (2, None, "b"),
        (4, None, "d"),
    ]


def test_deduplicate_in_order_with_two_unique_keys(either):
    rng = Random(5)
    rows = [(seq, rng.randrange(25), rng.randrange(25)) for seq in range(60)]
    expected = []
    for seq, a, b in rows:
        if all(
            a != existing_a and b != existing_b
            for _, existing_a, existing_b in expected
        ):
            expected.append((seq, a, b))
    deduplicated_df = deduplicate_in_order(
        create_literal_table(either, rows, "turn int, a int, b int"),
        [["a"], ["b"]],
        "turn",
    )
    assert collect_sorted_rows(deduplicated_df) == expected


def test_concat_other_values(spark):
    ids_by_group = {
        "plain": [10, 9, 2],
        "repeated": [1, 1, 2],
        "alone": [1],
        "with null": [None, 4],
    }
    df = create_literal_table(
        spark,
        [(name, id_) for name, ids in ids_by_group.items() for id_ in ids],
        "name string, id int",
    )
    assert collect_sorted_rows(
        groups.concat_other_values(df, "id", ["name"], "others")
    ) == sort_rows(
        [("plain", 10, "2,9"), ("plain", 9, "2,10"), ("plain", 2, "9,10")]
        + [("repeated", 1, "2"), ("repeated", 1, "2"), ("repeated", 2, "1,1")]
        + [("alone", 1, None), ("with null", None, None), ("with null", 4, None)]
    )


def test_concat_other_values_when_group_spans_tasks(spark):
    size = 2 * groups.MEMBERS_PER_TASK + 1
    result_df = groups.concat_other_values(spark.range(size), "id", [], "others")
    assert collect_sorted_rows(result_df) == [
        (row_id, ",".join(str(n) for n in range(size) if n != row_id))
        for row_id in range(size)
    ]


def test_lookup_and_ordering_by_key_list(spark):
    users_df = create_literal_table(
        spark, [(1, "ann"), (2, "bob"), (3, "cy"), (31, "di")], "id bigint, name string"
    )

    def collect_positions(df):
        return [(row.id, row.position) for row in df.collect()]

    assert collect_positions(lists.lookup_by_keys(users_df, "id", [1, 2, 9, 1])) == [
        (1, 1),
        (2, 2),
        (1, 4),
    ]
    assert collect_positions(lists.lookup_by_keys(users_df, "id", [])) == []
    assert collect_positions(
        lists.order_by_first_occurrence(users_df, "id", [3, 1, 2, 2])
    ) == [(3, 1), (1, 2), (2, 3)]
    assert collect_positions(
        lists.order_by_delimited_keys(users_df, "id", "3,x, 1,02,2,3")
    ) == [(3, 1), (2, 5)]
