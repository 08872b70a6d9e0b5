"""Test that skew-aware operators match native Spark results and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, row_number

from rentframe.functions.text import collate_ci_ai
from rentframe.operators import windows
from rentframe.operators.joins import (
    add_membership_flags,
    join_lookup,
    prune_to_batch_range,
)
from rentframe.operators.windows import SplitWindow, skew_sample, with_row_numbers
from rentframe.sources.scratch import pin
from tests.support.compare import collect_sorted_rows
from tests.support.plans import (
    find_antipatterns,
    measure_largest_task_share,
    get_physical_plan,
    get_pushed_filters,
    written_plans,
)

ROWS = 6000


def create_skewed_df(spark):
    """Create a DataFrame with key 1 in half the rows, a null key in a sixth, tied timestamps and some null values."""
    return spark.range(ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 3 != 0 THEN id % 400 END AS key",
        "timestampadd(MICROSECOND, pmod(hash(id), 900), TIMESTAMP_NTZ '2024-03-10 02:30:00') AS at",
        "nullif(pmod(hash(id, 1), 7), 0) - 3 AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_native_window(cluster, keys):
    df = create_skewed_df(cluster)
    ordered_window = Window.partitionBy(*keys).orderBy("at", "id")
    partition_window = Window.partitionBy(*keys)
    is_positive = col("value") > 0
    cases = {
        "sum": (windows.running_sum("value"), F.sum("value").over(ordered_window)),
        "number": (windows.running_count(), row_number().over(ordered_window)),
        "positives": (
            windows.running_count(is_positive),
            count_if(is_positive).over(ordered_window),
        ),
        "lowest": (windows.running_min("id"), F.min("id").over(ordered_window)),
        "highest": (
            windows.preceding_max("id"),
            F.max("id").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "previous": (
            windows.previous_value("value"),
            lag("value").over(ordered_window),
        ),
        "next": (windows.next_value("value"), lead("value").over(ordered_window)),
        "latest": (
            windows.group_aggregate(F.max, "at"),
            F.max("at").over(partition_window),
        ),
        "size": (windows.group_size(), count("*").over(partition_window)),
    }
    split_window = SplitWindow(skew_sample(df), keys, ["at", "id"])
    result_df = split_window.scan(
        df, **{name: scan for name, (scan, _) in cases.items()}
    )

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.withColumns({name: column for name, (_, column) in cases.items()})
    )
    assert measure_largest_task_share(result_df, "sum") < 1 / 3


@pytest.mark.parametrize("sampled", ["false", "key = 7", "id < 40"])
def test_split_window_is_exact_regardless_of_sample(spark, sampled):
    df = create_skewed_df(spark)
    result_df = SplitWindow(df.where(sampled), ["key"], ["id"]).scan(
        df, total=windows.running_sum("value")
    )
    expected_total = F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.withColumn("total", expected_total)
    )


def test_row_numbers_handle_sort_keys_requiring_json_escaping(spark):
    df = spark.range(500).selectExpr(
        r"""concat(array('"', '\\', '\n', 'é', '𝄞', '')[int(id % 6)], id) AS name"""
    )
    names = sorted(row.name for row in df.collect())
    assert collect_sorted_rows(
        with_row_numbers(df, ["name"], "place"), "place", "name"
    ) == list(enumerate(names, 1))


def test_split_window_rejects_collated_strings(spark):
    df = spark.range(3).select(collate_ci_ai(col("id").cast("string")).alias("name"))
    with pytest.raises(ValueError, match="collated"):
        SplitWindow(df, [], ["name"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["key"], ["key", "value"]])
def test_salted_join_matches_native_join(cluster, keys, how):
    df = create_skewed_df(cluster)
    lookup_df = (
        create_skewed_df(cluster)
        .where("id < 300")
        .groupBy(*keys)
        .agg(F.min("id").alias("label"))
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, keys, how, spread_by="id")
    ) == collect_sorted_rows(df.join(lookup_df, keys, how))


def test_salted_join_distributes_hot_and_null_keys(cluster):
    df = create_skewed_df(cluster)
    counts_df = create_skewed_df(cluster).groupBy("key").count()
    assert (
        measure_largest_task_share(df.join(counts_df, "key", "left"), "count") >= 1 / 2
    )
    assert (
        measure_largest_task_share(
            join_lookup(df, counts_df, "key", "left", spread_by="id"), "count"
        )
        < 1 / 3
    )


def test_small_lookup_is_broadcast_without_salt(spark):
    plan = get_physical_plan(
        join_lookup(
            create_skewed_df(spark), spark.range(9).toDF("key"), "key", spread_by="id"
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_add_membership_flags_prefilters_large_lookup_with_semi_join(cluster):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = cluster.range(4).selectExpr("id", "nullif(id, 0) * 40000 AS key")
    flagged_df = add_membership_flags(
        df, "id", known=cluster.range(100_000).toDF("key")
    )
    assert collect_sorted_rows(flagged_df, "id", "known") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]
    assert "LeftSemi, BuildRight" in get_physical_plan(flagged_df)


def test_batch_range_filter_is_pushed_down(cluster):
    history_df = pin(cluster.range(100))
    pruned_df = prune_to_batch_range(history_df, cluster.range(40, 43), "id")
    assert collect_sorted_rows(pruned_df) == [(40,), (41,), (42,)]
    assert "GreaterThanOrEqual(id,40)" in get_pushed_filters(pruned_df)
    assert prune_to_batch_range(history_df, cluster.range(0), "id").isEmpty()


def test_plan_check_detects_cross_join_upstream_of_materialized_table(spark):
    with written_plans() as plans:
        result_df = pin(spark.range(3).crossJoin(spark.range(3).toDF("other")))
    assert find_antipatterns(get_physical_plan(result_df)) == []
    assert find_antipatterns(plans[None][0]) == ["compares every row with every other"]
