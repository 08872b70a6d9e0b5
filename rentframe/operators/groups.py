"""Per-group operators that reduce each group before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from rentframe.session import shuffle_partitions

MEMBERS_PER_TASK = 256


def get_latest_per_key(df: DataFrame, key: str, version_column: str) -> DataFrame:
    """Return the row with the highest ``version_column`` value for each key."""
    payload = struct(*(column for column in df.columns if column != key))
    return (
        df.groupBy(key)
        .agg(max_by(payload, version_column).alias("_latest"))
        .select(key, "_latest.*")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit within each task before the shuffle, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).where(col(rank_column) <= n)


def with_child_count(
    parent: DataFrame, child: DataFrame, on: Sequence[str], count_column: str
) -> DataFrame:
    """Add the number of child rows to each parent row, or 0 if it has none."""
    counts = child.groupBy(*on).agg(count("*").alias(count_column))
    return parent.join(counts, list(on), "left").fillna(0, subset=[count_column])


def concat_other_values(
    df: DataFrame, column: str, keys: Sequence[str], output_column: str
) -> DataFrame:
    """For each row, concatenate its group's values that differ from its own into a sorted, comma-separated string.

    The string is null if there is no other value or the row's own value is null. A group's sorted array is no
    larger than one output row, but every member gets a string, so the strings for a large group are built
    across multiple tasks.
    """
    # Collect structs to preserve null values, which get their own output rows.
    members = sort_array(collect_list(struct(column)))[column]
    chunks = (
        df.groupBy(*keys)
        .agg(members.alias("_members"))
        .withColumn(
            "_from", explode(expr(f"sequence(1, size(_members), {MEMBERS_PER_TASK})"))
        )
        .repartition(shuffle_partitions(df.sparkSession), *keys, "_from")
    )
    current_value = explode(F.slice("_members", col("_from"), MEMBERS_PER_TASK))
    other_values = array_remove("_members", col(column)).cast("array<string>")
    # Nulls sort first, so another value exists if and only if the last element is non-null.
    concatenated = when(
        try_element_at("_others", lit(-1)).isNotNull(), array_join("_others", ",")
    )
    return (
        chunks.withColumn(column, current_value)
        .withColumn("_others", other_values)
        .select(*keys, column, concatenated.alias(output_column))
    )
