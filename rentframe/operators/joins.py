"""Skew-resistant joins, and range pruning to avoid reading unneeded data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rentframe.functions import ColumnOrName
from rentframe.session import shuffle_partitions
from rentframe.sources.sizes import fits_broadcast

# Maximum number of hot keys to salt. Adaptive query execution handles any remaining skew.
MAX_SALTED_KEYS = 64
# A key sampled fewer times than this has too few rows to cause a straggler task.
MIN_SAMPLED_COUNT = 5
# Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.01

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: ColumnOrName,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)`` where ``df`` may have hot keys and ``lookup`` has few rows per key.

    If either side is within the session's broadcast threshold, this is a plain join. Otherwise, rows with hot
    keys are salted across all tasks by ``spread_by``, a value that varies within a key such as the row id, and
    only the lookup rows for those keys are replicated. Unlike Spark's built-in skew handling, this also works
    next to an aggregation on the join key, and on narrow rows that compress too well to be detected as skewed.

    ``keys_like`` is a cheaper DataFrame to sample for hot keys, such as the scan that ``df`` derives from. The
    sampled DataFrame must return the same rows on every read. The keys it yields affect only load balancing,
    never the result.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"A lookup join is one of {', '.join(LOOKUP_JOIN_TYPES)}, not {how}."
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    sample_source = df if keys_like is None else keys_like
    if fits_broadcast(sample_source) or fits_broadcast(lookup):
        return df.join(lookup, join_keys, how)

    key = col(join_keys[0]) if len(join_keys) == 1 else struct(*join_keys)
    is_hot = key.isNull() | array_contains(
        _hot_keys_subquery(sample_source, key, spread_by), key
    )
    salt_count = when(is_hot, shuffle_partitions(df.sparkSession)).otherwise(1)
    # A non-nullable salt stops the join from adding a null filter that would compute it a second time.
    salted = df.withColumn(
        "_salt", coalesce(pmod(F.hash(spread_by), salt_count), lit(0))
    )
    replicated = (
        lookup.dropna(subset=join_keys)
        .withColumn("_salt", salt_count)
        .withColumn("_salt", explode(sequence(lit(0), col("_salt") - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _hot_keys_subquery(df: DataFrame, key: Column, sample_by: ColumnOrName) -> Column:
    """Return a scalar subquery for an array of the most frequent keys, up to ``MAX_SALTED_KEYS``.

    It samples by hash and breaks ties by value, so both sides of a join and every retry get the same array.
    """
    sample = df.where(xxhash64(sample_by).between(0, int(SAMPLE_FRACTION * 2**64)))
    counts = (
        sample.groupBy(key.alias("value"))
        .count()
        .where(col("count") >= MIN_SAMPLED_COUNT)
    )
    hot_keys = counts.orderBy(desc("count"), "value").limit(MAX_SALTED_KEYS)
    return hot_keys.agg(collect_list("value")).scalar()


def add_membership_flags(df: DataFrame, row_id: str, **lookups: DataFrame) -> DataFrame:
    """Add a boolean column per named lookup, true where the row has a match. Each lookup must hold distinct keys.

    A small ``df`` is first used to filter a large lookup, so that the lookup is scanned but not shuffled.
    """
    flagged = df
    for name, lookup in lookups.items():
        input_keys = df.select(*lookup.columns)
        if not fits_broadcast(lookup) and fits_broadcast(input_keys):
            lookup = lookup.join(input_keys, lookup.columns, "left_semi")
        flagged_lookup = lookup.withColumn(name, lit(True))
        flagged = join_lookup(
            flagged,
            flagged_lookup,
            lookup.columns,
            "left",
            spread_by=row_id,
            keys_like=df,
        )
    return flagged.selectExpr(
        *df.columns, *(f"{name} IS NOT NULL AS {name}" for name in lookups)
    )


def prune_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Prune ``history`` to the rows whose ``column`` is between the batch's minimum and maximum.

    No other row can match the batch. When values increase over time, as ids do, the scan skips nearly all
    files, so the cost of a batch doesn't grow with the history.
    """
    return _prune_to_ranges([(history, column)], batch)[0]


def prune_tables_to_batch_ranges(
    tables: Mapping[str, DataFrame], batch: DataFrame
) -> dict[str, DataFrame]:
    """Apply ``prune_to_batch_range`` to each named table on its first column, in a single pass over the batch."""
    return dict(
        zip(
            tables,
            _prune_to_ranges([(df, df.columns[0]) for df in tables.values()], batch),
        )
    )


def _prune_to_ranges(
    tables: Sequence[tuple[DataFrame, str]], batch: DataFrame
) -> list[DataFrame]:
    columns = sorted({column for df, column in tables if not fits_broadcast(df)})
    # Collect the bounds as strings, because a timestamp would gain a time zone on a round trip through Python.
    bound_exprs = (
        array(F.min(column), F.max(column)).cast("array<string>") for column in columns
    )
    bounds = dict(zip(columns, batch.agg(*bound_exprs).first())) if columns else {}

    def filter_to_range(df: DataFrame, column: str) -> DataFrame:
        low, high = (
            lit(bound).cast(batch.schema[column].dataType) for bound in bounds[column]
        )
        return df.where(col(column).between(low, high))

    return [
        filter_to_range(df, column) if column in bounds else df for df, column in tables
    ]
