"""Look up and order rows by a caller-supplied list of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, find_in_set, lit, when

from rentframe.functions import ColumnOrName, as_column
from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import with_row_numbers
from rentframe.sources.sizes import create_literal_table

POSITION = "position"

# Pass a short list as a Python sequence, and a long one as a DataFrame with the key column and ``position``.
KeyList = Sequence | DataFrame


def build_key_list(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Build a key list from every row's ``key``, sorted by ``order_by`` and numbered from 1."""
    return with_row_numbers(
        df.select(*dict.fromkeys([key, *order_by])), order_by, POSITION
    ).select(key, POSITION)


def distinct_keys(spark: SparkSession, key: str, ids: Sequence[int]) -> DataFrame:
    """Return the deduplicated ``ids`` as a DataFrame."""
    return create_literal_table(
        spark, [(value,) for value in dict.fromkeys(ids)], f"{key} bigint"
    )


def lookup_by_keys(df: DataFrame, key: str, keys: KeyList) -> DataFrame:
    """Return one row per entry in ``keys``, preserving order and duplicates. Unmatched keys are dropped."""
    return join_lookup(
        _key_list_to_df(df, key, keys), df, key, spread_by=POSITION
    ).orderBy(POSITION)


def order_by_first_occurrence(df: DataFrame, key: str, keys: KeyList) -> DataFrame:
    """Return each matching row once, ordered by its key's first occurrence in ``keys``."""
    first_positions = (
        _key_list_to_df(df, key, keys).groupBy(key).agg(F.min(POSITION).alias(POSITION))
    )
    return df.join(first_positions, key).orderBy(POSITION)


def order_by_delimited_keys(df: DataFrame, key: str, delimited_keys: str) -> DataFrame:
    """Return the rows whose key, cast to a string, exactly matches an entry of a comma-separated list, in list order."""
    key_type = df.schema[key].dataType
    # The string match implies this typed predicate, but only the typed one can skip files and row groups.
    is_listed = col(key).isin(
        [
            lit(entry).try_cast(key_type)
            for entry in dict.fromkeys(delimited_keys.split(","))
        ]
    )
    position = find_in_set(col(key).cast("string"), lit(delimited_keys))
    return (
        df.where(is_listed)
        .withColumn(POSITION, position)
        .where(col(POSITION) > 0)
        .orderBy(POSITION)
    )


def mask_unless_member(
    value: ColumnOrName, key: str, key_value: object, members: DataFrame, mask: str
) -> Column:
    """Return ``value`` where ``key`` equals ``key_value`` and ``members`` contains that key, otherwise ``mask``."""
    matches_key = col(key) == key_value
    return when(
        matches_key & members.where(matches_key).exists(), as_column(value)
    ).otherwise(mask)


def _key_list_to_df(df: DataFrame, key: str, keys: KeyList) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(key, POSITION)
    ddl = f"{POSITION} bigint, `{key}` {df.schema[key].dataType.simpleString()}"
    return create_literal_table(df.sparkSession, list(enumerate(keys, 1)), ddl)
