"""Deduplicate incoming rows on their unique keys, resolving conflicts in favour of the earliest row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from rentframe.operators.joins import join_lookup
from rentframe.sources.scratch import pin, pin_counted, drop_scratch_table


def get_earliest_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's first row by ``order_by``, which must be unique. Rows with a null in the key are all kept."""
    has_null = reduce(or_, (col(column).isNull() for column in key))
    earliest_values = [
        min_by(column, order_by).alias(column)
        for column in df.columns
        if column not in key
    ]
    return (
        df.groupBy(*key, when(has_null, col(order_by)))
        .agg(*earliest_values)
        .select(*df.columns)
    )


def deduplicate_in_order(
    df: DataFrame, unique_keys: Sequence[Sequence[str]], order_by: str
) -> DataFrame:
    """Deduplicate rows in ``order_by`` order, rejecting any that share a unique key with an already accepted row.

    With multiple keys, a rejected row's other keys remain available to later rows. Each iteration accepts the rows that
    come first for all their keys and drops the conflicting rows, so only chained conflicts need another iteration.
    Keys must not be null.
    """
    if len(unique_keys) == 1:
        return get_earliest_per_key(df, unique_keys[0], order_by)

    accepted, pending, pending_count = [], df, True
    while pending_count:
        earliest = remaining = pending
        for key in unique_keys:
            earliest = earliest.join(
                pending.groupBy(*key).agg(F.min(order_by).alias(order_by)),
                order_by,
                "left_semi",
            )
        accepted.append(pin(earliest.select(*df.columns)))
        for key in unique_keys:
            accepted_keys = accepted[-1].select(*key)
            remaining = join_lookup(
                remaining,
                accepted_keys,
                key,
                "left_anti",
                spread_by=order_by,
                keys_like=pending,
            )
        previous, (pending, pending_count) = pending, pin_counted(remaining)
        if previous is not df:
            drop_scratch_table(previous)
    return reduce(DataFrame.union, accepted)
