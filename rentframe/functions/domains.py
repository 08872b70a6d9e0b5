"""Expressions for enum (single-valued) and set (multi-valued) columns with an ordered list of allowed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    lit,
    split,
)

from rentframe.functions import ColumnOrName, as_column


def ordinal(value: ColumnOrName, domain: Sequence) -> Column:
    """Return the value's first 1-based position in ``domain`` for use as a sort key, or 0 if absent or null."""
    return coalesce(array_position(lit(list(domain)), as_column(value)), lit(0)).cast(
        "int"
    )


def members(values: ColumnOrName, domain: Sequence[str]) -> Column:
    """Return the distinct array elements that belong to ``domain``, in domain order."""
    return array_intersect(lit(list(domain)), values)


def parse_members(text: ColumnOrName, domain: Sequence[str]) -> Column:
    """Split a comma-separated string and apply ``members`` to the result."""
    return members(split(text, ","), domain)


def distinct_entries(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements of a string array, or an empty array for null input."""
    return coalesce(array_except(values, array(lit(None).cast("string"))), array())
