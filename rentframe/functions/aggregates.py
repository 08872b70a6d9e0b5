"""Ordered string aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from rentframe.functions import ColumnOrName, as_column


def group_concat(
    value: ColumnOrName,
    separator: str = ",",
    order_by: Sequence[ColumnOrName] = (),
    distinct: bool = False,
) -> Column:
    """Concatenate a group's non-null values without truncation, or return null if there are none.

    Values are sorted by ``order_by``, with ties broken by the value itself. With ``distinct``, only the first
    occurrence of each value is kept, so unlike ``listagg`` the sort keys can be other columns.

    The result grows with the group size. Use this only when the report needs the full string.
    """
    value = as_column(value)
    if order_by:
        sort_keys = [
            as_column(key).alias(f"key{index}") for index, key in enumerate(order_by)
        ]
        entry = when(value.isNotNull(), struct(*sort_keys, value.alias("value")))
        sorted_values = sort_array(collect_list(entry))["value"]
    else:
        sorted_values = sort_array(collect_list(value))
    if distinct:
        sorted_values = array_distinct(sorted_values)
    return when(
        count(value) > 0, array_join(sorted_values.cast("array<string>"), separator)
    )
