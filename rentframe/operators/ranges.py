"""Range joins on one or more axes, and expansion of integer ranges into rows."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log2,
    sequence,
)

from rentframe.operators.joins import join_lookup
from rentframe.session import shuffle_partitions
from rentframe.sources.scratch import materialize_with_metrics

NUMBERS_PER_TASK = 4096


class RangeAxis(NamedTuple):
    """Column names for one axis of a range join: the point's value and the range's inclusive bounds."""

    value: str
    low: str
    high: str


def join_ranges(
    points: DataFrame, ranges: DataFrame, *axes: RangeAxis, point_id: str
) -> DataFrame:
    """Join each point to every range that contains it on all axes. Nulls and NaNs never match.

    A plain ``between`` join compares every point with every range. Instead, each range is binned into the
    grid cells it overlaps, using its width rounded up to a power of two as the cell size, and each point
    probes one cell per cell size in use. This makes it an equi-join, so both inputs can be large.
    """
    bounds = [
        (col(axis.low).cast("double"), col(axis.high).cast("double")) for axis in axes
    ]
    cell_columns = [f"_cell{i}" for i in range(len(axes))]
    width = greatest(lit(0.0), *(high - low for low, high in bounds))
    cell_size = col("_grid")

    binned = ranges.where(
        reduce(and_, ((low <= high) & ~isnan(high) for low, high in bounds))
    )
    binned = binned.withColumn("_grid", F.pow(2.0, coalesce(ceil(log2(width)), lit(0))))
    for cell_column, (low, high) in zip(cell_columns, bounds):
        binned = binned.withColumn(
            cell_column,
            explode(sequence(floor(low / cell_size), floor(high / cell_size))),
        )
    # The cell sizes are safe to collect: a double can represent only about two thousand powers of two.
    binned, metrics = materialize_with_metrics(binned, grids=collect_set(cell_size))

    probes = points.withColumn(
        "_grid", explode(lit(list(metrics["grids"])).cast("array<double>"))
    )
    for cell_column, axis in zip(cell_columns, axes):
        probes = probes.withColumn(
            cell_column, floor(col(axis.value).cast("double") / cell_size)
        )
    in_range = reduce(
        and_, (col(axis.value).between(col(axis.low), col(axis.high)) for axis in axes)
    )
    return (
        join_lookup(probes, binned, ["_grid", *cell_columns], spread_by=point_id)
        .where(in_range)
        .drop("_grid", *cell_columns)
    )


def expand_ranges(df: DataFrame, first: Column, last: Column, column: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, splitting long ranges across tasks."""
    chunks = df.where(first <= last).withColumn(
        column, explode(sequence(first, last, lit(NUMBERS_PER_TASK)))
    )
    chunk_values = sequence(column, least(col(column) + (NUMBERS_PER_TASK - 1), last))
    return chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    ).withColumn(column, explode(chunk_values))
