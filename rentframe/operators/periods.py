"""Sweep-line operations on time intervals.

A period is a row with ``period_id``, ``starts`` (inclusive) and ``ends`` (exclusive; null if
open-ended). Periods must have a positive duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, stack, when

from rentframe.operators.ranges import expand_ranges
from rentframe.operators.windows import (
    SplitWindow,
    preceding_max,
    next_value,
    running_count,
)


def _max_timestamp() -> Column:
    """Return a far-future sentinel timestamp so that open-ended periods compare like any other."""
    return expr("make_timestamp_ntz(290000, 1, 1, 0, 0, 0)")


def _with_adjacent_bounds(periods: DataFrame, window: SplitWindow) -> DataFrame:
    """Add ``until`` (the period's non-null end), ``covered`` (the latest end of preceding periods) and ``next_start``."""
    bounded = periods.withColumn("until", coalesce("ends", _max_timestamp()))
    return window.scan(
        bounded, covered=preceding_max("until"), next_start=next_value("starts")
    )


def compute_coverage_changes(
    periods: DataFrame, key: str, sample: DataFrame
) -> DataFrame:
    """Return the timestamps (``at``) where each key's coverage starts (``change`` = 1) or ends (``change`` = -1).

    Overlapping or adjacent periods count as continuous coverage. ``sample`` is the ``skew_sample`` of ``periods``.
    """
    bounds = _with_adjacent_bounds(
        periods, SplitWindow(sample, [key], ["starts", "period_id"])
    )
    max_end = greatest("until", "covered")
    coverage_start = when(expr("covered IS NULL OR covered < starts"), col("starts"))
    coverage_end = when(max_end < coalesce("next_start", _max_timestamp()), max_end)
    changes = stack(lit(2), coverage_start, lit(1), coverage_end, lit(-1)).alias(
        "at", "change"
    )
    return bounds.select(key, changes).where("at IS NOT NULL")


def find_overlapping_pairs(
    periods: DataFrame, key: str, sample: DataFrame
) -> DataFrame:
    """Return all pairs of overlapping periods per key, as ``earlier`` and ``later`` structs ordered by start time.

    With a key's periods ranked by start time, a period overlaps exactly those from the next rank up to the
    last that starts before it ends. Joining on rank therefore generates only the pairs that belong in the
    result. ``sample`` is the ``skew_sample`` of ``periods``.
    """
    window = SplitWindow(sample, [key], ["starts", "period_id"])
    overlapping = _with_adjacent_bounds(periods, window).where(
        "covered > starts OR next_start < until"
    )

    # Sort start and end events together. End events have a null id, so they precede starts at the same timestamp.
    events = overlapping.selectExpr(
        key,
        "struct(period_id, starts, ends) AS period",
        "stack(2, starts, period_id, until, NULL) AS (starts, period_id)",
    )
    ranked = (
        window.scan(events, started=running_count(col("period_id").isNotNull()))
        .groupBy(key, "period")
        .agg(F.min("started").alias("rank"), F.max("started").alias("last_rank"))
    )
    earlier = ranked.selectExpr(
        key, "period AS earlier", "rank + 1 AS first_rank", "last_rank"
    )
    expanded = expand_ranges(earlier, col("first_rank"), col("last_rank"), "rank")
    # Force a sort-merge join: the planner can't estimate the size of the expanded ranges and might broadcast them.
    later = ranked.selectExpr(key, "rank", "period AS later").hint("merge")
    return expanded.join(later, [key, "rank"]).select(key, "earlier", "later")
