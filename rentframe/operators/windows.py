"""Skew-resistant window functions that distribute hot keys across tasks.

Spark evaluates each window partition in a single task, so an account with a third of all rows, or an
unpartitioned window, runs on one core. ``SplitWindow`` detects hot keys in a sample and splits each into
contiguous slices. It evaluates the window within each slice, then combines the result with a summary of the
key's other slices. The sample only determines the slice boundaries: results are exact for any sample.

For example, to compute a running balance per customer::

    window = SplitWindow(skew_sample(entries), ["customer_id"], ["entry_time", "entry_id"])
    ledger = window.scan(entries, balance=running_sum("amount"))
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rentframe.functions import ColumnOrName, as_column
from rentframe.session import shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLE_ROWS_PER_SLICE = 32

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    ``within`` evaluates the function inside a slice. ``summary`` aggregates a slice to one value, given each
    row's sort key. ``carried`` computes each slice's carry-over value from the key's slice summaries, and
    ``combine`` merges that value with the partial result from ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowScan:
    """Compute the cumulative sum, including the current row."""
    return _aggregate_scan(
        F.sum,
        value,
        _CUMULATIVE_FRAME,
        lambda partial, carry: coalesce(partial + carry, partial, carry),
    )


def running_count(condition: Column | None = None) -> WindowScan:
    """Compute the row number or, if ``condition`` is provided, the cumulative count of matching rows."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_min(value: ColumnOrName) -> WindowScan:
    """Compute the cumulative minimum, including the current row."""
    return _aggregate_scan(F.min, value, _CUMULATIVE_FRAME, least)


def preceding_max(value: ColumnOrName) -> WindowScan:
    """Compute the maximum over all preceding rows, or null for the first row."""
    return _aggregate_scan(F.max, value, _PRECEDING_FRAME, greatest)


def previous_value(value: ColumnOrName) -> WindowScan:
    """Get the previous row's value (``lag``), or null for the first row."""
    return _offset_scan(lag, max_by, value)


def next_value(value: ColumnOrName) -> WindowScan:
    """Get the next row's value (``lead``), or null for the last row."""
    return _offset_scan(lead, min_by, value)


def group_aggregate(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> WindowScan:
    """Compute ``F.sum``, ``F.min`` or ``F.max`` over each row's entire window partition."""
    return WindowScan(
        within=lambda window: agg_func(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: agg_func(value),
        carried=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda partial, carry: coalesce(carry, partial),
    )


def group_size() -> WindowScan:
    """Count the rows in each row's window partition."""
    return group_aggregate(F.sum, lit(1))


def _aggregate_scan(
    agg_func: Callable, value: ColumnOrName, frame: tuple[int, int], combine: Callable
) -> WindowScan:
    return WindowScan(
        within=lambda window: agg_func(value).over(window.rowsBetween(*frame)),
        summary=lambda sort_key: agg_func(value),
        carried=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def _offset_scan(
    offset_func: Callable, boundary_agg: Callable, value: ColumnOrName
) -> WindowScan:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row in this slice.
    wrapped = struct(as_column(value).alias("value"))
    return WindowScan(
        within=lambda window: offset_func(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carried=lambda summary, window: offset_func(summary).over(window),
        combine=lambda partial, carry: coalesce(partial, carry)["value"],
    )


def _slice_count(df: DataFrame) -> int:
    return min(SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SLICES)


def skew_sample(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Draw a bounded-size sample for ``SplitWindow``. Pass ``row_count`` if it is already known."""
    sample_size = SAMPLE_ROWS_PER_SLICE * _slice_count(df)
    return df.sample(
        sample_size / max(df.count() if row_count is None else row_count, sample_size),
        seed=0,
    )


class SplitWindow:
    """An equivalent of ``Window.partitionBy(*keys).orderBy(*order_by)`` that splits the hot keys in ``sample``.

    ``sample`` comes from ``skew_sample``. It may be drawn from a cheaper DataFrame with a similar key
    distribution, such as a join input. Slice boundaries are embedded in the plan as literals, so a task
    retried after executor loss receives the same rows.
    """

    def __init__(self, sample: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._position = struct(*keys, *order_by)
        self._key_hash = xxhash64(lit(0), *keys)
        self._cut_type = (
            f"array<{sample.select(*keys, *order_by).schema.simpleString()}>"
        )
        if " collate " in self._cut_type:
            raise ValueError(
                "A split window compares text byte by byte and can't use a collated column."
            )

        # A key that spans fewer than two quantiles is no larger than two slices, so it isn't split.
        quantiles = self._quantiles(sample)
        quantiles_per_key = Counter(quantile.key_hash for quantile in quantiles)
        self._hot = [
            key_hash for key_hash, count in quantiles_per_key.items() if count > 1
        ]
        self._cuts = [
            quantile.position
            for quantile in quantiles
            if quantiles_per_key[quantile.key_hash] > 1
        ]

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Evaluate each named scan over the window and add its result to ``df`` as a column."""
        if not self._cuts:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            null_carry = lit(None)
            return df.withColumns(
                {
                    name: scan.combine(scan.within(window), null_carry)
                    for name, scan in scans.items()
                }
            )

        is_hot = self._key_hash.isin(self._hot)
        sliced = self._with_slice(df, is_hot)
        window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        # Safe to broadcast: each boundary adds one slice to a key, so there are at most 2 * MAX_SLICES carry rows.
        carries = broadcast(self._carries(sliced.where(is_hot), scans))
        results = (
            scan.combine(col(f"_own_{name}"), col(f"_carry_{name}")).alias(name)
            for name, scan in scans.items()
        )
        return (
            sliced.withColumns(
                {f"_own_{name}": scan.within(window) for name, scan in scans.items()}
            )
            .join(carries, struct(*self._keys, "_slice") == col("_carry_to"), "left")
            .select(*df.columns, *results)
        )

    def _quantiles(self, sample: DataFrame) -> list[Row]:
        """Return the sorted boundaries that divide the sample into equal slices, as JSON, with their key hashes."""
        num_slices = _slice_count(sample)
        quantiles_sql = f"transform(sequence(1L, {num_slices - 1}), n -> get(sorted, int(n * size(sorted) div {num_slices})))"
        return (
            sample.agg(sort_array(collect_list(self._position)).alias("sorted"))
            .where("size(sorted) > 0")
            .selectExpr(f"inline(array_distinct({quantiles_sql}))")
            .select(
                self._key_hash.alias("key_hash"),
                to_json(self._position, _MICROSECOND_TIMESTAMP_OPTIONS).alias(
                    "position"
                ),
            )
            .collect()
        )

    def _with_slice(self, df: DataFrame, is_hot: Column) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row's sort key, or null if its key isn't hot.

        Uses a binary search unrolled into one projection per result bit, which keeps it in generated code.
        The bits computed so far select the pivot for the next bit.
        """
        sliced = df.withColumns(
            {"_position": self._position, "_slice": when(is_hot, 0)}
        )
        slice_prefix = col("_slice")
        sort_key = col("_position")
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            pivot = get(
                from_json(
                    lit(f"[{','.join(pivots)}]"),
                    self._cut_type,
                    _MICROSECOND_TIMESTAMP_OPTIONS,
                ),
                slice_prefix,
            )
            sliced = sliced.withColumn(
                "_slice", slice_prefix * 2 + when(sort_key >= pivot, 1).otherwise(0)
            )
        return sliced.drop("_position")

    def _carries(self, sliced: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one row per slice with each scan's carry-over value from the key's other slices."""
        summaries = sliced.groupBy(*self._keys, "_slice").agg(
            *(
                scan.summary(struct(*self._order)).alias(f"_summary_{name}")
                for name, scan in scans.items()
            )
        )
        summary_window = Window.partitionBy(*self._keys).orderBy("_slice")
        return summaries.select(
            struct(*self._keys, "_slice").alias("_carry_to"),
            *(
                scan.carried(col(f"_summary_{name}"), summary_window).alias(
                    f"_carry_{name}"
                )
                for name, scan in scans.items()
            ),
        )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], column: str, row_count: int | None = None
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must have no ties."""
    return SplitWindow(skew_sample(df, row_count), [], order_by).scan(
        df, **{column: running_count()}
    )
