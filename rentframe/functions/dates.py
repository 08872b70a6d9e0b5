"""Date and time expressions for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    current_date,
    date_format,
    get,
    last_day,
    lit,
    localtimestamp,
    make_date,
    rpad,
    split,
    trunc,
    when,
    year,
)

from rentframe.functions import ColumnOrName, as_column
from rentframe.schema import TIMESTAMP_TYPE

# Timestamp format: a four-digit year (1000 or later), a one- or two-digit month and day, and HH:mm:ss.
TIME_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Default timestamp for dry runs, fixed so that their results are reproducible.
DRY_RUN_TIME = datetime(2025, 1, 1)


def get_session_time(spark: SparkSession) -> datetime:
    """Return the current local time in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def resolve_write_time(
    spark: SparkSession, now: datetime | None, target: str | None
) -> datetime:
    """Return the write timestamp: ``now`` if given, else the current time, or ``DRY_RUN_TIME`` without a target."""
    return now or (get_session_time(spark) if target else DRY_RUN_TIME)


def time_literal(timestamp: datetime | date | None = None) -> Column:
    """Return a timezone-naive timestamp literal, defaulting to now. ``lit`` would attach a time zone."""
    return (
        localtimestamp()
        if timestamp is None
        else lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp string such as ``2025-1-9 08:30:00``, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(TIME_PATTERN), text.try_cast(TIMESTAMP_TYPE))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``. ``date_format`` would shift times in the session zone's DST gaps."""
    parts = split(as_column(timestamp).cast("string"), r"\.")
    return concat(parts[0], lit("."), rpad(coalesce(get(parts, 1), lit("")), 6, "0"))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp, "month")


def in_months(timestamp: ColumnOrName, month_starts: Iterable[date]) -> Column:
    """Check whether a timestamp is in any of the given months, using range predicates to allow file skipping."""
    day = as_column(timestamp).cast("date")
    return reduce(
        or_,
        (day.between(start, last_day(lit(start))) for start in month_starts),
        lit(False),
    )


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number. Spark's ``monthname`` returns an abbreviation."""
    return date_format(make_date(lit(2000), month, lit(15)), "MMMM")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(timestamp) * 12 + F.month(timestamp)


def previous_month_bounds(as_of: date | None = None) -> tuple[Column, Column]:
    """Return the first and last day of the month before ``as_of``, which defaults to today."""
    first_day = month_start(
        add_months(current_date() if as_of is None else lit(as_of), -1)
    )
    return first_day, last_day(first_day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    if not month_indices:
        raise ValueError(f"{end:%Y-%m} comes before {start:%Y-%m}")
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]
