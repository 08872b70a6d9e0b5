"""Exact decimal arithmetic for monetary amounts, and checks for floating-point values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from rentframe.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
# Spark widens a sum's precision by 10 digits. Precision 8 is the widest input it still sums as 64-bit integers,
# and the schema's precision of 5 would overflow on a few trillion payments.
PRICE_SUM_TYPE = "decimal(8,2)"


def to_money(value: ColumnOrName) -> Column:
    """Cast a value to ``MONEY_TYPE``, replacing null with 0.00."""
    return coalesce(as_column(value).cast(MONEY_TYPE), lit(0).cast(MONEY_TYPE))


def sum_prices(price: ColumnOrName) -> Column:
    """Return the exact sum of individual prices or payments."""
    return F.sum(as_column(price).cast(PRICE_SUM_TYPE))


def sum_totals(total: ColumnOrName) -> Column:
    """Return the exact sum of pre-aggregated totals."""
    return F.sum(total).cast(MONEY_TYPE)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the decimal quotient rounded half away from zero, or null if the denominator is zero."""
    return F.round(try_divide(numerator, denominator), scale)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark sorts above infinity). Null input yields null."""
    return F.abs(value) < float("inf")
