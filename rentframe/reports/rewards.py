"""Rewards reports. A customer qualifies for a month by exceeding both the payment count and amount thresholds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from rentframe.functions.dates import month_index, month_start, previous_month_bounds
from rentframe.functions.numbers import sum_prices
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin


class Rewardees(NamedTuple):
    """Rewarded customers and the count of qualifying ids. The count includes unknown customers."""

    customers: DataFrame
    qualifying: int


def find_rewardees(
    db: Database, min_purchases: int, min_amount: Decimal, as_of: date | None = None
) -> Rewardees:
    """Find customers who qualified for a reward in the calendar month before ``as_of`` (today if None)."""
    qualifying_ids = (
        _find_qualifying_months(
            _get_previous_month_payments(db, as_of), min_purchases, min_amount
        )
        .select("customer_id")
        .persist()
    )
    try:
        qualifying_count = qualifying_ids.count()
        return Rewardees(
            pin(db["renter"].join(qualifying_ids, "customer_id", "left_semi")),
            qualifying_count,
        )
    finally:
        qualifying_ids.unpersist()


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    *,
    min_purchases: int = 2,
    min_amount: Decimal = Decimal("10.00"),
    as_of: date | None = date(2024, 8, 15),
) -> DataFrame:
    """Return rewardees for the month before ``as_of`` (today if None), with the qualifying count on every row."""
    customers, qualifying_count = find_rewardees(
        Database(spark, data_dir), min_purchases, min_amount, as_of
    )
    return customers.withColumn("count_rewardees", lit(qualifying_count).cast("bigint"))


def rewards_count(
    spark: SparkSession,
    data_dir: str,
    *,
    min_purchases: int = 2,
    min_amount: Decimal = Decimal("10.00"),
    as_of: date | None = date(2024, 8, 15),
) -> DataFrame:
    """Return the ``count_rewardees`` value of ``rewards_report`` as a single row, even if no customers qualify."""
    payments = _get_previous_month_payments(Database(spark, data_dir), as_of)
    return _find_qualifying_months(payments, min_purchases, min_amount).selectExpr(
        "count(*) AS count_rewardees"
    )


def rewards_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    min_purchases: int = 2,
    min_amount: Decimal = Decimal("10.00"),
) -> DataFrame:
    """Compute rewards for all historical months, with each customer's streak of consecutive qualifying months."""
    db = Database(spark, data_dir)
    rewards = _find_qualifying_months(db["payment"], min_purchases, min_amount).join(
        db["renter"], "customer_id", "left_semi"
    )
    # There is at most one row per customer and calendar month, so window partitions stay small.
    customer_window = Window.partitionBy("customer_id").orderBy("reward_month")
    month = month_index("reward_month")
    is_streak_start = ~lag(month).over(customer_window).eqNullSafe(month - 1)
    return (
        rewards.withColumn("streak_from", when(is_streak_start, month))
        .withColumn("streak", month - F.max("streak_from").over(customer_window) + 1)
        .drop("streak_from")
    )


def _get_previous_month_payments(db: Database, as_of: date | None) -> DataFrame:
    return db["payment"].where(
        col("payment_date").cast("date").between(*previous_month_bounds(as_of))
    )


def _find_qualifying_months(
    payments: DataFrame, min_purchases: int, min_amount: Decimal
) -> DataFrame:
    if min_purchases == 0:
        raise ValueError("min_purchases can't be zero")
    if min_amount == 0:
        raise ValueError("min_amount can't be zero")
    return (
        payments.groupBy(
            "customer_id", month_start("payment_date").alias("reward_month")
        )
        .agg(
            count("*").alias("num_payments"), sum_prices("amount").alias("total_amount")
        )
        .where(
            (col("num_payments") > min_purchases) & (col("total_amount") > min_amount)
        )
    )
