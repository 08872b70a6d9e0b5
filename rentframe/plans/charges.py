"""Rental charges and customer balances.

A rental costs its film's rate, plus 1.00 for each calendar day beyond the film's rental duration. Open
rentals have no late fee yet, and rentals with no matching inventory or film record aren't charged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit

from rentframe.functions.numbers import to_money, sum_prices
from rentframe.plans.links import with_film
from rentframe.sources.database import Database


def days_kept() -> Column:
    """Return the number of calendar days from checkout to return, or null for an open rental."""
    return datediff("return_date", "rental_date").cast("bigint")


def days_late() -> Column:
    """Return the days kept beyond ``rental_duration``: negative for an early return, null for an open rental."""
    return days_kept() - col("rental_duration")


def charged_rentals(db: Database, rentals: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``rental_rate`` and billable ``late_days`` to each rental."""
    priced = with_film(db, rentals, "rental_rate", "rental_duration", how=how)
    return priced.withColumn("late_days", greatest(days_late(), lit(0)))


def build_account_entries(rental_charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Union charges and payments, dated by ``booked_at``, so that both can be totalled in one aggregation."""
    charge_entries = rental_charges.selectExpr(
        "customer_id",
        "rental_id AS source_id",
        "rental_date AS booked_at",
        "rental_rate",
        "late_days",
    )
    payment_entries = payments.selectExpr(
        "customer_id", "payment_id AS source_id", "payment_date AS booked_at", "amount"
    )
    return charge_entries.unionByName(payment_entries, allowMissingColumns=True)


def aggregate_account_totals(
    entries: DataFrame, keys: Sequence[str | Column] = ("customer_id",)
) -> DataFrame:
    """Aggregate ``build_account_entries`` output into ``rent_fees``, ``late_fees`` and ``paid``, each defaulting to 0.00."""
    return entries.groupBy(*keys).agg(
        to_money(sum_prices("rental_rate")).alias("rent_fees"),
        to_money(F.sum("late_days")).alias("late_fees"),
        to_money(sum_prices("amount")).alias("paid"),
    )


def build_ledger_entries(db: Database) -> DataFrame:
    """Return all ledger entries as ``customer_id``, ``source_id``, ``turn``, ``entry_time`` and ``cents`` owed.

    ``turn`` is 1 for a rental (posted at checkout), 2 for its late fee (posted at return) and 3 for a payment.
    Amounts are in integer cents, which are much faster to sum than decimals.
    """
    charges = charged_rentals(db, db["rental"]).selectExpr(
        "customer_id",
        "rental_id AS source_id",
        """stack(2,
                 1, rental_date, bigint(rental_rate * 100),
                 2, return_date, nullif(late_days, 0) * 100) AS (turn, entry_time, cents)""",
    )
    payments = db["payment"].selectExpr(
        "customer_id", "payment_id", "3", "payment_date", "bigint(amount * -100)"
    )
    return charges.where("cents IS NOT NULL").union(payments)
