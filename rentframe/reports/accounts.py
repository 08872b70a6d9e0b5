"""Customer balance and accounts receivable reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, lit, when

from rentframe.functions.dates import time_literal
from rentframe.functions.numbers import MONEY_TYPE, to_money
from rentframe.operators.lists import distinct_keys
from rentframe.operators.windows import SplitWindow, running_sum, skew_sample
from rentframe.plans.charges import (
    build_account_entries,
    aggregate_account_totals,
    charged_rentals,
    build_ledger_entries,
)
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin_counted

# Aging buckets in days, as (exclusive lower bound, inclusive upper bound). A final open-ended bucket holds older debt.
AGING_BUCKETS = ((0, 30), (30, 60), (60, 90))
OLDEST_BUCKET_START_DAYS = AGING_BUCKETS[-1][1]


def get_customer_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    effective: datetime = datetime(2024, 7, 1),
    customer_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return each customer's balance as of ``effective``: rental fees plus late fees minus payments.

    Rentals made by that time are charged their full late fee, even if they were returned later. Requested
    customer ids with no activity have a balance of 0.00.
    """
    db = Database(spark, data_dir)
    customers = db["renter"].select("customer_id")
    rentals = db["rental"].where(col("rental_date") <= time_literal(effective))
    payments = db["payment"].where(col("payment_date") <= time_literal(effective))
    if customer_ids is not None:
        customers = distinct_keys(spark, "customer_id", customer_ids)
        customer_filter = col("customer_id").isin(list(customer_ids))
        rentals = rentals.where(customer_filter)
        payments = payments.where(customer_filter)
    entries = build_account_entries(charged_rentals(db, rentals), payments)
    return customers.join(
        aggregate_account_totals(entries), "customer_id", "left"
    ).select(
        "customer_id",
        *(to_money(name).alias(name) for name in ("rent_fees", "late_fees", "paid")),
        to_money(expr("rent_fees + late_fees - paid")).alias("balance"),
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return outstanding customer balances at the start of ``as_of``, split into aging buckets.

    Charges are dated as in ``customer_ledger``: late fees age from the return date and refunds from the refund date.
    Payments settle the oldest charges first (FIFO), so the outstanding amount over a given age is the sum of those
    charges minus all payments. This avoids matching payments to individual rentals.
    """

    def balance_older_than(days: int) -> Column:
        is_included = (col("cents") < 0) | (datediff(lit(as_of), "entry_time") > days)
        return to_money(
            greatest(F.sum(when(is_included, col("cents"))), lit(0)) * expr("0.01")
        )

    return (
        build_ledger_entries(Database(spark, data_dir))
        .where(col("entry_time") < time_literal(as_of))
        .groupBy("customer_id")
        .agg(
            balance_older_than(0).alias("balance"),
            *(
                to_money(balance_older_than(low) - balance_older_than(high)).alias(
                    f"days_{low + 1}_{high}"
                )
                for low, high in AGING_BUCKETS
            ),
            balance_older_than(OLDEST_BUCKET_START_DAYS).alias(
                f"days_over_{OLDEST_BUCKET_START_DAYS}"
            ),
        )
        .where("balance > 0")
    )


def customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's charges and payments with a running balance.

    Rentals are posted at checkout and late fees at return. Entries with the same timestamp are ordered as
    rentals, then late fees, then payments.
    """
    entries, row_count = pin_counted(build_ledger_entries(Database(spark, data_dir)))
    window = SplitWindow(
        skew_sample(entries, row_count),
        ["customer_id"],
        ["entry_time", "turn", "source_id"],
    )
    return window.scan(entries, balance=running_sum("cents")).selectExpr(
        "customer_id",
        "elt(turn, 'rental', 'late_fee', 'payment') AS kind",
        "source_id",
        "entry_time",
        f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS amount",
        f"CAST(balance * 0.01 AS {MONEY_TYPE}) AS running_balance",
    )
