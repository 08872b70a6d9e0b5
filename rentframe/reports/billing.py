"""Reports that reconcile payments against rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rentframe.functions.numbers import to_money, sum_prices
from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import SplitWindow, preceding_max, skew_sample
from rentframe.plans.charges import charged_rentals
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, pin_counted


def rental_billing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returned rentals whose payment total differs from the rental rate plus the late fee.

    The ``problem`` column is ``unpaid`` if there are no payments, and otherwise ``underpaid`` or ``overpaid``.
    """
    db = Database(spark, data_dir)
    payment_totals = (
        db["payment"].groupBy("rental_id").agg(sum_prices("amount").alias("taken"))
    )
    problem_sql = "CASE WHEN taken IS NULL THEN 'unpaid' WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END"
    return (
        charged_rentals(db, db["rental"].where("return_date IS NOT NULL"))
        .join(payment_totals, "rental_id", "left")
        .withColumns(
            {
                "due": to_money(expr("rental_rate + late_days")),
                "paid": to_money("taken"),
            }
        )
        .where("paid != due")
        .selectExpr(
            "rental_id", "customer_id", "due", "paid", f"{problem_sql} AS problem"
        )
    )


def match_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment that references an unknown rental to the customer's latest rental as of the payment time.

    Ties on rental date resolve to the highest rental id. The match is null if the customer had no rentals yet.
    """
    db = Database(spark, data_dir)
    linked_payments = db["payment"].where("rental_id IS NOT NULL")
    rental_ids = db["rental"].select("rental_id")
    orphans = pin(
        join_lookup(
            linked_payments,
            rental_ids,
            "rental_id",
            "left_anti",
            spread_by="payment_id",
        )
    )
    customer_ids = orphans.select("customer_id").distinct()
    rentals = join_lookup(
        db["rental"], customer_ids, "customer_id", "left_semi", spread_by="rental_id"
    )

    # As-of join via union. Rentals have a null payment id, so they sort before payments with the same timestamp.
    rental_events = rentals.selectExpr(
        "customer_id", "rental_date AS at", "struct(rental_date, rental_id) AS rental"
    )
    payment_events = orphans.selectExpr(
        "customer_id",
        "payment_date AS at",
        "payment_id",
        "rental_id AS unknown_rental_id",
    )
    events, event_count = pin_counted(
        rental_events.unionByName(payment_events, allowMissingColumns=True)
    )
    customer_window = SplitWindow(
        skew_sample(events, event_count),
        ["customer_id"],
        ["at", "payment_id", "rental"],
    )
    matched = customer_window.scan(events, latest=preceding_max("rental")).where(
        "payment_id IS NOT NULL"
    )
    return matched.selectExpr(
        "payment_id",
        "customer_id",
        "unknown_rental_id",
        "latest.rental_id AS likely_rental_id",
    )
