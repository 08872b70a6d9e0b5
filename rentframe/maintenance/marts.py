"""Data mart tables that are partitioned and rebuilt by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    when,
)

from rentframe.functions.dates import in_months, month_index, month_start, month_range
from rentframe.functions.numbers import to_money, sum_prices
from rentframe.functions.text import full_name
from rentframe.operators.joins import join_lookup, prune_to_batch_range
from rentframe.plans.charges import (
    build_account_entries,
    aggregate_account_totals,
    charged_rentals,
    days_kept,
    days_late,
)
from rentframe.plans.links import customer_contacts, with_film
from rentframe.sources.database import Database

RENTAL_FACTS = "rental_facts"
STATEMENTS = "monthly_statements"


def rental_fact_table(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[date] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Store and return every rental with its film, store, customer, location, employee, days late and amount paid.

    The table is partitioned by month. If ``months`` is given, only those partitions are rebuilt.
    """
    db = Database(spark, data_dir, target)
    rentals = db["rental"].withColumn("rental_month", month_start("rental_date"))
    if months is None:
        db.commit(
            db.replace(
                RENTAL_FACTS,
                _build_rental_facts(db, rentals, db["payment"]),
                "rental_month",
            )
        )
    else:
        months = [month.replace(day=1) for month in months]
        rentals = rentals.where(in_months("rental_date", months))
        facts = _build_rental_facts(
            db, rentals, prune_to_batch_range(db["payment"], rentals, "rental_id")
        )
        db.commit(db.replace_partitions(RENTAL_FACTS, facts, "rental_month", months))
    return db[RENTAL_FACTS]


def _build_rental_facts(
    db: Database, rentals: DataFrame, payments: DataFrame
) -> DataFrame:
    # Join the numeric columns first, so that the string columns go through as few shuffles as possible.
    payment_totals = payments.groupBy("rental_id").agg(
        sum_prices("amount").alias("paid")
    )
    facts = rentals.join(payment_totals, "rental_id", "left")
    facts = with_film(
        db, facts, "title", "rental_duration", how="left", keys_like=rentals
    )
    for join_key, dimension_df in (
        ("customer_id", customer_contacts(db, "city", "country")),
        ("staff_id", db["staff"].select("staff_id", full_name().alias("staff_name"))),
    ):
        facts = join_lookup(
            facts,
            dimension_df,
            join_key,
            "left",
            spread_by="rental_id",
            keys_like=rentals,
        )
    return facts.select(
        "rental_id",
        "rental_month",
        "rental_date",
        "store_id",
        "film_id",
        "title",
        "customer_id",
        "customer_name",
        "city",
        "country",
        "staff_name",
        days_kept().alias("days_kept"),
        when(days_late() < 0, 0).otherwise(days_late()).alias("late_days"),
        to_money("paid").alias("paid"),
    )


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2024, 12, 1),
    target: str | None = None,
) -> DataFrame:
    """Build statements for a range of months, and return the stored statements for every customer and month.

    A statement has the opening balance, charges, payments and closing balance. A rental's full charge is
    booked in its checkout month. The table is partitioned by month, and rerunning a month overwrites its partition.
    """
    db = Database(spark, data_dir, target)
    months = month_range(first_month, last_month)
    db.commit(
        db.replace_partitions(
            STATEMENTS, _build_monthly_statements(db, months), "statement_month", months
        )
    )
    return db[STATEMENTS]


def _build_monthly_statements(db: Database, months: Sequence[date]) -> DataFrame:
    """Compute each customer's running balance over active months, then forward-fill it across inactive months."""
    start_date = lit(months[0])
    end_date = last_day(lit(months[-1]))
    entries = build_account_entries(charged_rentals(db, db["rental"]), db["payment"])
    # Month offsets start at 0. Earlier activity is rolled up into -1, and -2 is a sentinel for known accounts.
    month_offset = greatest(
        month_index("booked_at") - month_index(start_date), lit(-1)
    ).alias("month")
    totals = aggregate_account_totals(
        entries.where(col("booked_at").cast("date") <= end_date),
        ["customer_id", month_offset],
    )
    active_months = totals.select(
        "customer_id",
        "month",
        to_money(expr("rent_fees + late_fees")).alias("charges"),
        "paid",
    )
    sentinel_rows = db["renter"].selectExpr("customer_id", "-2", "0", "0")

    # Each customer has at most one row per month here, so window partitions stay small.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    balances = active_months.union(sentinel_rows).withColumns(
        {
            "is_known": F.min("month").over(customer_window) == -2,
            "closing_balance": to_money(
                F.sum(expr("charges - paid")).over(customer_window)
            ),
            "next_month": lead("month", default=len(months)).over(customer_window),
        }
    )
    return (
        balances.where("is_known")
        .withColumn("number", explode(expr("sequence(month, next_month - 1)")))
        .where("number >= 0")
        .withColumns(
            {
                name: to_money(expr(f"if(number = month, {name}, NULL)"))
                for name in ("charges", "paid")
            }
        )
        .select(
            "customer_id",
            add_months(start_date, "number").alias("statement_month"),
            to_money(expr("closing_balance - charges + paid")).alias("opening_balance"),
            "charges",
            "paid",
            "closing_balance",
        )
    )
