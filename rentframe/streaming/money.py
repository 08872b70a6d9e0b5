"""Streams that incrementally update revenue, balances and unpaid rentals from rentals and payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rentframe.functions.numbers import to_money
from rentframe.operators.joins import join_lookup, prune_to_batch_range
from rentframe.plans.charges import (
    build_account_entries,
    aggregate_account_totals,
    charged_rentals,
)
from rentframe.plans.sales import new_daily_sales, aggregate_sales
from rentframe.schema import PAYMENT, RENTAL
from rentframe.sources.database import Database, TableWrite
from rentframe.sources.scratch import pin
from rentframe.streaming.runner import process_tables_incrementally

STORE_SALES = "daily_store_sales"
BALANCES = "customer_balances"
UNPAID_RENTALS = "unpaid_rentals"


def stream_store_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily revenue per store as payments arrive. Late-arriving payments count toward their payment date."""
    db = Database(spark, data_dir, target)
    db.declare(
        STORE_SALES,
        "store_id bigint, sales_date date, num_payments bigint, total_sales decimal(18,2)",
    )

    def select_columns(payments: DataFrame) -> DataFrame:
        return payments.select("payment_id", "rental_id", "amount", "payment_date")

    def process_batch(payments: DataFrame) -> list[TableWrite]:
        key = ["store_id", "sales_date"]
        return [
            db.add_to(
                STORE_SALES, key, aggregate_sales(new_daily_sales(db, payments), *key)
            )
        ]

    process_tables_incrementally(
        db,
        STORE_SALES,
        [PAYMENT],
        select_columns,
        process_batch,
        partial(_empty_table_if_exists, db, STORE_SALES),
        files_per_batch,
        every,
    )
    return db[STORE_SALES]


def stream_customer_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each customer's charges, payments and balance as rentals and payments arrive."""
    db = Database(spark, data_dir, target)
    db.declare(
        BALANCES,
        "customer_id bigint, charges decimal(18,2), paid decimal(18,2), balance decimal(18,2)",
    )
    process_batch = partial(_process_balance_batch, db)
    init_tables = partial(_empty_table_if_exists, db, BALANCES)
    process_tables_incrementally(
        db,
        BALANCES,
        [RENTAL, PAYMENT],
        _union_rentals_and_payments,
        process_batch,
        init_tables,
        files_per_batch,
        every,
    )
    return db[BALANCES]


def _process_balance_batch(db: Database, batch: DataFrame) -> list[TableWrite]:
    entries = build_account_entries(
        charged_rentals(db, batch.where("is_rental"), "left"),
        batch.where("NOT is_rental"),
    )
    totals = aggregate_account_totals(entries).withColumn(
        "charges", to_money(expr("rent_fees + late_fees"))
    )
    return [
        db.add_to(
            BALANCES,
            ["customer_id"],
            totals.withColumn("balance", to_money(expr("charges - paid"))),
        )
    ]


def stream_unpaid_rentals(
    spark: SparkSession,
    data_dir: str,
    *,
    within_hours: int = 24,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the table of rentals with nothing paid within ``within_hours`` of checkout.

    A new rental is inserted unless a qualifying payment already exists, and is deleted if one arrives later.
    Payments that arrive before their rental are looked up in the payment table, so the output is the only state.
    """
    db = Database(spark, data_dir, target)
    db.declare(
        UNPAID_RENTALS,
        "rental_id bigint, customer_id bigint, rental_date timestamp_ntz",
    )
    process_batch = partial(_process_unpaid_batch, db, within_hours)
    init_tables = partial(_empty_table_if_exists, db, UNPAID_RENTALS)
    process_tables_incrementally(
        db,
        UNPAID_RENTALS,
        [RENTAL, PAYMENT],
        _union_rentals_and_payments,
        process_batch,
        init_tables,
        files_per_batch,
        every,
    )
    return db[UNPAID_RENTALS]


def _process_unpaid_batch(
    db: Database, within_hours: int, batch: DataFrame
) -> list[TableWrite]:
    def get_paid_rental_ids(rentals: DataFrame, payments: DataFrame) -> DataFrame:
        positive_payments = payments.where("amount > 0").select(
            "rental_id", "payment_id", "payment_date"
        )
        within_window = f"payment_date BETWEEN rental_date AND rental_date + INTERVAL {within_hours:d} HOURS"
        matched = join_lookup(
            positive_payments, rentals, "rental_id", spread_by="payment_id"
        )
        return matched.where(within_window).select("rental_id").distinct()

    rentals = pin(batch.where("is_rental").select(*db[UNPAID_RENTALS].columns))
    payments = batch.where("NOT is_rental")
    already_paid_ids = get_paid_rental_ids(
        rentals, prune_to_batch_range(db["payment"], rentals, "rental_id")
    )
    unpaid_rentals = pin(rentals.join(already_paid_ids, "rental_id", "left_anti"))
    newly_paid_ids = get_paid_rental_ids(
        prune_to_batch_range(db[UNPAID_RENTALS], payments, "rental_id"), payments
    )
    return [
        db.patch(
            UNPAID_RENTALS,
            unpaid_rentals.select("rental_id").union(newly_paid_ids),
            unpaid_rentals,
        )
    ]


def _union_rentals_and_payments(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Union both tables with an ``is_rental`` flag, so that they share one checkpoint and one commit."""
    rentals = rentals.withColumn("is_rental", lit(True))
    payments = payments.withColumn("is_rental", lit(False))
    return rentals.unionByName(payments, allowMissingColumns=True).drop(
        "staff_id", "last_update"
    )


def _empty_table_if_exists(db: Database, table: str) -> dict[str, DataFrame]:
    return {table: db[table].limit(0)} if table in db else {}
