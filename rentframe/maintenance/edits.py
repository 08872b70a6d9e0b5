"""Recurring maintenance jobs that modify the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_add

from rentframe.functions.dates import time_literal, resolve_write_time
from rentframe.maintenance.dml import (
    ConstraintViolationError,
    change_keys,
    delete_from,
    insert_into,
    merge_rows,
    update_table,
)
from rentframe.operators.groups import with_child_count
from rentframe.operators.joins import join_lookup
from rentframe.operators.mutations import Expression, remap_keys, update_rows
from rentframe.operators.windows import SplitWindow, running_count, skew_sample
from rentframe.plans.duplicates import find_duplicate_accounts
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, pin_counted
from rentframe.sources.sizes import create_literal_table

log = logging.getLogger(__name__)

RATE_CAP = {
    "rental_rate": "least(rental_rate, CAST(replacement_cost / 6 AS decimal(5,2)))"
}
LONG_OR_OLD = "rating != 'G' AND (length > 120 OR release_year <= 1999)"
PAST_RETENTION = "last_update < TIMESTAMP_NTZ '2023-07-01 00:00:00'"


def update_film_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    assignments: Mapping[str, Expression] = RATE_CAP,
    where: Expression | None = LONG_OR_OLD,
    now: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Update film prices and return every film with ``matched`` and ``changed`` flags.

    By default, the rate of long or old films not rated G is capped at a sixth of the replacement cost. If a new
    value violates a column constraint, nothing is written and the result previews the update. ``now``
    defaults to the current time, or to 2025-01-01 in a dry run.
    """
    db = Database(spark, data_dir, target)
    now = resolve_write_time(spark, now, target)
    try:
        films = update_table(db, "film", assignments, where, now)
    except ConstraintViolationError as exc:
        log.warning("No film was changed: %s", exc)
        films = update_rows(db["film"], assignments, where, time_literal(now))
    return films.select(
        "film_id",
        col("rental_rate").try_cast("decimal(5,2)"),
        "matched",
        "changed",
        "last_update",
    )


def delete_old_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Expression | None = PAST_RETENTION,
    target: str | None = None,
) -> DataFrame:
    """Delete the payments that are past retention, or all if ``where`` is None, and return the rest."""
    db = Database(spark, data_dir, target)
    delete_from(db, "payment", where)
    return db["payment"]


def delete_customers_restrict(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Expression | None = "NOT active",
    target: str | None = None,
) -> DataFrame:
    """Delete inactive customers, unless any has rentals or payments. Return the customers that block the delete."""
    try:
        delete_from(Database(spark, data_dir, target), "renter", where)
    except ConstraintViolationError as exc:
        log.warning("No customer was deleted: %s", exc)
        return exc.findings.withColumnRenamed("key", "customer_id")
    return create_literal_table(
        spark, [], "customer_id bigint, child_table string, child_rows bigint"
    )


def purge_rentals_set_null(
    spark: SparkSession,
    data_dir: str,
    *,
    returned_before: datetime = datetime(2023, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Delete old returned rentals and return all payments, flagging those of deleted rentals as ``detached``."""
    is_past_retention = col("return_date") < time_literal(returned_before)
    return delete_from(Database(spark, data_dir, target), "rental", is_past_retention)[
        "payment"
    ]


def rekey_customers_cascade(
    spark: SparkSession,
    data_dir: str,
    *,
    key_map: DataFrame | None = None,
    created_before: datetime = datetime(2020, 1, 1),
    offset: int = 10**12,
    target: str | None = None,
) -> DataFrame:
    """Remap customer ids in all tables and return the resulting customer id of every renter, rental and payment.

    ``key_map`` has ``old_key`` and ``new_key`` columns. By default it adds ``offset`` to the ids of customers
    created before ``created_before``. If the mapping would produce duplicate ids, nothing changes.
    """
    db = Database(spark, data_dir, target)
    if key_map is None:
        customers_to_rekey = db["renter"].where(
            col("create_date") < time_literal(created_before)
        )
        new_id = try_add("customer_id", lit(offset))
        key_map = customers_to_rekey.select(
            col("customer_id").alias("old_key"), new_id.alias("new_key")
        )
    renters = db["renter"].selectExpr(
        "'renter' AS table_name", "customer_id AS row_id", "customer_id"
    )
    try:
        applied_key_map = change_keys(db, "renter", key_map)
        renters = remap_keys(renters, "customer_id", applied_key_map, ["row_id"])
    except ConstraintViolationError as exc:
        log.warning("No customer id was changed: %s", exc)
    rentals = db["rental"].selectExpr("'rental'", "rental_id", "customer_id")
    return renters.union(rentals).union(
        db["payment"].selectExpr("'payment'", "payment_id", "customer_id")
    )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge each group from ``duplicate_customer_groups`` into its lowest id, reassigning rentals and payments.

    The surviving account is active if any in the group was. Rentals recorded under several of them are deduplicated.
    Returns each closed account, the account it was ``merged_into``, and the counts of reassigned rows.
    """
    db = Database(spark, data_dir, target)
    duplicates = find_duplicate_accounts(db["renter"]).withColumnRenamed(
        "group_id", "merged_into"
    )
    report = with_child_count(
        duplicates, db["rental"], ["customer_id"], "rentals_moved"
    )
    report = with_child_count(report, db["payment"], ["customer_id"], "payments_moved")
    merge_rows(
        db, "renter", duplicates.toDF("old_key", "new_key"), combine={"active": bool_or}
    )
    return report


def refund_double_charges(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Insert a refund for every duplicate charge that has not been refunded yet, and return the new payments.

    Payments are duplicates if they match on customer, rental, amount and time, regardless of staff member. Each
    existing refund for that rental and amount offsets one duplicate, regardless of date; payments without a rental
    are matched by customer. A new refund is backdated to its charge so that daily revenue is correct. Its
    ``last_update`` is ``now``, which defaults to the current time, or to 2025-01-01 in a dry run.
    """
    db = Database(spark, data_dir, target)
    payments = db["payment"].selectExpr(
        "*",
        "(customer_id, rental_id, amount, payment_date) AS charge",
        "(rental_id, if(rental_id IS NULL, customer_id, NULL) AS payer, abs(amount) AS size) AS debt",
    )
    charges = payments.where("amount > 0")
    charge_counts = charges.groupBy("charge").agg(
        F.min("payment_id").alias("first_id"), count("*").alias("records")
    )
    repeated_charges = join_lookup(
        charges,
        pin(charge_counts.where("records > 1")),
        "charge",
        spread_by="payment_id",
    )
    duplicates, duplicate_count = pin_counted(
        repeated_charges.where("payment_id > first_id")
    )

    refund_counts = (
        payments.where("amount < 0").groupBy("debt").agg(count("*").alias("refunds"))
    )
    with_refund_counts = join_lookup(
        duplicates, refund_counts, "debt", "left", spread_by="payment_id"
    )
    numbered = SplitWindow(
        skew_sample(duplicates, duplicate_count), ["debt"], ["payment_id"]
    ).scan(with_refund_counts, nth=running_count())
    refunds = numbered.where("nth > coalesce(refunds, 0)").selectExpr(
        "customer_id",
        "staff_id",
        "rental_id",
        "payment_date",
        "-amount AS amount",
        "payment_id AS refunded_id",
    )
    # Skip constraint checks: a refund copies its charge's foreign keys and is owed even if they are orphaned.
    now = resolve_write_time(spark, now, target)
    return insert_into(
        db, "payment", refunds, id_order=["refunded_id"], now=now, checked=False
    )
