"""Record rental returns."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rentframe.functions.dates import resolve_write_time
from rentframe.maintenance.dml import update_table
from rentframe.operators.joins import join_lookup, prune_to_batch_range
from rentframe.operators.windows import SplitWindow, next_value, skew_sample
from rentframe.plans.shelves import open_rentals
from rentframe.schema import TIMESTAMP_TYPE
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, pin_counted, materialize_with_metrics

log = logging.getLogger(__name__)

REFUSED_RETURNS = "refused_returns"


def record_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    returns: DataFrame | None = None,
    now: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Set the return dates of open rentals, and return all rentals with a ``recorded`` flag marking those updated.

    ``returns`` has ``rental_id`` and ``return_date``; the earliest date per rental is used. By default, an open
    rental's return date is inferred from the next checkout of its inventory item. An existing return date is never
    overwritten. Returns with no timestamp, or for an unknown or already returned rental, are written to the
    ``refused_returns`` table with their ``reason``. ``now`` sets ``last_update`` and defaults to the current time, or
    to 2025-01-01 in a dry run.
    """
    db = Database(spark, data_dir, target)
    recorded_ids = store_returns(
        db,
        infer_missing_returns(db) if returns is None else returns,
        resolve_write_time(spark, now, target),
    )
    flagged = db["rental"].join(
        recorded_ids.withColumn("recorded", lit(True)), "rental_id", "left"
    )
    return flagged.fillna(False, subset=["recorded"])


def infer_missing_returns(db: Database) -> DataFrame:
    """Infer ``return_date`` as the next checkout time for each open rental whose inventory item was rented again."""
    unreturned = pin(
        open_rentals(db).select("rental_id", "inventory_id", "rental_date")
    )
    earliest_open = unreturned.groupBy("inventory_id").agg(
        F.min("rental_date").alias("since")
    )
    checkout_key = ["inventory_id", "rental_date"]
    candidates = join_lookup(
        db["rental"], earliest_open, "inventory_id", spread_by="rental_id"
    ).where("rental_date >= since")
    checkouts, count = pin_counted(candidates.select(*checkout_key).distinct())
    inventory_window = SplitWindow(
        skew_sample(checkouts, count), ["inventory_id"], ["rental_date"]
    )
    next_checkouts = inventory_window.scan(
        checkouts, return_date=next_value("rental_date")
    ).where("return_date IS NOT NULL")
    return join_lookup(
        unreturned, next_checkouts, checkout_key, spread_by="rental_id"
    ).select("rental_id", "return_date")


def store_returns(db: Database, returns: DataFrame, now: datetime) -> DataFrame:
    """Commit the valid returns and the table of rejected ones, and return the ids of the updated rentals."""
    incoming = returns.select(
        col("rental_id").cast("long"),
        col("return_date").cast(TIMESTAMP_TYPE).alias("returned_at"),
    )
    incoming = pin(incoming.distinct())
    rentals = prune_to_batch_range(db["rental"], incoming, "rental_id").join(
        incoming, "rental_id", "left_semi"
    )
    rental_status = rentals.selectExpr("rental_id", "return_date IS NULL AS is_open")
    reason = """CASE WHEN returned_at IS NULL THEN 'no_time'
                     WHEN is_open IS NULL THEN 'unknown_rental'
                     WHEN NOT is_open THEN 'already_returned' END AS reason"""
    classified = join_lookup(
        incoming, rental_status, "rental_id", "left", spread_by="returned_at"
    )
    classified = classified.selectExpr(*incoming.columns, reason)
    classified, counts = materialize_with_metrics(
        classified, stated=F.count("*"), refused=F.count("reason")
    )

    rejected = classified.where("reason IS NOT NULL").withColumnRenamed(
        "returned_at", "return_date"
    )
    rejection_report = db.replace(REFUSED_RETURNS, rejected)
    accepted = (
        classified.where("reason IS NULL")
        .groupBy("rental_id")
        .agg(F.min("returned_at").alias("returned_at"))
    )
    if counts["stated"] > counts["refused"]:
        assignments = {"return_date": "returned_at"}
        update_table(
            db,
            "rental",
            assignments,
            "returned_at IS NOT NULL",
            now,
            using=accepted,
            also=[rejection_report],
        )
    else:
        db.commit(rejection_report)
    if counts["refused"]:
        log.warning(
            "%d returns were refused; the table %s lists them.",
            counts["refused"],
            REFUSED_RETURNS,
        )
    return accepted.select("rental_id")
