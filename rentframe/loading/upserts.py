"""Upsert of new and updated customers into the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rentframe.loading.intake import (
    to_quarantine_rows,
    parse_lines,
    exclude_stored_lines,
)
from rentframe.operators.groups import get_latest_per_key
from rentframe.operators.mutations import compute_upsert_changes
from rentframe.schema import RENTER
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin

# Separate from the load quarantine, whose rejections are permanent, because a load can accept lines that a merge rejects.
MERGE_QUARANTINE_TABLE = "merge_quarantine"


def upsert_customers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the script's customer lines, and return the merged table with the ``action`` taken on each row.

    The latest valid line per customer supplies the whole row. ``last_update`` is set to the line's ``received_at``
    only if the row is ``inserted`` or ``updated``; ``kept`` rows are unchanged.
    Invalid lines and lines without an id are quarantined.
    """
    db = Database(spark, data_dir, target)
    lines = pin(parse_lines(db, RENTER, only_new=False))
    is_mergeable = expr("broken_rules IS NULL AND customer_id IS NOT NULL")

    incoming = (
        lines.where(is_mergeable)
        .withColumn("last_update", col("received_at"))
        .select("line_no", *RENTER.columns)
    )
    latest = get_latest_per_key(incoming, "customer_id", "line_no")
    changes = pin(
        compute_upsert_changes(
            db["renter"], latest, "customer_id", ignore=["last_update"]
        )
    )
    merged = (
        db["renter"]
        .join(changes, "customer_id", "left_anti")
        .union(changes.drop("action"))
    )

    rejected = to_quarantine_rows(
        exclude_stored_lines(lines.where(~is_mergeable), db, MERGE_QUARANTINE_TABLE),
        expr("if(broken_rules IS NULL, 'no_id', 'invalid')"),
        expr("coalesce(broken_rules, 'a merge needs a customer_id')"),
    )
    db.commit(db.replace("renter", merged), db.append(MERGE_QUARANTINE_TABLE, rejected))
    actions = changes.select("customer_id", "action")
    return (
        db["renter"]
        .join(actions, "customer_id", "left")
        .fillna("kept", subset=["action"])
    )
