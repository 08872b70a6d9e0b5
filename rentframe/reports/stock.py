"""Reports on current inventory availability and open rentals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from rentframe.operators.joins import join_lookup
from rentframe.operators.lists import distinct_keys
from rentframe.operators.windows import SplitWindow, group_size, skew_sample
from rentframe.plans.filters import apply_optional_filters
from rentframe.plans.links import copies, customer_contacts, with_film
from rentframe.plans.shelves import FILM_STORE_KEY, copies_out, open_rentals
from rentframe.sources.database import Database


class MultipleHoldersError(ValueError):
    """Raised when a single holder is expected but the copy has multiple open rentals."""


def inventory_in_stock(
    spark: SparkSession, data_dir: str, *, inventory_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return whether each copy is in stock. A requested ID with no rental history counts as in stock."""
    copy_status = _copies_with_open_rentals(Database(spark, data_dir), inventory_ids)
    return copy_status.selectExpr("inventory_id", "open_rentals IS NULL AS in_stock")


def inventory_held_by_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    inventory_ids: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the customer holding each copy. Multiple open rentals are a ``conflict``, or an error if ``strict``."""
    copy_status = _copies_with_open_rentals(Database(spark, data_dir), inventory_ids)
    if strict and (conflict := copy_status.where("open_rentals > 1").first()):
        raise MultipleHoldersError(
            f"copy {conflict.inventory_id} has {conflict.open_rentals} open rentals"
        )
    return copy_status.selectExpr(
        "inventory_id",
        "holder_id AS customer_id",
        "CASE WHEN open_rentals IS NULL THEN 'free' WHEN open_rentals = 1 THEN 'held' ELSE 'conflict' END AS status",
    )


def _copies_with_open_rentals(
    db: Database, inventory_ids: Sequence[int] | None
) -> DataFrame:
    if inventory_ids is None:
        return db["inventory"].join(copies_out(db), "inventory_id", "left")
    rented_copies = copies_out(db).where(col("inventory_id").isin(list(inventory_ids)))
    return distinct_keys(db.spark, "inventory_id", inventory_ids).join(
        rented_copies, "inventory_id", "left"
    )


def film_in_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return the available copies, with their count per film and store. See also ``stock_counts``."""
    return _list_copies_with_count(Database(spark, data_dir), True, film_id, store_id)


def film_not_in_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return the rented-out copies, with their count per film and store. See also ``stock_counts``."""
    return _list_copies_with_count(Database(spark, data_dir), False, film_id, store_id)


def stock_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return one row with the in-stock and rented-out copy counts, optionally filtered by film and store."""
    inventory = apply_optional_filters(
        _copies_with_open_rentals(Database(spark, data_dir), None),
        film_id=film_id,
        store_id=store_id,
    )
    return inventory.selectExpr(
        "count(*) - count(open_rentals) AS copies_in_stock",
        "count(open_rentals) AS copies_out",
    )


def count_copies(
    db: Database, film_id: int | None, store_id: int | None, *, in_stock: bool = True
) -> int:
    """Count a film's available or rented-out copies at a store. Return 0 where the listing reports have no rows."""
    return _filter_copies_by_stock_status(db, in_stock, film_id, store_id).count()


def _filter_copies_by_stock_status(
    db: Database, in_stock: bool, film_id: int | None, store_id: int | None
) -> DataFrame:
    inventory = apply_optional_filters(copies(db), film_id=film_id, store_id=store_id)
    return inventory.join(
        copies_out(db), "inventory_id", "left_anti" if in_stock else "left_semi"
    )


def _list_copies_with_count(
    db: Database, in_stock: bool, film_id: int | None, store_id: int | None
) -> DataFrame:
    sample = skew_sample(
        apply_optional_filters(copies(db), film_id=film_id, store_id=store_id)
    )
    window = SplitWindow(sample, FILM_STORE_KEY, ["inventory_id"])
    return window.scan(
        _filter_copies_by_stock_status(db, in_stock, film_id, store_id),
        film_count=group_size(),
    )


def overdue_rentals(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return overdue rentals with customer contact details.

    The replacement cost is due once a copy is overdue by more than twice its rental duration.
    """
    db = Database(spark, data_dir)
    unreturned = open_rentals(db)
    days_overdue = datediff(lit(as_of), "rental_date").cast("bigint") - col(
        "rental_duration"
    )
    overdue = (
        with_film(db, unreturned, "title", "rental_duration", "replacement_cost")
        .withColumn("days_overdue", days_overdue)
        .where("days_overdue > 0")
    )
    contacts = customer_contacts(db, "phone")
    return join_lookup(
        overdue,
        contacts,
        "customer_id",
        "left",
        spread_by="rental_id",
        keys_like=unreturned,
    ).selectExpr(
        "rental_id",
        "customer_id",
        "customer_name",
        "phone",
        "title",
        "days_overdue",
        "if(days_overdue > 2L * rental_duration, replacement_cost, 0.00) AS replacement_due",
    )
