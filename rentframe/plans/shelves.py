"""Inventory availability. A copy is checked out as long as any of its rentals has no return date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from rentframe.sources.database import Database

# Grouping key for one store's copies of one film.
FILM_STORE_KEY = ["film_id", "store_id"]


def open_rentals(db: Database) -> DataFrame:
    """Return the rentals that have no return date."""
    return db["rental"].where("return_date IS NULL")


def copies_out(db: Database) -> DataFrame:
    """Return each checked-out copy with its ``open_rentals`` count and, if that count is 1, the customer as ``holder_id``."""
    rental_count = count("*")
    return (
        open_rentals(db)
        .groupBy("inventory_id")
        .agg(
            rental_count.alias("open_rentals"),
            when(rental_count == 1, F.max("customer_id")).alias("holder_id"),
        )
    )


def rental_periods(db: Database) -> DataFrame:
    """Convert rentals that are open or have a positive duration into periods keyed by ``inventory_id``."""
    valid_rentals = db["rental"].where(
        "return_date IS NULL OR return_date > rental_date"
    )
    return valid_rentals.selectExpr(
        "inventory_id",
        "rental_id AS period_id",
        "rental_date AS starts",
        "return_date AS ends",
    )
