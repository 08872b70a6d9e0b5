"""Streaming job that maintains stock levels per film and store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rentframe.operators.joins import prune_to_batch_range
from rentframe.plans.links import copies
from rentframe.plans.shelves import FILM_STORE_KEY
from rentframe.schema import RENTAL
from rentframe.sources.database import Database, TableWrite
from rentframe.sources.scratch import pin
from rentframe.streaming.runner import process_tables_incrementally

STOCK_LEVELS = "stock_levels"
OPEN_CHECKOUTS = "stock_open_checkouts"


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update checked-out and in-stock copy counts per film and store.

    Each rental row is a checkout event, and also a return event if it has a return date. The same rental may
    arrive twice, once open and once returned, in either order.
    """
    db = Database(spark, data_dir, target)
    db.declare(OPEN_CHECKOUTS, "rental_id bigint, inventory_id bigint")

    def select_rental_events(rentals: DataFrame) -> DataFrame:
        return rentals.selectExpr(
            "rental_id", "inventory_id", "return_date IS NOT NULL AS returned"
        )

    def build_initial_state() -> dict[str, DataFrame]:
        return {
            STOCK_LEVELS: _initial_stock_levels(db),
            OPEN_CHECKOUTS: db[OPEN_CHECKOUTS].limit(0),
        }

    process_tables_incrementally(
        db,
        STOCK_LEVELS,
        [RENTAL],
        select_rental_events,
        partial(_process_rental_batch, db),
        build_initial_state,
        files_per_batch,
        every,
    )
    return db[STOCK_LEVELS]


def _process_rental_batch(db: Database, rentals: DataFrame) -> list[TableWrite]:
    """Build the stock level and open checkout writes for one micro-batch.

    State holds only open checkouts, so a return that arrived before its checkout is looked up in the rental table.
    """
    checkouts = rentals.where("NOT returned").drop("returned")
    open_checkouts = db[OPEN_CHECKOUTS]
    returned = prune_to_batch_range(db["rental"], checkouts, "rental_id").where(
        "return_date IS NOT NULL"
    )
    seen_ids = (
        returned.select("rental_id")
        .union(open_checkouts.select("rental_id"))
        .join(checkouts, "rental_id", "left_semi")
    )
    opened = (
        checkouts.distinct()
        .join(seen_ids, "rental_id", "left_anti")
        .withColumn("change", lit(1))
    )
    closed = open_checkouts.join(
        rentals.where("returned"), "rental_id", "left_semi"
    ).withColumn("change", lit(-1))
    changes = pin(opened.union(closed))

    prior_checkouts = open_checkouts.join(
        changes, "inventory_id", "left_semi"
    ).withColumn("change", lit(0))
    delta_expr = expr(
        "bigint(count_if(change = 0) + sum(change) > 0) - bigint(count_if(change = 0) > 0) AS moved"
    )
    copy_deltas = (
        prior_checkouts.unionByName(changes)
        .groupBy("inventory_id")
        .agg(delta_expr)
        .where("moved != 0")
    )
    stock_deltas = (
        copies(db)
        .join(pin(copy_deltas), "inventory_id")
        .groupBy(*FILM_STORE_KEY)
        .agg(F.sum("moved").alias("copies_out"))
    )
    return [
        db.add_to(
            STOCK_LEVELS,
            FILM_STORE_KEY,
            stock_deltas.selectExpr(
                "*", "0L AS copies", "-copies_out AS copies_in_stock"
            ),
        ),
        db.patch(
            OPEN_CHECKOUTS, changes.select("rental_id"), changes.where("change > 0")
        ),
    ]


def _initial_stock_levels(db: Database) -> DataFrame:
    counts = copies(db).groupBy(*FILM_STORE_KEY).agg(count("*").alias("copies"))
    return counts.selectExpr("*", "0L AS copies_out", "copies AS copies_in_stock")
