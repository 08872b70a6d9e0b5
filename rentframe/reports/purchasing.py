"""Reports for inventory purchasing and allocation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, row_number, when

from rentframe.functions.dates import time_literal
from rentframe.functions.numbers import to_money
from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import SplitWindow, running_count, skew_sample
from rentframe.plans.links import copies, stores
from rentframe.plans.sales import sales_date, sales_by_payment, aggregate_sales
from rentframe.plans.shelves import FILM_STORE_KEY
from rentframe.reports.usage import copy_usage
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin_counted


def film_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory cost, total revenue and first break-even date for each film with copies."""
    db = Database(spark, data_dir)
    films = (
        copies(db)
        .groupBy("film_id")
        .agg(count("*").alias("copies"))
        .join(db["film"], "film_id")
    )
    # There is one row per film and day, so window partitions stay small.
    cumulative_sales = F.sum("total_sales").over(
        Window.partitionBy("film_id").orderBy("sales_date")
    )
    daily_sales = aggregate_sales(
        sales_by_payment(db, sales_date()), "film_id", "sales_date"
    ).withColumn("earned", cumulative_sales)
    return (
        films.withColumn("cost", to_money(expr("copies * replacement_cost")))
        .join(daily_sales, "film_id", "left")
        .groupBy("film_id", "title", "copies", "cost")
        .agg(
            to_money(F.sum("total_sales")).alias("total_sales"),
            expr("min(sales_date) FILTER (WHERE earned >= cost)").alias("paid_back_on"),
        )
    )


def stock_transfers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2025, 1, 1),
    idle_days: int = 90,
) -> DataFrame:
    """Allocate one surplus copy, where available, to each store whose copies of a film are all rented out.

    A copy is surplus if it is in stock, hasn't been rented for ``idle_days``, and isn't its store's reserved copy
    (the lowest id in stock). A film's nth surplus copy is matched to its nth out-of-stock store, which avoids
    pairwise comparisons. Unknown stores are excluded as destinations.
    """
    usage, copy_count = pin_counted(copy_usage(spark, data_dir))
    in_stock = col("open_rentals") == 0
    is_idle = coalesce(
        col("last_rental_date") < time_literal(as_of - timedelta(idle_days)), lit(True)
    )
    store_stock = usage.groupBy(*FILM_STORE_KEY).agg(
        F.min(when(in_stock, col("inventory_id"))).alias("kept")
    )

    idle_copies = join_lookup(
        usage.where(in_stock & is_idle),
        store_stock,
        FILM_STORE_KEY,
        spread_by="inventory_id",
    )
    film_window = SplitWindow(
        skew_sample(usage, copy_count), ["film_id"], ["inventory_id"]
    )
    surplus_copies = film_window.scan(
        idle_copies.where("inventory_id != kept"), turn=running_count()
    )
    # There is one row per film and store, so window partitions stay small.
    store_rank = (
        row_number()
        .over(Window.partitionBy("film_id").orderBy("store_id"))
        .alias("turn")
    )
    known_stores = stores(Database(spark, data_dir))
    stockouts = join_lookup(
        store_stock.where("kept IS NULL"),
        known_stores,
        "store_id",
        "left_semi",
        spread_by="film_id",
    )
    destinations = stockouts.select(
        "film_id", store_rank, col("store_id").alias("to_store_id")
    )
    transfers = surplus_copies.join(destinations, ["film_id", "turn"])
    return transfers.selectExpr(
        "film_id", "inventory_id", "store_id AS from_store_id", "to_store_id"
    )
