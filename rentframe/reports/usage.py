"""Reports on inventory usage over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit, sequence

from rentframe.operators.baskets import find_frequent_pairs
from rentframe.operators.joins import join_lookup
from rentframe.operators.periods import compute_coverage_changes, find_overlapping_pairs
from rentframe.operators.windows import (
    SplitWindow,
    next_value,
    running_sum,
    skew_sample,
)
from rentframe.plans.links import copies, with_inventory
from rentframe.plans.shelves import FILM_STORE_KEY, rental_periods
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin_counted


def copy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental counts and the latest rental date for each copy, including copies that were never rented."""
    db = Database(spark, data_dir)
    usage = (
        db["rental"]
        .groupBy("inventory_id")
        .agg(
            count("*").alias("rentals"),
            count_if(col("return_date").isNull()).alias("open_rentals"),
            F.max("rental_date").alias("last_rental_date"),
        )
    )
    return (
        copies(db)
        .join(usage, "inventory_id", "left")
        .fillna(0, subset=["rentals", "open_rentals"])
    )


def daily_rentals_out(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the number of open rentals for each store at the end of each day.

    Each rental contributes +1 on its rental date and -1 on its return date to a running total, so the
    processing cost doesn't depend on its duration.
    """
    db = Database(spark, data_dir)
    start_date = lit(first_day)
    end_date = lit(last_day)
    deltas = (
        with_inventory(db, db["rental"])
        .where("return_date IS NULL OR date(return_date) > date(rental_date)")
        .selectExpr(
            "store_id",
            "stack(2, date(rental_date), 1, date(return_date), -1) AS (stock_date, change)",
        )
        .where(col("stock_date") <= end_date)
        .withColumn("stock_date", greatest("stock_date", start_date))
    )
    stores = db["inventory"].select("store_id").distinct()
    date_spine = stores.select(
        "store_id", explode(sequence(start_date, end_date)), lit(0)
    )
    daily_deltas = (
        deltas.union(date_spine)
        .groupBy("store_id", "stock_date")
        .agg(F.sum("change").alias("change"))
    )
    # There is one row per store and day here, so window partitions stay small.
    running_total = F.sum("change").over(
        Window.partitionBy("store_id").orderBy("stock_date")
    )
    return daily_deltas.select(
        "store_id", "stock_date", running_total.alias("rentals_out")
    )


def overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping rentals of the same copy, with the start and end of each overlap."""
    periods = rental_periods(Database(spark, data_dir))
    return find_overlapping_pairs(
        periods, "inventory_id", skew_sample(periods)
    ).selectExpr(
        "least(earlier.period_id, later.period_id) AS rental_id_a",
        "greatest(earlier.period_id, later.period_id) AS rental_id_b",
        "inventory_id",
        "later.starts AS overlap_start",
        "least(earlier.ends, later.ends) AS overlap_end",
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which all of a store's copies of a film were rented out.

    Each copy's rental periods are merged and converted to checkout and return events. A running sum over
    those events gives the number of rented-out copies per film and store.
    """
    db = Database(spark, data_dir)
    periods = rental_periods(db)
    events = compute_coverage_changes(periods, "inventory_id", skew_sample(periods))
    checkouts = periods.withColumnRenamed("starts", "at")
    events = join_lookup(
        events, copies(db), "inventory_id", spread_by="at", keys_like=checkouts
    )
    events, event_count = pin_counted(events.withColumn("is_return", col("change") < 0))

    # The copy count for each film and store is added as a row with a null timestamp, which sorts before all its events.
    copy_counts = copies(db).groupBy(*FILM_STORE_KEY).agg(count("*").alias("owned"))
    # Checkouts sort before returns at the same timestamp, so adjacent periods are merged.
    stock_levels = SplitWindow(
        skew_sample(events, event_count),
        FILM_STORE_KEY,
        ["at", "is_return", "inventory_id"],
    ).scan(
        events.unionByName(copy_counts, allowMissingColumns=True),
        copies=running_sum("owned"),
        out=running_sum("change"),
        out_until=next_value("at"),
    )
    stockouts = stock_levels.where(
        "out = copies AND (out_until IS NULL OR out_until > at)"
    )
    return stockouts.selectExpr(
        *FILM_STORE_KEY, "at AS out_from", "out_until", "copies"
    )


def films_rented_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of films rented together in at least two checkouts, with their checkout count and lift."""
    db = Database(spark, data_dir)
    pairs = find_frequent_pairs(
        with_inventory(db, db["rental"]), ["customer_id", "rental_date"], "film_id"
    )
    return pairs.toDF("film_id_a", "film_id_b", "checkouts", "lift")
