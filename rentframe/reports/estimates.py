"""Approximate reports that use fixed-size sketches with a small, bounded error."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from rentframe.functions.dates import month_start, seconds_between
from rentframe.plans.links import with_inventory, with_film
from rentframe.sources.database import Database

CUSTOMER_SKETCHES = "active_customer_sketches"

# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct customer counts per store and month, per store, per month and overall.

    Stores one HyperLogLog sketch per store and month, then merges them for the coarser levels.
    """
    db = Database(spark, data_dir, target)
    sketches = (
        with_inventory(db, db["rental"])
        .groupBy("store_id", month_start("rental_date").alias("rental_month"))
        .agg(
            count("*").alias("rentals"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return merge_customer_sketches(db.store(CUSTOMER_SKETCHES, sketches))


def merge_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored sketches into the four aggregation levels of ``approx_active_customers``."""
    return (
        sketches.cube("store_id", "rental_month")
        .agg(
            expr(
                "array('store_month', 'store', 'month', 'all')[grouping_id()] AS level"
            ),
            F.sum("rentals").alias("rentals"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", "store_id", "rental_month", "rentals", "customers")
    )


def approx_rental_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time from rental to return for each allowed rental duration."""
    db = Database(spark, data_dir)
    percentiles = percentile_approx(
        seconds_between("rental_date", "return_date"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        with_film(
            db, db["rental"].where("return_date >= rental_date"), "rental_duration"
        )
        .groupBy("rental_duration")
        .agg(
            count("*").alias("rentals"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_popular_films(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Return films that account for at least ``share`` of all rentals, with estimated counts.

    A frequent-items sketch bounds each count's error to a quarter of ``share``. The reporting threshold is
    ``0.75 * share``, so there are no false negatives at ``share`` and no false positives below ``share / 2``.
    """
    db = Database(spark, data_dir)
    share_threshold = 0.75 * share
    # The sketch's error is less than 3 * row count / max_items_tracked.
    max_items_tracked = ceil(3 / (share / 4))
    summary = with_inventory(db, db["rental"]).selectExpr(
        "count(*) AS all_rentals",
        f"approx_top_k(film_id, {ceil(2 / share)}, {max_items_tracked}) AS frequent",
    )
    films = summary.selectExpr("all_rentals", "inline(frequent) AS (film_id, rentals)")
    return films.where(col("rentals") >= col("all_rentals") * share_threshold).drop(
        "all_rentals"
    )
