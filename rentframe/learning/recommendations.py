"""Recommendations of unseen films based on each customer's rental history.

Customers tend to rent from the same (store, category) groups, identified by the ``aisle`` column. A film's
score is the maximum, over its groups, of the customer's affinity for the group times the film's popularity
within it. An additional low-affinity global group covers the whole chain, so every film is a candidate.

This avoids a cross join of customers and films. A customer's top N unseen films in a group must be within
its first N + (number of seen films) ranks, so pruning candidates to those ranks gives exact results.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode_outer,
    least,
    lit,
    when,
    xxhash64,
)

from rentframe.functions.dates import time_literal
from rentframe.functions.domains import distinct_entries
from rentframe.learning.quality import report_metrics
from rentframe.operators.groups import top_n_per_group
from rentframe.operators.joins import join_lookup
from rentframe.operators.ranges import expand_ranges
from rentframe.operators.windows import (
    SplitWindow,
    group_aggregate,
    running_count,
    skew_sample,
)
from rentframe.plans.links import with_film
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, pin_counted

SUGGESTIONS_TABLE = "film_suggestions"
METRICS_TABLE = "film_suggestion_quality"

# Every customer's affinity for the global (chain-wide) group.
CHAIN_AFFINITY = 0.1


def film_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 10, 1),
    size: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Recommend the top unseen films for each customer based on rentals before a cutoff.

    Saves the recommendations and the hit count (how many of them were subsequently rented).
    """
    db = Database(spark, data_dir, target)
    is_before_cutoff = col("rental_date") < time_literal(cutoff)
    train_df = db["rental"].where(is_before_cutoff)
    category = explode_outer(distinct_entries("categories"))
    history_df = with_film(db, train_df, "categories").withColumn("category", category)
    customers_df = db["renter"].select("customer_id")
    history_df = join_lookup(
        history_df,
        customers_df,
        "customer_id",
        spread_by="rental_id",
        keys_like=train_df,
    )
    recommendations_df = db.store(SUGGESTIONS_TABLE, suggest_films(history_df, size))

    holdout_df = (
        with_film(db, db["rental"].where(~is_before_cutoff))
        .selectExpr("customer_id", "film_id", "true AS hit")
        .distinct()
    )
    evaluation_df = recommendations_df.join(
        holdout_df, ["customer_id", "film_id"], "left"
    )
    report_metrics(
        db,
        METRICS_TABLE,
        evaluation_df.selectExpr("count(*) AS suggestions", "count(hit) AS hits"),
    )
    return recommendations_df


def suggest_films(history_df: DataFrame, top_n: int) -> DataFrame:
    """Rank up to ``top_n`` unseen films per customer, given (customer, film, store) rows exploded by category."""
    # The global group is represented by a null store and category.
    groups_expr = (
        "stack(2, store_id, coalesce(category, ''), NULL, NULL) AS (store_id, category)"
    )
    interactions_df = history_df.selectExpr(
        "customer_id", "film_id", groups_expr
    ).distinct()
    interactions_df = pin(
        interactions_df.withColumn("aisle", xxhash64("store_id", "category"))
    )
    seen_df = interactions_df.where("store_id IS NULL").select(
        "customer_id", "film_id", lit(True).alias("seen")
    )

    ranked_films_df = _rank_films_by_store_category(interactions_df)
    group_sizes_df = pin(
        ranked_films_df.groupBy("aisle").agg(count("*").alias("last_rank"))
    )
    affinities_df = pin(
        join_lookup(
            _compute_customer_affinities(interactions_df),
            group_sizes_df,
            "aisle",
            spread_by="customer_id",
            keys_like=interactions_df,
        )
    )
    candidate_ranks_df = expand_ranges(
        affinities_df,
        lit(1).cast("bigint"),
        least(col("ranks_seen") + top_n, "last_rank"),
        "rank",
    )
    candidates_df = join_lookup(
        candidate_ranks_df, ranked_films_df, ["aisle", "rank"], spread_by="customer_id"
    )
    scores_df = (
        candidates_df.selectExpr(
            "customer_id", "film_id", "affinity * popularity AS score"
        )
        .unionByName(seen_df, allowMissingColumns=True)
        .groupBy("customer_id", "film_id")
        .agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
        .where("seen IS NULL")
    )
    top_films_df = top_n_per_group(
        scores_df,
        ["customer_id"],
        [desc("score"), asc("film_id")],
        top_n,
        "suggestion_rank",
    )
    return top_films_df.select("customer_id", "suggestion_rank", "film_id", "score")


def _rank_films_by_store_category(interactions_df: DataFrame) -> DataFrame:
    """Rank each group's films by descending ``popularity``, their share of the group's interactions."""
    # SplitWindow sorts in ascending order, so negate the counts.
    film_counts_df, row_count = pin_counted(
        interactions_df.groupBy("aisle", "film_id").agg(
            (-count("*")).alias("minus_customers")
        )
    )
    window = SplitWindow(
        skew_sample(film_counts_df, row_count),
        ["aisle"],
        ["minus_customers", "film_id"],
    )
    ranked_df = window.scan(
        film_counts_df,
        rank=running_count(),
        in_aisle=group_aggregate(F.sum, "minus_customers"),
    )
    return pin(
        ranked_df.selectExpr(
            "aisle", "rank", "film_id", "minus_customers / in_aisle AS popularity"
        )
    )


def _compute_customer_affinities(interactions_df: DataFrame) -> DataFrame:
    """Compute ``affinity`` and an upper bound on seen films (``ranks_seen``) for each group a customer rented from."""
    # Each customer has one row per group here, and the global group's count covers all their films.
    group_share = col("count") / F.max("count").over(Window.partitionBy("customer_id"))
    # Sum across stores: a film in the same category rented elsewhere can also occupy a rank in this group.
    category_seen_count = F.sum("count").over(
        Window.partitionBy("customer_id", "category")
    )
    affinity = when(col("store_id").isNull(), CHAIN_AFFINITY).otherwise(group_share)
    group_counts_df = interactions_df.groupBy(
        "customer_id", "aisle", "store_id", "category"
    ).count()
    return group_counts_df.select(
        "customer_id",
        "aisle",
        affinity.alias("affinity"),
        category_seen_count.alias("ranks_seen"),
    )
