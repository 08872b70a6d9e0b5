"""Film category classification from text.

The model is naive Bayes, with each category's word frequencies smoothed by interpolating with the global
frequencies. A word that never occurs in a category contributes nothing to its score, so the model is a single
sparse weight table, and both training and scoring reduce to joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    log,
    log1p,
    when,
)

from rentframe.functions.domains import distinct_entries
from rentframe.functions.text import words
from rentframe.learning.quality import report_metrics
from rentframe.operators.joins import join_lookup
from rentframe.plans.mirror import TEXT_COLUMNS
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin

WEIGHTS_TABLE = "film_category_weights"
SUGGESTIONS_TABLE = "film_category_suggestions"
METRICS_TABLE = "film_category_quality"

# Weight of a category's word frequencies relative to the global frequencies.
PRIOR_ODDS = 1.0
# Weights are quantized to integer multiples of this value so that scores don't depend on summation order.
RESOLUTION = 1e-6
# Sentinel token added to every film. Its weights encode the class priors.
BIAS_TOKEN = ""


def film_category_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_out_every: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Predict a category for unlabeled films and for a holdout set of single-category films.

    Saves the model, the predictions and the holdout accuracy.
    """
    db = Database(spark, data_dir, target)
    films_df = (
        db["film"]
        .withColumn("labels", distinct_entries("categories"))
        .where("size(labels) <= 1")
    )
    films_df = films_df.withColumn("category", get("labels", 0))
    is_train = col("category").isNotNull() & (col("film_id") % hold_out_every != 0)
    train_category_model(db, films_df.where(is_train))

    scoring_df = films_df.where(~is_train)
    labels_df = scoring_df.selectExpr("film_id", "category AS actual_category")
    predictions_df = db.store(
        SUGGESTIONS_TABLE,
        labels_df.join(suggest_categories(db, scoring_df), "film_id", "left"),
    )
    holdout_df = predictions_df.where("actual_category IS NOT NULL")
    accuracy = expr("avg(int(actual_category <=> suggested_category))")
    report_metrics(
        db,
        METRICS_TABLE,
        holdout_df.agg(count("*").alias("held_out"), accuracy.alias("accuracy")),
    )
    return predictions_df


def train_category_model(db: Database, films_df: DataFrame) -> None:
    """Compute and save a weight for each observed (``word``, ``category``) pair."""
    word_counts_df = pin(
        _tokenize_films(films_df, "category").groupBy("word", "category").count()
    )
    category_totals_df = word_counts_df.groupBy("category").agg(
        F.sum("count").alias("category_words")
    )
    # Each window partition has at most one row per category.
    category_word_share = col("count") / F.sum("count").over(Window.partitionBy("word"))
    category_corpus_share = (
        col("category_words") / word_counts_df.agg(F.sum("count")).scalar()
    )
    weight = when(col("word") == BIAS_TOKEN, log(category_word_share)).otherwise(
        log1p(PRIOR_ODDS * category_word_share / col("share_of_text"))
    )
    weights_df = join_lookup(
        word_counts_df, category_totals_df, "category", spread_by="word"
    ).withColumn("share_of_text", category_corpus_share)
    db.store(
        WEIGHTS_TABLE,
        weights_df.select(
            "word", "category", (weight / RESOLUTION).cast("bigint").alias("weight")
        ),
    )


def suggest_categories(db: Database, films_df: DataFrame) -> DataFrame:
    """Predict each film's ``suggested_category`` with the saved model. An empty training set yields no rows."""
    return (
        join_lookup(
            _tokenize_films(films_df, "film_id"),
            db[WEIGHTS_TABLE],
            "word",
            spread_by="film_id",
        )
        .groupBy("film_id", "category")
        .agg(F.sum("weight").alias("score"))
        .groupBy("film_id")
        .agg(expr("min((-score, category)).category AS suggested_category"))
    )


def _tokenize_films(films_df: DataFrame, key_col: str) -> DataFrame:
    distinct_tokens = array_union(words(*TEXT_COLUMNS), lit([BIAS_TOKEN]))
    return films_df.select(key_col, explode(distinct_tokens).alias("word"))
