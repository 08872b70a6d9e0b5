"""Late return prediction.

A logistic regression uses the allowed rental duration and two customer features: the late return rate and
the share of the allowed duration used. Each customer feature is a deviation from the global mean, shrunk
towards zero for customers with few rentals, so new customers are treated as average.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from rentframe.functions.dates import time_literal
from rentframe.learning.quality import report_metrics
from rentframe.operators.joins import join_lookup
from rentframe.plans.charges import days_kept, days_late
from rentframe.plans.links import with_film
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, materialize_with_metrics
from rentframe.sources.sizes import create_literal_table

WEIGHTS_TABLE = "late_return_weights"
CUSTOMER_FEATURES_TABLE = "late_return_habits"
RISKS_TABLE = "late_return_risks"
QUALITY = "late_return_quality"

CUSTOMER_FEATURE_NAMES = ("lateness", "stretch")
FEATURES = ("allowance", *CUSTOMER_FEATURE_NAMES)
# Number of rentals at which a customer feature is shrunk by half.
SHRINKAGE = 4
NUM_FOLDS = 5
FEATURE_DIGITS = 2
RISK_BINS = 1000


def late_return_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Train on rentals returned before a cutoff and predict the late return risk of subsequent rentals.

    Saves the model, the risk scores and evaluation metrics for the rentals that have been returned.
    """
    db = Database(spark, data_dir, target)
    rentals_df = with_film(db, db["rental"], "rental_duration").withColumn(
        "late", days_late() > 0
    )
    is_before_cutoff = col("rental_date") < time_literal(cutoff)
    train_late_return_model(
        db,
        rentals_df.where(
            is_before_cutoff & (col("return_date") < time_literal(cutoff))
        ),
    )
    risks_df = db.store(
        RISKS_TABLE,
        score_rentals(db, rentals_df.where(~is_before_cutoff)).select(
            "rental_id", "late", "risk"
        ),
    )
    report_metrics(db, QUALITY, _compute_metrics(risks_df.where("late IS NOT NULL")))
    return risks_df


def train_late_return_model(db: Database, train_df: DataFrame) -> None:
    """Fit and save the model using returned rentals with ``rental_duration`` and ``late`` columns."""
    log_duration_ratio = log1p(greatest(days_kept(), lit(0))) - _log_rental_duration()
    fold = pmod(xxhash64("rental_date"), lit(NUM_FOLDS))
    # Pre-aggregation limits skew: even the largest customer has only one row per fold and rental duration.
    fold_stats_df, global_means = materialize_with_metrics(
        train_df.groupBy(
            "customer_id", fold.alias("fold"), _log_rental_duration().alias("allowance")
        ).agg(
            count("*").alias("rentals"),
            count_if("late").alias("lateness"),
            F.sum(log_duration_ratio).alias("stretch"),
        ),
        **{
            name: coalesce(F.sum(name) / F.sum("rentals"), lit(0.0))
            for name in CUSTOMER_FEATURE_NAMES
        },
    )

    def sum_out_of_fold(name: str) -> Column:
        customer_window = Window.partitionBy("customer_id")
        fold_window = Window.partitionBy("customer_id", "fold")
        return F.sum(name).over(customer_window) - F.sum(name).over(fold_window)

    # Compute customer features out of fold to avoid target leakage from a rental's own outcome.
    examples_df = fold_stats_df.select(
        "allowance",
        *_build_customer_features(sum_out_of_fold, global_means),
        col("lateness").alias("late"),
        "rentals",
    )
    weights_df = create_literal_table(
        db.spark, _fit_weights(examples_df), "feature string, weight double"
    )
    db.commit(
        db.replace(WEIGHTS_TABLE, weights_df),
        db.replace(
            CUSTOMER_FEATURES_TABLE,
            fold_stats_df.groupBy("customer_id").agg(
                *_build_customer_features(F.sum, global_means)
            ),
        ),
    )


def _build_customer_features(
    sum_fn: Callable[[str], Column], global_means: Mapping[str, float]
) -> list[Column]:
    """Build customer features centered on the per-rental ``global_means``. ``sum_fn`` sums a column per customer."""
    rental_count = sum_fn("rentals")
    return [
        (
            (sum_fn(name) - rental_count * global_means[name])
            / (rental_count + SHRINKAGE)
        ).alias(name)
        for name in CUSTOMER_FEATURE_NAMES
    ]


def _fit_weights(examples_df: DataFrame) -> list[tuple[str, float]]:
    """Fit the intercept and coefficients from feature rows with total (``rentals``) and ``late`` counts."""
    # One pseudo-observation per class keeps the fit finite when the training data is single-class or empty.
    prior_df = create_literal_table(
        examples_df.sparkSession,
        [(*[0.0] * len(FEATURES), 1, 2)],
        examples_df.schema.toDDL(),
    )
    # Fitting makes many passes over its input. Quantizing the features bounds the input size as the history grows.
    quantized_features = (
        F.round(name, FEATURE_DIGITS).alias(name) for name in FEATURES
    )
    aggregated_df = (
        examples_df.union(prior_df)
        .groupBy(*quantized_features)
        .agg(F.sum("late").alias("late"), F.sum("rentals").alias("rentals"))
    )
    weighted_df = pin(aggregated_df).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        expr("stack(2, 1, late, 0, rentals - late) AS (label, weight)"),
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        weighted_df
    )
    return [
        ("intercept", model.intercept),
        *zip(FEATURES, model.coefficients.toArray().tolist()),
    ]


def score_rentals(db: Database, rentals_df: DataFrame) -> DataFrame:
    """Add a ``risk`` column using the saved model. Requires ``rental_id``, ``customer_id`` and ``rental_duration``."""
    weights = dict(db[WEIGHTS_TABLE].collect())
    log_odds = sum(
        (coalesce(name, lit(0.0)) * weights[name] for name in CUSTOMER_FEATURE_NAMES),
        _log_rental_duration() * weights["allowance"] + weights["intercept"],
    )
    risk = 1 / (1 + exp(-log_odds))
    features_df = join_lookup(
        rentals_df,
        db[CUSTOMER_FEATURES_TABLE],
        "customer_id",
        "left",
        spread_by="rental_id",
    )
    return features_df.select(*rentals_df.columns, risk.alias("risk"))


def _log_rental_duration() -> Column:
    """Clamp ``rental_duration`` to its schema range and apply ``log1p``."""
    return expr("log1p(least(greatest(rental_duration, 0), 255))")


def _compute_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC (the probability that a late rental scores above an on-time one)."""
    bins_df = predictions_df.groupBy(floor(col("risk") * RISK_BINS).alias("bin")).agg(
        count_if("late").alias("late"),
        expr("count_if(NOT late) AS punctual"),
        expr("sum(pow(risk - int(late), 2)) AS squared_error"),
    )
    # The unpartitioned window is safe because there is only one row per bin.
    return bins_df.withColumn(
        "so_far", F.sum("punctual").over(Window.orderBy("bin"))
    ).selectExpr(
        "coalesce(sum(late + punctual), 0) AS returned_rentals",
        "try_divide(sum(late * (so_far - punctual / 2)), double(sum(late)) * sum(punctual)) AS auc",
        "sum(squared_error) / sum(late + punctual) AS brier_score",
    )
