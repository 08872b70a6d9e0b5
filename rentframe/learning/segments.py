"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, count, datediff, lit, struct

from rentframe.functions.numbers import to_money, sum_prices
from rentframe.session import run_concurrently
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin
from rentframe.sources.sizes import create_literal_table

MODEL_TABLE = "customer_segment_model"
MODEL_SCHEMA = "measure string, mean double, spread double, centres array<double>"

FEATURE_EXPRESSIONS = {
    "frequency": "ln(1 + rentals)",
    "recency": "double(recency_days)",
    "value": "ln(1 + greatest(paid, 0))",
}
# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2025, 1, 1),
    segments: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Return activity and a k-means ``segment`` for each customer with rentals. Saves the scaling and centroids."""
    db = Database(spark, data_dir, target)
    activity_df = pin(compute_customer_activity(db, as_of))
    train_segment_model(db, activity_df, segments)
    return assign_segments(db, activity_df)


def compute_customer_activity(db: Database, as_of: date) -> DataFrame:
    """Compute the RFM metrics ``recency_days``, ``rentals`` and ``paid`` for each known customer with rentals."""
    recency = datediff(lit(as_of), F.max("rental_date"))
    rental_stats_df = (
        db["rental"]
        .groupBy("customer_id")
        .agg(count("*").alias("rentals"), recency.alias("recency_days"))
    )
    payment_totals_df = (
        db["payment"].groupBy("customer_id").agg(sum_prices("amount").alias("paid"))
    )
    activity_df = rental_stats_df.join(payment_totals_df, "customer_id", "left").join(
        db["renter"].select("customer_id"), "customer_id"
    )
    return activity_df.withColumn("paid", to_money("paid"))


def train_segment_model(
    db: Database, activity_df: DataFrame, num_segments: int
) -> None:
    """Fit k-means and save each feature's mean, standard deviation and standardized centroid coordinates."""
    stats_exprs = (
        f"array(avg({expr}), stddev_pop({expr}))"
        for expr in FEATURE_EXPRESSIONS.values()
    )
    customer_count, *feature_stats = activity_df.selectExpr(
        "count(*)", *stats_exprs
    ).first()
    scaling = {
        name: (mean or 0.0, stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURE_EXPRESSIONS, feature_stats)
    }
    centroids = (
        _fit_centroids(activity_df, scaling, num_segments)
        if customer_count
        else [[0.0] * len(FEATURE_EXPRESSIONS)]
    )
    model_rows = [
        (name, *scaling[name], list(coordinates))
        for name, coordinates in zip(FEATURE_EXPRESSIONS, zip(*centroids))
    ]
    db.store(MODEL_TABLE, create_literal_table(db.spark, model_rows, MODEL_SCHEMA))


def assign_segments(db: Database, activity_df: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid. Requires ``rentals``, ``recency_days`` and ``paid``."""
    model_rows = db[MODEL_TABLE].collect()
    features = [_standardize(row.measure, row.mean, row.spread) for row in model_rows]
    segment_distances = [
        struct(
            _squared_distance(features, centroid).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(zip(*(row.centres for row in model_rows)))
    ]
    return activity_df.withColumn(
        "segment", array_min(array(*segment_distances))["segment"]
    )


def _fit_centroids(
    activity_df: DataFrame,
    scaling: Mapping[str, tuple[float, float]],
    num_segments: int,
) -> list[list[float]]:
    features = array(
        *(_standardize(name, *scaling[name]) for name in FEATURE_EXPRESSIONS)
    )
    features_df = activity_df.select(array_to_vector(features).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=50, solver="row")
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        activity_df.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _standardize(feature_name: str, mean: float, stddev: float) -> Column:
    return (F.expr(FEATURE_EXPRESSIONS[feature_name]) - mean) / stddev


def _squared_distance(features: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum(
        (value - coordinate) ** 2 for value, coordinate in zip(features, centroid)
    )
