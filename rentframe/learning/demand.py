"""Daily rental demand forecasting per store.

Store-level daily counts are too noisy to model directly, so each forecast is the store's trailing-year mean
multiplied by two chain-wide factors: a day-of-week factor and a seasonal factor for the forecast period.
The seasonal factor averages the last four weeks with the forecast period one year earlier, the latter
adjusted for the chain's year-over-year growth.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, posexplode, when

from rentframe.learning.quality import report_metrics
from rentframe.plans.links import with_inventory
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin

FORECASTS_TABLE = "store_demand_forecasts"
QUALITY = "store_demand_quality"

# Both periods are whole weeks, so day-of-week effects cancel out.
YEAR_DAYS = 364
RECENT_DAYS = 28


def store_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_from: date = date(2023, 1, 1),
    forecast_from: date = date(2024, 12, 4),
    days: int = 28,
    target: str | None = None,
) -> DataFrame:
    """Forecast each store's daily rentals from historical data and return them alongside the actuals.

    Saves the forecasts and their mean squared error, along with that of a per-store mean baseline.
    """
    if forecast_from <= learn_from or days < 1:
        raise ValueError(
            "There must be at least one day to learn from and one to forecast."
        )
    db = Database(spark, data_dir, target)
    train_dates = [
        learn_from + timedelta(offset)
        for offset in range((forecast_from - learn_from).days)
    ]
    forecast_dates = [forecast_from + timedelta(offset) for offset in range(days)]
    day = col("day")
    rentals_df = with_inventory(db, db["rental"]).withColumn(
        "day", col("rental_date").cast("date")
    )
    demand_df = pin(
        rentals_df.where(day.between(train_dates[0], forecast_dates[-1]))
        .groupBy("store_id", "day")
        .count()
    )

    train_df = demand_df.where(day < forecast_from)
    # Safe to collect: one row per calendar day, regardless of the number of stores or rentals.
    daily_totals = dict(train_df.groupBy("day").agg(F.sum("count")).collect())
    factors = _forecast_chain_factors(daily_totals, train_dates, forecast_dates)
    trailing_year = train_dates[-YEAR_DAYS:]
    store_means_df = train_df.groupBy("store_id").agg(
        (F.sum("count") / len(train_dates)).alias("mean"),
        (F.sum(when(day >= trailing_year[0], col("count"))) / len(trailing_year)).alias(
            "level"
        ),
    )
    forecasts_df = db.store(
        FORECASTS_TABLE,
        db["inventory"]
        .select("store_id")
        .distinct()
        .join(store_means_df, "store_id", "left")
        .select("*", posexplode(lit(factors)).alias("offset", "factor"))
        .withColumn("day", date_add(lit(forecast_from), "offset"))
        .join(demand_df, ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            "day AS forecast_date",
            "coalesce(count, 0) AS actual_rentals",
            "coalesce(level, 0) * factor AS forecast",
            "coalesce(mean, 0) AS store_mean",
        ),
    )
    mse_exprs = (
        f"avg(pow({name} - actual_rentals, 2)) AS {name}_error"
        for name in ("forecast", "store_mean")
    )
    report_metrics(db, QUALITY, forecasts_df.selectExpr(*mse_exprs))
    return forecasts_df.drop("store_mean")


def _forecast_chain_factors(
    daily_totals: Mapping[date, int],
    train_dates: Sequence[date],
    forecast_dates: Sequence[date],
) -> list[float]:
    """Forecast chain-wide demand for each of ``forecast_dates`` as a multiple of the trailing-year mean."""

    def mean_rentals(dates: Sequence[date], lag_days: int = 0) -> float:
        return (
            fmean(daily_totals.get(day - timedelta(lag_days), 0) for day in dates)
            if dates
            else 0.0
        )

    if not mean_rentals(train_dates[-YEAR_DAYS:]):
        return [0.0] * len(forecast_dates)
    level_estimates = [mean_rentals(train_dates[-RECENT_DAYS:])]
    yoy_dates = train_dates[YEAR_DAYS:][-YEAR_DAYS:]
    if prior_year_mean := mean_rentals(yoy_dates, YEAR_DAYS):
        level_estimates.append(
            mean_rentals(forecast_dates[:YEAR_DAYS], YEAR_DAYS)
            * mean_rentals(yoy_dates)
            / prior_year_mean
        )
    seasonal_factor = fmean(level_estimates) / mean_rentals(train_dates[-YEAR_DAYS:])
    weekday_factors = [
        mean_rentals(
            [day for day in train_dates if day.weekday() == weekday] or train_dates
        )
        / mean_rentals(train_dates)
        for weekday in range(7)
    ]
    return [seasonal_factor * weekday_factors[day.weekday()] for day in forecast_dates]
