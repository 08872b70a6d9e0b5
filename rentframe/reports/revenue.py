"""Revenue reports. Refunds and duplicate payments are included as recorded."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat_ws, desc, expr, month, size, year

from rentframe.functions.dates import month_name, time_literal
from rentframe.functions.domains import distinct_entries
from rentframe.functions.numbers import (
    MONEY_TYPE,
    is_finite,
    to_money,
    rounded_ratio,
    sum_prices,
    sum_totals,
)
from rentframe.functions.text import collate_ci_ai
from rentframe.operators.groups import top_n_per_group
from rentframe.plans.links import copies, stores_with_address, with_inventory_id
from rentframe.plans.sales import (
    sales_total_aggregates,
    sales_by_film_and_category,
    sales_by_copy,
    sales_by_payment,
    aggregate_sales,
)
from rentframe.sources.database import Database
from rentframe.sources.views import register_live_view


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue, location and manager. Revenue is attributed to the store that owns the copy."""
    return register_live_view(
        Database(spark, data_dir), "sales_by_store", store_revenue
    )


def store_revenue(db: Database) -> DataFrame:
    """Build the DataFrame for the ``sales_by_store`` view."""
    stores = stores_with_address(db).where("city IS NOT NULL AND country IS NOT NULL")
    return (
        aggregate_sales(sales_by_copy(db), "store_id")
        .join(stores, "store_id")
        .orderBy(collate_ci_ai("country"), collate_ci_ai("city"))
        .select(
            concat_ws(",", "city", "country").alias("store"), "manager", "total_sales"
        )
    )


def sales_by_film_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category in descending order. A film's full revenue counts toward each of its categories."""
    return register_live_view(
        Database(spark, data_dir), "sales_by_film_category", category_revenue
    )


def category_revenue(db: Database) -> DataFrame:
    """Build the DataFrame for the ``sales_by_film_category`` view."""
    totals = aggregate_sales(
        sales_by_film_and_category(db, sales_by_copy(db)), "category"
    )
    return totals.select("category", "total_sales").orderBy(desc("total_sales"))


def top_films_by_category(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` films by revenue in each category."""
    db = Database(spark, data_dir)
    film_sales = sales_by_film_and_category(db, sales_by_copy(db))
    top_films = top_n_per_group(
        film_sales,
        ["category"],
        [desc("total_sales"), asc("film_id")],
        top_n,
        "sales_rank",
    )
    return top_films.select("category", "sales_rank", "film_id", "title", "total_sales")


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly store revenue, with subtotals per year and per store, and a grand total."""
    db = Database(spark, data_dir)
    sales = sales_by_payment(
        db,
        year("payment_date").alias("sales_year"),
        month("payment_date").alias("sales_month"),
    )
    monthly_sales = aggregate_sales(sales, "store_id", "sales_year", "sales_month")
    level = expr(
        "array('month', 'year', 'store', 'all')[bit_count(grouping_id())] AS level"
    )
    rollup = monthly_sales.rollup("store_id", "sales_year", "sales_month").agg(
        level, *sales_total_aggregates()
    )
    return rollup.select("level", *monthly_sales.columns)


def store_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amounts owed between stores for payments collected by one store's staff on another store's copies."""
    db = Database(spark, data_dir)
    staff_stores = db["staff"].selectExpr("staff_id", "store_id AS taking_store_id")
    staff_sales = aggregate_sales(
        sales_by_payment(db, "staff_id"),
        "staff_id",
        col("store_id").alias("owning_store_id"),
    )
    cross_store_sales = staff_sales.join(staff_stores, "staff_id").where(
        "taking_store_id != owning_store_id"
    )
    return aggregate_sales(cross_store_sales, "taking_store_id", "owning_store_id")


def monthly_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month of the year, summed across all years, with its percentage of total revenue."""
    payments = Database(spark, data_dir)["payment"]
    monthly_totals = payments.groupBy(month("payment_date").alias("month")).agg(
        sum_prices("amount").alias("month_total")
    )
    # The unpartitioned window is safe because it holds at most twelve rows.
    share = rounded_ratio(
        col("month_total") * 100, F.sum("month_total").over(Window.partitionBy()), 2
    )
    return monthly_totals.select(
        month_name("month").alias("payment_month"),
        "month_total",
        share.cast(MONEY_TYPE).alias("pct_of_total"),
    )


def payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min, mean, total and count of payments per customer, ordered by total descending."""
    total, count = sum_prices("amount"), F.count("*")
    return (
        Database(spark, data_dir)["payment"]
        .groupBy("customer_id")
        .agg(
            F.max("amount").alias("max_amt"),
            F.min("amount").alias("min_amt"),
            # Avoid Spark's avg, which uses floating-point arithmetic for low-precision decimals.
            rounded_ratio(total, count, 6).cast("decimal(9,6)").alias("avg_amt"),
            total.alias("tot_amt"),
            count.alias("num_payments"),
        )
        .orderBy(desc("tot_amt"))
    )


def recent_sales_having(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2001, 7, 1),
    weeks: int = 4,
    threshold: float = 5000,
) -> DataFrame:
    """Return customers whose order total over the ``weeks`` weeks ending at ``as_of`` exceeds ``threshold``."""
    order_date = col("o_orderdate")
    is_recent = (order_date > time_literal(as_of - timedelta(weeks=weeks))) & (
        order_date <= time_literal(as_of)
    )
    return (
        Database(spark, data_dir)["orders"]
        .where(is_recent & is_finite("o_totalprice"))
        .groupBy("o_custkey")
        .agg(
            F.sum("o_totalprice").alias("recent_sales"),
            F.count("*").alias("order_count"),
        )
        .where(col("recent_sales") > threshold)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row reconciling the store and category reports with total payments.

    The total is split into payments with no rental, with a broken foreign key, for uncategorised films, and for
    categorised films. ``counted_again`` is the amount the category report overcounts for multi-category films.
    """
    db = Database(spark, data_dir)
    max_amount = F.max("largest").alias("largest")
    total = sum_totals("total").alias("total")
    films = db["film"].select(
        "film_id", size(distinct_entries("categories")).alias("categories")
    )
    film_totals = (
        with_inventory_id(db["payment"], db["rental"], "left")
        .groupBy(expr("rental_id IS NOT NULL AS has_rental"), "inventory_id")
        .agg(
            F.count("*").alias("payments"),
            F.max("amount").alias("largest"),
            sum_prices("amount").alias("total"),
        )
        .join(copies(db), "inventory_id", "left")
        .groupBy("has_rental", "film_id")
        .agg(F.sum("payments").alias("payments"), max_amount, total)
        .join(films, "film_id", "left")
    )
    breakdown_filters = {
        "no_rental": "NOT has_rental",
        "broken_link": "has_rental AND categories IS NULL",
        "uncategorised": "categories = 0",
        "categorised": "categories > 0",
    }
    return film_totals.agg(
        expr("coalesce(sum(payments), 0) AS num_payments"),
        expr("coalesce(sum(payments) FILTER (WHERE has_rental), 0) AS with_rental"),
        max_amount,
        total,
        *(
            to_money(expr(f"sum(total) FILTER (WHERE {predicate})")).alias(name)
            for name, predicate in breakdown_filters.items()
        ),
        to_money(expr("sum(total * greatest(categories - 1, 0))")).alias(
            "counted_again"
        ),
    )
