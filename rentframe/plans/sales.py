"""Attribution of payment revenue to inventory copies, stores, films and categories.

Payments are pre-aggregated by copy before the inventory join, and by film before the film join, so
a best-seller doesn't skew the joins. Payments with a null or unmatched join key are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from rentframe.functions import ColumnOrName
from rentframe.functions.domains import distinct_entries
from rentframe.functions.numbers import PRICE_SUM_TYPE, sum_prices, sum_totals
from rentframe.operators.joins import join_lookup, prune_to_batch_range
from rentframe.plans.links import copies, with_inventory, with_inventory_id
from rentframe.sources.database import Database


def sales_date() -> Column:
    """Return the payment's calendar date as ``sales_date``."""
    return col("payment_date").cast("date").alias("sales_date")


def sales_by_copy(db: Database) -> DataFrame:
    """Return ``num_payments`` and ``total_sales`` per inventory copy, with its film and store."""
    return _aggregate_sales_by_copy(db, with_inventory_id(db["payment"], db["rental"]))


def sales_by_payment(db: Database, *dimensions: ColumnOrName) -> DataFrame:
    """Return one sales row per payment, with its film, store and any extra ``dimensions``, such as month.

    Pre-aggregating by copy and dimension would barely reduce the row count, so rentals are joined to inventory first
    and the caller aggregates once.
    """
    rentals = with_inventory(db, db["rental"]).select(
        "rental_id", "film_id", "store_id"
    )
    sales = join_lookup(db["payment"], rentals, "rental_id", spread_by="payment_id")
    measures = expr("1L AS num_payments"), col("amount").cast(PRICE_SUM_TYPE).alias(
        "total_sales"
    )
    return sales.select("film_id", "store_id", *dimensions, *measures)


def new_daily_sales(db: Database, payments: DataFrame) -> DataFrame:
    """Aggregate a batch of payments by copy and ``sales_date``, pruning the rental scan to the batch's id range."""
    rentals = prune_to_batch_range(db["rental"], payments, "rental_id")
    return _aggregate_sales_by_copy(
        db, with_inventory_id(payments, rentals), sales_date()
    )


def _aggregate_sales_by_copy(
    db: Database, payments: DataFrame, *extra_keys: ColumnOrName
) -> DataFrame:
    return (
        payments.groupBy("inventory_id", *extra_keys)
        .agg(
            count("*").alias("num_payments"), sum_prices("amount").alias("total_sales")
        )
        .join(copies(db), "inventory_id")
    )


def sales_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum ``num_payments`` and ``total_sales``."""
    return [
        F.sum("num_payments").alias("num_payments"),
        sum_totals("total_sales").alias("total_sales"),
    ]


def aggregate_sales(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate sales totals by the given grouping keys."""
    return sales.groupBy(*keys).agg(*sales_total_aggregates())


def sales_by_film_and_category(
    db: Database, sales: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate sales per known film, add its title, and explode by ``category``. Each category gets the film's full totals."""
    return (
        aggregate_sales(sales, "film_id", *extra_keys)
        .join(db["film"].select("film_id", "title", "categories"), "film_id")
        .withColumn("category", explode(distinct_entries("categories")))
    )
