"""Jobs written as SQL queries over the registered tables and routines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentframe.functions.dates import time_literal, resolve_write_time
from rentframe.maintenance.dml import update_table
from rentframe.plans.shelves import FILM_STORE_KEY
from rentframe.routines.registration import (
    register_database,
    register_normalized_tables,
    register_scalar_routines,
    register_table_routines,
    register_tables,
)
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin

CUSTOMER_NAMES_SQL = "SELECT customer_id, first_name, last_name FROM IDENTIFIER(:table)"
CUSTOMER_TABLE_PARAMS = {"table": "renter"}

MISSING_COPIES_SQL = """
    SELECT inventory_id, holder_id,
           CASE WHEN holder_id IS NOT NULL
                THEN get_customer_balance(holder_id, CAST(:effective AS TIMESTAMP_NTZ)) END AS holder_balance
    FROM (SELECT inventory_id, inventory_held_by_customer(inventory_id) AS holder_id
          FROM inventory
          WHERE NOT inventory_in_stock(inventory_id))
"""

# Deduplicate the film/store pairs as structs so that Spark can still split the join on a skewed key.
REWARDS_AND_STOCK_SQL = """
    WITH shelf AS (SELECT pair.* FROM (SELECT DISTINCT (film_id, store_id) AS pair FROM inventory))
    SELECT 'rewards_report' AS routine, customer_id AS result_id, bigint(NULL) AS film_id, bigint(NULL) AS store_id
    FROM rewards_report(:min_purchases, :min_amount, :as_of)
    UNION ALL
    SELECT 'film_in_stock', inventory_id, film_id, store_id FROM shelf, LATERAL film_in_stock(film_id, store_id)
    UNION ALL
    SELECT 'film_not_in_stock', inventory_id, film_id, store_id FROM shelf, LATERAL film_not_in_stock(film_id, store_id)
"""

STOCK_COUNTS_SQL = """
    SELECT film_id, store_id, film_in_stock_count(film_id, store_id), film_not_in_stock_count(film_id, store_id)
    FROM (SELECT DISTINCT film_id, store_id FROM inventory)
"""


def parameterized_query(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = CUSTOMER_NAMES_SQL,
    values: Mapping[str, object] = CUSTOMER_TABLE_PARAMS,
    routines: bool = False,
    normalized: bool = False,
) -> DataFrame:
    """Run a SQL query against the tables. ``values`` are bound to its ``:name`` parameters and never parsed as SQL.

    Set ``routines`` to also expose the report views and routines, and ``normalized`` to query the normalized
    schema.
    """
    db = Database(spark, data_dir)
    if routines:
        register_database(spark, data_dir)
    else:
        register_tables(db)
    if normalized:
        register_normalized_tables(db)
    return spark.sql(text, args=dict(values))


def sql_scalar_routines(
    spark: SparkSession, data_dir: str, *, effective: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return the holder of each rented-out copy and their balance, using the scalar SQL routines."""
    register_scalar_routines(Database(spark, data_dir))
    return spark.sql(MISSING_COPIES_SQL, args={"effective": effective.isoformat()})


def sql_table_routines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_purchases: int = 2,
    min_amount: Decimal = Decimal("10.00"),
    as_of: date = date(2024, 3, 31),
) -> DataFrame:
    """Return a month's reward-eligible customers and the stock per film and store, using the table-valued routines."""
    register_table_routines(Database(spark, data_dir))
    return spark.sql(
        REWARDS_AND_STOCK_SQL,
        args={"min_purchases": min_purchases, "min_amount": min_amount, "as_of": as_of},
    )


def sql_live_routines(
    spark: SparkSession,
    data_dir: str,
    *,
    rented_before: datetime = datetime(2024, 12, 1),
    now: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Close open rentals older than ``rented_before`` and return before-and-after stock counts per film and store.

    The same query runs twice: the routines are registered once and reflect the update automatically. The return date
    is set to ``now``, which defaults to the current time, or to 2025-01-01 in a dry run.
    """
    db = Database(spark, data_dir, target)
    now = resolve_write_time(spark, now, target)
    db.commit(
        *(
            db.replace(table, db[table])
            for table in ("inventory", "rental")
            if table not in db
        )
    )
    register_database(spark, db.target)

    counts_before = pin(
        spark.sql(STOCK_COUNTS_SQL).toDF(
            *FILM_STORE_KEY, "in_stock_before", "out_before"
        )
    )
    should_close = col("return_date").isNull() & (
        col("rental_date") < time_literal(rented_before)
    )
    update_table(db, "rental", {"return_date": time_literal(now)}, should_close, now)
    return counts_before.join(
        spark.sql(STOCK_COUNTS_SQL).toDF(
            *FILM_STORE_KEY, "in_stock_after", "out_after"
        ),
        FILM_STORE_KEY,
    )
