"""Register a database's tables, report views and routines with Spark SQL.

The routines are Spark SQL functions. Spark decorrelates their subqueries into joins, so calling one on every row
of a table takes a single pass rather than a lookup per row. They read the helper views ``copy_out`` and
``account_entry``, so they apply the same business rules as the jobs.

Registrations are session-scoped, and registering again replaces them. Views and routines reflect every commit that
this application makes to the database. After a commit by another application, call ``sources.views.refresh_views``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from rentframe.functions.dates import month_start
from rentframe.maintenance.dimensions import normalized_tables
from rentframe.plans.charges import build_account_entries, charged_rentals
from rentframe.plans.shelves import copies_out
from rentframe.reports.films import actor_info, film_list, nicer_film_list
from rentframe.reports.people import customer_list, staff_list
from rentframe.reports.revenue import sales_by_film_category, sales_by_store
from rentframe.schema import RENTER
from rentframe.session import shuffle_partitions, run_concurrently
from rentframe.sources.database import Database
from rentframe.sources.views import register_live_view

VIEWS = (
    actor_info,
    customer_list,
    film_list,
    nicer_film_list,
    sales_by_film_category,
    sales_by_store,
    staff_list,
)

# A balance sums individual entries for one month only. Even for a heavily skewed account, that is such a small
# fraction of the history that one salt bucket per this many shuffle partitions is enough.
PARTITIONS_PER_SALT_BUCKET = 32

SCALAR_ROUTINES = (
    """
    inventory_in_stock(copy_id BIGINT) RETURNS BOOLEAN
    COMMENT 'True unless the copy has an open rental.'
    RETURN NOT EXISTS (SELECT 1 FROM copy_out WHERE inventory_id = copy_id)
    """,
    """
    inventory_held_by_customer(copy_id BIGINT) RETURNS BIGINT
    COMMENT 'The customer of the one open rental of the copy; null if it has none or several.'
    RETURN SELECT max(holder_id) FROM copy_out WHERE inventory_id = copy_id
    """,
)

_BALANCE_ROUTINE_TEMPLATE = """
    get_customer_balance(account_id BIGINT, effective TIMESTAMP_NTZ) RETURNS DECIMAL(18, 2)
    COMMENT 'Rental fees plus late fees minus payments, for the business up to a time.'
    RETURN coalesce((
        SELECT sum(cents) * 0.01
        FROM (SELECT *, explode(sequence(0, {parts} - 1)) AS part
              FROM (SELECT account_id AS customer_id, effective AS cutoff))
        JOIN account_entry USING (customer_id, part)
        WHERE if(is_total, month < trunc(cutoff, 'month'), booked_at BETWEEN trunc(cutoff, 'month') AND cutoff)), 0)
    """

_STOCK_LIST_ROUTINE_TEMPLATE = """
    {name}(wanted_film BIGINT, wanted_store BIGINT) RETURNS TABLE (inventory_id BIGINT)
    COMMENT 'The copies of a film at a store that are {state}.'
    RETURN SELECT inventory_id FROM inventory {join} JOIN copy_out USING (inventory_id)
           WHERE film_id = wanted_film AND store_id = wanted_store
    """

_STOCK_COUNT_ROUTINE_TEMPLATE = """
    {name}_count(wanted_film BIGINT, wanted_store BIGINT) RETURNS BIGINT
    COMMENT 'How many copies of a film at a store are {state}.'
    RETURN SELECT count(*) FROM inventory {join} JOIN copy_out USING (inventory_id)
           WHERE film_id = wanted_film AND store_id = wanted_store
    """

_REWARD_PARAMETERS = (
    "min_purchases INT, min_amount DECIMAL(10, 2), as_of DATE DEFAULT current_date()"
)
_REWARDED_IDS_SQL = """
    SELECT customer_id FROM payment
    WHERE date(payment_date) >= add_months(trunc(as_of, 'month'), -1) AND date(payment_date) < trunc(as_of, 'month')
    GROUP BY customer_id
    HAVING count(*) > min_purchases AND sum(amount) > min_amount"""
_ZERO_MINIMUM_CHECK_SQL = (
    "min_purchases = 0 OR min_amount = 0, raise_error('A minimum cannot be zero.')"
)

TABLE_ROUTINES = (
    *(
        template.format(name=name, state=state, join=join_type)
        for template in (_STOCK_LIST_ROUTINE_TEMPLATE, _STOCK_COUNT_ROUTINE_TEMPLATE)
        for name, state, join_type in (
            ("film_in_stock", "available", "ANTI"),
            ("film_not_in_stock", "out", "SEMI"),
        )
    ),
    f"""
    rewards_report({_REWARD_PARAMETERS}) RETURNS TABLE
    COMMENT 'The customers who exceeded both minimums in the month before a date.'
    RETURN SELECT * FROM renter SEMI JOIN ({_REWARDED_IDS_SQL}) USING (customer_id)
           -- This branch never has a row. It reads no table, so its check runs even if no customer qualifies.
           UNION ALL
           SELECT {", ".join(["NULL"] * len(RENTER.fields))} WHERE if({_ZERO_MINIMUM_CHECK_SQL}, false)
    """,
    f"""
    rewards_report_count({_REWARD_PARAMETERS}) RETURNS BIGINT
    COMMENT 'How many customer ids, known or not, exceeded both minimums in the month before a date.'
    RETURN if({_ZERO_MINIMUM_CHECK_SQL}, (SELECT count(*) FROM ({_REWARDED_IDS_SQL})))
    """,
    """
    offset_pair(value BIGINT) RETURNS TABLE (Res1 BIGINT, Res2 BIGINT)
    COMMENT 'A number, and that number plus five.'
    RETURN SELECT value, value + 5
    """,
)


def register_tables(db: Database, names: Iterable[str] | None = None) -> None:
    """Register the given tables (all by default) as views with the same names."""
    for name in db.table_names() if names is None else names:
        register_live_view(db, name, itemgetter(name))


def register_normalized_tables(db: Database) -> None:
    """Register views for the normalized schema. The database must contain the output of ``build_lookup_tables``."""
    get_tables = lru_cache(maxsize=1)(normalized_tables)
    for name in get_tables(db):
        register_live_view(db, name, lambda db, name=name: get_tables(db)[name])


def register_scalar_routines(db: Database) -> None:
    """Register ``inventory_in_stock``, ``inventory_held_by_customer`` and ``get_customer_balance``."""
    num_salt_buckets = -(-shuffle_partitions(db.spark) // PARTITIONS_PER_SALT_BUCKET)
    register_tables(db, ["inventory"])
    register_live_view(db, "copy_out", copies_out)
    register_live_view(
        db,
        "account_entry",
        partial(_build_salted_entries_with_monthly_totals, num_salt_buckets),
    )
    _register_routines(
        db.spark,
        [*SCALAR_ROUTINES, _BALANCE_ROUTINE_TEMPLATE.format(parts=num_salt_buckets)],
    )


def _build_salted_entries_with_monthly_totals(parts: int, db: Database) -> DataFrame:
    """Return account entries salted into ``parts`` buckets, plus one total row per customer and month."""
    entries = build_account_entries(
        charged_rentals(db, db["rental"]), db["payment"]
    ).select(
        "customer_id",
        month_start("booked_at").alias("month"),
        expr(
            "coalesce(bigint(100 * rental_rate) + 100 * late_days, bigint(-100 * amount)) AS cents"
        ),
        pmod(F.hash("source_id"), lit(parts)).alias("part"),
        "booked_at",
        lit(False).alias("is_total"),
    )
    return entries.union(
        entries.groupBy("customer_id", "month")
        .sum("cents")
        .selectExpr("*", "0", "NULL", "true")
    )


def register_table_routines(db: Database) -> None:
    """Register ``film_in_stock``, ``film_not_in_stock``, ``rewards_report``, their counts, and ``offset_pair``."""
    register_tables(db, ["inventory", "payment", "renter"])
    register_live_view(db, "copy_out", copies_out)
    _register_routines(db.spark, TABLE_ROUTINES)


def register_database(spark: SparkSession, data_dir: str) -> None:
    """Register all tables, the seven report views and the routines of an export or a stored database."""
    db = Database(spark, data_dir)
    tasks = [
        partial(register, db)
        for register in (
            register_tables,
            register_scalar_routines,
            register_table_routines,
        )
    ]
    run_concurrently(
        spark, [*tasks, *(partial(view, spark, data_dir) for view in VIEWS)]
    )


def _register_routines(spark: SparkSession, routines: Iterable[str]) -> None:
    for routine in routines:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {routine}")
