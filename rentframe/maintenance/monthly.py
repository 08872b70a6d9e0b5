"""Monthly pipeline: load the export, replay the month's load script, record returns and refresh the stored reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from rentframe.functions.dates import resolve_write_time
from rentframe.functions.numbers import MONEY_TYPE, to_money, sum_prices
from rentframe.loading.bootstrap import store_export
from rentframe.loading.replay import replay_load_script
from rentframe.maintenance.returns import infer_missing_returns, store_returns
from rentframe.plans.charges import charged_rentals
from rentframe.reports.revenue import category_revenue, store_revenue
from rentframe.routines.registration import register_database
from rentframe.schema import EXPORTED_TABLES
from rentframe.sources.database import Database, TableWrite
from rentframe.sources.scratch import scratch_scope

ACCOUNT_REPORT = "account_report"
STORE_REVENUE = "store_revenue"
CATEGORY_REVENUE = "category_revenue"

# Marker that records which export the database and its opening balances were loaded from.
_LOADED_EXPORT_MARKER = "monthly_update:export"


def run_monthly_update(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the monthly pipeline and return the stored account report.

    Runs the same steps as ``load_database``, ``replay_load_script`` and ``record_returns``. The tables
    ``account_report``, ``store_revenue`` and ``category_revenue`` are written after the load and again at the end. Each
    step is one commit and processes only pending work, so rerunning resumes an interrupted run. A different
    export replaces the database. ``now`` defaults to the current time, or to 2025-01-01 in a dry run.

    The report has each customer's ``rentals``, ``open_rentals``, ``charges``, ``paid`` and ``balance``.
    ``opening_balance`` is the balance in the export, and is null for new customers.
    """
    export = Database(spark, data_dir)
    db = Database(spark, data_dir, target)
    fingerprints = [export.fingerprint(table.name) for table in EXPORTED_TABLES]
    if db.marks.get(_LOADED_EXPORT_MARKER) != fingerprints:
        store_export(export, db)
        initial_summary = _build_account_summary(db).withColumn(
            "opening_balance", col("balance")
        )
        db.commit(
            *_build_report_writes(db, initial_summary),
            marks={_LOADED_EXPORT_MARKER: fingerprints},
        )

    with scratch_scope():
        replay_load_script(spark, data_dir, target=db.target)
        db.refresh()
        store_returns(
            db, infer_missing_returns(db), resolve_write_time(spark, now, target)
        )
    # Script lines may be backdated and returns update old rentals, so the reports need a full refresh.
    opening_balances = db[ACCOUNT_REPORT].select("customer_id", "opening_balance")
    db.commit(
        *_build_report_writes(
            db, _build_account_summary(db).join(opening_balances, "customer_id", "left")
        )
    )
    register_database(spark, db.target)
    return db[ACCOUNT_REPORT]


def _build_report_writes(db: Database, accounts: DataFrame) -> list[TableWrite]:
    columns = [
        "customer_id",
        "rentals",
        "open_rentals",
        "opening_balance",
        "charges",
        "paid",
        "balance",
    ]
    return [
        db.replace(ACCOUNT_REPORT, accounts.select(*columns)),
        db.replace(STORE_REVENUE, store_revenue(db)),
        db.replace(CATEGORY_REVENUE, category_revenue(db)),
    ]


def _build_account_summary(db: Database) -> DataFrame:
    rentals = charged_rentals(db, db["rental"], "left").selectExpr(
        "customer_id", "return_date IS NULL AS is_open", "rental_rate", "late_days"
    )
    totals = (
        rentals.unionByName(
            db["payment"].select("customer_id", "amount"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            count("is_open").alias("rentals"),
            count_if("is_open").alias("open_rentals"),
            (sum_prices("rental_rate") + F.sum("late_days")).alias("charges"),
            sum_prices("amount").alias("paid"),
        )
    )
    return (
        db["renter"]
        .select("customer_id")
        .join(totals, "customer_id", "left")
        .fillna(0, subset=["rentals", "open_rentals"])
        .withColumns({name: to_money(name) for name in ("charges", "paid")})
        .withColumn("balance", expr("charges - paid").cast(MONEY_TYPE))
    )
