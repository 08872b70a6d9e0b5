"""Incremental refresh of the materialized daily revenue per category.

New payments are detected by file rather than by timestamp, since timestamps may tie or be backdated. Each refresh
checkpoints the files it has processed. Files are immutable, so as long as all checkpointed files still belong to their
tables, the remaining files contain exactly the new rows. If one is missing for any reason other than compaction, rows
have been updated or deleted, and the revenue is fully recomputed.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from rentframe.functions.dates import time_literal
from rentframe.functions.domains import distinct_entries
from rentframe.functions.numbers import to_money, sum_prices
from rentframe.operators.joins import join_lookup, prune_to_batch_range
from rentframe.plans.links import copies, with_inventory_id
from rentframe.plans.sales import sales_date
from rentframe.sources.database import Database
from rentframe.sources.files import get_input_files
from rentframe.sources.scratch import pin, scratch_scope
from rentframe.sources.sizes import create_literal_table

DAILY_SALES_TABLE = "daily_category_sales"
# Checkpoint of processed files. If ``taken_before`` is set, only the file's payments updated before it have been processed.
PROCESSED_FILES_TABLE = "daily_category_sales_files"
# Payments whose rental, inventory item or film may arrive late. They are retried on every refresh.
UNLINKED_PAYMENTS_TABLE = "daily_category_sales_unlinked_payments"

_SOURCE_TABLES = ("payment", "rental", "inventory", "film")
_MERGE_KEY = ["category", "sales_date"]
_PROCESSED_FILES_SCHEMA = "file string, taken_before timestamp_ntz"


def refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = (datetime(2024, 7, 1),),
    target: str | None = None,
) -> DataFrame:
    """Refresh and return the materialized daily revenue per category.

    The backlog is processed in one run per cutoff, plus a final run for the remainder. A row is flagged ``revised``
    once a later run has changed it. The final totals always match a full recompute.
    """
    db = Database(spark, data_dir, target)
    for cutoff in (*sorted(cutoffs), None):
        with scratch_scope():
            merge_new_payments(db, cutoff)
    return db[DAILY_SALES_TABLE].withColumn("revised", col("runs") > 1).drop("runs")


def merge_new_payments(db: Database, updated_before: datetime | None = None) -> None:
    """Merge unprocessed payments into the totals, optionally only those with ``last_update`` before a cutoff."""
    db.declare(
        DAILY_SALES_TABLE,
        "category string, sales_date date, num_payments long, total_sales decimal(18,2), runs long",
    )
    db.declare(PROCESSED_FILES_TABLE, _PROCESSED_FILES_SCHEMA)
    db.declare(
        UNLINKED_PAYMENTS_TABLE,
        "payment_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz",
    )

    processed_files = dict(db[PROCESSED_FILES_TABLE].collect())
    payment_files, *other_files = (
        _resolve_precompaction_files(db, table, processed_files)
        for table in _SOURCE_TABLES
    )
    current_files = payment_files.union(*other_files)
    full_refresh = not processed_files.keys() <= current_files
    # Per-file watermark: datetime.min if unprocessed, a cutoff if partially processed, or None if fully processed.
    watermarks = {
        file: datetime.min if full_refresh else processed_files.get(file, datetime.min)
        for file in payment_files
    }
    cutoff = None if full_refresh else updated_before
    pending_files = {
        file: watermark
        for file, watermark in watermarks.items()
        if watermark is not None and (cutoff is None or watermark < cutoff)
    }

    batches = (
        db.read(
            "payment",
            [file for file in pending_files if pending_files[file] == watermark],
        ).where(_is_updated_between(watermark, cutoff))
        for watermark in set(pending_files.values())
    )
    unlinked = (
        db[UNLINKED_PAYMENTS_TABLE].limit(0)
        if full_refresh
        else db[UNLINKED_PAYMENTS_TABLE]
    )
    enriched = _with_categories(
        db,
        reduce(
            DataFrame.union,
            (batch.select(*unlinked.columns) for batch in batches),
            unlinked,
        ),
    )
    sales = _aggregate_daily_totals(enriched)
    if cutoff is None:
        checkpoint = {
            file: None
            for table in _SOURCE_TABLES
            for file in get_input_files(db[table])
        }
    else:
        checkpoint = (
            dict.fromkeys(current_files)
            | watermarks
            | dict.fromkeys(pending_files, cutoff)
        )
    db.commit(
        (
            db.replace(
                DAILY_SALES_TABLE,
                _increment_changed_run_counts(db[DAILY_SALES_TABLE], sales),
            )
            if full_refresh
            else db.add_to(DAILY_SALES_TABLE, _MERGE_KEY, sales)
        ),
        db.replace(
            UNLINKED_PAYMENTS_TABLE,
            enriched.where("NOT is_linked").select(*unlinked.columns),
        ),
        db.replace(
            PROCESSED_FILES_TABLE,
            create_literal_table(
                db.spark, list(checkpoint.items()), _PROCESSED_FILES_SCHEMA
            ).coalesce(1),
        ),
    )


def _resolve_precompaction_files(
    db: Database, table: str, processed_files: Collection[str]
) -> set[str]:
    """Return a table's files, or its pre-compaction files if the latest compaction included a processed file."""
    files = get_input_files(db[table])
    folders = db.unmerged_folders(table)
    precompaction_files = (
        files
        if folders == db.folders(table)
        else get_input_files(db.read(table, folders))
    )
    return (
        files
        if (precompaction_files - files).isdisjoint(processed_files)
        else precompaction_files
    )


def _is_updated_between(start: datetime, end: datetime | None) -> Column:
    """Return a predicate for ``last_update`` in [start, end), treating null as later than every cutoff."""
    last_update = col("last_update")
    on_or_after_start = (
        lit(True)
        if start == datetime.min
        else last_update.isNull() | (last_update >= time_literal(start))
    )
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (last_update < time_literal(end))
    )


def _with_categories(db: Database, payments: DataFrame) -> DataFrame:
    """Return rental payments with their film's ``categories`` and an ``is_linked`` flag for whether a film matched."""
    payments = payments.where("rental_id IS NOT NULL")
    with_inventory = with_inventory_id(
        payments, prune_to_batch_range(db["rental"], payments, "rental_id"), "left"
    )
    inventory_films = join_lookup(
        copies(db),
        db["film"].select("film_id", "categories"),
        "film_id",
        spread_by="inventory_id",
    )
    enriched = join_lookup(
        pin(with_inventory),
        inventory_films,
        "inventory_id",
        "left",
        spread_by="payment_id",
    )
    return pin(
        enriched.select(
            *payments.columns,
            "categories",
            col("film_id").isNotNull().alias("is_linked"),
        )
    )


def _aggregate_daily_totals(payments: DataFrame) -> DataFrame:
    return (
        payments.withColumn("category", explode(distinct_entries("categories")))
        .groupBy("category", sales_date())
        .agg(
            count("*").alias("num_payments"),
            to_money(sum_prices("amount")).alias("total_sales"),
        )
        .withColumn("runs", lit(1).cast("long"))
    )


def _increment_changed_run_counts(
    stored: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Return the recomputed totals, incrementing ``runs`` for rows that differ from the stored totals."""
    previous = stored.selectExpr(
        *_MERGE_KEY, "(num_payments, total_sales) AS earlier", "runs AS earlier_runs"
    )
    runs = expr(
        "coalesce(earlier_runs + int(earlier != (num_payments, total_sales)), runs)"
    )
    return (
        recomputed.join(previous, _MERGE_KEY, "left")
        .withColumn("runs", runs)
        .select(*stored.columns)
    )
