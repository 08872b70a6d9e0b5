"""Initial load of the database from an export."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans.keys import (
    ORPHANS,
    REPEATED_KEYS,
    build_orphan_report,
    build_duplicate_key_report,
)
from rentframe.routines.registration import register_database
from rentframe.schema import EXPORTED_TABLES, FILM_TEXT, Table
from rentframe.session import run_concurrently
from rentframe.sources.database import Database
from rentframe.sources.export import verify_export

STORED_TABLES = (*EXPORTED_TABLES, FILM_TEXT)


def load_database(
    spark: SparkSession,
    data_dir: str,
    *,
    sort_by: Mapping[str, str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load an export, overwriting any existing database, and return row and null counts per column.

    Rows are written unchanged. Keys are validated after the load, which also handles the circular references between
    staff and stores, and violations are written to the ``repeated_keys`` and ``orphans`` tables. The tables,
    report views and routines are then registered for use in SQL.

    ``sort_by`` maps table names to sort columns, such as ``{"payment": "payment_date"}``. Sorting costs a shuffle
    at write time but enables data skipping: a filter on the column skips nearly all files.
    """
    db = Database(spark, data_dir, target)
    store_export(Database(spark, data_dir), db, sort_by)
    register_database(spark, db.target)
    return reduce(DataFrame.union, (_count_nulls(db, table) for table in STORED_TABLES))


def store_export(
    export: Database, db: Database, sort_by: Mapping[str, str] | None = None
) -> None:
    """Overwrite a database with an export's tables, then write the duplicate key and orphan reports."""
    sort_by = sort_by or {}
    if unknown_tables := sort_by.keys() - {table.name for table in STORED_TABLES}:
        raise ValueError(
            f"There is no table {', '.join(sorted(unknown_tables))} to sort."
        )
    run_concurrently(
        db.spark,
        (
            partial(verify_export, db.spark, export.folder, table)
            for table in EXPORTED_TABLES
        ),
    )
    writes = (
        db.replace(
            table.name, _sort_rows(export[table.name], table, sort_by.get(table.name))
        )
        for table in STORED_TABLES
    )
    db.commit(*writes, afresh=True)

    duplicate_keys = build_duplicate_key_report(
        {table.name: db[table.name] for table in EXPORTED_TABLES}
    )
    db.commit(
        db.replace(REPEATED_KEYS, duplicate_keys),
        db.replace(ORPHANS, build_orphan_report(db)),
    )


def _sort_rows(df: DataFrame, table: Table, column: str | None) -> DataFrame:
    # Also sort by the primary key so that a skewed value can span multiple files.
    return df.orderBy(column, *table.primary_key) if column else df


def _count_nulls(db: Database, table: Table) -> DataFrame:
    count_exprs = ", ".join(
        f"'{table.name}', '{name}', count(*), count(*) - count({name})"
        for name in table.columns
    )
    return db[table.name].selectExpr(
        f"stack({len(table.fields)}, {count_exprs}) AS (table_name, column_name, row_count, null_count)"
    )
