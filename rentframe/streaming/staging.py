"""Streaming job that validates incoming load lines and routes them to staging or quarantine tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from rentframe.operators.joins import prune_to_batch_range
from rentframe.operators.lines import typed_columns, validate_lines
from rentframe.schema import LOAD_ROW, LOADABLE_TABLES, Table
from rentframe.sources.database import Database, TableWrite
from rentframe.sources.export import stream_export
from rentframe.sources.scratch import pin
from rentframe.streaming.runner import run_stream

QUARANTINE = "staging_quarantine"
RECEIPT_COLUMNS = ("line_no", "target_table", "received_at")


def staging_table(table: Table) -> str:
    """Return the name of the staging table that holds valid lines for ``table``."""
    return f"staged_{table.name}"


def stream_load_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each load line once and return staged and quarantined line counts per target table and day.

    Valid lines are staged for their target table with types cast and defaults applied. Invalid lines are
    quarantined with their violations. Key constraints aren't checked here.
    """
    db = Database(spark, data_dir, target)
    db.declare(
        QUARANTINE,
        f"{LOAD_ROW.ddl}, violations array<struct<column_name:string,rule:string,bad_value:string>>",
    )
    lines = stream_export(spark, db.export_dir, LOAD_ROW, files_per_batch)
    run_stream(db, "staging", lines, partial(_process_line_batch, db), every)
    return (
        _get_line_receipts(db)
        .groupBy("target_table", col("received_at").cast("date").alias("received_date"))
        .agg(
            count_if("staged").alias("staged_lines"),
            count_if(~col("staged")).alias("quarantined_lines"),
        )
    )


def _process_line_batch(db: Database, batch: DataFrame) -> list[TableWrite]:
    processed_lines = prune_to_batch_range(
        _get_line_receipts(db).select("line_no"), batch, "line_no"
    )
    new_lines = pin(validate_lines(batch).join(processed_lines, "line_no", "left_anti"))
    is_valid = isnull("violations")
    writes = [db.append(QUARANTINE, new_lines.where(~is_valid))]
    for table in LOADABLE_TABLES:
        staged = new_lines.where(is_valid & (col("target_table") == table.name))
        writes.append(
            db.append(
                staging_table(table),
                staged.select(*RECEIPT_COLUMNS, *typed_columns(table)),
            )
        )
    return writes


def _get_line_receipts(db: Database) -> DataFrame:
    """Return one row per line already written, with a ``staged`` flag that is false for quarantined lines."""
    quarantined_df = db[QUARANTINE].selectExpr(*RECEIPT_COLUMNS, "false AS staged")
    staged_dfs = (
        db[name].selectExpr(*RECEIPT_COLUMNS, "true")
        for name in map(staging_table, LOADABLE_TABLES)
        if name in db
    )
    return reduce(DataFrame.union, staged_dfs, quarantined_df)
