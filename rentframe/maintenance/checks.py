"""Data quality checks for the declared constraints. Each check writes its report to a table and returns it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentframe.operators.integrity import count_violations
from rentframe.operators.lines import find_violations, typed_value, with_parsed_cells
from rentframe.plans.keys import (
    ORPHANS,
    REPEATED_KEYS,
    build_orphan_report,
    build_duplicate_key_report,
)
from rentframe.schema import EXPORTED_TABLES, LOADABLE_TABLES, STAFF
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin

LINE_VIOLATIONS_TABLE = "line_violations"
COLUMN_VIOLATIONS_TABLE = "column_violations"


def check_column_rules(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Report each invalid column in the pending load lines, with the first rule it violates and its raw text."""
    db = Database(spark, data_dir, target)
    return db.store(
        LINE_VIOLATIONS_TABLE, find_violations(db["load_row"]).drop("place")
    )


def check_stored_columns(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Report the number of checked and violating rows for each rule on each stored column."""
    db = Database(spark, data_dir, target)
    report = reduce(
        DataFrame.union,
        (count_violations(db[table.name], table) for table in EXPORTED_TABLES),
    )
    return db.store(COLUMN_VIOLATIONS_TABLE, report)


def check_unique_keys(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Report primary and unique keys that are duplicated, or would be if valid pending lines were loaded unchecked."""
    db = Database(spark, data_dir, target)
    key_columns = {
        table: [*table.primary_key, *table.unique_key] for table in LOADABLE_TABLES
    }
    key_fields = {
        field.name: field
        for table in LOADABLE_TABLES
        for field in table.fields
        if field.name in key_columns[table]
    }
    typed_keys = with_parsed_cells(db["load_row"]).select(
        "line_no", "target_table", *map(typed_value, key_fields.values())
    )
    pending_keys = pin(
        typed_keys.distinct().join(
            find_violations(db["load_row"]), "line_no", "left_anti"
        )
    )

    tables = {STAFF.name: db[STAFF.name].select(*STAFF.unique_key)}
    for table, columns in key_columns.items():
        incoming = pending_keys.where(col("target_table") == table.name)
        tables[table.name] = (
            db[table.name].select(*columns).union(incoming.select(*columns))
        )
    return db.store(REPEATED_KEYS, build_duplicate_key_report(tables))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Report each foreign key value missing from its parent table, with the number of orphan rows."""
    db = Database(spark, data_dir, target)
    return db.store(ORPHANS, build_orphan_report(db))
