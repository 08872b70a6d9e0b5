"""Validation of primary, unique and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from rentframe.functions.dates import format_time
from rentframe.operators.integrity import count_rows_per_key, repeated_keys
from rentframe.schema import FOREIGN_KEYS, TABLES, TIMESTAMP_TYPE, ForeignKey, Table
from rentframe.sources.database import Database

ORPHANS = "orphans"
REPEATED_KEYS = "repeated_keys"


def highest_id(db: Database, table: Table, *incoming_dfs: DataFrame) -> int:
    """Return the highest id across the table, its high-water mark and any incoming rows, or 0 if there is none.

    Only ids above the last recorded ``id_high_water_mark`` are read, so the scan skips all older files.
    """
    high_water_mark = db.marks.get(f"{table.name}:highest_id")
    ids = reduce(
        DataFrame.union,
        (df.select(table.id_column) for df in (db[table.name], *incoming_dfs)),
    )
    if high_water_mark is not None:
        ids = ids.where(col(table.id_column) > high_water_mark)
    max_id = ids.agg(F.max(table.id_column)).first()[0]
    return (high_water_mark or 0) if max_id is None else max_id


def id_high_water_mark(table: Table, max_id: int) -> dict[str, int]:
    """Return the commit metadata that records a table's ``highest_id``, so that ids are never reused."""
    return {f"{table.name}:highest_id": max_id}


def get_parent_keys(db: Database, fk: ForeignKey) -> DataFrame:
    """Return the distinct parent values that a foreign key can reference, aliased to the child column name."""
    parent_keys = db[fk.parent].selectExpr(f"{fk.parent_column} AS {fk.column}")
    return (
        parent_keys
        if TABLES[fk.parent].primary_key == (fk.parent_column,)
        else parent_keys.distinct()
    )


def find_orphan_keys(
    fk: ForeignKey, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return each foreign key value that has no matching parent, with its child row count."""
    parent_keys = parent_df.selectExpr(f"{fk.parent_column} AS key")
    orphans = count_rows_per_key(child_df, fk.column).join(
        parent_keys, "key", "left_anti"
    )
    return orphans.selectExpr(
        f"'{fk.child}' AS child_table",
        f"'{fk.column}' AS child_column",
        "key AS missing_id",
        "rows AS orphan_rows",
    )


def build_orphan_report(db: Database) -> DataFrame:
    """Union the results of ``find_orphan_keys`` for every foreign key in the database."""
    return reduce(
        DataFrame.union,
        (find_orphan_keys(fk, db[fk.child], db[fk.parent]) for fk in FOREIGN_KEYS),
    )


def build_duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate primary or unique key value, formatted as a string, with its row count.

    A key is checked only if the table's DataFrame contains all of its columns.
    """
    reports = []
    for table_name, df in tables.items():
        for key_name, key_columns in (
            ("primary", TABLES[table_name].primary_key),
            ("unique", TABLES[table_name].unique_key),
        ):
            if key_columns and set(key_columns) <= set(df.columns):
                duplicates = repeated_keys(df, key_columns).select(
                    _format_key(df, key_columns).alias("key_value"), "row_count"
                )
                reports.append(
                    duplicates.selectExpr(
                        f"'{table_name}' AS table_name",
                        f"'{key_name}' AS key_name",
                        "*",
                    )
                )
    return reduce(DataFrame.union, reports)


def _format_key(df: DataFrame, key_columns: Sequence[str]) -> Column:
    types = dict(df.dtypes)
    return concat_ws(
        "|",
        *(
            (
                format_time(name)
                if types[name] == TIMESTAMP_TYPE
                else col(name).cast("string")
            )
            for name in key_columns
        ),
    )
