"""Replay of the load script, with the same result as executing its lines sequentially.

Each line's foreign key and uniqueness checks take into account exactly the lines loaded before it.
Each table has an auto-increment counter. A valid line whose parents exist advances it, either by taking the next id
or by supplying a higher one. As with a database sequence, the counter is not rolled back if the line is then
rejected for a duplicate key.

Lines are not actually executed one by one. Tables are processed in dependency order, and each counter is computed
with two running aggregates over the table's lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, when

from rentframe.loading.intake import (
    LOADED,
    QUARANTINE_TABLE,
    lookup_line_keys,
    journal_table_name,
    describe_missing_parents,
    build_outcome_writes,
    to_quarantine_rows,
    parse_lines,
    with_outcomes,
    exclude_stored_lines,
)
from rentframe.operators.claims import deduplicate_in_order
from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import (
    SplitWindow,
    preceding_max,
    running_count,
    skew_sample,
)
from rentframe.plans.keys import highest_id, id_high_water_mark
from rentframe.schema import LOADABLE_TABLES, Table, foreign_keys_from
from rentframe.session import run_concurrently
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, pin_counted


class _PreparedTable(NamedTuple):
    """Per-table load state that does not depend on the outcomes of other tables' lines."""

    table: Table
    lines: DataFrame
    claims: DataFrame
    script_order: SplitWindow
    counter: int


def replay_load_script(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply the script to all four tables in a single commit, and return each line's outcome and row id."""
    db = Database(spark, data_dir, target)
    loaded: dict[str, DataFrame] = {}
    outcomes, high_water_marks = [], {}
    for prepared in run_concurrently(
        spark, (partial(_prepare_table, db, table) for table in LOADABLE_TABLES)
    ):
        table = prepared.table
        high_water_marks |= id_high_water_mark(table, prepared.counter)
        line_keys = pin(
            _assign_auto_increment_ids(
                _resolve_new_parents(prepared.claims, table, loaded), prepared
            )
        )
        candidates = line_keys.where(
            describe_missing_parents(table).isNull() & ~col("id_taken")
        )
        loaded[table.name] = deduplicate_in_order(
            candidates.where("NOT key_taken"), table.unique_keys, "line_no"
        )
        no_id_conflict = _exclude_already_loaded_ids(
            candidates, table, loaded[table.name]
        )
        outcomes.append(
            with_outcomes(
                table, prepared.lines, line_keys, no_id_conflict, loaded[table.name]
            )
        )

    materialized_outcomes = run_concurrently(
        spark, (partial(pin, lines) for lines in outcomes)
    )
    db.commit(
        *build_outcome_writes(
            db,
            dict(zip(LOADABLE_TABLES, materialized_outcomes)),
            _quarantine_unknown_table_lines(db),
        ),
        marks=high_water_marks,
    )

    rejected = db[QUARANTINE_TABLE].selectExpr(
        "line_no", "target_table", "outcome", "bigint(NULL) AS row_id"
    )
    journals = (
        db[journal_table_name(table)].select(
            "line_no", lit(table.name), lit(LOADED), table.id_column
        )
        for table in LOADABLE_TABLES
    )
    return reduce(DataFrame.union, journals, rejected)


def _prepare_table(db: Database, table: Table) -> _PreparedTable:
    lines = pin(parse_lines(db, table))
    line_keys, count = pin_counted(lookup_line_keys(db, table, lines))
    script_order = SplitWindow(skew_sample(line_keys, count), [], ["line_no"])
    return _PreparedTable(
        table, lines, line_keys, script_order, counter=max(highest_id(db, table), 0)
    )


def _resolve_new_parents(
    line_keys: DataFrame, table: Table, loaded: Mapping[str, DataFrame]
) -> DataFrame:
    """Mark a foreign key as resolved if an earlier line loaded its parent row."""
    foreign_keys = [
        key for key in foreign_keys_from(table.name) if key.parent in loaded
    ]
    resolved = line_keys
    for key in foreign_keys:
        parents = (
            loaded[key.parent]
            .select(key.parent_column, "line_no")
            .toDF(key.column, "parent_line")
        )
        parent_exists = expr(
            f"known_{key.column} OR coalesce(parent_line < line_no, false)"
        )
        resolved = join_lookup(
            resolved,
            parents,
            key.column,
            "left",
            spread_by="line_no",
            keys_like=line_keys,
        )
        resolved = resolved.withColumn(f"known_{key.column}", parent_exists).drop(
            "parent_line"
        )
    return pin(resolved) if foreign_keys else line_keys


def _assign_auto_increment_ids(
    line_keys: DataFrame, prepared: _PreparedTable
) -> DataFrame:
    """Assign auto-increment ids in script order to non-orphan lines that have no id.

    The nth generated id is the counter's start value plus n. An explicit id that follows n generated ids is
    equivalent to raising the start value to that id minus n, unless the start value is already higher.
    """
    id_column = prepared.table.id_column
    has_parents = describe_missing_parents(prepared.table).isNull()
    flagged = line_keys.withColumn("id_assigned", has_parents & col(id_column).isNull())
    with_counts = prepared.script_order.scan(
        flagged, new_ids=running_count(col("id_assigned"))
    )
    with_start = prepared.script_order.scan(
        with_counts,
        start=preceding_max(when(has_parents, col(id_column) - col("new_ids"))),
    )
    new_id = greatest("start", lit(prepared.counter)) + col("new_ids")
    return with_start.withColumn(
        id_column, when(col("id_assigned"), new_id).otherwise(col(id_column))
    ).select(*flagged.columns)


def _exclude_already_loaded_ids(
    line_keys: DataFrame, table: Table, loaded: DataFrame
) -> DataFrame:
    if not table.unique_key:
        return loaded
    loaded_ids = loaded.select(table.id_column, col("line_no").alias("holder_line"))
    joined = join_lookup(
        line_keys, loaded_ids, table.id_column, "left", spread_by="line_no"
    )
    return joined.where("holder_line IS NULL OR holder_line >= line_no")


def _quarantine_unknown_table_lines(db: Database) -> DataFrame:
    unknown_table_lines = db["load_row"].where(
        ~col("target_table").isin([table.name for table in LOADABLE_TABLES])
    )
    new_lines = exclude_stored_lines(
        unknown_table_lines.dropDuplicates(["line_no"]), db, QUARANTINE_TABLE
    )
    return to_quarantine_rows(new_lines, lit("invalid"), lit("*: shape"))
