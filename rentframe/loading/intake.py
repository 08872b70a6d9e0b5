"""Shared ingestion steps for load script lines: parsing, key lookups and recording outcomes.

Lines are validated and cast once. Key constraints are then checked on *line keys*, a projection with only the line
number and key columns of each valid line, to avoid carrying large text columns through every join.

Every processed line is recorded in its table's journal or in the quarantine table, and both are committed with the
table. Loads are therefore idempotent: a rerun, even after an interruption, processes only new lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from rentframe.operators.joins import add_membership_flags, prune_tables_to_batch_ranges
from rentframe.operators.lines import format_violations, typed_columns, validate_lines
from rentframe.plans.keys import get_parent_keys
from rentframe.schema import LOAD_ROW, Table, foreign_keys_from, get_mirror_tables
from rentframe.sources.database import Database, TableWrite

QUARANTINE_TABLE = "load_quarantine"
LOADED = "loaded"


def journal_table_name(table: Table) -> str:
    """Return the name of the journal table that stores the lines loaded into ``table`` as typed rows."""
    return f"{table.name}_loaded_lines"


def exclude_stored_lines(lines: DataFrame, db: Database, *tables: str) -> DataFrame:
    """Filter out lines whose ``line_no`` already exists in any of the given tables."""
    processed = [db[name].select("line_no") for name in tables if name in db]
    return (
        lines.join(reduce(DataFrame.union, processed), "line_no", "left_anti")
        if processed
        else lines
    )


def parse_lines(db: Database, table: Table, *, only_new: bool = True) -> DataFrame:
    """Return a table's deduplicated lines with typed columns and ``broken_rules``, which is null for valid lines."""
    lines = db["load_row"].where(col("target_table") == table.name)
    if only_new:
        lines = exclude_stored_lines(
            lines, db, journal_table_name(table), QUARANTINE_TABLE
        )
    lines = validate_lines(lines)
    return lines.select(
        *LOAD_ROW.columns,
        format_violations().alias("broken_rules"),
        *typed_columns(table),
    )


def lookup_line_keys(db: Database, table: Table, lines: DataFrame) -> DataFrame:
    """Return the line number and key columns of each valid parsed line, flagging matches in the stored tables.

    ``known_<column>`` indicates that a foreign key's parent exists; ``id_taken`` and ``key_taken`` indicate that
    the line's primary or unique key is already stored. Only the batch's key range is read, and a batch
    small enough to broadcast filters the stored rows without shuffling them.
    """
    foreign_keys = foreign_keys_from(table.name)
    key_columns = dict.fromkeys(
        [table.id_column, *table.unique_key, *(key.column for key in foreign_keys)]
    )
    line_keys = lines.where("broken_rules IS NULL").select("line_no", *key_columns)

    lookups = {f"known_{key.column}": get_parent_keys(db, key) for key in foreign_keys}
    lookups["id_taken"] = db[table.name].select(table.id_column)
    if table.unique_key:
        lookups["key_taken"] = db[table.name].select(*table.unique_key)
    lookups = prune_tables_to_batch_ranges(lookups, line_keys)
    if table.unique_key:
        # Stored rows may have duplicates of this key. Semi-join first so that only the batch's keys are deduplicated.
        batch_keys = line_keys.select(*table.unique_key).distinct()
        lookups["key_taken"] = (
            lookups["key_taken"]
            .join(batch_keys, batch_keys.columns, "left_semi")
            .distinct()
        )
    else:
        line_keys = line_keys.withColumn("key_taken", lit(False))
    return add_membership_flags(line_keys, "line_no", **lookups)


def describe_missing_parents(table: Table) -> Column:
    """Return a comma-separated list of a line's foreign key columns with no parent row, or null if there are none."""
    columns = (key.column for key in foreign_keys_from(table.name))
    missing_exprs = ", ".join(
        f"if({column} IS NULL OR known_{column}, NULL, '{column}')"
        for column in columns
    )
    return expr(f"nullif(concat_ws(', ', array({missing_exprs})), '')")


def with_outcomes(
    table: Table,
    lines: DataFrame,
    line_keys: DataFrame,
    no_id_conflict: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    """Add the final id, ``id_assigned``, ``outcome`` and rejection ``reason`` to parsed lines.

    ``line_keys`` holds the final ids, ``no_id_conflict`` the lines that passed the id check, and ``loaded`` those accepted.
    """
    id_column = table.id_column
    key_checks = line_keys.select(
        "line_no",
        id_column,
        "id_assigned",
        describe_missing_parents(table).alias("missing"),
    )
    # (outcome, condition, quarantine reason), in order of precedence.
    outcome_rules = (
        ("invalid", "broken_rules IS NOT NULL", "broken_rules"),
        ("orphan", "missing IS NOT NULL", "'unknown ' || missing"),
        (LOADED, "gets_in", "NULL"),
        (
            f"duplicate_{table.name}",
            "id_is_free",
            f"'repeated {', '.join(table.unique_key)}'",
        ),
        ("duplicate_id", "true", f"'repeated {id_column}'"),
    )
    outcome_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition, _ in outcome_rules
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN {reason}" for _, condition, reason in outcome_rules
    )
    return (
        lines.drop(id_column)
        .join(key_checks, "line_no", "left")
        .join(
            no_id_conflict.selectExpr("line_no", "true AS id_is_free"),
            "line_no",
            "left",
        )
        .join(loaded.selectExpr("line_no", "true AS gets_in"), "line_no", "left")
        .selectExpr(
            *lines.columns,
            "id_assigned",
            f"CASE {outcome_cases} END AS outcome",
            f"CASE {reason_cases} END AS reason",
        )
    )


def to_quarantine_rows(lines: DataFrame, outcome: Column, reason: Column) -> DataFrame:
    """Project lines to the quarantine schema: the raw columns plus ``outcome`` and ``reason``."""
    return lines.select(
        *LOAD_ROW.columns, outcome.alias("outcome"), reason.alias("reason")
    )


def build_outcome_writes(
    db: Database,
    outcomes_by_table: Mapping[Table, DataFrame],
    *extra_rejected: DataFrame,
) -> list[TableWrite]:
    """Build the journal, table, mirror and quarantine appends from each table's ``with_outcomes`` result."""
    writes, rejected = [], list(extra_rejected)
    outcome = col("outcome")
    for table, lines in outcomes_by_table.items():
        loaded = lines.where(outcome == LOADED)
        writes.append(
            db.append(
                journal_table_name(table),
                loaded.select("line_no", *table.columns, "id_assigned"),
            )
        )
        writes += [
            db.append(target.name, loaded.select(*target.columns))
            for target in (table, *get_mirror_tables(table.name))
        ]
        rejected.append(
            to_quarantine_rows(lines.where(outcome != LOADED), outcome, col("reason"))
        )
    return [*writes, db.append(QUARANTINE_TABLE, reduce(DataFrame.union, rejected))]
