"""Batch append of load script lines to a single table.

Lines are validated against the pre-batch state of the tables, and duplicate keys are resolved by keeping the earliest
line. Generated ids are higher than any id the table has ever held or the batch supplies, so they never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from rentframe.loading.intake import (
    LOADED,
    QUARANTINE_TABLE,
    lookup_line_keys,
    journal_table_name,
    describe_missing_parents,
    build_outcome_writes,
    parse_lines,
    with_outcomes,
)
from rentframe.operators.claims import get_earliest_per_key
from rentframe.operators.mutations import assign_ids
from rentframe.plans.keys import highest_id, id_high_water_mark
from rentframe.schema import FILM, PAYMENT, RENTAL, Table
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, pin_counted


def load_films(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Append the script's films to ``film`` and ``film_text``, and return each loaded line as a typed row."""
    loaded = append_new_lines(Database(spark, data_dir, target), FILM).drop(
        "categories", "id_assigned"
    )
    return loaded.withColumn("special_features", array_join("special_features", ","))


def load_payments(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Append the script's payments, and return each loaded line as a typed row with an ``id_assigned`` flag."""
    return append_new_lines(Database(spark, data_dir, target), PAYMENT)


def load_rentals(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Append the script's rentals, and return each line's outcome.

    Outcomes in order of precedence: ``invalid``, ``orphan``, ``duplicate_id``, ``duplicate_rental``, ``loaded``.
    """
    db = Database(spark, data_dir, target)
    loaded = append_new_lines(db, RENTAL).select(
        "line_no", lit(LOADED).alias("outcome")
    )
    return loaded.union(
        db[QUARANTINE_TABLE]
        .where(col("target_table") == RENTAL.name)
        .select("line_no", "outcome")
    )


def append_new_lines(db: Database, table: Table) -> DataFrame:
    """Load a table's new lines in a single commit, and return its journal of loaded lines."""
    id_column = table.id_column
    has_parents = describe_missing_parents(table).isNull()
    lines = pin(parse_lines(db, table))
    line_keys, count = pin_counted(lookup_line_keys(db, table, lines))

    non_orphans = line_keys.where(has_parents)
    loaded = no_id_conflict = get_earliest_per_key(
        non_orphans.where("NOT id_taken"), [id_column], "line_no"
    )
    if table.unique_key:
        loaded = get_earliest_per_key(
            no_id_conflict.where("NOT key_taken"), table.unique_key, "line_no"
        )

    max_id = highest_id(db, table, non_orphans)
    keys_with_ids = assign_ids(
        line_keys,
        id_column,
        ["line_no"],
        max_id,
        wanted=has_parents & col(id_column).isNull(),
        count=count,
    )
    outcomes = pin(with_outcomes(table, lines, keys_with_ids, no_id_conflict, loaded))
    db.commit(
        *build_outcome_writes(db, {table: outcomes}),
        marks=id_high_water_mark(table, max_id),
    )
    return db[journal_table_name(table)]
