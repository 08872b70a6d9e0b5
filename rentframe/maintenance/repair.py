"""Build a consistent copy of a database that was loaded with its key constraints disabled.

Each foreign key is first reduced to its few invalid values. Only those are joined back to the rows, so large tables
are scanned but never fully shuffled as long as violations are rare.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, struct, when

from rentframe.maintenance.dml import ConstraintViolationError
from rentframe.operators.integrity import count_rows_per_key, repeated_keys
from rentframe.operators.joins import join_lookup
from rentframe.plans.keys import find_orphan_keys
from rentframe.schema import (
    FOREIGN_KEYS,
    RENTAL,
    STAFF,
    TABLES,
    ForeignKey,
    Table,
    foreign_keys_from,
)
from rentframe.session import run_concurrently
from rentframe.sources.database import Database
from rentframe.sources.files import Location
from rentframe.sources.scratch import pin, pin_counted, drop_scratch_table

# Dependency order: each table follows the tables it references. Tables within a stage are independent.
REPAIR_STAGES = (
    ("actor", "address", "film"),
    ("staff",),
    ("film_actor", "inventory", "renter"),
    ("rental",),
    ("payment",),
)

DETACHED = "detached"
# Actions for a row with a broken reference, in priority order. If several apply, the first takes precedence.
REPAIR_ACTIONS = ("orphan", "dependent", DETACHED)


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the original rows a repair removed or detached from ``table``."""
    return f"{table}_set_aside"


def repair_database(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write a copy without key violations and return each affected row's ``table_name``, ``row_key`` and ``action``.

    An ``orphan`` references a row that never existed. A ``dependent`` is invalid only because the repair removes a row
    it references, directly or transitively. Among the remaining rentals with the same date, inventory item and
    customer, all but the first are a ``duplicate``. A remaining payment that loses its rental is ``detached``: it is
    kept with a null ``rental_id``. Each table's affected rows are quarantined unchanged in ``<table>_set_aside``. The
    copy is validated and then published in a single commit.
    """
    if target and Location(spark, target).uri == Location(spark, data_dir).uri:
        raise ValueError(
            "A repair leaves its source as it is, so it needs another target."
        )
    source, classified, remaining = Database(spark, data_dir), {}, {}
    for table_names in REPAIR_STAGES:
        tasks = (
            partial(_assign_repair_actions, source, remaining, TABLES[name])
            for name in table_names
        )
        classified |= zip(table_names, run_concurrently(spark, tasks), strict=True)
        remaining |= {
            name: _apply_repair_actions(TABLES[name], classified[name])
            for name in table_names
        }
    _validate_key_constraints(remaining)

    db = Database(spark, data_dir, target)
    if "film_text" in source:
        remaining["film_text"] = source["film_text"]
    quarantined = {
        quarantine_table_name(name): df.where("action IS NOT NULL")
        for name, df in classified.items()
        if foreign_keys_from(name)
    }
    db.commit(
        *(db.replace(*table) for table in (remaining | quarantined).items()),
        afresh=True,
    )

    reports = (
        db[quarantine_table_name(name)].select(
            lit(name), concat_ws("|", *TABLES[name].primary_key), "action"
        )
        for name in classified
        if foreign_keys_from(name)
    )
    return reduce(DataFrame.union, reports).toDF("table_name", "row_key", "action")


def _assign_repair_actions(
    source: Database, remaining: Mapping[str, DataFrame], table: Table
) -> DataFrame:
    """Return a table's rows with their repair ``action``, which is null for rows that need no repair."""
    parents = (
        {**remaining, STAFF.name: _find_retained_managers(source)}
        if table is STAFF
        else remaining
    )
    df = source[table.name].withColumn("action", lit(None).cast("string"))
    foreign_keys = foreign_keys_from(table.name)
    tasks = (
        partial(_find_broken_references, source, key, parents[key.parent])
        for key in foreign_keys
    )
    for key, broken_refs in zip(
        foreign_keys, run_concurrently(source.spark, tasks), strict=True
    ):
        df = join_lookup(
            df,
            broken_refs,
            key.column,
            "left",
            spread_by=struct(*table.primary_key),
            keys_like=source[table.name],
        )
        actions_by_priority = (
            expr(f"if('{reason}' IN (action, reason), '{reason}', NULL)")
            for reason in REPAIR_ACTIONS
        )
        df = df.select(*table.columns, coalesce(*actions_by_priority).alias("action"))
    return _flag_duplicate_rentals(df) if table is RENTAL else df


def _find_broken_references(
    source: Database, key: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Return the foreign key values missing from the remaining ``parents``, each with its ``reason``."""
    missing_keys = find_orphan_keys(key, source[key.child], parents).selectExpr(
        "missing_id AS key"
    )
    if key.on_delete == "set null":
        return pin(
            missing_keys.selectExpr(f"key AS {key.column}", f"'{DETACHED}' AS reason")
        )
    with_source_counts = missing_keys.join(
        count_rows_per_key(source[key.parent], key.parent_column), "key", "left"
    )
    return pin(
        with_source_counts.selectExpr(
            f"key AS {key.column}", "if(rows IS NULL, 'orphan', 'dependent') AS reason"
        )
    )


def _find_retained_managers(source: Database) -> DataFrame:
    """Return the managers whose stores remain after the repair.

    Deleting a manager deletes their store, which cascades to the managers who work there. Each iteration applies one
    level of the cascade, so managers who only work at each other's stores are retained.
    """
    managers = source["staff"].where("managed_store_id IS NOT NULL")
    for column in ("address_id", "managed_address_id"):
        addresses = source["address"].selectExpr(f"address_id AS {column}")
        orphans = managers.dropna(subset=[column]).join(addresses, column, "left_anti")
        managers = managers.join(orphans.select("staff_id"), "staff_id", "left_anti")
    managers, count = pin_counted(managers.select("store_id", "managed_store_id"))
    while True:
        with_valid_store = managers.join(
            managers.selectExpr("managed_store_id AS store_id"), "store_id", "left_semi"
        )
        retained, retained_count = pin_counted(with_valid_store)
        drop_scratch_table(managers)
        if retained_count == count:
            return retained
        managers, count = retained, retained_count


def _flag_duplicate_rentals(rentals: DataFrame) -> DataFrame:
    by_unique_key = rentals.where("action IS NULL").groupBy(*RENTAL.unique_key)
    duplicate_keys = pin(
        by_unique_key.agg(
            F.min("rental_id").alias("first_id"), F.count("*").alias("rows")
        ).where("rows > 1")
    )
    action = coalesce("action", when(col("rental_id") > col("first_id"), "duplicate"))
    joined = join_lookup(
        rentals, duplicate_keys, RENTAL.unique_key, "left", spread_by="rental_id"
    )
    return joined.select(*RENTAL.columns, action.alias("action"))


def _apply_repair_actions(table: Table, classified: DataFrame) -> DataFrame:
    set_null_columns = (
        key.column
        for key in foreign_keys_from(table.name)
        if key.on_delete == "set null"
    )
    assignments = {
        column: when(col("action").isNull(), col(column)) for column in set_null_columns
    }
    return (
        classified.where(f"action IS NULL OR action = '{DETACHED}'")
        .withColumns(assignments)
        .drop("action")
    )


def _validate_key_constraints(tables: Mapping[str, DataFrame]) -> None:
    orphans = reduce(
        DataFrame.union,
        (
            find_orphan_keys(key, tables[key.child], tables[key.parent])
            for key in FOREIGN_KEYS
        ),
    )
    checks = (
        partial(pin_counted, df)
        for df in (orphans, repeated_keys(tables["rental"], RENTAL.unique_key))
    )
    for violations, count in run_concurrently(orphans.sparkSession, checks):
        if count:
            raise ConstraintViolationError(
                f"the repaired tables would still break {count} keys", violations
            )
