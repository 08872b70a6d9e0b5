"""Insert, update, delete, rekey and merge operations on any declared table.

Each runs as a single commit that also applies referential actions and keeps ``film_text`` in sync. A statement
that would violate a column or key constraint raises ``ConstraintViolationError`` and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from rentframe.functions.dates import get_session_time, time_literal
from rentframe.operators.integrity import (
    count_violations,
    count_rows_per_key,
    repeated_keys,
    build_violation_predicates,
)
from rentframe.operators.joins import join_lookup, prune_to_batch_range
from rentframe.operators.mutations import (
    Expression,
    apply_defaults,
    to_column,
    assign_ids,
    nullify_keys,
    delete_rows,
    matches_condition,
    remap_keys,
    update_rows,
)
from rentframe.plans.keys import highest_id, id_high_water_mark, find_orphan_keys
from rentframe.plans.mirror import should_sync_to_mirror
from rentframe.schema import (
    TABLES,
    ForeignKey,
    Table,
    foreign_keys_from,
    foreign_keys_to,
    get_mirror_tables,
)
from rentframe.sources.database import Database, TableWrite
from rentframe.sources.scratch import pin, pin_counted
from rentframe.sources.sizes import create_literal_table


class ConstraintViolationError(ValueError):
    """A statement would violate a constraint, so no table was changed. ``findings`` holds the violations."""

    def __init__(self, message: str, findings: DataFrame):
        super().__init__(message)
        self.findings = findings


def insert_into(
    db: Database,
    table_name: str,
    df: DataFrame,
    *,
    by_position: bool = False,
    id_order: Sequence[str] = (),
    first_id: int = 1,
    now: datetime | None = None,
    checked: bool = True,
) -> DataFrame:
    """Append typed rows, such as a query result, and return them as stored.

    Columns are matched by name or by position, and missing columns get their defaults. If ``id_order`` is given
    (it may use extra columns), rows without an id get sequential ids in that order. Generated ids never reuse a
    deleted row's id and are never below ``first_id``. If ``checked``, any column, unique key or foreign key
    violation rejects the whole batch.
    """
    table = TABLES[table_name]
    if by_position:
        df = df.toDF(*table.columns[: len(df.columns)])
    _require_columns(table, set(df.columns) - set(id_order))

    df, row_count = pin_counted(apply_defaults(df, table, time_literal(now)))
    if id_order:
        last_id = max(highest_id(db, table, df), first_id - 1)
        df = pin(assign_ids(df, table.id_column, id_order, last_id, count=row_count))
    df = df.select(*table.columns)

    if checked:
        _raise_on_violations(
            count_violations(df, table).where("violations > 0"),
            f"the rows break column rules of {table_name}",
        )
        for key in table.unique_keys:
            incoming_keys = df.select(*key)
            existing_keys = (
                prune_to_batch_range(db[table_name], incoming_keys, key[0])
                .select(*key)
                .join(incoming_keys.distinct(), list(key), "left_semi")
            )
            _enforce_unique_key(table_name, existing_keys.union(incoming_keys), key)
        _enforce_foreign_keys(
            db, {table_name: db[table_name].union(df)}, table_name, df, table.columns
        )
    db.commit(
        *(
            db.append(target.name, df.select(*target.columns))
            for target in (table, *_get_materialized_mirrors(db, table_name))
        )
    )
    return df


def update_table(
    db: Database,
    table_name: str,
    assignments: Mapping[str, Expression],
    where: Expression | None = None,
    now: datetime | None = None,
    *,
    using: DataFrame | None = None,
    also: Sequence[TableWrite] = (),
) -> DataFrame:
    """Update the matching rows (all by default) and return every row with ``matched`` and ``changed`` flags.

    New values are cast to the column type and must satisfy its constraints. ``last_update`` is set to ``now`` only
    where a value changed. An updated key must stay unique and cascades to referencing rows, and an updated
    foreign key must reference an existing parent.

    ``using`` is left-joined on the primary key and must have at most one row per key. The assignments and the condition
    may use its other columns, which are null for unmatched rows. The writes in ``also`` go into the same commit.
    """
    table = TABLES[table_name]
    _require_columns(table, assignments)
    df = db[table_name].selectExpr(
        "*", *(f"{column} AS old_{column}" for column in table.columns)
    )
    if using is not None:
        _raise_on_violations(
            repeated_keys(using, table.primary_key),
            f"rows of {table_name} would get several new values",
        )
        df = df.join(using, list(table.primary_key), "left")
    column_types = {field.name: field.type for field in table.fields}
    typed_assignments = {
        column: to_column(value).try_cast(column_types[column])
        for column, value in assignments.items()
    }
    # Read the current time once, because the stored and returned rows are evaluated separately.
    updated = update_rows(
        df, typed_assignments, where, time_literal(now or get_session_time(db.spark))
    )
    tables = {table_name: updated.select(*table.columns)}

    for key in table.unique_keys:
        if assignments.keys() & set(key):
            _enforce_unique_key(table_name, updated, key)
    for column in assignments.keys() & {
        fk.parent_column for fk in foreign_keys_to(table_name)
    }:
        key_pairs = updated.selectExpr(
            f"old_{column} AS old_key", f"{column} AS new_key"
        )
        key_map = _validate_key_map(
            table_name,
            key_pairs.where("old_key IS NOT NULL AND NOT old_key <=> new_key"),
        )
        tables = _cascade_key_updates(db, tables, table_name, column, key_map)
    _enforce_column_rules(table, df.where(matches_condition(where)), assignments)
    for column in assignments:
        _enforce_foreign_keys(
            db,
            tables,
            table_name,
            updated.where(f"NOT old_{column} <=> {column}"),
            [column],
        )
    for mirror in _get_materialized_mirrors(db, table_name):
        if assignments.keys() & set(mirror.columns):
            tables[mirror.name] = _apply_updates_to_mirror(db, mirror, updated)

    _overwrite_tables(
        db,
        tables,
        *also,
        losing_ids=[table_name] if assignments.keys() & set(table.primary_key) else [],
    )
    return updated.select(*table.columns, "matched", "changed")


def delete_from(
    db: Database, table_name: str, where: Expression | None = None
) -> dict[str, DataFrame]:
    """Delete the matching rows (all by default), unless an ON DELETE RESTRICT foreign key references any of them.

    ON DELETE SET NULL foreign keys are set to null, and their tables are returned by name with a ``detached`` flag.
    A ``ConstraintViolationError`` lists each blocking ``key``, ``child_table`` and number of ``child_rows``.
    """
    rows_to_delete = db[table_name].where(matches_condition(where))
    tables = {table_name: delete_rows(db[table_name], where)}
    violations, nullified_tables = [], {}
    for fk in foreign_keys_to(table_name):
        child_df = tables.get(fk.child, db[fk.child])
        keys_to_delete = rows_to_delete.selectExpr(f"{fk.parent_column} AS key")
        if fk.on_delete == "set null":
            nullified_tables[fk.child] = nullify_keys(
                child_df, fk.column, keys_to_delete, TABLES[fk.child].primary_key
            )
            tables[fk.child] = nullified_tables[fk.child].drop("detached")
        else:
            referenced_keys = count_rows_per_key(child_df, fk.column).join(
                keys_to_delete, "key", "left_semi"
            )
            violations.append(
                referenced_keys.selectExpr(
                    "key", f"'{fk.child}' AS child_table", "rows AS child_rows"
                )
            )
    if violations:
        _raise_on_violations(
            reduce(DataFrame.union, violations),
            f"other rows still point at rows of {table_name}",
        )
    for mirror in _get_materialized_mirrors(db, table_name):
        tables[mirror.name] = db[mirror.name].join(
            rows_to_delete, mirror.id_column, "left_anti"
        )
    _overwrite_tables(db, tables, losing_ids=[table_name])
    return nullified_tables


def change_keys(
    db: Database, table_name: str, key_map: DataFrame, column: str | None = None
) -> DataFrame:
    """Remap a table's id, or another ``column`` referenced by foreign keys, from ``old_key`` to ``new_key``.

    All keys change at once, in the table and in every referencing foreign key. Raises ``ConstraintViolationError``
    if a key maps to multiple values or to null, or if two rows would share a key. Keys missing from the table are
    ignored and omitted from the returned map.
    """
    table = TABLES[table_name]
    column = column or table.id_column
    key_map = _validate_key_map(
        table_name,
        key_map.join(
            db[table_name].selectExpr(f"{column} AS old_key"), "old_key", "left_semi"
        ),
    )
    rekeyed = remap_keys(db[table_name], column, key_map, table.primary_key)
    _enforce_unique_key(table_name, rekeyed, [column])

    tables = _cascade_key_updates(
        db, {table_name: rekeyed}, table_name, column, key_map
    )
    for mirror in _get_materialized_mirrors(db, table_name):
        tables[mirror.name] = remap_keys(
            db[mirror.name], column, key_map, mirror.primary_key
        )
    _overwrite_tables(db, tables, losing_ids=[table_name])
    return key_map


def merge_rows(
    db: Database,
    table_name: str,
    key_map: DataFrame,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Delete each row whose id is an ``old_key`` and repoint its references to the surviving ``new_key`` row.

    ``combine`` maps columns to aggregates that compute the survivor's value over all merged rows. Child rows that
    would end up sharing a unique key, such as two roles in one film, are merged into the first by primary key.
    Raises ``ConstraintViolationError`` unless every new key is the id of a surviving row.
    """
    id_column = TABLES[table_name].id_column
    key_map = _validate_key_map(table_name, key_map)
    merged_ids = key_map.selectExpr(f"old_key AS {id_column}")
    tables = {
        table.name: db[table.name].join(merged_ids, id_column, "left_anti")
        for table in (TABLES[table_name], *_get_materialized_mirrors(db, table_name))
    }
    survivor_ids = key_map.selectExpr(f"new_key AS {id_column}").distinct()
    _raise_on_violations(
        survivor_ids.join(tables[table_name], id_column, "left_anti"),
        f"rows of {table_name} would be merged into missing ones",
    )

    survivor_map = pin(key_map.union(survivor_ids.select(id_column, id_column)))
    if combine:
        groups = (
            db[table_name]
            .join(survivor_map.toDF(id_column, "heir"), id_column)
            .groupBy(col("heir").alias(id_column))
        )
        aggregated = groups.agg(
            *(
                aggregate(field).alias(f"combined_{field}")
                for field, aggregate in combine.items()
            )
        )
        merged_columns = {
            field: coalesce(f"combined_{field}", field) for field in combine
        }
        tables[table_name] = (
            tables[table_name]
            .join(aggregated, id_column, "left")
            .withColumns(merged_columns)
            .select(*TABLES[table_name].columns)
        )
    for fk in foreign_keys_to(table_name):
        tables = _deduplicate_merged_children(db, tables, fk, survivor_map)
    _overwrite_tables(
        db,
        _cascade_key_updates(db, tables, table_name, id_column, key_map),
        losing_ids=list(tables),
    )


def _deduplicate_merged_children(
    db: Database,
    tables: Mapping[str, DataFrame],
    fk: ForeignKey,
    survivor_map: DataFrame,
) -> dict[str, DataFrame]:
    """Return the tables without the child rows that would duplicate an earlier row once their parents are merged.

    ``survivor_map`` maps every parent in a merged group to the surviving parent. Pre-existing duplicates are kept.
    """
    tables, child = dict(tables), TABLES[fk.child]
    for unique_key in (
        unique_key for unique_key in child.unique_keys if fk.column in unique_key
    ):
        child_df = tables.get(child.name, db[child.name])
        child_keys = child_df.select(
            *unique_key, struct(*child.primary_key).alias("id")
        )
        affected = pin(
            join_lookup(
                child_keys,
                survivor_map.toDF(fk.column, "heir"),
                fk.column,
                spread_by="id",
            )
        )
        merged_key = ["heir", *(column for column in unique_key if column != fk.column)]
        first_per_key = affected.groupBy(*merged_key).agg(
            F.min(struct("id", fk.column)).alias("first")
        )
        conflicts = join_lookup(
            affected, first_per_key, merged_key, spread_by="id"
        ).where(f"{fk.column} != first.{fk.column}")
        duplicates, duplicate_count = pin_counted(
            conflicts.select("id", col("first.id").alias("first"))
        )
        if duplicate_count:
            deduplicated = child_df.join(
                duplicates.select("id.*"), list(child.primary_key), "left_anti"
            )
            tables[child.name] = deduplicated.select(*child.columns)
        if duplicate_count and foreign_keys_to(child.name):
            key_map = duplicates.select(
                f"id.{child.id_column}", f"first.{child.id_column}"
            ).toDF("old_key", "new_key")
            tables = _cascade_key_updates(
                db, tables, child.name, child.id_column, key_map
            )
    return tables


def _validate_key_map(table_name: str, key_map: DataFrame) -> DataFrame:
    """Return the deduplicated key map, checking that each old key maps to exactly one non-null new key."""
    key_map = pin(key_map.select("old_key", "new_key").distinct())
    mapping_counts = key_map.groupBy("old_key").agg(
        F.count("*").alias("entries"), F.count("new_key").alias("new_keys")
    )
    _raise_on_violations(
        mapping_counts.where("entries > 1 OR new_keys = 0"),
        f"keys of {table_name} are mapped to several keys or to null",
    )
    return key_map


def _cascade_key_updates(
    db: Database,
    tables: Mapping[str, DataFrame],
    parent: str,
    column: str,
    key_map: DataFrame,
) -> dict[str, DataFrame]:
    """Remap the foreign keys that reference ``column``, and return ``tables`` with the updated child tables."""
    tables = dict(tables)
    for fk in foreign_keys_to(parent):
        if fk.parent_column == column:
            child_df = tables.get(fk.child, db[fk.child])
            tables[fk.child] = remap_keys(
                child_df, fk.column, key_map, TABLES[fk.child].primary_key
            )
    return tables


def _apply_updates_to_mirror(
    db: Database, mirror: Table, updated: DataFrame
) -> DataFrame:
    """Return the mirror with its source table's updates applied. ``updated`` must include the ``old_`` columns."""
    changes = updated.selectExpr(
        "*",
        "'update' AS op",
        *(f"{column} AS new_{column}" for column in mirror.columns),
    )
    rows_to_sync = changes.where(should_sync_to_mirror())
    replaced_ids = rows_to_sync.selectExpr(
        f"old_{mirror.id_column} AS {mirror.id_column}"
    )
    return (
        db[mirror.name]
        .join(replaced_ids, mirror.id_column, "left_anti")
        .union(rows_to_sync.select(*mirror.columns))
    )


def _enforce_column_rules(
    table: Table, matched: DataFrame, assignments: Mapping[str, Expression]
) -> None:
    """Validate the values that would change. The error reports ``violations`` per ``column_name`` and ``rule``."""
    columns, count_exprs = [], []
    for field in (field for field in table.fields if field.name in assignments):
        name, raw_value = field.name, to_column(assignments[field.name])
        columns += [
            raw_value.alias(f"given_{name}"),
            raw_value.try_cast(field.type).alias(name),
            f"old_{name}",
        ]
        cast_failed = f"(given_{name} IS NOT NULL AND {name} IS NULL)"
        count_exprs.append(f"'{name}', 'type', count_if({cast_failed})")
        count_exprs += [
            f"'{name}', '{rule}', count_if(NOT {cast_failed} AND NOT {name} <=> old_{name} AND ({predicate}))"
            for rule, predicate in build_violation_predicates(field).items()
        ]
    if not count_exprs:
        return
    stack_expr = f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (column_name, rule, violations)"
    report = matched.select(*columns).selectExpr(stack_expr).where("violations > 0")
    if violation_rows := report.collect():
        summary = ", ".join(
            f"{column}: {rule} ({violations} rows)"
            for column, rule, violations in violation_rows
        )
        findings = create_literal_table(
            matched.sparkSession, violation_rows, report.schema.toDDL()
        )
        raise ConstraintViolationError(
            f"the new values break column rules of {table.name}: {summary}", findings
        )


def _get_materialized_mirrors(db: Database, table_name: str) -> list[Table]:
    """Return the mirrors that have their own files. The others read the source table's files and need no syncing."""
    return [mirror for mirror in get_mirror_tables(table_name) if mirror.name in db]


def _require_columns(table: Table, columns: Collection[str]) -> None:
    if unknown := sorted(set(columns) - set(table.columns)):
        raise ValueError(f"{table.name} has no column {', '.join(unknown)}")


def _enforce_unique_key(table_name: str, df: DataFrame, key: Sequence[str]) -> None:
    _raise_on_violations(
        repeated_keys(df, key), f"{table_name} would repeat its key ({', '.join(key)})"
    )


def _enforce_foreign_keys(
    db: Database,
    tables: Mapping[str, DataFrame],
    table_name: str,
    df: DataFrame,
    columns: Sequence[str],
) -> None:
    """Validate the foreign keys in ``columns`` against the pending parent in ``tables``, or else the stored one."""
    for fk in foreign_keys_from(table_name):
        if fk.column in columns:
            parent_df = tables.get(fk.parent, db[fk.parent])
            _raise_on_violations(
                find_orphan_keys(fk, df, parent_df),
                f"{table_name}.{fk.column} would point at no row of {fk.parent}",
            )


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    violations, count = pin_counted(violations)
    if count:
        raise ConstraintViolationError(f"{message} ({count} found)", violations)


def _overwrite_tables(
    db: Database,
    tables: Mapping[str, DataFrame],
    *also: TableWrite,
    losing_ids: Sequence[str],
) -> None:
    """Overwrite the tables in one commit, first capturing the id high-water marks of those in ``losing_ids``."""
    id_tables = (
        TABLES[name] for name in losing_ids if len(TABLES[name].primary_key) == 1
    )
    marks = {
        mark: value
        for table in id_tables
        for mark, value in id_high_water_mark(table, highest_id(db, table)).items()
    }
    db.commit(
        *(db.replace(name, df) for name, df in tables.items()), *also, marks=marks
    )
