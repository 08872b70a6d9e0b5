"""Insert, update and delete operations expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import SplitWindow, running_count, skew_sample
from rentframe.schema import NOW, Field, Table

# A Column or a SQL expression string.
Expression = Column | str


def to_column(value: Expression) -> Column:
    """Parse a SQL expression string into a Column, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def matches_condition(condition: Expression | None) -> Column:
    """Return a predicate that treats a null result as false. If ``condition`` is None, every row matches."""
    return lit(True) if condition is None else to_column(condition).eqNullSafe(True)


def default_value(field: Field, now: Column) -> Column:
    """Return the field's default value, cast to its type."""
    return (now if field.default is NOW else lit(field.default)).cast(field.type)


def apply_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Cast columns to the table's schema and add missing columns with their defaults. Existing nulls are preserved."""
    input_columns = set(df.columns)
    return df.withColumns(
        {
            field.name: (
                col(field.name).cast(field.type)
                if field.name in input_columns
                else default_value(field, now)
            )
            for field in table.fields
        }
    )


def assign_ids(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    last_id: int,
    wanted: Column | None = None,
    count: int | None = None,
) -> DataFrame:
    """Assign sequential ids after ``last_id``, in ``order_by`` order, to the rows matching ``wanted``.

    By default, ids are assigned to rows with a null key. The ``id_assigned`` column flags the affected rows.
    Pass the row count as ``count`` if it is already known.
    """
    flagged = df.withColumn(
        "id_assigned", col(key).isNull() if wanted is None else wanted
    )
    numbered = SplitWindow(skew_sample(df, count), [], order_by).scan(
        flagged, _nth=running_count(col("id_assigned"))
    )
    final_id = when(col("id_assigned"), col("_nth") + last_id).otherwise(col(key))
    return numbered.withColumn(key, final_id).drop("_nth")


def update_rows(
    df: DataFrame,
    assignments: Mapping[str, Expression],
    condition: Expression | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Apply ``assignments`` to the rows matching ``condition`` and add ``matched`` and ``changed`` flags.

    All assignments are evaluated against the pre-update values. If ``now`` is provided, it is written to
    ``last_update`` on rows where a value actually changed, unless that column is assigned explicitly.
    """
    staged_columns = {
        f"_new_{name}": when(col("matched"), to_column(value)).otherwise(col(name))
        for name, value in assignments.items()
    }
    changed = reduce(
        or_,
        (~col(name).eqNullSafe(col(f"_new_{name}")) for name in assignments),
        lit(False),
    )
    updates = {name: col(f"_new_{name}") for name in assignments}
    if now is not None:
        updates.setdefault(
            "last_update", when(col("changed"), now).otherwise(col("last_update"))
        )
    flagged = (
        df.withColumn("matched", matches_condition(condition))
        .withColumns(staged_columns)
        .withColumn("changed", changed)
    )
    return flagged.withColumns(updates).drop(*staged_columns)


def delete_rows(df: DataFrame, condition: Expression | None = None) -> DataFrame:
    """Remove matching rows, keeping those where ``condition`` is false or null. If it is None, remove all rows."""
    return df.where(~matches_condition(condition))


def compute_upsert_changes(
    target: DataFrame, source: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the source rows that would change ``target``, with ``action`` set to "inserted" or "updated".

    ``source`` must have one row per key.
    """
    payload = struct(
        *(name for name in target.columns if name != key and name not in ignore)
    )
    action = when(col("_stored").isNull(), "inserted").when(
        col("_stored") != payload, "updated"
    )
    joined = source.join(target.select(key, payload.alias("_stored")), key, "left")
    return joined.select(*target.columns, action.alias("action")).where(
        "action IS NOT NULL"
    )


def remap_keys(
    df: DataFrame, column: str, key_map: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Remap ``column`` from ``old_key`` to ``new_key`` in a single pass, leaving unmapped values unchanged.

    ``row_key`` lists the columns that uniquely identify a row.
    """
    new_keys = key_map.select(col("old_key").alias(column), "new_key")
    joined = join_lookup(df, new_keys, column, "left", spread_by=struct(*row_key))
    return joined.withColumn(column, coalesce("new_key", column)).select(*df.columns)


def nullify_keys(
    df: DataFrame, column: str, keys: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Set ``column`` to null where it matches ``keys``, which must be distinct, and flag those rows as ``detached``."""
    detached_keys = keys.toDF(column).withColumn("detached", lit(True))
    joined = join_lookup(
        df, detached_keys, column, "left", spread_by=struct(*row_key)
    ).fillna(False, subset=["detached"])
    return joined.withColumn(column, when(~col("detached"), col(column))).select(
        *df.columns, "detached"
    )
