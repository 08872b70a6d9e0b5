"""Check the constraints that Parquet doesn't enforce: column rules, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from rentframe.schema import Field, Table


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Compute ``row_count`` and ``violations`` for each ``column_name`` and ``rule`` of a table in a single scan."""
    count_exprs = [
        f"'{table.name}', '{field.name}', '{rule}', count(*), count_if({predicate})"
        for field in table.fields
        for rule, predicate in build_violation_predicates(field).items()
    ]
    columns = "table_name, column_name, rule, row_count, violations"
    return df.selectExpr(
        f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS ({columns})"
    )


def build_violation_predicates(field: Field) -> dict[str, str]:
    """Map each rule of a typed column to a SQL predicate that matches the rows violating it."""
    column = f"`{field.name}`"
    allowed_values = ", ".join(f"'{value}'" for value in field.domain)
    predicates = {}
    if not field.nullable:
        predicates["required"] = f"{column} IS NULL"
    if field.low is not None:
        predicates["range"] = f"{column} < {field.low}" + (
            "" if field.high is None else f" OR {column} > {field.high}"
        )
    if field.max_length is not None:
        predicates["length"] = f"char_length({column}) > {field.max_length}"
    if field.domain and field.type == "string":
        predicates["domain"] = f"{column} NOT IN ({allowed_values})"
    elif field.domain:
        predicates["domain"] = (
            f"array_size(array_except({column}, array({allowed_values}))) > 0"
        )
    return predicates


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate key values with their ``row_count``. Keys containing a null are never duplicates."""
    counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("row_count"))
    )
    return counts.where("row_count > 1")


def count_rows_per_key(df: DataFrame, column: str) -> DataFrame:
    """Count the ``rows`` for each non-null ``key`` in a column, so that a hot key joins as a single row."""
    return df.where(f"{column} IS NOT NULL").groupBy(column).count().toDF("key", "rows")
