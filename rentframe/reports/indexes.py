"""Reports on a catalog export, which has one row for each column of each index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    format_string,
    struct,
    when,
)

from rentframe.operators.joins import join_lookup
from rentframe.plans.filters import apply_optional_filters
from rentframe.sources.database import Database

INDEX_KEY = ["table_schema", "table_name", "index_name"]
IS_BASE_TABLE = "table_type = 'BASE TABLE'"


def index_counts(
    spark: SparkSession, data_dir: str, *, schema: str | None = None
) -> DataFrame:
    """Count index columns per base table. A three-column index counts as 3."""
    return (
        apply_optional_filters(
            Database(spark, data_dir)["index_catalog"], table_schema=schema
        )
        .groupBy("table_schema", "table_name")
        .agg(
            count("index_name").alias("num_indexes"),
            bool_or(expr(IS_BASE_TABLE)).alias("is_base"),
        )
        .where("is_base")
        .drop("is_base")
        .orderBy("table_schema", "table_name")
    )


def index_listing(
    spark: SparkSession, data_dir: str, *, schema: str = "head_office"
) -> DataFrame:
    """List index columns across all schemas for tables that share a name with a base table in ``schema``.

    A table name with no index in any schema produces a row of nulls.
    """
    catalog = Database(spark, data_dir)["index_catalog"]
    table_names = (
        catalog.where(IS_BASE_TABLE)
        .where(col("table_schema") == schema)
        .select("table_name")
        .distinct()
    )
    index_columns = catalog.where("index_name IS NOT NULL")
    # An outer join would be equivalent, but a skewed table name couldn't be split on its nullable side.
    matched = join_lookup(
        index_columns,
        table_names,
        "table_name",
        "left_semi",
        spread_by=struct(*INDEX_KEY, "seq_in_index"),
    )
    unindexed_tables = table_names.join(
        index_columns.select("table_name").distinct(), "table_name", "left_anti"
    )
    return matched.select("table_name", "index_name").union(
        unindexed_tables.selectExpr("NULL", "NULL")
    )


def index_drift(
    spark: SparkSession, data_dir: str, *, baseline_schema: str = "head_office"
) -> DataFrame:
    """Find index columns that differ between ``baseline_schema`` and each other schema, for shared base tables.

    The ``problem`` at each index position is ``missing``, ``extra`` or ``other column``.
    """
    catalog = Database(spark, data_dir)["index_catalog"].where(IS_BASE_TABLE)
    is_baseline = col("table_schema") == baseline_schema
    position_key = [*INDEX_KEY, "seq_in_index"]
    baseline = catalog.where(is_baseline).drop("table_schema")
    other_schemas = catalog.where(~is_baseline)

    tables = other_schemas.select("table_schema", "table_name").distinct()
    expected = join_lookup(tables, baseline, "table_name", spread_by="table_schema")
    baseline_tables = baseline.select("table_name").distinct()
    actual = join_lookup(
        other_schemas,
        baseline_tables,
        "table_name",
        "left_semi",
        spread_by=struct(*position_key),
    )
    problem = """CASE WHEN bool_and(is_expected) THEN 'missing'
                      WHEN NOT bool_or(is_expected) THEN 'extra'
                      WHEN NOT max(expected_column) <=> max(found_column) THEN 'other column' END"""
    return (
        expected.selectExpr(
            *position_key,
            "true AS is_expected",
            "column_name AS expected_column",
            "NULL AS found_column",
        )
        .union(actual.selectExpr(*position_key, "false", "NULL", "column_name"))
        .where("index_name IS NOT NULL")
        .groupBy(*position_key)
        .agg(
            expr(problem).alias("problem"),
            F.max("expected_column").alias("expected_column"),
            F.max("found_column").alias("found_column"),
        )
        .where("problem IS NOT NULL")
    )


def index_ddl_fragments(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Generate the DDL to recreate the indexes as ordered fragments, one per index column."""
    catalog = apply_optional_filters(
        Database(spark, data_dir)["index_catalog"],
        table_schema=schema,
        table_name=table,
    )
    index_columns = catalog.where("index_name IS NOT NULL AND seq_in_index IS NOT NULL")
    position = col("seq_in_index")
    prefix = when(
        position == 1,
        format_string("ALTER TABLE %s ADD INDEX %s (", "table_name", "index_name"),
    )
    suffix = when(position == col("last_place"), ");")
    fragment = concat(prefix.otherwise(", "), "column_name", suffix.otherwise(""))
    # An index has only a few columns, so window partitions stay small.
    return (
        index_columns.withColumn(
            "last_place", F.max(position).over(Window.partitionBy(*INDEX_KEY))
        )
        .select(*INDEX_KEY, "seq_in_index", fragment.alias("index_creation_statement"))
        .orderBy(*INDEX_KEY, "seq_in_index")
    )
