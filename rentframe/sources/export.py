"""Readers for an export: a directory with one Parquet file, or one directory of files, per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentframe.schema import Table
from rentframe.sources.files import Location


class SchemaMismatch(ValueError):
    """A declared column is missing from an exported table or has the wrong type."""


def export_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table's file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def verify_export(spark: SparkSession, data_dir: str, table: Table) -> None:
    """Validate the files against the declared schema; Spark would silently read a missing column as nulls."""
    df = spark.read.option("mergeSchema", True).parquet(
        export_path(data_dir, table.name)
    )
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.type}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")


def stream_export(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files with the declared schema. Files added to its directory become new micro-batches."""
    path = export_path(data_dir, table.name)
    if Location(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
