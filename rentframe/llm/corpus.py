"""Corpus readers and row keys for joining computed results back to their documents."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from rentframe.sources.export import export_path
from rentframe.sources.sizes import size_in_bytes

# A single file in this size range usually has one row group, so it would be processed by only one core.
REPARTITION_FILE_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(export_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    if (
        size_in_bytes(docs) in REPARTITION_FILE_SIZE_RANGE
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def resolve_tokenizer_path(name: str) -> Path:
    """Return the local path of a tokenizer file. Relative names are resolved against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def sample_by_hash(
    df: DataFrame, key: str, row_count: int, sample_size: int
) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the lowest hashes of the unique column ``key``.

    ``row_count`` is the approximate input size. It is used to prefilter hashes that are far too high to be selected,
    so that few rows reach the final sort.
    """
    fraction = (2 * sample_size + 100) / max(row_count, 1)
    candidates = (
        df.where(xxhash64(key) <= int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(xxhash64(key)).limit(sample_size)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*content_cols: str) -> Column:
    """Build a composite key from the id and a content hash, to distinguish documents with null or duplicate ids.

    Keys sort by id with nulls last. They are never null themselves, so they are safe to use as join keys.
    """
    return struct(
        col("doc_id").isNull().alias("no_id"),
        doc_id(),
        xxhash64(*content_cols).alias("content"),
    )


def wrap_with_row_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Return each document as a ``row_key`` and a ``row`` struct, which avoids column name collisions in joins."""
    return docs.select(
        row_key(*content_cols).alias("row_key"), struct("*").alias("row")
    )
