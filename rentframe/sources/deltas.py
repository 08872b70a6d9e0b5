"""Merge-on-read deltas: small changes stored alongside a large table and applied at read time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

SUMS, PATCHES = "sums", "patches"


def build_patch_deltas(
    changed_keys: DataFrame, df: DataFrame, version: int
) -> DataFrame:
    """Build versioned deltas that replace all rows matching ``changed_keys`` with the rows of ``df``."""
    upserts = df.withColumn("_present", lit(True))
    tombstones = changed_keys.withColumn("_present", lit(False))
    return upserts.unionByName(tombstones, allowMissingColumns=True).withColumn(
        "_version", lit(version).cast("long")
    )


def delta_ddl(kind: str, table_ddl: str) -> str:
    """Return the DDL schema of a table's deltas."""
    return (
        table_ddl if kind == SUMS else f"{table_ddl}, _present boolean, _version bigint"
    )


def apply_deltas(
    kind: str, df: DataFrame, deltas: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply deltas to ``df`` by summing per key, or by replacing each patched key's rows with the latest version."""
    if kind == SUMS:
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in df.dtypes
            if name not in key
        )
        return df.unionByName(deltas).groupBy(*key).agg(*sums).select(*df.columns)
    tombstones = deltas.where("NOT _present")
    latest_versions = tombstones.groupBy(*key).agg(F.max("_version").alias("_version"))
    upserts = deltas.where("_present").join(
        latest_versions, [*key, "_version"], "left_semi"
    )
    return (
        df.join(tombstones, list(key), "left_anti")
        .select(*df.columns)
        .union(upserts.select(*df.columns))
    )
