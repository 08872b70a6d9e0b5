"""Size checks that decide whether a DataFrame can be broadcast or collected to the driver.

PySpark has no public API for a plan's estimated size, so the first two functions call into the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def size_in_bytes(df: DataFrame) -> int:
    """Return the planner's size statistic for ``df``: the file size for a stored table, otherwise an estimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    return size_in_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small local relation from ``rows``. The planner knows its size, and it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def localize_if_small(df: DataFrame, max_rows: int = 1000) -> DataFrame:
    """Collect ``df`` into a local relation if it has at most ``max_rows`` rows; otherwise return it unchanged.

    The planner can't predict that an aggregate of a large table is tiny, and would shuffle the other side
    of a join before runtime statistics are available.
    """
    rows = df.take(max_rows + 1)
    return (
        create_literal_table(df.sparkSession, rows, df.schema.toDDL())
        if len(rows) <= max_rows
        else df
    )
