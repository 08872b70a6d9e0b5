"""Helpers for inspecting Spark query plans and execution."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# Spark config key that identifies a test's sessions, including those cloned by streaming queries.
LABEL_PROPERTY = "spark.rentframe.tests.label"

PLAN_ANTIPATTERNS = {
    "compares every row with every other": r"CartesianProduct|BroadcastNestedLoopJoin",
    "runs Python on every row": r"BatchEvalPython",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[dict[str | None, list[str]]]:
    """Capture the plan of every Parquet write in the block, keyed by the session's ``LABEL_PROPERTY``."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans[writer._df.sparkSession.conf.get(LABEL_PROPERTY, None)].append(
            get_physical_plan(writer._df)
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def find_antipatterns(plan: str) -> list[str]:
    """Return a description of each scalability antipattern in the plan, or an empty list if there are none."""
    return [
        description
        for description, pattern in PLAN_ANTIPATTERNS.items()
        if re.search(pattern, plan)
    ]


def get_scanned_columns(df: DataFrame) -> set[str]:
    """Return the top-level columns read by the plan's file scans."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {
        name
        for schema in schemas
        for name in re.findall(r"(?:^|,)(\w+):", re.sub(r"<.*?>", "", schema))
    }


def get_pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the Parquet reader."""
    return ", ".join(
        re.findall(r"PushedFilters: \[(.*)\], ReadSchema", get_physical_plan(df))
    )


def measure_largest_task_share(df: DataFrame, computed_column: str) -> float:
    """Return the fraction of rows in the largest partition. Aggregating ``computed_column`` stops Spark pruning it."""
    task_stats_df = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(computed_column))
    )
    row_counts = [count for _, count, _ in task_stats_df.collect()]
    return max(row_counts) / sum(row_counts)
