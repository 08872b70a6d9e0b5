"""Optional report filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each named column, skipping filters whose value is None."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(col(column) == value)
    return df
