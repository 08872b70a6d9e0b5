"""Column expressions for cases where a Spark built-in is missing or has different semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Prevent an expensive expression from being evaluated twice in a ``select`` followed by a filter.

    Predicate pushdown inlines a regular column's expression into the filter, so Spark computes it twice.
    Generators are not inlined, so this wraps the expression in one that yields exactly one row.
    """
    return explode_outer(array(expr))
