"""Apply a change data capture (CDC) feed to a keyed table.

A feed row has a sequence number ``seq``, an ``op`` (insert, update or delete), ``changed_at``, and the row's
before and after images in columns prefixed with ``old_`` and ``new_``. Each change carries the full row,
so only the latest change per key matters. Replaying the feed is therefore an aggregation, and is
unaffected by out-of-order or duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rentframe.functions.text import collate_ci_ai
from rentframe.operators.groups import get_latest_per_key


def differs(
    column: str, *, ignore_spelling: bool = False, null_safe: bool = True
) -> Column:
    """Return whether a change modifies ``column``. Changes to or from null count only if ``null_safe`` is set."""
    old = col(f"old_{column}")
    new = col(f"new_{column}")
    # Compare bytes first to skip the slower collated comparison when the text is unchanged.
    is_different = (
        (old != new) & (collate_ci_ai(old) != collate_ci_ai(new))
        if ignore_spelling
        else old != new
    )
    return coalesce(
        is_different, old.isNull() != new.isNull() if null_safe else lit(False)
    )


def is_effective_change(differences: Iterable[Column]) -> Column:
    """Return true for updates that match any of ``differences``, and for all other operations."""
    return reduce(or_, differences, col("op") != "update")


def to_key_events(
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert changes to per-key events: upserts (``present``, with the new ``columns``) and deletes.

    An update that changes the key emits both. A row image with a null key, or an unknown op, emits nothing.
    """
    deleted_key = f"if(op = 'delete' OR (op = 'update' AND NOT old_{key} <=> new_{key}), old_{key}, NULL)"
    upserted_key = f"if(op IN ('insert', 'update'), new_{key}, NULL)"
    return (
        changes.selectExpr(
            "*",
            f"stack(2, {deleted_key}, false, {upserted_key}, true) AS ({key}, present)",
        )
        .where(f"{key} IS NOT NULL")
        .selectExpr(
            key,
            "seq",
            "present",
            *passthrough_columns,
            *(f"if(present, new_{name}, NULL) AS {name}" for name in columns),
        )
    )


def get_latest_key_events(
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest event per key from ``to_key_events``."""
    return get_latest_per_key(
        to_key_events(changes, key, columns, passthrough_columns), key, "seq"
    )


def apply_events(df: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to ``df``. ``events`` must have at most one row per key."""
    return df.join(events, key, "left_anti").unionByName(
        events.where("present").select(*df.columns)
    )
