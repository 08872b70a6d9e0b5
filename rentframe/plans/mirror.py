"""Rules for syncing ``film`` changes to the ``film_text`` mirror table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from rentframe.operators.changes import (
    differs,
    get_latest_key_events,
    is_effective_change,
)

TEXT_COLUMNS = ("title", "description")


def should_sync_to_mirror(null_safe: bool = False) -> Column:
    """Return a predicate for the film changes to sync: all inserts and deletes, and updates to the id or text.

    Edits that only affect case or accents are ignored, as are changes to or from null unless ``null_safe`` is set.
    """
    text_changes = (
        differs(name, ignore_spelling=True, null_safe=null_safe)
        for name in TEXT_COLUMNS
    )
    return is_effective_change([differs("film_id", null_safe=null_safe), *text_changes])


def get_latest_mirror_events(changes: DataFrame, null_safe: bool = False) -> DataFrame:
    """Return the latest change event to apply to each row of the mirror table."""
    return get_latest_key_events(
        changes.where(should_sync_to_mirror(null_safe)), "film_id", TEXT_COLUMNS
    )
