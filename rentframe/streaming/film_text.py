"""Change data capture (CDC) stream that keeps the searchable film text up to date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans.mirror import get_latest_mirror_events
from rentframe.schema import FILM_CHANGE
from rentframe.sources.database import Database, TableWrite
from rentframe.sources.export import stream_export
from rentframe.sources.scratch import pin
from rentframe.streaming.runner import run_stream

APPLIED_CHANGES = "film_text_applied_changes"


def film_text_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    null_safe: bool = False,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply film changes to ``film_text`` as they arrive, with the same result as ``film_text_sync``.

    The last applied sequence number is stored for every film ID, including deleted ones, so a duplicate or
    out-of-order event never overwrites a newer change or restores a deleted film.
    """
    db = Database(spark, data_dir, target)
    db.declare(APPLIED_CHANGES, "film_id bigint, applied_seq bigint")
    changes = stream_export(spark, db.export_dir, FILM_CHANGE, files_per_batch)
    run_stream(
        db, "film_text", changes, partial(_process_change_batch, db, null_safe), every
    )
    return db["film_text"]


def _process_change_batch(
    db: Database, null_safe: bool, changes: DataFrame
) -> list[TableWrite]:
    events = pin(get_latest_mirror_events(changes, null_safe))
    stale = db[APPLIED_CHANGES].join(events, "film_id").where("seq <= applied_seq")
    new_events = (
        pin(events.join(stale.select("film_id"), "film_id", "left_anti"))
        if APPLIED_CHANGES in db
        else events
    )
    changed_keys = new_events.select("film_id")
    return [
        db.patch("film_text", changed_keys, new_events.where("present")),
        db.patch(
            APPLIED_CHANGES,
            changed_keys,
            new_events.selectExpr("film_id", "seq AS applied_seq"),
        ),
    ]
