"""Run streaming queries that commit each micro-batch to a database exactly once.

Late data must never be dropped, so no watermark could evict entries from a state store. The stored tables hold
the state instead. Each micro-batch is applied in a single commit that also records its batch ID, so a batch
that Spark replays after a restart is detected and skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame

from rentframe.schema import Table
from rentframe.sources.database import Database, TableWrite
from rentframe.sources.export import export_path, stream_export
from rentframe.sources.files import Location
from rentframe.sources.manifest import CommitConflictError
from rentframe.sources.scratch import scratch_scope

# Maximum attempts per batch before the stream fails on repeated commit conflicts.
MAX_COMMIT_ATTEMPTS = 5
# How often a running stream checks whether other jobs have changed its source tables.
POLL_INTERVAL_SECONDS = 5

# Builds the writes that apply a micro-batch to the stored tables.
BatchHandler = Callable[[DataFrame], Sequence[TableWrite]]


def process_tables_incrementally(
    db: Database,
    stream_name: str,
    sources: Sequence[Table],
    combine: Callable[..., DataFrame],
    process_batch: BatchHandler,
    init_tables: Callable[[], Mapping[str, DataFrame]],
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Process each source row exactly once, streaming export files and reading stored directories as they commit.

    ``combine`` takes one DataFrame per source and returns a single input. Output tables start with the rows returned
    by ``init_tables``. If a source has been rewritten, or compacted twice, since it was last processed, the outputs
    are reset the same way and all rows are reprocessed.
    """
    marker_key = f"{stream_name}:sources"

    def get_folders(snapshot: Database) -> dict[str, list[str]]:
        return {table.name: snapshot.folders(table.name) for table in sources}

    def resolve_folders(table: str, processed: Sequence[str]) -> set[str]:
        """Return the table's directories, expanding the latest compaction if it included a processed directory."""
        current = set(db.folders(table))
        return (
            current
            if current.issuperset(processed)
            else set(db.unmerged_folders(table))
        )

    def get_unprocessed_folders(table: str, processed: Sequence[str]) -> list[str]:
        return sorted(
            resolve_folders(table, processed)
            - {export_path(db.export_dir, table), *processed}
        )

    def process_backlog() -> None:
        state, current = db.marks.get(marker_key), get_folders(db)
        if not state or any(
            set(paths) - resolve_folders(table, paths)
            for table, paths in state["folders"].items()
        ):
            state = {"start": state["start"] + 1 if state else 0, "folders": {}}
            db.commit(
                *(db.replace(*item) for item in init_tables().items()),
                marks={marker_key: state, stream_name: {}},
            )
        if state["folders"] != current:
            pending = {
                table: get_unprocessed_folders(table, state["folders"].get(table, ()))
                for table in current
            }
            writes = (
                process_batch(combine(*(db.read(*item) for item in pending.items())))
                if any(pending.values())
                else []
            )
            db.commit(*writes, marks={marker_key: {**state, "folders": current}})

    def read_source_stream(table: Table) -> DataFrame:
        if export_path(db.export_dir, table.name) in db.folders(table.name):
            return stream_export(db.spark, db.export_dir, table, files_per_batch)
        return db.spark.readStream.schema(table.ddl).parquet(f"{db.target}/no-files-*")

    def sources_changed() -> bool:
        return get_folders(
            Database(db.spark, db.export_dir, db.target)
        ) != db.marks.get(marker_key, {}).get("folders")

    interrupted = True
    while interrupted:
        _retry_on_conflict(db, process_backlog)
        interrupted = run_stream(
            db,
            stream_name,
            combine(*map(read_source_stream, sources)),
            process_batch,
            every,
            db.marks[marker_key]["start"],
            sources_changed,
        )


def run_stream(
    db: Database,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: BatchHandler,
    every: str | None = None,
    checkpoint_version: int = 0,
    should_interrupt: Callable[[], bool] = bool,
) -> bool:
    """Commit the writes from ``process_batch`` for each micro-batch, resuming the given ``checkpoint_version``.

    By default, return once all available files are processed. With a trigger interval such as ``"1 minute"``,
    poll for new files until the query is stopped. Return whether ``should_interrupt`` ended the query early.
    """
    checkpoint = db.checkpoint_folder(f"{stream_name}-{checkpoint_version}")
    batch_lock = Lock()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(Location(db.spark, f"{checkpoint}/metadata").read_text())[
            "id"
        ]

        def attempt_commit() -> None:
            if not _is_batch_committed(db, stream_name, query_id, batch_id):
                db.commit(
                    *process_batch(batch_df),
                    marks={stream_name: {"query": query_id, "batch": batch_id}},
                )

        with batch_lock:
            _retry_on_conflict(db, attempt_commit)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        while not query.awaitTermination(POLL_INTERVAL_SECONDS):
            if not batch_lock.locked() and should_interrupt():
                return True
        return False
    finally:
        query.stop()
        # Wait for any in-flight batch to finish before the caller uses the database again.
        batch_lock.acquire()


def _retry_on_conflict(db: Database, operation: Callable[[], None]) -> None:
    """Run ``operation`` against the latest database version, retrying on commit conflicts."""
    for attempt in range(1, MAX_COMMIT_ATTEMPTS + 1):
        db.refresh()
        try:
            with scratch_scope():
                return operation()
        except CommitConflictError:
            if attempt == MAX_COMMIT_ATTEMPTS:
                raise


def _is_batch_committed(
    db: Database, stream_name: str, query_id: str, batch_id: int
) -> bool:
    """Return whether the batch is already committed. Raise if the tables are inconsistent with the checkpoint."""
    marker = db.marks.get(stream_name) or {"query": query_id, "batch": -1}
    if marker["query"] != query_id:
        raise RuntimeError(
            f"{stream_name} was fed under another checkpoint; going on would count rows twice."
        )
    if batch_id > marker["batch"] + 1:
        raise RuntimeError(
            f"{stream_name} lacks earlier batches, as the database was replaced. Start the stream again."
        )
    return batch_id <= marker["batch"]
