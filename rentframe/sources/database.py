"""A database of named Parquet tables with atomic multi-table commits.

Data directories are never modified or deleted. A commit writes new directories with Spark and then publishes a
manifest that lists them, so a job that fails midway leaves the previous table versions intact.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from copy import copy
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby
from posixpath import basename, dirname
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rentframe.schema import TABLES
from rentframe.session import run_concurrently
from rentframe.sources.deltas import (
    PATCHES,
    SUMS,
    apply_deltas,
    build_patch_deltas,
    delta_ddl,
)
from rentframe.sources.export import export_path
from rentframe.sources.files import Location
from rentframe.sources.manifest import (
    Manifest,
    StoredTable,
    read_latest_manifest,
    manifest_file,
    publish_manifest,
)
from rentframe.sources.scratch import new_scratch_path
from rentframe.sources.sizes import create_literal_table, size_in_bytes

log = logging.getLogger(__name__)

# Once a table has this many directories, the next append compacts the smaller half of them.
MAX_APPENDED_FOLDERS = 32
# Rewrite a table once its deltas reach this fraction of its size, which keeps amortized write amplification constant.
MAX_DELTA_RATIO = 0.5


@dataclasses.dataclass(frozen=True)
class TableWrite:
    """A pending table write: the new ``rows``, the directories to ``keep`` and those to compact (``merge``).

    Rows are partitioned by ``partition_by``. If ``delta_of`` is set, they are written as new deltas of that table.
    """

    table: str
    rows: DataFrame
    keep: Sequence[str] = ()
    partition_by: str | None = None
    delta_of: StoredTable | None = None
    merge: Sequence[str] = ()


class Database:
    """Reads tables from ``source`` (an export or a stored database) and commits changes to ``target``.

    The target initially references the source's files and stores only newly committed data. Pass the same
    directory for both to update a stored database in place. Without a target, commits go to a new scratch
    directory that is deleted when the application exits, which makes any job a dry run.
    """

    # Post-commit hooks, called with the target directory and the names of the changed tables.
    after_commit: ClassVar[list[Callable[[str, Collection[str]], None]]] = []

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = spark
        self._source = Location(spark, source).uri
        self._target = Location(spark, target).uri if target else None
        self._declared: dict[str, str] = {}

        base = read_latest_manifest(spark, source) or Manifest(self._source)
        head = read_latest_manifest(spark, target) if target else None
        self._open(
            dataclasses.replace(
                head or base,
                export_dir=base.export_dir,
                version=head.version if head else 0,
            )
        )

    @property
    def target(self) -> str:
        """The directory that commits are written to."""
        if self._target is None:
            self._target = new_scratch_path(self.spark, "dry-run")
            log.info(
                "No target was given, so this run writes its tables to %s", self._target
            )
        return self._target

    @property
    def folder(self) -> str:
        """The directory to read the current tables from: the target once it has a commit, otherwise the source."""
        return self.target if self._manifest.version else self._source

    @property
    def export_dir(self) -> str:
        """The directory of the original export, where incoming feeds land."""
        return self._manifest.export_dir

    @property
    def marks(self) -> Mapping[str, object]:
        """The progress markers recorded by jobs."""
        return self._manifest.marks

    def __contains__(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return table in self._manifest.tables

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table's current rows. Its files are listed once per version."""
        if table not in self._opened:
            stored = self._manifest.tables.get(table)
            self._opened[table] = self._after_deltas(
                self.read(table, self.folders(table)), stored
            )
        return self._opened[table]

    def declare(self, table: str, ddl: str) -> None:
        """Declare the schema of a job-owned table, which reads as empty until its first commit."""
        self._declared[table] = ddl

    def table_names(self) -> list[str]:
        """List all readable tables: stored tables, declared tables in the export, and their mirrors."""
        files = Location(self.spark, self.export_dir).names("*.parquet")
        exported = {name.removesuffix(".parquet") for name in files} & TABLES.keys()
        names = exported | self._manifest.tables.keys()
        return sorted(
            names | {table.name for table in TABLES.values() if table.mirrors in names}
        )

    def refresh(self) -> None:
        """Pick up other jobs' commits to the target and new files in the export."""
        latest = self._manifest
        if manifest_file(self.spark, self.target, latest.version + 1).is_file():
            latest = read_latest_manifest(self.spark, self.target)
        self._open(dataclasses.replace(latest, export_dir=self.export_dir))

    def folders(self, table: str) -> list[str]:
        """Return the table's base data paths, excluding deltas."""
        if table in self:
            return self._manifest.tables[table].folders
        if table in self._declared:
            return []
        if table not in TABLES:
            raise KeyError(f"No job has stored the table {table} in this database.")
        source_table = TABLES[table].mirrors
        return (
            self.folders(source_table)
            if source_table
            else [export_path(self.export_dir, table)]
        )

    def unmerged_folders(self, table: str) -> list[str]:
        """Return ``folders`` with the latest compaction's output replaced by its inputs.

        The rows are the same, but an incremental reader can tell which directories are new.
        """
        compaction_inputs = self._last_merge(table)
        return [
            path
            for folder in self.folders(table)
            for path in compaction_inputs.get(folder, [folder])
        ]

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which changes whenever the whole database is replaced."""
        return f"{self.target}/streams/{self._manifest.generation}/{stream_name}"

    def fingerprint(self, table: str) -> str:
        """Hash the paths, sizes and modification times of the table's directories, for change detection."""
        delta_folders = (
            self._manifest.tables[table].delta_folders if table in self else []
        )
        folders = (
            Location(self.spark, folder)
            for folder in (*self.folders(table), *delta_folders)
        )
        folder_stats = [
            (folder.uri, folder.size(), folder.changed_at()) for folder in folders
        ]
        return sha256(repr(folder_stats).encode()).hexdigest()

    def read(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given directories with the table's schema."""
        stored = self._manifest.tables.get(table)
        ddl = stored.ddl if stored else self._declared.get(table) or TABLES[table].ddl
        if not folders:
            return create_literal_table(self.spark, [], ddl)
        if stored is None or stored.partition_column is None:
            return self.spark.read.schema(ddl).parquet(*folders)
        # Partition discovery works under a single base path, and each write has its own.
        dfs = (
            self.spark.read.schema(ddl)
            .option("basePath", base_path)
            .parquet(*partitions)
            for base_path, partitions in groupby(sorted(folders), dirname)
        )
        return reduce(DataFrame.union, dfs).select(*stored.columns)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> TableWrite:
        """Build a write that overwrites the table with ``df``, optionally partitioned by a column."""
        return TableWrite(table, df, partition_by=partition_by)

    def append(self, table: str, df: DataFrame) -> TableWrite:
        """Build a write that appends ``df``, matching columns by name.

        Existing rows are rewritten only to apply deltas or compact small directories.
        """
        if not (table in self or table in self._declared or table in TABLES):
            return TableWrite(table, df)
        df = df.to(self[table].schema)
        to_keep = self.folders(table)
        if table in self and (
            partition_column := self._manifest.tables[table].partition_column
        ):
            return TableWrite(table, df, to_keep, partition_column)
        if table in self and self._manifest.tables[table].delta_folders:
            return TableWrite(table, self[table].union(df))
        to_compact, to_keep = self._folders_to_merge(to_keep)
        return TableWrite(table, df, to_keep, merge=to_compact)

    def add_to(
        self, table: str, key: Sequence[str], increments: DataFrame
    ) -> TableWrite:
        """Build an additive upsert: add ``increments`` to the non-key columns by ``key``, inserting new keys."""
        return self._with_deltas(table, SUMS, key, increments.to(self[table].schema))

    def patch(
        self, table: str, changed_keys: DataFrame, upserts: DataFrame
    ) -> TableWrite:
        """Build a write that deletes all rows matching ``changed_keys`` and inserts ``upserts``.

        Every key in ``upserts`` must also be in ``changed_keys``.
        """
        version = self._manifest.tables[table].deltas_written if table in self else 0
        deltas = build_patch_deltas(
            changed_keys, upserts.select(*self[table].columns), version
        )
        return self._with_deltas(table, PATCHES, changed_keys.columns, deltas)

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Iterable
    ) -> TableWrite:
        """Build a write that overwrites only the partitions for the given ``values`` of ``column``."""
        replaced = {f"{column}={value}" for value in values}
        current = self.folders(table) if table in self else []
        return TableWrite(
            table,
            df,
            [folder for folder in current if basename(folder) not in replaced],
            column,
        )

    def commit(
        self,
        *writes: TableWrite,
        marks: Mapping[str, object] | None = None,
        matching: Mapping[str, str] | None = None,
        afresh: bool = False,
    ) -> None:
        """Run the writes concurrently, then publish them atomically.

        ``marks`` are JSON progress markers committed together with the data. ``matching`` maps marker names
        to table names; each of those markers is set to its table's post-commit ``fingerprint``.
        ``afresh`` drops all previous tables and markers, and resets stream checkpoints.
        """
        tasks = [
            partial(
                self._write, write, f"{self.target}/tables/{write.table}/{uuid4().hex}"
            )
            for write in writes
        ]
        written = {
            write.table: stored
            for write, stored in zip(writes, run_concurrently(self.spark, tasks))
        }
        base = (
            Manifest(self.export_dir, generation=self._manifest.generation + 1)
            if afresh
            else self._manifest
        )
        manifest = dataclasses.replace(
            base,
            version=self._manifest.version + 1,
            tables={**base.tables, **written},
            marks={**base.marks, **(marks or {})},
        )
        staged_db = copy(self)
        staged_db._open(manifest)
        manifest.marks.update(
            {
                marker: staged_db.fingerprint(table)
                for marker, table in (matching or {}).items()
            }
        )
        publish_manifest(self.spark, self.target, manifest)
        self._open(manifest)
        log.info(
            "Committed version %d of %s: %s",
            manifest.version,
            self.target,
            ", ".join(written),
        )
        for hook in self.after_commit:
            hook(self.target, TABLES if afresh else written)

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, commit, and return the stored table."""
        self.commit(self.replace(table, df))
        return self[table]

    def unused_folders(self) -> list[str]:
        """List target directories left by older versions or aborted jobs, for a retention job to delete."""
        referenced = {
            folder
            for table, stored in self._manifest.tables.items()
            for folder in (
                *stored.folders,
                *stored.delta_folders,
                *self.unmerged_folders(table),
            )
        }
        referenced |= {dirname(folder) for folder in referenced}
        root = f"{self.target}/tables"
        all_folders = (
            f"{root}/{table}/{name}"
            for table in Location(self.spark, root).names()
            for name in Location(self.spark, f"{root}/{table}").names()
        )
        return [folder for folder in all_folders if folder not in referenced]

    def _open(self, manifest: Manifest) -> None:
        self._manifest = manifest
        self._opened: dict[str, DataFrame] = {}

    def _last_merge(self, table: str) -> dict[str, list[str]]:
        return self._manifest.tables[table].last_merge if table in self else {}

    def _folders_to_merge(self, folders: Sequence[str]) -> tuple[list[str], list[str]]:
        """Return the directories to compact (the smaller half, if there are too many) and those to keep.

        Export directories are never compacted because they may still receive files.
        """
        if len(folders) < MAX_APPENDED_FOLDERS:
            return [], list(folders)
        candidates = (
            folder for folder in folders if dirname(folder) != self.export_dir
        )
        to_compact = sorted(
            candidates, key=lambda folder: Location(self.spark, folder).size()
        )[: len(folders) // 2]
        return to_compact, [folder for folder in folders if folder not in to_compact]

    def _read_deltas(self, stored: StoredTable, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(delta_ddl(stored.delta_kind, stored.ddl)).parquet(
            *folders
        )

    def _after_deltas(self, df: DataFrame, stored: StoredTable | None) -> DataFrame:
        if stored is None or not stored.delta_folders:
            return df
        return apply_deltas(
            stored.delta_kind,
            df,
            self._read_deltas(stored, stored.delta_folders),
            stored.delta_key,
        )

    def _with_deltas(
        self, table: str, kind: str, key: Sequence[str], deltas: DataFrame
    ) -> TableWrite:
        stored = self._manifest.tables.get(table)
        if stored is None or (
            stored.delta_folders
            and (stored.delta_kind, stored.delta_key) != (kind, list(key))
        ):
            return TableWrite(table, apply_deltas(kind, self[table], deltas, key))
        to_compact, to_keep = self._folders_to_merge(stored.delta_folders)
        deltas = (
            deltas.union(self._read_deltas(stored, to_compact))
            if to_compact
            else deltas
        )
        updated = dataclasses.replace(
            stored, delta_kind=kind, delta_key=list(key), delta_folders=to_keep
        )
        return TableWrite(table, deltas.hint("rebalance"), delta_of=updated)

    def _write(self, write: TableWrite, folder: str) -> StoredTable:
        df, column = write.rows, write.partition_by
        if column is not None:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df.hint("rebalance", column).write.partitionBy(column).parquet(folder)
            partitions = (
                f"{folder}/{name}"
                for name in Location(self.spark, folder).names(f"{column}=*")
            )
            return StoredTable(dict(df.dtypes), [*write.keep, *partitions], column)

        df.write.parquet(folder)
        if write.merge:
            merged = f"{folder}-merged"
            self.read(write.table, write.merge).write.parquet(merged)
            return StoredTable(
                dict(df.dtypes),
                [*write.keep, merged, folder],
                last_merge={merged: list(write.merge)},
            )
        if (previous := write.delta_of) is None:
            last_merge = {
                path: inputs
                for path, inputs in self._last_merge(write.table).items()
                if path in write.keep
            }
            return StoredTable(
                dict(df.dtypes), [*write.keep, folder], last_merge=last_merge
            )

        folders = [*previous.delta_folders, folder]
        stored = dataclasses.replace(
            previous, delta_folders=folders, deltas_written=previous.deltas_written + 1
        )
        base_df = self.read(write.table, stored.folders)
        if size_in_bytes(
            self._read_deltas(stored, folders)
        ) < MAX_DELTA_RATIO * size_in_bytes(base_df):
            return stored
        return self._write(
            TableWrite(write.table, self._after_deltas(base_df, stored)),
            f"{folder}-whole",
        )
