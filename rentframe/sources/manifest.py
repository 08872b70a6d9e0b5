"""The manifest: a small, versioned JSON file that lists the Parquet directories of every table in a database.

Readers use the latest manifest, so publishing a new version updates all tables atomically.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from rentframe.sources.files import Location


class CommitConflictError(RuntimeError):
    """Another job committed after this one opened the database. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data directories. Values of ``partition_column`` are encoded in the directory names.

    ``delta_folders`` hold deltas of a single kind, merged on read by ``delta_key``; see ``sources.deltas``.
    ``last_merge`` maps the latest compaction's output directory to its input directories.
    """

    columns: dict[str, str]
    folders: list[str]
    partition_column: str | None = None
    delta_kind: str | None = None
    delta_key: list[str] = field(default_factory=list)
    delta_folders: list[str] = field(default_factory=list)
    deltas_written: int = 0
    last_merge: dict[str, list[str]] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a database.

    Declared tables missing from ``tables`` are still read from ``export_dir``. ``marks`` holds the jobs'
    JSON progress markers. ``generation`` is incremented each time the whole database is replaced.
    """

    export_dir: str
    version: int = 0
    generation: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)


def manifest_file(spark: SparkSession, folder: str, version: int) -> Location:
    """Return the location of a version's manifest. File names are zero-padded so that they sort by version."""
    return Location(spark, f"{folder}/commits/{version:012}.json")


def read_latest_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """Read the latest manifest of the database in ``folder``, or return None if there is none."""
    filename = Location(spark, f"{folder}/commits").last_name("*.json")
    if filename is None:
        return None
    content = json.loads(Location(spark, f"{folder}/commits/{filename}").read_text())
    tables = {
        table: StoredTable(**entry) for table, entry in content.pop("tables").items()
    }
    return Manifest(**content, tables=tables)


def publish_manifest(spark: SparkSession, folder: str, manifest: Manifest) -> None:
    """Publish a manifest as the current version. Raise ``CommitConflictError`` if that version already exists."""
    try:
        manifest_file(spark, folder, manifest.version).publish(
            json.dumps(asdict(manifest), indent=1).encode()
        )
    except FileExistsError as error:
        raise CommitConflictError(
            f"{folder} already has a version {manifest.version}"
        ) from error
