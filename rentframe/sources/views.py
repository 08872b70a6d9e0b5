"""Temporary views over a database that are refreshed whenever this application commits to it."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rentframe.schema import TABLES
from rentframe.session import run_concurrently
from rentframe.sources.database import Database

ViewDefinition = Callable[[Database], DataFrame]

# Per-session mapping of view name to (database directory, view definition).
_view_registry: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, ViewDefinition]]
] = WeakKeyDictionary()


def register_live_view(
    db: Database, name: str, definition: ViewDefinition
) -> DataFrame:
    """Create or replace a temporary view that refreshes on commit, and return its current rows."""
    df = definition(db)
    df.createOrReplaceTempView(name)
    _view_registry.setdefault(db.spark, {})[name] = db.folder, definition
    return df


def refresh_views(spark: SparkSession) -> None:
    """Refresh a session's views to pick up other applications' commits and new export files."""
    for folder in {folder for folder, _ in _view_registry.get(spark, {}).values()}:
        _refresh_affected_views(spark, folder, TABLES)


def _refresh_views_after_commit(folder: str, tables: Collection[str]) -> None:
    for session_ref in _view_registry.keyrefs():
        if session := session_ref():
            _refresh_affected_views(session, folder, tables)


def _refresh_affected_views(
    spark: SparkSession, folder: str, tables: Collection[str]
) -> None:
    """Refresh the views over ``folder`` that are affected by changes to ``tables``.

    Reports read only tables declared in ``TABLES``, so a change to a job-owned table affects just that table's view.
    """
    affects_all = not TABLES.keys().isdisjoint(tables)
    views = _view_registry[spark].copy()
    definitions = {
        name: definition
        for name, (view_folder, definition) in views.items()
        if view_folder == folder
    }
    if stale_views := [name for name in definitions if affects_all or name in tables]:
        db = Database(spark, folder)
        run_concurrently(
            spark,
            (
                partial(_register_or_drop_view, db, name, definitions[name])
                for name in stale_views
            ),
        )


def _register_or_drop_view(db: Database, name: str, definition: ViewDefinition) -> None:
    try:
        register_live_view(db, name, definition)
    except KeyError:
        db.spark.catalog.dropTempView(name)
        del _view_registry[db.spark][name]


Database.after_commit.append(_refresh_views_after_commit)
