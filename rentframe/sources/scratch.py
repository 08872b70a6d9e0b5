"""Intermediate tables materialized in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from rentframe.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_scratch_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the checkpoint directory that doesn't exist yet and is deleted on application exit."""
    return f"{_create_temporary_folder(spark, prefix).uri}/files"


def _create_temporary_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{get_checkpoint_dir(spark)}/rentframe", prefix)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so that long-running jobs don't accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_scope.reset, _scratch_scope.set(cleanup))
        yield


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and return that table.

    This truncates the lineage and gives the planner accurate size statistics, so that later joins
    broadcast the table only if it is small. The table lasts until it is dropped, or until its ``scratch_scope`` or the
    application exits.
    """
    spark = rows.sparkSession
    folder = _create_temporary_folder(spark, "pinned")
    if cleanup := _scratch_scope.get():
        cleanup.callback(folder.remove)
    path = f"{folder.uri}/rows"
    rows.write.parquet(path)
    scratch_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_folders[scratch_df] = folder
    return scratch_df


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(pin, build_df())


def drop_scratch_table(scratch_df: DataFrame) -> None:
    """Delete a scratch table returned by ``pin``. It must not be read afterwards."""
    _scratch_folders.pop(scratch_df).remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the table with aggregate metrics observed in the same pass."""
    observation = Observation()
    scratch_df = pin(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return scratch_df, observation.get


def pin_counted(rows: DataFrame, where: Column | None = None) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table with its row count, counting only rows matching ``where`` if given."""
    scratch_df, metrics = materialize_with_metrics(
        rows, count=count("*") if where is None else count_if(where)
    )
    return scratch_df, metrics["count"]
