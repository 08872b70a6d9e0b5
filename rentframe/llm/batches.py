"""Apply Python functions to batches of text with bounded memory usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rentframe.sources.files import Location
from rentframe.sources.scratch import new_scratch_path

# Target bytes of text per Python call, regardless of Spark's batch size. A single larger text is never split.
SLICE_BYTES = 4 << 20

_supplied, _supplying = WeakSet(), Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it doesn't have to be installed on them."""
    package_dir = Path(__file__).parents[1]
    with _supplying:
        if spark.sparkContext not in _supplied and package_dir.is_dir():
            archive = Location(
                spark, f"{new_scratch_path(spark, 'library')}/rentframe-modules.zip"
            )
            archive.publish(_zip_package(package_dir))
            spark.sparkContext.addPyFile(archive.uri)
            _supplied.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def map_text_batches(
    spark: SparkSession, work: Callable[..., pa.Array], result_type: str, *more: Column
) -> Column:
    """Apply ``work`` as a vectorized Arrow UDF to the ``text`` column and any extra columns in ``more``.

    ``work`` is broadcast, so each Python worker deserializes it once and reuses its caches across tasks. It should
    hold only a model or a vocabulary, never state that grows with the corpus.
    """
    distribute_package(spark)
    broadcast_func = spark.sparkContext.broadcast(work)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else [batch]
            for row_slice in iter_batch_slices(columns[0]):
                yield broadcast_func.value(*(column[row_slice] for column in columns))
                # Arrow's allocator would otherwise retain the slice's working memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, result_type)(sanitized_text(), *more)


def map_texts(
    spark: SparkSession, work: Callable[..., object], result_type: str, *more: Column
) -> Column:
    """Apply ``work`` to one text at a time. This is the row-wise variant of ``map_text_batches``."""
    return map_text_batches(
        spark,
        _RowwiseMapper(work, to_arrow_type(DataType.fromDDL(result_type))),
        result_type,
        *more,
    )


class _RowwiseMapper:
    def __init__(self, work: Callable[..., object], result_type: pa.DataType):
        self._work, self._result_type = work, result_type

    def __call__(self, *columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self._work, *(column.to_pylist() for column in columns))),
            self._result_type,
        )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``SLICE_BYTES`` of text or a single oversized text."""
    _, offsets = get_data_and_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and its offsets rebased to 0."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    offset_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
