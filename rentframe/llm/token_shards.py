"""Store a tokenized corpus as wavelet matrices, which serve as both storage and index.

Each shard is a single-row, Zstandard-compressed Parquet file of consecutive whole documents. It contains their IDs
and lengths, plus the bit planes and rank tables of their tokens. Files are written through Spark, so any storage
backend works and task retries do not create duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentframe.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    iter_batch_slices,
    distribute_package,
    sanitized_text,
)
from rentframe.llm.corpus import doc_id
from rentframe.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from rentframe.llm.wavelet import BitPlane, WaveletMatrix
from rentframe.operators.windows import SplitWindow, running_sum, skew_sample
from rentframe.sources.scratch import pin, pin_counted

SHARD_SCHEMA = (
    "shard long, first_doc long, last_doc long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "planes array<binary>, ranks array<binary>"
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> TokenShards:
    """Tokenize each full text, append ``end_id``, and write shards to a new directory in ascending ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens``, which bounds task memory, but even very long documents are
    never split. Null and empty texts are encoded as just ``end_id``. All rows are stored, including duplicates: null
    IDs sort first, and ties are broken by text hash. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    encoder = spark.sparkContext.broadcast(DocumentEncoder(tokenizer_path, end_id))
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard_docs in enumerate(
            _group_into_shards(batches, encoder.value, shard_tokens), first_shard_id
        ):
            yield pa.RecordBatch.from_pylist(
                [_build_shard_row(shard_id, *shard_docs)], schema
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": "1",
        "parquet.enable.dictionary": "false",
    }
    sorted_docs.mapInArrow(build_shards, SHARD_SCHEMA).write.options(**options).parquet(
        path
    )
    return TokenShards(spark, path)


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[tuple[list, list]]:
    """Yield the document IDs and per-document token IDs for each shard."""
    doc_ids, tokens, n_tokens = [], [], 0
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        token_ids, offsets = encoder(rows["text"])
        for document_id, doc_tokens in zip(
            rows["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        ):
            doc_ids.append(document_id)
            tokens.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= shard_tokens:
                yield doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, tokens


def _build_shard_row(shard_id: int, doc_ids: list, tokens: list) -> dict:
    planes = WaveletMatrix.of(np.concatenate(tokens)).planes
    return {
        "shard": shard_id,
        "first_doc": next(
            (document_id for document_id in doc_ids if document_id is not None), None
        ),
        "last_doc": doc_ids[-1],
        "n_tokens": sum(map(len, tokens)),
        "doc_ids": doc_ids,
        "doc_lengths": list(map(len, tokens)),
        "planes": [plane.bits for plane in planes],
        "ranks": [plane.ranks for plane in planes],
    }


@dataclass(frozen=True)
class _Shard:
    number: int
    doc_ids: pa.Array
    edges: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Shard:
        length = row["n_tokens"].as_py()
        planes = [
            BitPlane(*plane, length)
            for plane in zip(row["planes"].as_py(), row["ranks"].as_py(), strict=True)
        ]
        offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        return cls(
            row["shard"].as_py(),
            row["doc_ids"].values,
            offsets,
            WaveletMatrix(planes, length),
        )


class TokenShards:
    """Reader for a directory of token shards. Queries use only the shard files and process one shard at a time."""

    def __init__(self, spark: SparkSession, path: str):
        distribute_package(spark)
        self._files = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``shard``, in-shard ``offset`` and ``ids`` packed as ``TOKEN_ID_DTYPE``."""

        def decode_shard(shard: _Shard) -> Iterator[list]:
            token_ids = build_binary_array(
                shard.matrix.decode().astype(TOKEN_ID_DTYPE), shard.edges
            )
            yield [
                shard.doc_ids,
                np.full(len(token_ids), shard.number),
                shard.edges[:-1],
                token_ids,
            ]

        return _map_shards(
            self._files,
            decode_shard,
            "doc_id long, shard long, offset long, ids binary",
        )

    def with_start(self, df: DataFrame) -> DataFrame:
        """Add ``start``, the corpus-wide token offset for each row's ``shard`` and ``offset``."""
        sizes, n_shards = pin_counted(self._files.select("shard", "n_tokens"))
        ends = SplitWindow(skew_sample(sizes, n_shards), [], ["shard"]).scan(
            sizes, ends=running_sum("n_tokens")
        )
        starts = pin(ends.selectExpr("shard", "ends - n_tokens AS start"))
        return df.join(starts, "shard").withColumn(
            "start", col("start") + col("offset")
        )

    def tokens_at(self, locations: Sequence[tuple[int, int]]) -> DataFrame:
        """Look up the ``token`` at each (``doc_id``, ``position``) pair, omitting locations that don't exist.

        Shards outside the requested ``doc_id`` range are pruned using Parquet statistics.
        """
        positions_by_doc: dict[int, list[int]] = {}
        for document_id, position in locations:
            positions_by_doc.setdefault(document_id, []).append(position)

        def lookup_tokens(shard: _Shard) -> Iterator[list]:
            matches = [
                (row, pos)
                for row, document_id in enumerate(shard.doc_ids.to_pylist())
                for pos in positions_by_doc.get(document_id, ())
            ]
            lengths = np.diff(shard.edges)
            rows, positions = (
                np.array(
                    [(row, pos) for row, pos in matches if 0 <= pos < lengths[row]], int
                )
                .reshape(-1, 2)
                .T
            )
            yield [
                shard.doc_ids.take(rows),
                positions,
                shard.matrix.access(shard.edges[rows] + positions),
            ]

        in_range = (col("last_doc") >= min(positions_by_doc, default=0)) & (
            col("first_doc") <= max(positions_by_doc, default=0)
        )
        return _map_shards(
            self._files.where(in_range),
            lookup_tokens,
            "doc_id long, position long, token long",
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` and ``n_documents`` for each requested ``token`` that occurs in the corpus."""

        def count_in_shard(shard: _Shard) -> Iterator[list]:
            for token in set(tokens):
                counts_per_doc = np.diff(shard.matrix.rank(token, shard.edges))
                yield [
                    [token],
                    [counts_per_doc.sum()],
                    [np.count_nonzero(counts_per_doc)],
                ]

        counts = _map_shards(
            self._files,
            count_in_shard,
            "token long, n_occurrences long, n_documents long",
        ).where("n_documents > 0")
        return counts.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in ("n_occurrences", "n_documents"))
        )

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Return the ``doc_id`` and ``position`` of every match of a token ID sequence within a document.

        Each shard locates the phrase's rarest token and reads only the tokens around those positions.
        """
        if not phrase:
            raise ValueError("A phrase has at least one token.")

        def find_in_shard(shard: _Shard) -> Iterator[list]:
            rarest_idx = int(
                np.argmin(
                    [shard.matrix.rank(token, shard.edges[-1:]) for token in phrase]
                )
            )
            for positions in shard.matrix.occurrences(phrase[rarest_idx]):
                rows = np.searchsorted(shard.edges, positions, "right") - 1
                starts = positions - rarest_idx
                is_match = (starts >= shard.edges[rows]) & (
                    starts + len(phrase) <= shard.edges[rows + 1]
                )
                for idx, token in enumerate(phrase):
                    if idx != rarest_idx:
                        is_match[is_match] = (
                            shard.matrix.access(starts[is_match] + idx) == token
                        )
                yield [
                    shard.doc_ids.take(rows[is_match]),
                    (starts - shard.edges[rows])[is_match],
                ]

        return _map_shards(self._files, find_in_shard, "doc_id long, position long")


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[_Shard], Iterator[list]], schema_ddl: str
) -> DataFrame:
    """Apply ``shard_fn`` to each shard. It must yield batches as lists of column arrays matching ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            for arrays in shard_fn(_Shard.of(row)):
                yield pa.record_batch(arrays, schema=schema)

    return shards.mapInArrow(map_partition, schema_ddl)
