"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

pieces = split_into_pieces(docs, "tokenizer.json", end_id=0, capacity=2048)
sequences = assemble_sequences(pack_pieces(pieces, capacity=2048))
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rentframe.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    distribute_package,
)
from rentframe.llm.corpus import doc_id
from rentframe.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from rentframe.sources.scratch import pin_counted


class BestFitBins:
    """Equal-capacity bins, with a segment tree that finds the best fit in logarithmic time.

    Leaf ``r`` is set if some bin has a remaining capacity of exactly ``r``, and an inner node if any leaf below it is.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = bytearray(2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin it fits in, or to a new bin. Return the bin id and the item's offset."""
        remaining = self._tightest(length)
        if remaining is None:
            bin_id, remaining = self._opened, self._capacity
            self._opened += 1
        else:
            bin_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self._capacity - remaining

    def _tightest(self, length: int) -> int | None:
        """Find the first set leaf >= ``length``: ascend to the nearest set subtree on the right, then descend left."""
        tree, node = self._tree, self._leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not tree[2 * node])
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._tree
        node = self._leaves + remaining
        is_set = bool(self._with_room[remaining])
        while node and tree[node] != is_set:
            tree[node] = is_set
            node, is_set = node >> 1, is_set or tree[node ^ 1]


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and ``ids`` as
    little-endian uint32. A null or empty text yields one piece containing only the end id. Rows with a null or
    duplicate ``doc_id`` are split like any other, and empty input returns no pieces.
    """
    split_batch = partial(
        _encode_and_split, DocumentEncoder(tokenizer, end_id), capacity
    )
    pieces = posexplode(
        map_text_batches(docs.sparkSession, split_batch, "array<binary>")
    )
    return docs.select(doc_id(), pieces.alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def _encode_and_split(
    encode: DocumentEncoder, capacity: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encode(texts)
    piece_counts = -(-np.diff(offsets) // capacity)
    starts = np.repeat(offsets[:-1], piece_counts) + capacity * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(piece_counts),
        build_binary_array(ids, np.append(starts, len(ids))),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_pool: int = 1 << 16
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing any columns with those names.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are passed through.
    Pieces are hash-partitioned by id into pools of about ``pieces_per_pool``, so every pool has the corpus's length
    distribution regardless of skew in source or text, and packing is nearly as tight as a global pass. Spark sorts
    each pool by descending length, breaking ties by id, and a task streams through it with only its open bins in
    memory. Duplicate rows are packed separately.
    """
    distribute_package(pieces.sparkSession)
    pieces, num_pieces = pin_counted(pieces.drop("sequence_id", "offset"))
    num_pools = max(1, -(-num_pieces // pieces_per_pool))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, bins = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            lengths = batch["row"].field("length").to_pylist()
            for row_idx, (pool, length) in enumerate(
                zip(batch["pool"].to_pylist(), lengths, strict=True)
            ):
                if not length or not 0 < length <= capacity:
                    raise ValueError(
                        f"A piece has the length {length}; it must be from 1 to {capacity}."
                    )
                if pool != current_pool:
                    current_pool, bins = pool, BestFitBins(capacity)
                bin_id, offset = bins.place(length)
                assignments[:, row_idx] = bin_id * num_pools + pool, offset
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    pool = pmod(xxhash64("doc_id", "piece"), lit(num_pools))
    schema = (
        StructType()
        .add("row", pieces.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        pieces.select(pool.alias("pool"), struct("*").alias("row"))
        .repartition(num_pools, "pool")
        .sortWithinPartitions("pool", desc("row.length"), "row.doc_id", "row.piece")
        .mapInArrow(pack_partition, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces.

    The offsets mark the boundaries for attention masking. The number of pieces per sequence is bounded by its capacity.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
