"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020), and lossless decoding.

Encoding repeatedly pops the best candidate merge from a priority queue. Dropout skips a candidate when a hash of the
seed, document, position and piece falls below a threshold. Each seed therefore gives different segmentations, while
results stay deterministic across task retries and partitionings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from rentframe.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    distribute_package,
)
from rentframe.llm.corpus import doc_id, resolve_tokenizer_path
from rentframe.llm.token_counts import apply_bpe_merges

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

_NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN, _ABSORBED = -1, -2
# Spans of up to this many characters are merged in vectorized batches, longer ones individually with a heap.
_WIDEST_ROW = 48
_CELLS_PER_TABLE = 1 << 17
_UINT64_MASK = 2**64 - 1


def encode_with_dropout(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, its token ``ids``, and whether they decode back to its text (``lossless``).

    A ``dropout`` of 0 matches SentencePiece's output, and 1 disables all merges. Use a different ``seed`` for each
    epoch. Out-of-vocabulary characters fall back to bytes, as does U+2581, which SentencePiece would turn into a
    space. Null and empty texts have no ids. Rows with the same text and the same (or null) ``doc_id`` get the same
    ids. Texts are never truncated, empty input returns no rows, and no shuffle is needed.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"The dropout is a probability, not {dropout}.")
    encode_batch = partial(_encode_and_verify, SentencePieceModel(model), dropout)
    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    encoded = map_text_batches(
        docs.sparkSession,
        encode_batch,
        "struct<ids: array<int>, lossless: boolean>",
        key,
    )
    return docs.select(doc_id(), encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_pieces(df: DataFrame, model: str) -> DataFrame:
    """Decode the ``ids`` column into the ``text`` column.

    A null array decodes to null. Null elements, control ids and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """
    distribute_package(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(SentencePieceModel(model))

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(ids)

    return df.withColumn("text", arrow_udf(decode, "string")("ids"))


def _encode_and_verify(
    model: SentencePieceModel, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    ids = model.encode(texts.to_pylist(), keys.to_numpy().view(np.uint64), dropout)
    return pa.StructArray.from_arrays(
        [ids, pc.equal(model.decode(ids), texts)], ["ids", "lossless"]
    )


def is_merge_dropped(
    dropout: float,
    key: int | np.ndarray,
    position: int | np.ndarray,
    piece_id: int | np.ndarray,
):
    """Return whether the merge into ``piece_id`` at ``position`` is dropped. Accepts integers or uint64 arrays."""
    # The constants come from the SplitMix64 generator.
    state = (key + (position << 24 | piece_id) * 0x9E3779B97F4A7C15) & _UINT64_MASK
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    state = (state ^ state >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return state >> 32 < round(dropout * 2**32)


class SentencePieceModel:
    """A lossless SentencePiece BPE model, with byte fallback and no normalization other than a leading space."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(
            model_proto=resolve_tokenizer_path(path).read_bytes()
        )
        self._size = len(processor)
        self._ids = {}
        self._scores = {}
        self._byte_ids = np.full(256, _UNKNOWN, np.int32)
        # All out-of-vocabulary ids map to an extra, empty entry at the end.
        self._spellings = [b""] * (self._size + 1)
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(self._size)))
        ):
            if processor.is_byte(piece_id):
                self._spellings[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[ord(self._spellings[piece_id])] = piece_id
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                self._spellings[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
                self._ids[piece.replace(SPACE_MARKER, " ")], self._scores[piece_id] = (
                    piece_id,
                    processor.get_score(piece_id),
                )
        probe = " A  ﬁ\t"
        if _UNKNOWN in self._byte_ids or processor.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                f"{path} normalizes texts or has no byte fallback, so it can't encode them losslessly."
            )
        if not self._ids.keys() >= set("".join(self._ids)):
            raise ValueError(
                f"{path} has pieces that merges of its characters can't reach."
            )

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text to token ids, using its key to seed the merge dropout."""
        prefixed = [f" {text}" if text else "" for text in texts]
        offsets = lengths_to_offsets(list(map(len, prefixed)))
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        symbols = self._character_ids[code_points]
        if len(symbols):
            self._merges.apply(symbols, offsets, keys, dropout)

        positions = np.flatnonzero(symbols != _ABSORBED)
        ids = symbols[positions]
        id_offsets = np.searchsorted(positions, offsets)
        unknown = np.flatnonzero(ids == _UNKNOWN)
        if len(unknown):
            unknown_chars = code_points[positions[unknown]]
            widths = np.ones(len(ids), np.int64)
            widths[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            ids = np.repeat(ids, widths)
            starts = lengths_to_offsets(widths)
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[concat_ranges(starts[unknown], widths[unknown])] = self._byte_ids[
                utf8_bytes
            ]
            id_offsets = starts[id_offsets]
        return pa.ListArray.from_arrays(id_offsets, ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(self._size).to_numpy()
        pieces = self._spelling_array.take(
            np.where((flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self._spellings, pa.binary())

    @cached_property
    def _character_ids(self) -> np.ndarray:
        table = np.full(0x110000, _UNKNOWN, np.int32)
        for piece, piece_id in self._ids.items():
            if len(piece) == 1:
                table[ord(piece)] = piece_id
        return table

    @cached_property
    def _merges(self) -> _MergeTable:
        return _MergeTable(self._ids, self._scores)


class _MergeTable:
    """Lookup table of all BPE merges, ranked by the score of the merged piece."""

    def __init__(self, ids: dict[str, int], scores: dict[int, float]):
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._by_pair = {
            (ids[piece[:split]], ids[piece[split:]]): (
                rank_by_score[scores[piece_id]],
                piece_id,
            )
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # Also index every character pair that is adjacent in some piece. No merge can cross any other pair.
        all_pairs = {
            (ids[a], ids[b]): (_NO_MERGE, 0)
            for piece in ids
            for a, b in pairwise(piece)
        } | self._by_pair
        self._index = pd.Index(
            [left << 32 | right for left, right in all_pairs], np.int64
        )
        self._rank, self._merged = np.array(
            [*all_pairs.values(), (_NO_MERGE, 0)], np.int32
        ).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        """Merge the symbols of a batch of texts in place. The right symbol of each merge becomes ``_ABSORBED``."""
        pairs = self._find(symbols[:-1], symbols[1:]).astype(np.int32)
        is_start = np.concatenate(([True], pairs < 0, [True]))
        is_start[offsets] = True
        for width, starts in _batch_spans_by_width(np.flatnonzero(is_start)):
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            positions = (starts - offsets[text_idx]).astype(np.uint64)
            indices = starts[:, None] + np.arange(width)
            if width <= _WIDEST_ROW:
                symbols[indices] = self._merge_rows(
                    symbols[indices],
                    pairs[indices[:, :-1]],
                    keys[text_idx],
                    positions,
                    dropout,
                )
            else:
                for span, key, position in zip(
                    indices, keys[text_idx].tolist(), positions.tolist(), strict=True
                ):
                    symbols[span] = self._merge_run(
                        symbols[span].tolist(), key, position, dropout
                    )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's table index. A missing pair gets -1, which selects the trailing no-merge sentinel."""
        return self._index.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_run(
        self, symbols: list, key: int, position: int, dropout: float
    ) -> list[int]:
        apply_bpe_merges(
            symbols,
            self._by_pair,
            lambda left, piece_id: is_merge_dropped(
                dropout, key, position + left, piece_id
            ),
        )
        return [_ABSORBED if symbol is None else symbol for symbol in symbols]

    def _merge_rows(
        self,
        spans: np.ndarray,
        pairs: np.ndarray,
        keys: np.ndarray,
        positions: np.ndarray,
        dropout: float,
    ) -> np.ndarray:
        """Vectorized ``_merge_run`` for spans of equal width. Each iteration pops every span's best candidate merge.

        Each span's symbols form a linked list. An ``_UNKNOWN`` sentinel after each span stops merges at both ends.
        """
        num_spans, width = len(spans), spans.shape[1] + 1
        symbols = np.full((num_spans, width), _UNKNOWN, np.int32)
        entries = np.full((num_spans, width), -1, np.int32)
        symbols[:, :-1], entries[:, :-2] = spans, pairs
        symbols = symbols.ravel()
        entries = entries.ravel()
        ranks = self._rank[entries]
        next_idx = np.arange(1, symbols.size + 1)
        prev_idx = np.arange(-1, symbols.size - 1)
        rows = np.arange(num_spans)
        while len(rows):
            column = ranks.reshape(num_spans, width).take(rows, axis=0).argmin(axis=1)
            active = np.flatnonzero(ranks[rows * width + column] != _NO_MERGE)
            rows, column = rows[active], column[active]
            left = rows * width + column
            ranks[left] = _NO_MERGE
            piece_ids = self._merged[entries[left]]
            dropped = is_merge_dropped(
                dropout,
                keys[rows],
                positions[rows] + column.view(np.uint64),
                piece_ids.astype(np.uint64),
            )

            left = left[~dropped]
            piece_ids = piece_ids[~dropped]
            previous, right = prev_idx[left], next_idx[left]
            following = next_idx[right]
            symbols[left], symbols[right], ranks[right] = (
                piece_ids,
                _ABSORBED,
                _NO_MERGE,
            )
            next_idx[left], prev_idx[following] = following, left
            changed = np.concatenate((previous, left))
            new_entries = self._find(
                symbols[changed], np.concatenate((piece_ids, symbols[following]))
            )
            entries[changed], ranks[changed] = new_entries, self._rank[new_entries]
        return symbols.reshape(num_spans, width)[:, :-1]


def _batch_spans_by_width(offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(width, starts)`` for spans of width 2 or more, in batches with a bounded number of characters."""
    widths = np.diff(offsets)
    for width in np.flatnonzero(np.bincount(widths)[2:]) + 2:
        starts = offsets[np.flatnonzero(widths == width)]
        batch_size = max(1, _CELLS_PER_TABLE // width)
        for batch_start in range(0, len(starts), batch_size):
            yield width, starts[batch_start : batch_start + batch_size]
