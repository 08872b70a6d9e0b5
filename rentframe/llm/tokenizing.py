"""Encode full texts to the same token IDs as the ``tokenizers`` library, several times faster.

BPE tokenizers split text into words before applying merges, and most words repeat. Texts are therefore split into
chunks at pre-tokenizer boundaries, so that a worker processes each distinct chunk once and caches the result.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentframe.llm.batches import build_binary_array, get_data_and_offsets
from rentframe.llm.corpus import resolve_tokenizer_path

# Binary columns store token IDs as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_BYTES = 64 << 20
_CHUNK_BATCH_SIZE = 256
# Separator chunk whose tokens never appear in an alphabetic word.
_CHUNK_SENTINEL = " ~"

# Normalizers and pre-tokenizers known to respect every boundary that `split_into_chunks` produces.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Split between bytes that share a flag bit: 1 for visible ASCII before whitespace, 2 for a letter before punctuation.
_BEFORE_SPLIT_FLAGS = bytes(
    (0x21 <= byte <= 0x7E) + 2 * bytes([byte]).isalpha() for byte in range(256)
)
_AFTER_SPLIT_FLAGS = bytes(
    (byte in b" \n") + 2 * (byte in b".,;:!?#*$%&") for byte in range(256)
)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts in order, and the offsets that delimit each text's chunks."""
    data, offsets = get_data_and_offsets(texts)
    before, after = (
        np.frombuffer(data.tobytes().translate(flags), np.uint8)
        for flags in (_BEFORE_SPLIT_FLAGS, _AFTER_SPLIT_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before[:-1] & after[1:]
    # Two-byte characters from U+00C0 up are never whitespace, so a space or newline after one also starts a word.
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (after[2:] == 1)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkedTokenizer:
    """Tokenizer wrapper with a bounded cache of per-chunk results.

    The tokenizer file is read at construction and serialized with the object. If the tokenizer isn't known to split
    at chunk boundaries, each text is treated as a single chunk, which is slower but still exact.
    """

    def __init__(self, tokenizer_path: str):
        self.definition = resolve_tokenizer_path(tokenizer_path).read_text(
            encoding="utf-8"
        )
        self.may_cut = _supports_chunking(json.loads(self.definition))
        self._known: pa.RecordBatch | None = None

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``Tokenizer``, without truncation or padding. Single-threaded because a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def map_chunks(
        self,
        texts: pa.Array,
        compute_fn: Callable[[Sequence[str]], Iterable],
        result_type: pa.DataType,
    ) -> tuple[pa.Array, np.ndarray]:
        """Return per-chunk results in order, and the text offsets. ``compute_fn`` receives only cache misses."""
        chunks, offsets = (
            split_into_chunks(texts)
            if self.may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = chunks.dictionary_encode()
        distinct = dict_encoded.dictionary
        schema = pa.schema({"chunk": distinct.type, "value": result_type})

        # Arrow arrays fit four times as many chunks as a dict in the same memory, with equally fast lookups.
        cache = self._known or pa.RecordBatch.from_pylist([], schema)
        hits = cache.filter(pc.is_in(cache["chunk"], distinct))
        misses = distinct.filter(pc.invert(pc.is_in(distinct, hits["chunk"])))
        values = list(compute_fn(misses.to_numpy(zero_copy_only=False).tolist()))
        computed = pa.record_batch([misses, values], schema=schema)
        results = pa.concat_batches([hits, computed])
        self._known = (
            pa.concat_batches([cache, computed])
            if cache.nbytes < CACHE_BYTES
            else results
        )
        return (
            results["value"]
            .take(pc.index_in(distinct, results["chunk"]))
            .take(dict_encoded.indices),
            offsets,
        )


class DocumentEncoder:
    """Encodes texts as token IDs and appends ``end_id`` to each text. No other special tokens are added."""

    def __init__(self, tokenizer_path: str, end_id: int):
        self._tokenizer = ChunkedTokenizer(tokenizer_path)
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the offsets that delimit each text."""
        encoded_chunks, text_offsets = self._tokenizer.map_chunks(
            texts, self._encode, pa.binary()
        )
        data, chunk_offsets = get_data_and_offsets(encoded_chunks)
        offsets = chunk_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize
        token_ids = np.insert(data.view(np.uint32), offsets[1:], self._end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return token_ids, offsets + np.arange(len(offsets))

    def _encode(self, chunks: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = chunks[start : start + _CHUNK_BATCH_SIZE]
            encoded_words = self._encode_words(batch) if self._tokenizer.may_cut else {}
            yield from (encoded_words.get(chunk) or self._ids(chunk) for chunk in batch)

    def _encode_words(self, chunks: Sequence[str]) -> dict[str, bytes]:
        """Encode whitespace-prefixed alphabetic chunks. One sentinel-delimited call costs half as much as many."""
        words = [chunk for chunk in chunks if chunk[0] in " \n" and chunk[1:].isalpha()]
        parts = self._ids(_CHUNK_SENTINEL.join(words)).split(self._ids(_CHUNK_SENTINEL))
        return dict(zip(words, parts, strict=True)) if len(parts) == len(words) else {}

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.library.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def _supports_chunking(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    added_tokens = definition["added_tokens"]
    added_chunks, _ = split_into_chunks(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and pre_tokenizer is not None
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] in _WORD_SPLITTERS
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(added_chunks) == len(added_tokens)
    )
