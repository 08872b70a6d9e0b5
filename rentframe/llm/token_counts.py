"""Count BPE tokens without materializing them: a word's token count is its symbol count minus its merge count."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from rentframe.llm.batches import lengths_to_offsets, map_text_batches
from rentframe.llm.corpus import doc_id
from rentframe.llm.tokenizing import ChunkedTokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 text size ``n_bytes`` and token count ``n_tokens``.

    ``tokenizer_path`` points to a byte-level BPE file for the ``tokenizers`` library, and counts match the library's:
    no special tokens are added, and a literal special token in a text counts as one. Null and empty texts have zero
    bytes and tokens. Counting is O(n log n) in word length. Duplicate rows and rows with null IDs are preserved, empty
    input returns no rows, and no shuffle is required.
    """
    return docs.select(
        doc_id(),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        map_text_batches(docs.sparkSession, TokenCounter(tokenizer_path), "long").alias(
            "n_tokens"
        ),
    )


def apply_bpe_merges(
    symbols: list,
    merges: Mapping[tuple, tuple],
    skip_fn: Callable[[int, int], bool] | None = None,
) -> int:
    """Apply all BPE merges in place, lowest rank first and leftmost on ties, and return the number of merges.

    ``merges`` maps a pair to its rank and merged symbol. Symbols are tracked in a linked list and candidates in a heap
    with lazy deletion of stale entries. Each merge overwrites the left symbol in ``symbols`` and sets the right one to
    None. ``skip_fn`` receives a candidate's position and merged symbol, and returns True to skip it.
    """
    size, lookup = len(symbols), merges.get
    next_indices = list(range(1, size + 1))
    prev_indices = list(range(-1, size))
    heap = [
        (merge[0], left, merge)
        for left, merge in enumerate(map(lookup, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, merge = heappop(heap)
        right = next_indices[left]
        if (
            right == size
            or lookup((symbols[left], symbols[right])) is not merge
            or (skip_fn and skip_fn(left, merge[1]))
        ):
            continue
        merged = symbols[left] = merge[1]
        symbols[right] = None
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        n_merges += 1
        if prev_idx >= 0 and (merge := lookup((symbols[prev_idx], merged))):
            heappush(heap, (merge[0], prev_idx, merge))
        if next_idx < size and (merge := lookup((merged, symbols[next_idx]))):
            heappush(heap, (merge[0], left, merge))
    return n_merges


class TokenCounter:
    """Counts tokens per text, using the normalizer and pre-tokenizer defined in the tokenizer file."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = ChunkedTokenizer(tokenizer_path)
        definition = json.loads(self._tokenizer.definition)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
            definition["pre_tokenizer"]
        ):
            raise ValueError(f"{tokenizer_path} is no byte-level BPE tokenizer.")
        options = [
            model.get(name)
            for name in ("dropout", "ignore_merges", "continuing_subword_prefix")
        ]
        options += [
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word", "normalized")
        ]
        if any(options):
            raise ValueError(
                f"{tokenizer_path} has options under which the merges alone don't give the count."
            )
        self._word_end = model.get("end_of_word_suffix") or ""
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def __call__(self, texts: pa.Array) -> pa.Array:
        counts, offsets = self._tokenizer.map_chunks(texts, self._count, pa.int64())
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    @cached_property
    def _merges(self) -> dict[tuple[str, str], tuple[int, str]]:
        merge_rules = json.loads(self._tokenizer.definition)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in merge_rules
        )
        return {
            (left, right): (rank, left + right)
            for rank, (left, right) in enumerate(pairs)
        }

    def _count(self, chunks: Sequence[str]) -> Iterator[int]:
        normalizer = self._tokenizer.library.normalizer
        pre_tokenizer = self._tokenizer.library.pre_tokenizer
        for chunk in chunks:
            text_parts = self._special.split(chunk)
            count = len(text_parts) - 1
            for part in text_parts:
                for word, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                ):
                    symbols = [*word[:-1], word[-1] + self._word_end]
                    count += len(symbols) - apply_bpe_merges(symbols, self._merges)
            yield count
