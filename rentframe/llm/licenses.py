"""Detect license texts and notices by aligning documents to templates with the patience diff algorithm.

Words that occur exactly once in both a passage and a template are anchors. The longest subsequence of anchors that is
in order on both sides is kept, and the process repeats in the gaps between them, where more words are unique. Coverage
is the fraction of a template's words that are matched, so reflowed, edited or commented-out copies are still detected.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from rentframe.llm.batches import map_texts
from rentframe.llm.corpus import doc_id
from rentframe.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = re.compile(r"\w+")
# Maximum length of a match, as a multiple of its template's word count.
MAX_SPAN_RATIO = 2

_MATCHES_TYPE = "array<struct<license: string, terms: string, start: long, end: long, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, its sorted distinct ``licenses``, and all ``matches`` ordered by position.

    Each match has a ``license``, its ``terms``, zero-based ``start`` and ``end`` code point offsets, and a ``coverage``
    of at least ``min_coverage``. Matching ignores case and punctuation. Overlaps are resolved by the highest score
    (matched words minus missing and inserted words), with ties going to the earlier template. Texts are never
    truncated. Null and empty texts have no matches, duplicate rows and null ids are preserved, and empty input returns
    no rows. No shuffle is required.
    """
    matches = map_texts(
        docs.sparkSession, LicenseScanner(templates, min_coverage), _MATCHES_TYPE
    )
    return docs.select(doc_id(), matches.alias("matches")).select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def patience_align(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text, template) position pairs matched by patience diff, increasing in both positions."""
    matched = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        # Extend each anchor over adjacent equal words, whether or not they are unique.
        while (
            tmpl_lo
            and text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_lo] == template[tmpl_lo]
        ):
            matched.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            tmpl_hi < len(template)
            and text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            matched.append((text_hi, tmpl_hi))
        if anchors := longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_lo, text_hi),
                _index_word_positions(template, tmpl_lo, tmpl_hi),
            )
        ):
            matched += anchors
            boundaries = [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in pairwise(boundaries)
            ]
    return sorted(matched)


def _index_word_positions(
    words: Sequence[str], start: int, stop: int
) -> dict[str, list[int]]:
    positions_by_word: dict[str, list[int]] = {}
    for position in range(start, stop):
        positions_by_word.setdefault(words[position], []).append(position)
    return positions_by_word


def _find_anchors(
    text: dict[str, list[int]], template: dict[str, list[int]]
) -> list[tuple[int, int]]:
    """Pair the positions of words unique on both sides, falling back to the rarest shared words, paired in order."""
    shared = [
        (positions, template[word])
        for word, positions in text.items()
        if word in template
    ]
    min_count = min(
        (len(text_pos) + len(tmpl_pos) for text_pos, tmpl_pos in shared), default=0
    )
    return sorted(
        pair
        for text_pos, tmpl_pos in shared
        if len(text_pos) + len(tmpl_pos) == min_count
        for pair in zip(text_pos, tmpl_pos)
    )


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


class _Match(NamedTuple):
    template: LicenseTemplate
    start: int
    stop: int
    coverage: float
    merit: int


class _CompiledTemplate:
    """A license template tokenized for matching."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self._template = template
        self._words = []
        self._phrases = []
        for segment_index, text in enumerate(re.split(r"[\[\]]", template.text)):
            start = len(self._words)
            self._words += map(str.lower, WORD_PATTERN.findall(text))
            if segment_index % 2:
                self._phrases.append(range(start, len(self._words)))
        self.counts = Counter(self._words)
        self.required_words = {
            self._words[position] for phrase in self._phrases for position in phrase
        }
        self.needed = max(1, math.ceil(min_coverage * len(self._words) - 1e-9))

    def matches(self, words: Sequence[str]) -> Iterator[_Match]:
        """Yield non-overlapping matches, trying windows in order of fewest missing words, then shortest length."""
        matched_mask = bytearray(len(words))
        for _, length, start in sorted(self._windows(words)):
            if matched_mask.find(1, start, start + length) >= 0:
                continue
            pairs = patience_align(words[start : start + length], self._words)
            if len(pairs) >= self.needed and self._has_phrases(pairs):
                match_start = start + pairs[0][0]
                match_stop = start + pairs[-1][0] + 1
                matched_mask[match_start:match_stop] = b"\1" * (
                    match_stop - match_start
                )
                n_missing = len(self._words) - len(pairs)
                n_inserted = match_stop - match_start - len(pairs)
                coverage = len(pairs) / len(self._words)
                yield _Match(
                    self._template,
                    match_start,
                    match_stop,
                    coverage,
                    len(pairs) - n_missing - n_inserted,
                )

    def _has_phrases(self, pairs: Sequence[tuple[int, int]]) -> bool:
        """Return whether every bracketed phrase is matched completely and contiguously."""
        offsets = {tmpl_pos: text_pos - tmpl_pos for text_pos, tmpl_pos in pairs}
        offsets_per_phrase = (
            {offsets.get(position) for position in phrase} for phrase in self._phrases
        )
        return all(
            len(phrase_offsets) == 1 and None not in phrase_offsets
            for phrase_offsets in offsets_per_phrase
        )

    def _windows(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (missing word count, length, start) for each window with enough template words, in any order."""
        hits = [position for position, word in enumerate(words) if word in self.counts]
        for hit_index, start in enumerate(hits):
            stop_index = bisect_left(
                hits, start + MAX_SPAN_RATIO * len(self._words), hit_index
            )
            if stop_index - hit_index < self.needed:
                continue
            remaining_counts, n_matched = dict(self.counts), 0
            for position in hits[hit_index:stop_index]:
                if remaining_counts[words[position]]:
                    remaining_counts[words[position]] -= 1
                    n_matched = n_matched + 1
                    length = position - start + 1
                    if n_matched >= self.needed:
                        yield len(self._words) - n_matched, length, start


class LicenseScanner:
    """Find license matches in a single text. Templates are prefiltered by word overlap before alignment."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if not 0 < min_coverage <= 1:
            raise ValueError(
                f"The least coverage lies above 0 and at most at 1, not at {min_coverage}."
            )
        self._wordings = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        vocabulary = sorted(
            {word for compiled in self._wordings for word in compiled.counts}
        )
        self._numbers = {word: index for index, word in enumerate(vocabulary)}
        counts = [
            [compiled.counts[word] for compiled in self._wordings]
            for word in vocabulary
        ]
        self._counts = np.array(counts, np.int64).reshape(
            len(vocabulary), len(templates)
        )
        self._needed = np.array([compiled.needed for compiled in self._wordings])

    def __call__(self, text: str) -> list[tuple]:
        words = list(map(str.lower, WORD_PATTERN.findall(text)))
        shared_words = self._numbers.keys() & words
        is_candidate = (
            self._counts[[self._numbers[word] for word in shared_words]].sum(axis=0)
            >= self._needed
        )
        candidates = (self._wordings[index] for index in np.flatnonzero(is_candidate))
        matches = [
            match
            for compiled in candidates
            if compiled.required_words <= shared_words
            for match in compiled.matches(words)
        ]
        if not matches:
            return []

        spans = [word.span() for word in WORD_PATTERN.finditer(text)]
        matched_mask = bytearray(len(words))
        selected = []
        for template, start, stop, coverage, _ in sorted(
            matches, key=lambda match: -match.merit
        ):
            if matched_mask.find(1, start, stop) < 0:
                matched_mask[start:stop] = b"\1" * (stop - start)
                selected.append(
                    (
                        template.license,
                        template.terms,
                        spans[start][0],
                        spans[stop - 1][1],
                        coverage,
                    )
                )
        return sorted(selected, key=lambda match: match[2])
