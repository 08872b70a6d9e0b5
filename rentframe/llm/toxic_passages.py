"""Detect toxic passages as the maximal-scoring segments of a text's word scores.

A word's score is the log-odds of it occurring in toxic versus clean text. In clean text, scores have negative drift,
and the number of segments that reach a score S by chance in n words is Poisson with mean K n exp(-lambda S)
(Karlin and Altschul, 1990). This extreme value distribution gives each passage a p-value adjusted for text length.
``toxicity_training`` fits the scores and the distribution.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    struct,
    transform,
)

from rentframe.llm.batches import map_texts
from rentframe.llm.corpus import doc_id

WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTHS = range(3, 9)
SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, score: double>>"
)

_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED = 40


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier segment with a lower starting total, or -1. These back-pointers keep the scan linear.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and sum of every maximal-scoring segment in linear time (Ruzzo and Tompa, 1999)."""
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    segments: list[_Segment] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        before = prefix_sums[position]
        after = prefix_sums[position + 1]
        lower_idx = len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx].total_before >= before:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].total_after >= after:
                break
            merged = segments[lower_idx]
            del segments[lower_idx:]
            start = merged.start
            before = merged.total_before
            lower_idx = merged.lower
        segments.append(_Segment(start, position + 1, before, after, lower_idx))
    return [
        (segment.start, segment.end, float(segment.total_after - segment.total_before))
        for segment in segments
    ]


class Lexicon:
    """Log-odds lookup for lowercase ``words``, falling back to the longest prefix in ``stems``, then to ``other``."""

    def __init__(
        self,
        words: Mapping[str, float],
        stems: Mapping[str, float],
        default_score: float,
    ):
        self.words = words
        self.stems = stems
        self.other = default_score
        self._seen: dict[str, float] = {}

    def score(self, word: str) -> float:
        """Return a word's log-odds, ignoring case."""
        word = word.lower()
        return (
            self.words[word]
            if word in self.words
            else self.stems.get(find_longest_stem(word, self.stems), self.other)
        )

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Return a text's word count and its maximal segments as code point spans with scores."""
        words = WORD_PATTERN.findall(text)
        scores = np.array(list(map(self._seen.get, words)), float)
        if len(self._seen) > _REMEMBERED_WORDS:
            self._seen.clear()
        for position in np.flatnonzero(np.isnan(scores)).tolist():
            scores[position] = score = self.score(words[position])
            if len(words[position]) <= _LONGEST_REMEMBERED:
                self._seen[words[position]] = score
        segments = find_maximal_segments(scores)
        spans = (
            [match.span() for match in WORD_PATTERN.finditer(text)] if segments else []
        )
        return len(words), [
            (spans[start][0], spans[end - 1][1], score)
            for start, end, score in segments
        ]


def find_longest_stem(word: str, stems: Mapping[str, float]) -> str | None:
    """Return the longest stem that is a prefix of ``word``, or None if there is no match."""
    for length in reversed(STEM_LENGTHS):
        if word[:length] in stems:
            return word[:length]
    return None


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution for clean text: ``rate`` segments per word, with scores exponential in ``decay``."""

    rate: float
    decay: float

    def surprise(self, scan: Column, segment: Column) -> Column:
        """Return -log(E), where E is the expected number of segments scoring this high in equally long clean text."""
        return self.decay * segment["score"] - log(self.rate * scan["n_words"])

    def evidence(self, scan: Column) -> Column:
        """Return a text's log-scaled sum statistic: log1p of the sum of its positive ``surprise`` values."""
        zero = lit(0.0)
        return log1p(
            aggregate(
                scan["segments"],
                zero,
                lambda acc, seg: acc + greatest(self.surprise(scan, seg), zero),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution in clean text, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def probability(self, scan: Column) -> Column:
        """Return the probability that a scanned text would be labelled toxic."""
        return 1 / (1 + exp(-self.intercept - self.slope * self.law.evidence(scan)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and statistically significant ``passages``.

    Each passage has zero-based ``start`` and ``end`` code point offsets, a summed log-odds ``score``, and a ``p_value``
    of at most ``significance``. Scoring uses the full text and no other columns. Null and empty texts have no passages
    and get the zero-evidence baseline score. Duplicate rows and rows with null IDs are preserved, empty input returns
    no rows, and no shuffle is required.
    """
    scan = col("scan")

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -expm1(-exp(-model.law.surprise(scan, segment)))
        )

    passages = F.filter(
        transform(scan["segments"], with_p_value),
        lambda seg: seg["p_value"] <= significance,
    )
    return docs.select(doc_id(), _scan_text(docs, model)).select(
        "doc_id", model.probability(scan).alias("score"), passages.alias("passages")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    scanned = docs.select(struct("*").alias("row"), _scan_text(docs, model))
    return scanned.where(model.probability(col("scan")) < threshold).select("row.*")


def _scan_text(docs: DataFrame, model: ToxicityModel) -> Column:
    return map_texts(docs.sparkSession, model.lexicon.scan, SCAN_SCHEMA).alias("scan")
