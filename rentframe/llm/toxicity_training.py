"""Train the ``toxic_passages`` model on labelled documents.

Log-odds are estimated from counts with Dirichlet priors. If a word's stem is a toxicity marker, its prior is centred
on the stem's estimate, which also covers unseen inflections; otherwise it is centred on the corpus base rate. Words
with no significant signal share a default score. The null distribution and calibration curve use out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce
from operator import add
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    substring,
    when,
    xxhash64,
)

from rentframe.llm.batches import map_texts, sanitized_text
from rentframe.llm.corpus import doc_id, sample_by_hash
from rentframe.llm.toxic_passages import (
    SCAN_SCHEMA,
    STEM_LENGTHS,
    WORD_PATTERN,
    ExtremeValueDistribution,
    Lexicon,
    ToxicityModel,
    find_longest_stem,
)
from rentframe.sources.scratch import pin, scratch_scope

NUM_FOLDS = 4
# Weight of each word's Dirichlet prior, as a document pseudo-count.
PRIOR_WEIGHT = 1.0
# Cap on the document count a word contributes to its stems, so that no single word dominates a stem's estimate.
STEM_WEIGHT = 3.0
# Odds ratio that topic or language alone can give any word. A toxicity marker must significantly exceed it.
BACKGROUND_ODDS = 2.0
# Minimum observed odds ratio for a toxicity marker.
MARKER_ODDS = 5.0
# Minimum penalty for ordinary words, since segments only stay local when scores have negative drift.
MIN_NEGATIVE_DRIFT = 0.01

_SIGNATURE_SIZE, _SHARED_BY_COPIES = 8, 3
_HASH_MULTIPLIERS = np.array(
    [pow(0x9E3779B97F4A7C15, power + 1, 2**64) for power in range(_SIGNATURE_SIZE)],
    np.uint64,
)
# Split i holds out fold i. The last split trains on all folds.
_TRAINING_SPLITS = range(NUM_FOLDS + 1)
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("toxic", "clean") for fold in range(NUM_FOLDS)
]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, max_terms: int = 100_000
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a (``doc_id``, ``toxic``) row in ``labels``.

    Uses at most ``max_rows`` labels, sampled by ID hash, and keeps at most ``max_terms`` words and ``max_terms`` stems.
    Null IDs and null labels are ignored, conflicting labels resolve to toxic, and examples are deduplicated by ID.
    Exact and near-duplicate texts share the weight of one document. If there are no toxic examples, the model flags
    nothing as toxic.
    """
    with scratch_scope():
        examples = _build_training_examples(docs, labels, max_rows)
        *fold_lexicons, lexicon = _fit_lexicons(examples, max_terms)
        scan = map_texts(
            docs.sparkSession,
            partial(_scan_out_of_fold, fold_lexicons),
            SCAN_SCHEMA,
            col("fold"),
        )
        scans = pin(examples.select("toxic", "weight", scan.alias("scan")))
        null_dist = _fit_null_distribution(scans.where("NOT toxic"))
        bins = scans.groupBy(
            F.round(null_dist.evidence(col("scan")), 2), col("toxic").cast("double")
        ).sum("weight")
        return ToxicityModel(
            lexicon, null_dist, *_fit_calibration_curve(sorted(bins.collect()))
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Build examples with ``text``, ``toxic``, ``fold`` and ``weight``. ``max_rows`` bounds the broadcast size."""
    spark = docs.sparkSession
    valid_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    (n_docs,) = valid_labels.agg(approx_count_distinct("doc_id")).first()
    sampled = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        n_docs,
        max_rows,
    )
    labelled = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled), "doc_id")
        .select("doc_id", sanitized_text(), "toxic")
    )
    repartitioned = labelled.repartition(
        spark.sparkContext.defaultParallelism, "doc_id"
    )
    texts = pin(
        repartitioned.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    # Near-duplicates must share several MinHash values, since a single match may come from boilerplate.
    hashes = texts.select(
        "doc_id", posexplode(map_texts(spark, _minhash_signature, "array<long>"))
    )
    bucket_sizes = hashes.select(
        "doc_id", F.count("*").over(Window.partitionBy("pos", "col")).alias("sharers")
    )
    n_copies = sort_array(collect_list("sharers"), asc=False)[_SHARED_BY_COPIES - 1]
    weights = pin(bucket_sizes.groupBy("doc_id").agg((1 / n_copies).alias("weight")))
    return texts.join(broadcast(weights), "doc_id").withColumn(
        "fold", pmod(xxhash64("text"), lit(NUM_FOLDS))
    )


def _minhash_signature(text: str) -> list[int]:
    """Compute the MinHash signature of a text's word bigrams."""
    hashes = np.array([0, *map(crc32, text.lower().encode().split()), 0], np.uint64)
    return (
        (_HASH_MULTIPLIERS[:, None] * (hashes[:-1] << 32 | hashes[1:]))
        .min(axis=1)
        .view(np.int64)
        .tolist()
    )


def _distinct_words(text: str) -> list[str]:
    return list(set(map(str.lower, WORD_PATTERN.findall(text))))


def _scan_out_of_fold(lexicons: Sequence[Lexicon], text: str, fold: int) -> tuple:
    return lexicons[fold].scan(text)


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon per training split. Words count once per document, so spam can't inflate their counts."""
    word = explode(map_texts(examples.sparkSession, _distinct_words, "array<string>"))
    count_idx = col("fold") + when(col("toxic"), 0).otherwise(NUM_FOLDS)
    count_aggs = (
        F.sum(when(count_idx == idx, col("weight")).otherwise(0.0)).alias(name)
        for idx, name in enumerate(_COUNT_COLUMNS)
    )
    words = pin(examples.withColumn("term", word).groupBy("term").agg(*count_aggs))
    totals = (
        words.agg(
            F.count("*").alias("terms"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .fillna(0)
        .first()
    )

    toxic, clean = _counts(words, NUM_FOLDS)
    damping = least(lit(1.0), STEM_WEIGHT / (toxic + clean))
    prefixes = array_distinct(
        array(*(substring("term", 1, length) for length in STEM_LENGTHS))
    )
    word_stems = words.where(F.length("term") >= STEM_LENGTHS[0]).withColumn(
        "stem", explode(prefixes)
    )
    stems = word_stems.groupBy("stem").agg(
        *(F.sum(col(name) * damping).alias(name) for name in _COUNT_COLUMNS)
    )

    marker_flags = array(
        *(_is_toxic_marker(split, totals) for split in _TRAINING_SPLITS)
    ).alias("marks")
    by_frequency = [reduce(add, map(col, _COUNT_COLUMNS)).desc(), "term"]
    stems = stems.select(
        col("stem").alias("term"), *_COUNT_COLUMNS, marker_flags
    ).where("array_contains(marks, true)")
    stems = pin(stems.orderBy(*by_frequency).limit(max_terms))
    stem_matches = word_stems.join(
        broadcast(stems.select(col("term").alias("stem"))), "stem", "left_semi"
    )
    markers = words.select("term", *_COUNT_COLUMNS, marker_flags).where(
        "array_contains(marks, true)"
    )
    vocabulary = (
        markers.union(stem_matches.select("term", *_COUNT_COLUMNS, marker_flags))
        .distinct()
        .orderBy(*by_frequency)
        .limit(max_terms)
    )
    word_rows = vocabulary.collect()
    stem_rows = stems.collect()
    return [
        _build_lexicon(split, word_rows, stem_rows, totals)
        for split in _TRAINING_SPLITS
    ]


def _counts(fold_counts: Row | DataFrame | dict, split: int) -> tuple:
    """Sum the toxic and clean counts for a training split, returning numbers for a Row and Columns for a DataFrame."""
    folds = [fold for fold in range(NUM_FOLDS) if fold != split]
    return tuple(
        reduce(add, (fold_counts[f"{label}_{fold}"] for fold in folds))
        for label in ("toxic", "clean")
    )


def _posterior_toxic_rate(fold_counts: Row, split: int, prior: float) -> float:
    """Return the posterior mean fraction of a term's occurrences that are in toxic documents."""
    toxic, clean = _counts(fold_counts, split)
    return (toxic + PRIOR_WEIGHT * prior) / (toxic + clean + PRIOR_WEIGHT)


def _is_toxic_marker(split: int, totals: Row) -> Column:
    """Flag toxicity markers with a likelihood-ratio test, corrected for multiple comparisons over the vocabulary."""
    toxic, clean = _counts({name: col(name) for name in _COUNT_COLUMNS}, split)
    base_odds = math.exp(_logit(_posterior_toxic_rate(totals, split, 0.5)))
    expected_rate = BACKGROUND_ODDS * base_odds / (1 + BACKGROUND_ODDS * base_odds)
    llr_terms = (
        when(count > 0, count * log(count / (toxic + clean) / rate)).otherwise(0.0)
        for count, rate in ((toxic, expected_rate), (clean, 1 - expected_rate))
    )
    return (toxic > MARKER_ODDS * base_odds * clean) & (
        reduce(add, llr_terms) > math.log(totals["terms"] + 1)
    )


def _build_lexicon(
    split: int, words: Sequence[Row], stems: Sequence[Row], totals: Row
) -> Lexicon:
    base_rate = _posterior_toxic_rate(totals, split, 0.5)
    stem_rates = {
        row["term"]: _posterior_toxic_rate(row, split, base_rate)
        for row in stems
        if row["marks"][split]
    }
    word_rates, remaining_counts = {}, totals.asDict()
    for row in words:
        stem = find_longest_stem(row["term"], stem_rates)
        if stem or row["marks"][split]:
            word_rates[row["term"]] = _posterior_toxic_rate(
                row, split, stem_rates.get(stem, base_rate)
            )
            remaining_counts = {
                name: max(0.0, remaining_counts[name] - row[name])
                for name in _COUNT_COLUMNS
            }

    def to_log_odds(rates: dict[str, float]) -> dict[str, float]:
        return {term: _logit(rate) - _logit(base_rate) for term, rate in rates.items()}

    default_score = _logit(
        _posterior_toxic_rate(remaining_counts, split, base_rate)
    ) - _logit(base_rate)
    return Lexicon(
        to_log_odds(word_rates),
        to_log_odds(stem_rates),
        min(default_score, -MIN_NEGATIVE_DRIFT),
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _fit_null_distribution(clean_scans: DataFrame) -> ExtremeValueDistribution:
    """Fit rate and decay by maximum likelihood. One pseudo-segment shrinks decay towards its theoretical value of 1."""
    n_words, n_segments, total_score = clean_scans.selectExpr(
        "1 + coalesce(sum(weight * scan.n_words), 0)",
        "1 + coalesce(sum(weight * size(scan.segments)), 0)",
        "1 + coalesce(sum(weight * aggregate(scan.segments, 0D, (total, segment) -> total + segment.score)), 0)",
    ).first()
    return ExtremeValueDistribution(
        rate=n_segments / n_words, decay=n_segments / total_score
    )


def _fit_calibration_curve(
    bins: Sequence[tuple[float, float, float]],
) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, label, weight) rows by Newton's method and return (intercept, slope)."""
    # Two pseudo-observations keep the fit finite when the classes are separable or one is missing.
    evidence, label, weight = np.array([(0.0, 0.05, 1.0), (4.0, 0.95, 1.0), *bins]).T
    features = np.column_stack((np.ones_like(evidence), evidence))
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (weight * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + 1e-6 * np.eye(2), features.T @ (weight * (label - predicted))
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
