"""Document quality filters whose strictness depends on the failure rate of the document's host.

Per-host failure rates are shrunk towards the corpus rate using a beta prior, whose weight is estimated from the
between-host variance. A couple of bad pages therefore won't block a small host, while a large host's rate is
dominated by its own documents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    struct,
    when,
)

from rentframe.llm.batches import map_texts
from rentframe.llm.corpus import doc_id
from rentframe.operators.joins import join_lookup
from rentframe.sources.scratch import pin

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

# Documents that fail a base rule are always dropped. Strict rules also count towards the host's failure rate, but
# only drop a document if its host is watched.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
STRICT_RULES = {
    "many_symbols": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}


@dataclass(frozen=True)
class HostPolicy:
    """Settings for identifying and classifying hosts.

    ``column`` holds a URL or hostname. A host whose smoothed failure rate exceeds ``block_above`` is blocked, and all
    its documents are dropped. Above ``watch_above`` it is watched, and documents that fail any rule are dropped. Other
    hosts are trusted, and only the base rules apply. The prior's weight is capped at ``max_prior_weight`` documents.
    """

    column: str = "source"
    watch_above: float = 0.05
    block_above: float = 0.5
    max_prior_weight: float = 1000.0


def evaluate_documents(docs: DataFrame, policy: HostPolicy = HostPolicy()) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, host statistics and ``kept`` flag.

    The computed columns are ``METRIC_COLUMNS``, ``failed_rules``, ``base_failed``, ``host``, ``host_failure_rate``,
    ``host_verdict`` and ``kept``. Null and empty texts have no words and fail. Documents without a host are not grouped
    together: they are treated as watched, with a null rate. Duplicate rows and null ids are counted and returned like
    any other row. Thresholds are exclusive. Texts are never truncated, and empty input returns no rows.
    """
    checked_docs = _with_failed_rules(docs, policy)
    host_stats = evaluate_hosts(checked_docs, policy).drop("n_documents", "n_failed")
    passes_host_policy = (
        "host_verdict = 'trusted' OR (host_verdict = 'watched' AND NOT failed)"
    )
    return (
        join_lookup(checked_docs, host_stats, "host", "left", spread_by="doc_id")
        .fillna({"host_verdict": "watched"})
        .withColumn("kept", expr(f"NOT base_failed AND ({passes_host_policy})"))
        .select(
            "doc_id",
            *METRIC_COLUMNS,
            "failed_rules",
            "base_failed",
            *host_stats.columns,
            "kept",
        )
    )


def drop_low_quality(docs: DataFrame, policy: HostPolicy = HostPolicy()) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their original columns.

    Most documents pass every rule and are only anti-joined with the blocked hosts, which avoids shuffling them as long
    as the blocklist is small.
    """
    checked_docs = _with_failed_rules(docs, policy, struct("*").alias("row"))
    host_stats = evaluate_hosts(checked_docs, policy)
    blocked, trusted = (
        pin(host_stats.where(host_stats["host_verdict"] == verdict).select("host"))
        for verdict in ("blocked", "trusted")
    )
    passing_docs = join_lookup(
        checked_docs.where("NOT failed"),
        blocked,
        "host",
        "left_anti",
        spread_by="doc_id",
    )
    exempt_docs = join_lookup(
        checked_docs.where("failed AND NOT base_failed"),
        trusted,
        "host",
        "left_semi",
        spread_by="doc_id",
    )
    return passing_docs.select("row.*").union(exempt_docs.select("row.*"))


def measure(text: str) -> tuple[int, ...]:
    """Compute the ``METRIC_COLUMNS`` values for a text, splitting words on ASCII whitespace and ignoring blank lines.

    A line is a duplicate if it equals an earlier one. A word is repeated if it is part of an 8-gram that occurs more
    than once.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_whitespace, n_symbols = (
        len(data) - len(data.translate(None, chars)) for chars in (WHITE_SPACE, SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams():
        return zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))

    # Fast path: distinct hashes imply distinct n-grams, and most texts have no repeats.
    hashes = list(map(hash, iter_ngrams()))
    if len(set(hashes)) == len(hashes):
        return 0
    hash_counts = Counter(hashes)
    candidates = [
        (start, ngram)
        for start, ngram in enumerate(iter_ngrams())
        if hash_counts[hashes[start]] > 1
    ]
    ngram_counts = Counter(ngram for _, ngram in candidates)
    n_repeated = prev_end = 0
    for start, ngram in candidates:
        if ngram_counts[ngram] > 1:
            n_repeated += start + WINDOW_WORDS - max(start, prev_end)
            prev_end = start + WINDOW_WORDS
    return n_repeated


def extract_host(address: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname. Return null if there is none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(
        rtrim(regexp_extract(lower(address.cast("string")), pattern, 1), lit(". ")),
        lit(""),
    )


def evaluate_hosts(
    checked_docs: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Aggregate the documents' ``failed`` flags by ``host`` and classify each host.

    Returns ``host``, ``n_documents``, ``n_failed``, the posterior mean ``host_failure_rate`` and ``host_verdict``.
    """
    aggregations = count("*").alias("n_documents"), count_if("failed").alias("n_failed")
    host_counts = pin(
        checked_docs.where("host IS NOT NULL").groupBy("host").agg(*aggregations)
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts, policy.max_prior_weight)
    rate = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_documents") + prior_weight
    )
    verdict = when(rate > policy.block_above, "blocked").when(
        rate > policy.watch_above, "watched"
    )
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_verdict": verdict.otherwise("trusted")}
    )


def _fit_beta_prior(host_counts: DataFrame, max_weight: float) -> tuple[float, float]:
    """Estimate the mean and weight (in documents) of the beta prior over the hosts' true failure rates.

    Uses Kleinman's method of moments: overdispersion of the observed rates relative to the binomial variance gives the
    within-host correlation, 1 / (weight + 1).
    """
    n_hosts, n_documents, n_failed, sum_squared_sizes, weighted_squared_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(n_documents)",
            "sum(n_failed)",
            "sum(pow(n_documents, 2))",
            "sum(pow(n_failed, 2) / n_documents)",
        ).first()
    )
    if not n_hosts:
        return 0.0, max_weight
    mean = n_failed / n_documents
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_squared_rates - n_documents * mean**2 - variance * (n_hosts - 1)
    )
    max_overdispersion = variance * (
        n_documents - sum_squared_sizes / n_documents - (n_hosts - 1)
    )
    if overdispersion <= 0 or max_overdispersion <= 0:
        return mean, max_weight
    return mean, min(max(max_overdispersion / overdispersion - 1, 1.0), max_weight)


def _with_failed_rules(
    docs: DataFrame, policy: HostPolicy, *passthrough_cols: Column
) -> DataFrame:
    """Compute each document's id, host and metrics once, and add columns for the rules it fails."""
    metrics = map_texts(
        docs.sparkSession, measure, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    doc_metrics = docs.select(
        doc_id(),
        extract_host(col(policy.column)).alias("host"),
        metrics.alias("measures"),
        *passthrough_cols,
    )
    rules = BASE_RULES | STRICT_RULES
    return pin(doc_metrics.select("*", "measures.*").drop("measures")).withColumns(
        {
            "failed_rules": array_compact(
                array(*(when(expr(rules[name]), name) for name in rules))
            ),
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
            "failed": expr(" OR ".join(rules.values())),
        }
    )
