import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rentframe.llm.host_quality import (
    METRIC_COLUMNS,
    drop_low_quality,
    extract_host,
    evaluate_documents,
    evaluate_hosts,
    measure,
)
from rentframe.sources.sizes import create_literal_table
from tests.llm.samples import (
    sorted_rows,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "a b c d e ", "é ", "\n", "\r\n", "\x1c", " ", "#<", "🙂"]
        ),
        max_size=60,
    )
)
def test_metrics_match_reference(parts):
    assert measure("".join(parts)) == reference_metrics("".join(parts))


def test_computes_metrics_for_edge_case_rows(spark):
    rows = [
        (doc_id, text, [None, "", "one.example"][len(text or "") % 3])
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text, _ in rows]
    assert sorted_rows(
        evaluate_documents(make_corpus_df(spark, rows, DOCUMENTS_SCHEMA))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    ) == sorted_rows(expected)
    assert (
        evaluate_documents(make_corpus_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
    )


def test_host_verdict_determines_filter_strictness(cluster):
    rng, rows = random.Random(6), []
    counts_by_host = {
        "good.example": (300, 1, 1),
        "mixed.example": (80, 15, 5),
        "spam.example": (10, 80, 10),
        None: (1, 1, 1),
    }
    for host, counts in counts_by_host.items():
        for kind, count in enumerate(counts):
            for _ in range(count):
                text = [
                    generate_text(rng, 40),
                    generate_text(rng, 40).replace(" ", " | "),
                    "too short",
                ][kind]
                rows.append(
                    (
                        3 * len(rows) + kind,
                        text,
                        host and f"https://www.{host}/{len(rows)}",
                    )
                )
    docs = make_corpus_df(cluster, rows, DOCUMENTS_SCHEMA)
    evaluated_rows = evaluate_documents(docs).collect()
    retained_kinds = {
        (row.host, row.host_verdict, row.doc_id % 3)
        for row in evaluated_rows
        if row.kept
    }
    assert retained_kinds == {
        ("good.example", "trusted", 0),
        ("good.example", "trusted", 1),
        ("mixed.example", "watched", 0),
        (None, "watched", 0),
    }
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        row.doc_id for row in evaluated_rows if row.kept
    )


def test_prior_is_estimated_from_between_host_variance(spark):
    rng = random.Random(7)
    failure_rates = {f"host{i}": rng.betavariate(2, 18) for i in range(600)}
    outcomes = [
        (host, rng.random() < rate)
        for host, rate in failure_rates.items()
        for _ in range(50)
    ] + [("tiny", True)] * 2
    hosts = evaluate_hosts(
        create_literal_table(spark, outcomes, "host string, failed boolean")
    )
    tiny_host = hosts.where("host = 'tiny'").first()
    assert tiny_host.host_failure_rate == pytest.approx((2 + 2) / (2 + 20), abs=0.03)
    assert tiny_host.host_verdict == "watched"


def test_extracts_host_from_urls_and_source_names(spark):
    expected_hosts = {
        "HTTPS://user@WWW.Example.com.:8080/a?b=c@d": "example.com",
        "http://[::1]:80/": "[::1]",
        "blog.example.org/page": "blog.example.org",
        "crawl7": "crawl7",
        " ": None,
        None: None,
    }
    df = create_literal_table(
        spark, [(address,) for address in expected_hosts], "address string"
    )
    assert (
        dict(df.select("address", extract_host(col("address"))).collect())
        == expected_hosts
    )
