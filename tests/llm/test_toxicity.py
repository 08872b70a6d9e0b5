import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentframe.llm.toxic_passages import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
)
from rentframe.llm.toxicity_training import fit_toxicity_model
from rentframe.sources.sizes import create_literal_table
from tests.llm.samples import (
    sorted_rows,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic insults: two standalone words and a set of variants that share a stem.
INSULTS = [
    "grubnik",
    "Vorpish",
    *(f"zwacko{suffix}" for suffix in "a e i o u ar er ir or ur an en".split()),
]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_max_segments(scores, offset=0):
    """Find the highest-scoring segment by brute force, preferring the shortest, then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_max_segments(scores[:start], offset),
        best_segment,
        *reference_max_segments(scores[end:], offset + end),
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_max_segments(
        scores
    )


def insert_insults(rng, text, count):
    words = text.split(" ")
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where every eighth text is toxic, plus many near-duplicates of one toxic text."""
    rng = random.Random(8)
    rows = [
        (doc_id, insert_insults(rng, generate_text(rng, 120), 0 if doc_id % 8 else 5))
        for doc_id in range(640)
    ]
    duplicate_text = insert_insults(rng, generate_text(rng, 200), 5) + " lighthouse"
    rows += [(8 * i, f"{duplicate_text} {i}") for i in range(100, 300)] + [
        (1, None),
        (None, "no id"),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows[:-1]] + [
        (None, 1),
        (5, None),
        (99_999, 1),
    ]
    return fit_toxicity_model(
        make_corpus_df(spark, rows), create_literal_table(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(9)
    rows = [
        (
            doc_id,
            insert_insults(
                rng, generate_text(rng, rng.choice([20, 200, 2000])), 4 * (doc_id % 2)
            ),
        )
        for doc_id in range(200)
    ]
    scores = dict(
        score_toxicity(make_corpus_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(1, 200, 2)
    )


def test_lexicon_generalizes_from_stems_without_overfitting_to_duplicates(model):
    assert model.lexicon.score("ZWACKOISSIMO") > 2
    assert model.lexicon.score("lighthouse") == model.lexicon.other < 0


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(10)
    passages = ["grubnik ba ne VORPISH", "zwackoa, zwackoe"]
    text = f"İ🙂 {generate_text(rng, 20_000)} {passages[0]} {generate_text(rng, 20_000)} {passages[1]}"
    (row,) = score_toxicity(make_corpus_df(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.5 and all(passage.p_value < 0.01 for passage in row.passages)


def test_drop_toxic_keeps_clean_edge_case_rows(spark, model):
    docs = make_corpus_df(
        spark, [*make_edge_case_rows(), (5, "grubnik vorpish grubnik")]
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and sorted_rows(
        filtered_df.select("doc_id", "text").collect()
    ) == sorted_rows(make_edge_case_rows())
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(100, 0), (101, 0)]])
def test_model_trained_without_toxic_labels_drops_no_rows(spark, labels):
    docs = make_corpus_df(spark, make_edge_case_rows()[:-1])
    model = fit_toxicity_model(docs, create_literal_table(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs, model).count() == docs.count()
