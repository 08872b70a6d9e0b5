"""Tests for the jobs and pipeline on the sample corpus, and for the pipeline stages on edge-case rows."""

import random
import re
from functools import reduce
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

import corpus_pipeline
from rentframe import cli
from rentframe.definitions import definition
from rentframe.jobs import get_module_jobs
from rentframe.llm import jobs
from rentframe.llm.corpus import sample_by_hash
from rentframe.sources.scratch import pin
from tests.llm.samples import (
    BYTE_BPE,
    WORD_BPE,
    sorted_rows,
    make_corpus_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tests.support.exports import read_table
from tests.support.plans import find_antipatterns, written_plans

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(sample_export):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table(sample_export, "documents").to_pylist()
        )
    )


@pytest.fixture(scope="module")
def labels(sample_export):
    return {
        row["doc_id"]: row for row in read_table(sample_export, "labels").to_pylist()
    }


def digest(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("job", [jobs.nearest_vectors, jobs.quality_verdicts])
def test_job_matches_sql_definition(spark, sample_export, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{sample_export}/{name}.parquet'"
            )
        expected = connection.sql(definition(job.__name__))
        result = job(spark, sample_export)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_shard_digests_match_reference_tokenizer(spark, sample_export, texts):
    ids = [
        [*token_ids, 2] for token_ids in reference_token_ids(BYTE_BPE, texts.values())
    ]
    expected = zip(
        texts,
        np.cumsum([0, *map(len, ids[:-1])]).tolist(),
        map(len, ids),
        map(digest, ids),
        strict=True,
    )
    assert sorted_rows(
        jobs.token_shard_digests(spark, sample_export).collect()
    ) == sorted_rows(expected)


def test_cli_runs_corpus_job(spark, sample_export, texts, target):
    cli.main(
        ["token_counts", sample_export, "--limit", "99", "--output", target],
        cli.build_parser(get_module_jobs(jobs)),
    )
    counts = map(len, reference_token_ids(BYTE_BPE, texts.values()))
    expected = [
        (doc_id, count, count > 99) for doc_id, count in zip(texts, counts, strict=True)
    ]
    assert sorted_rows(
        spark.read.parquet(target).drop("n_bytes").collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("size", [1, 300, 6000])
def test_sample_by_hash_selects_lowest_hashes(spark, size):
    df = spark.range(5000)
    assert sample_by_hash(df, "id", 5000, size).collect() == df.orderBy(
        xxhash64("id")
    ).take(size)


def test_toxicity_accuracy_on_held_out_documents(spark, sample_export, labels):
    scores = [
        row
        for row in jobs.toxicity_scores(spark, sample_export).collect()
        if row.doc_id in labels
    ]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scores
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]["toxic"]
                for row in scores
                if row.held_out
            ]
        )
        > 0.95
    )


def test_pipeline_keeps_clean_documents_and_removes_duplicates(
    spark, sample_export, texts, labels
):
    with written_plans() as plans:
        retained_ids = {
            row.doc_id for row in corpus_pipeline.run(spark, sample_export).collect()
        }
    assert find_antipatterns("\n".join(plans[None])) == []
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)
    assert (
        np.mean(
            [
                doc_id in retained_ids
                for doc_id, label in labels.items()
                if label["toxic"]
            ]
        )
        < 0.1
    )
    retained_texts = {texts[doc_id] for doc_id in retained_ids}
    clean_texts = [
        texts[doc_id]
        for doc_id, label in labels.items()
        if label["quality"] and not label["toxic"]
    ]
    assert np.mean([text in retained_texts for text in clean_texts]) > 0.9


def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, sample_export, monkeypatch
):
    model = jobs.toxicity_model(spark, sample_export)
    monkeypatch.setattr(corpus_pipeline, "toxicity_model", lambda *_: model)
    rng = random.Random(14)
    # The insults and the email address are synthetic test data.
    injected_docs = {
        500: f"{generate_text(rng, 60)} idiot, moron, worthless trash",
        501: (
            duplicate_text := f"{generate_text(rng, 80)} write to jo.doe@example.com"
        ),
        502: duplicate_text,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*make_edge_case_rows(), *injected_docs.items()]
    ]
    docs = make_corpus_df(spark, rows, DOCUMENTS_SCHEMA)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_docs = docs
        docs = pin(stage(spark, docs, sample_export))
        assert docs.dtypes == input_docs.dtypes

    retained_rows = docs.collect()
    assert len({row.doc_id for row in retained_rows}) == len(
        retained_rows
    ) > 25 and 2**40 in {row.doc_id for row in retained_rows}
    (row,) = (row for row in retained_rows if row.doc_id in injected_docs)
    assert (
        re.search(r"to \w\w\.\w{3}@\w{7}\.com$", row.text) and "jo.doe" not in row.text
    )
    assert (row.doc_id, row.n_chars) == (501, len(row.text))
    (piece,) = pack(spark, docs, sample_export).where("doc_id = 501").collect()
    assert piece.ids_crc32 == digest([*reference_token_ids(WORD_BPE, [row.text])[0], 0])

    def apply_stage(df, named_stage):
        return pin(named_stage[1](spark, df, sample_export))

    assert (
        reduce(
            apply_stage,
            corpus_pipeline.STAGES,
            make_corpus_df(spark, [], DOCUMENTS_SCHEMA),
        ).collect()
        == []
    )
