from pathlib import Path

import numpy as np
import pytest

from rentframe.llm.token_shards import TokenShards, write_token_shards
from rentframe.llm.wavelet import WaveletMatrix
from tests.llm.samples import (
    BYTE_BPE,
    sorted_rows,
    make_corpus_df,
    reference_token_ids,
    make_edge_case_rows,
)


@pytest.mark.parametrize(
    "length, alphabet",
    [(0, 5), (1, 1), (511, 2), (512, 300), (1025, 50_257), (150_000, 2), (700, 2**32)],
)
def test_wavelet_matrix_queries_match_numpy_array(length, alphabet):
    ids = (
        np.random.default_rng(length).integers(alphabet, size=length).astype(np.uint32)
    )
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    for token in {-1, 0, alphabet - 1, 2**33, *ids[:3].tolist()}:
        assert np.array_equal(
            matrix.rank(token, np.arange(length + 1)),
            np.append(0, np.cumsum(ids == token)),
        )
        assert [
            pos for batch in matrix.occurrences(token) for pos in batch
        ] == np.flatnonzero(ids == token).tolist()


@pytest.fixture(scope="module")
def expected():
    rows = make_edge_case_rows()
    return [
        (doc_id, [*ids, 2])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(BYTE_BPE, [text for _, text in rows]), strict=True
        )
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tokens") / "shards")
    write_token_shards(
        make_corpus_df(spark, make_edge_case_rows()[::-1]),
        folder,
        BYTE_BPE,
        end_id=2,
        shard_tokens=1500,
    )
    return folder


@pytest.fixture
def shards(spark, folder):
    return TokenShards(spark, folder)


def test_documents_round_trip_in_doc_id_order(shards, expected):
    rows = shards.with_start(shards.documents()).orderBy("start").collect()
    assert sorted_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == sorted_rows(expected)
    assert rows[0].doc_id is None and [row.doc_id for row in rows[1:]] == sorted(
        row.doc_id for row in rows[1:]
    )
    assert [row.start for row in rows] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in rows[:-1]]
    ).tolist()


def test_writes_one_compressed_file_per_shard(shards, folder, expected):
    files = list(Path(folder).glob("*.parquet"))
    assert len(files) == shards.documents().select("shard").distinct().count() > 3
    assert sum(file.stat().st_size for file in files) < 2 * sum(
        len(ids) for _, ids in expected
    )


def test_reads_tokens_by_position(shards, expected):
    lookups = [
        (2**40, 0),
        (2**40, 77_777),
        (101, 3),
        (120, 1),
        (-7, 0),
        (-7, 1),
        (101, -1),
        (55_555, 0),
    ]
    expected_tokens = [
        (doc_id, pos, ids[pos])
        for doc_id, ids in expected
        for lookup_id, pos in lookups
        if doc_id == lookup_id and 0 <= pos < len(ids)
    ]
    assert sorted_rows(shards.tokens_at(lookups).collect()) == sorted_rows(
        expected_tokens
    )


def test_counts_token_and_document_frequencies(shards, expected):
    expected_counts = [
        (
            token,
            sum(ids.count(token) for _, ids in expected),
            sum(token in ids for _, ids in expected),
        )
        for token in (2, 13, 50256)
    ]
    assert sorted_rows(
        shards.count([2, 13, 13, 50256, 99_999]).collect()
    ) == sorted_rows(expected_counts)


@pytest.mark.parametrize("phrase", [[13], [13, 198], [2, 2], [99_999]])
def test_finds_phrases_within_document_boundaries(shards, expected, phrase):
    expected_matches = [
        (doc_id, pos)
        for doc_id, ids in expected
        for pos in range(len(ids))
        if ids[pos : pos + len(phrase)] == phrase
    ]
    assert sorted_rows(shards.find(phrase).collect()) == sorted_rows(expected_matches)


def test_empty_input_produces_empty_shard_store(spark, target):
    shards = write_token_shards(make_corpus_df(spark, []), target, BYTE_BPE, end_id=2)
    assert (
        shards.with_start(shards.documents()).collect()
        == shards.count([2]).collect()
        == []
    )
