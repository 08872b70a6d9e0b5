import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rentframe.llm import merge_dropout
from rentframe.llm.corpus import resolve_tokenizer_path
from rentframe.llm.merge_dropout import (
    SPACE_MARKER,
    SentencePieceModel,
    decode_pieces,
    encode_with_dropout,
    is_merge_dropped,
)
from rentframe.sources.sizes import create_literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PIECE_BPE,
    sorted_rows,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

TEXTS = [*EDGE_CASE_TEXTS[1:], generate_text(random.Random(2), 3000)]


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(PIECE_BPE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_BPE)))


def encode(model, texts, dropout, first_key=0):
    return model.encode(
        texts, np.arange(first_key, first_key + len(texts), dtype=np.uint64), dropout
    )


def test_ids_match_sentencepiece_without_dropout(model, library):
    texts = [text.replace(SPACE_MARKER, "_") for text in TEXTS]
    assert encode(model, texts, 0).to_pylist() == library.encode(texts)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.one_of(st.text(), st.text(" \nthea=▁é語")), min_size=1),
    st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_encode_decode_round_trip_is_lossless(model, library, texts, dropout):
    ids = encode(model, texts, dropout)
    assert model.decode(ids).to_pylist() == texts
    assert [
        library.decode(token_ids) if token_ids else "" for token_ids in ids.to_pylist()
    ] == texts


def test_vectorized_and_heap_encoders_drop_same_merges(model, monkeypatch):
    vectorized_ids = encode(model, TEXTS, 0.3)
    monkeypatch.setattr(merge_dropout, "_WIDEST_ROW", 0)
    assert encode(model, TEXTS, 0.3) == vectorized_ids


def test_token_count_increases_with_dropout(model):
    counts = [
        len(encode(model, TEXTS[-1:], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)
    ]
    assert counts == sorted(set(counts)) and counts[-1] == len(TEXTS[-1]) + 1


def test_merges_are_dropped_at_configured_rate():
    positions = np.arange(200_000, dtype=np.uint64)
    assert is_merge_dropped(0.1, 5, positions, positions % 97).mean() == pytest.approx(
        0.1, abs=0.003
    )


def test_edge_case_rows_round_trip_and_encode_deterministically_per_seed(spark):
    docs = make_corpus_df(spark, make_edge_case_rows())
    encoded = encode_with_dropout(docs, PIECE_BPE, seed=1)
    decoded = decode_pieces(encoded, PIECE_BPE).collect()
    assert sorted_rows((row.doc_id, row.text) for row in decoded) == sorted_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    assert all(row.lossless for row in decoded)
    assert sorted_rows(
        encode_with_dropout(docs.repartition(3), PIECE_BPE, seed=1).collect()
    ) == sorted_rows(row[:3] for row in decoded)
    assert sorted_rows(
        encode_with_dropout(docs, PIECE_BPE, seed=2).collect()
    ) != sorted_rows(row[:3] for row in decoded)
    assert encode_with_dropout(make_corpus_df(spark, []), PIECE_BPE).collect() == []


def test_decode_handles_null_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *word_ids, None, -5, 10**6, 2]),
        (4, [lead_byte_id]),
    ]
    decoded = decode_pieces(
        create_literal_table(spark, rows, "doc_id long, ids array<int>"), PIECE_BPE
    )
    assert [row.text for row in decoded.orderBy("doc_id").collect()] == [
        None,
        "",
        "word",
        "�",
    ]
