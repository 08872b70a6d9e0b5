import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentframe.llm import batches, tokenizing
from rentframe.llm.corpus import resolve_tokenizer_path
from rentframe.llm.token_counts import TokenCounter, count_tokens, apply_bpe_merges
from rentframe.llm.tokenizing import DocumentEncoder
from tests.llm.samples import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    sorted_rows,
    make_corpus_df,
    reference_token_ids,
    make_edge_case_rows,
)

FRAGMENTS = [*" \n\t.,'!#sStaé́  \u0085Σİ1語🙂", "  ", "the", "'ll", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.one_of(st.text(max_size=20), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    min_size=1,
)


def encoded(encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE])
def test_ids_and_counts_match_reference_tokenizer(file):
    encoder = DocumentEncoder(file, end_id=7)
    counter = TokenCounter(file)
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(file)))

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encoded(encoder, texts) == [[*ids, 7] for ids in expected]
        assert counter(pa.array(texts, pa.string())).to_pylist() == list(
            map(len, expected)
        )

    assert_matches_reference()


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    encoder = DocumentEncoder(BYTE_BPE, end_id=2)
    for text, ids in zip(
        EDGE_CASE_TEXTS[1:],
        reference_token_ids(BYTE_BPE, EDGE_CASE_TEXTS[1:]),
        strict=True,
    ):
        assert encoded(encoder, [text]) == [[*ids, 2]]


def test_custom_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_BPE).read_text())
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    tokenizer_file = tmp_path / "other.json"
    tokenizer_file.write_text(json.dumps(config))
    expected = reference_token_ids(str(tokenizer_file), EDGE_CASE_TEXTS[1:])
    assert encoded(DocumentEncoder(str(tokenizer_file), 2), EDGE_CASE_TEXTS[1:]) == [
        [*ids, 2] for ids in expected
    ]
    assert TokenCounter(str(tokenizer_file))(
        pa.array(EDGE_CASE_TEXTS[1:])
    ).to_pylist() == list(map(len, expected))


def test_batch_slices_are_bounded_without_splitting_long_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5)
    texts = pa.array(["skipped", "ab", "cde", "", "f", "a long one", "g"])[1:]
    chunks = [
        texts[batch_slice].to_pylist()
        for batch_slice in batches.iter_batch_slices(texts)
    ]
    assert chunks == [["ab", "cde", ""], ["f"], ["a long one"], ["g"]]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    symbols = list("aaabc")
    assert (
        apply_bpe_merges(
            symbols,
            {("b", "c"): (0, "bc"), ("a", "b"): (1, "ab"), ("a", "a"): (2, "aa")},
        )
        == 2
    )
    assert symbols == ["aa", None, "a", "bc", None]


def test_counts_tokens_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    token_counts = map(len, reference_token_ids(BYTE_BPE, [text for _, text in rows]))
    expected = [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, token_counts, strict=True)
    ]
    assert sorted_rows(
        count_tokens(make_corpus_df(spark, rows), BYTE_BPE).collect()
    ) == sorted_rows(expected)
    assert count_tokens(make_corpus_df(spark, []), BYTE_BPE).collect() == []
