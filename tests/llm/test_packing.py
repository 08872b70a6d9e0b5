import random
from itertools import groupby

import numpy as np
import pytest

from rentframe.llm.packing import (
    BestFitBins,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from tests.llm.samples import (
    WORD_BPE,
    sorted_rows,
    make_corpus_df,
    reference_token_ids,
    make_edge_case_rows,
)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_place_selects_best_fit_bin(capacity):
    rng = random.Random(capacity)
    bins = BestFitBins(capacity)
    free_space = []
    for length in (rng.randint(1, capacity) for _ in range(1500)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=None
        )
        bin_id, offset = bins.place(length)
        if best_fit_space is None:
            assert (bin_id, offset) == (len(free_space), 0)
            free_space.append(capacity)
        else:
            assert free_space[bin_id] == best_fit_space == capacity - offset
        free_space[bin_id] -= length


def assert_contiguous(pieces, capacity):
    for _, sequence_pieces in groupby(
        sorted(pieces, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        next_offset = 0
        for piece in sequence_pieces:
            assert piece.offset == next_offset
            next_offset += piece.length
        assert next_offset <= capacity


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rows, capacity = make_edge_case_rows(), 256
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(piece := [*ids, 0][start : start + capacity]),
            piece,
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(WORD_BPE, [text for _, text in rows]), strict=True
        )
        for start in range(0, len(ids) + 1, capacity)
    ]
    packed_df = pack_pieces(
        split_into_pieces(make_corpus_df(spark, rows), WORD_BPE, 0, capacity),
        capacity,
        pieces_per_pool=200,
    )
    pieces = packed_df.collect()
    assert sorted_rows(
        (*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in pieces
    ) == sorted_rows(expected)
    assert_contiguous(pieces, capacity)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_pooled_packing_is_nearly_as_dense_as_single_pool_with_skewed_lengths(cluster):
    pieces = cluster.range(30_000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 300, 1 + pmod(hash(id), 1000)) AS length",
        "'old' AS offset",
    )
    packed_rows = pack_pieces(pieces, 2048, pieces_per_pool=4000).collect()
    assert_contiguous(packed_rows, 2048)
    bins = BestFitBins(2048)
    single_pool_bin_ids = {
        bins.place(length)[0]
        for length in sorted((row.length for row in packed_rows), reverse=True)
    }
    assert len({row.sequence_id for row in packed_rows}) < 1.003 * len(
        single_pool_bin_ids
    )
    assert sorted_rows(
        pack_pieces(pieces.repartition(3), 2048, pieces_per_pool=4000).collect()
    ) == sorted_rows(packed_rows)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(
                split_into_pieces(make_corpus_df(spark, []), WORD_BPE, 0, 16), 16
            )
        ).collect()
        == []
    )
