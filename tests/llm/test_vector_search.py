import math

import numpy as np
import pytest

from rentframe.llm.cover_tree import BASE, NO_SCORE, CoverTree, DualTreeSearch
from rentframe.llm.vector_search import quantize, top_inner_products
from rentframe.sources.sizes import create_literal_table
from tests.llm.samples import sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(queries, vectors, k):
    neighbors = []
    for query_id, query_vector in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbors


def make_clustered_vectors(count, dim, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (20, dim))
    return centres[rng.integers(20, size=count)] + rng.integers(
        -spread, spread + 1, (count, dim)
    )


def test_cover_tree_satisfies_covering_and_separation_invariants():
    points = make_clustered_vectors(1500, 6, 30)
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(1500))
    for node in np.flatnonzero(tree.child_count):
        children = tree.children(np.array([node]))
        assert np.array_equal(tree.rows(children), tree.rows(np.array([node])))
        assert (
            np.linalg.norm(
                points[tree.rows(children)] - tree.centre[node], axis=1
            ).max()
            == tree.radius[node]
        )
        distances = np.linalg.norm(
            tree.centre[children, None] - tree.centre[children], axis=2
        )
        assert (
            tree.radius[children].max()
            <= tree.radius[node] / BASE
            < distances[np.triu_indices(len(children), 1)].min()
        )


@pytest.mark.parametrize(
    "width, spread, most_scored", [(8, 5, 0.3), (2, 0, 0.5), (32, 2000, 1)]
)
def test_dual_tree_search_prunes_and_returns_exact_neighbors(
    width, spread, most_scored
):
    points = make_clustered_vectors(6000, width, spread)
    ids = np.arange(6000)
    search = DualTreeSearch(
        ids[::4], points[::4], np.full(1500, NO_SCORE), ids, points, 5
    )
    scores = points[::4] @ points.T
    scores[np.arange(1500), ids[::4]] = -(10**15)
    assert np.array_equal(search.ids, np.argsort(-scores, axis=1, kind="stable")[:, :5])
    assert search.products <= most_scored * scores.size


def test_multi_block_search_with_duplicate_vectors_matches_brute_force(cluster):
    points = make_clustered_vectors(900, 5, 40)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_literal_table(
        cluster, list(vectors.items()), "vec_id long, vector array<long>"
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 4 = 0"), vectors_df, 5, block_rows=64
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        brute_force_knn(
            {vec_id: vectors[vec_id] for vec_id in range(0, 900, 4)}, vectors, 5
        )
    )


def test_search_handles_edge_case_and_invalid_vectors(spark):
    valid_vectors = {
        0: [0.5, -0.25],
        1: [0.5, -0.25],
        -2: [-0.001, 0.75, 1.0],
        3: [],
        4: [0.0, 0.0],
        2**60: [2.0**40, 1.0],
    }
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    rows = [*valid_vectors.items(), *invalid_rows, (0, valid_vectors[0]), (1, [9.0])]
    vectors_df = quantize(
        create_literal_table(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
            "*", "1 AS vector", "2 AS score"
        )
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in values]
        for vec_id, values in valid_vectors.items()
    }
    assert sorted_rows(
        top_inner_products(vectors_df, vectors_df, 9).collect()
    ) == sorted_rows(brute_force_knn(quantized, quantized, 9))


def test_search_returns_empty_result_without_candidate_pairs(spark):
    single_row_df, empty_df = (
        quantize(create_literal_table(spark, rows, EMBEDDINGS_SCHEMA))
        for rows in ([(1, [1.0])], [])
    )
    for queries_df, vectors_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        result_df = top_inner_products(queries_df, vectors_df, 3)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.collect() == []
        )
