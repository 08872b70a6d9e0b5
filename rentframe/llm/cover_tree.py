"""Exact maximum inner product search between two blocks of integer vectors, using dual cover tree traversal.

If a query lies within ``s`` of a centre ``q`` and a point within ``t`` of a centre ``p``, their inner product is at
most ``q.p + s |p| + t |q| + s t`` (Curtin and Ram, 2014). A node pair is pruned when that bound is below the lowest
current k-th best score among the queries under the query node.
"""

from __future__ import annotations

import numpy as np

from rentframe.llm.batches import concat_ranges

# Factor by which the covering radius shrinks at each level.
BASE = 1.3
LEAF_SIZE = 32
# Sentinel for an unfilled top-k slot.
NO_SCORE = np.iinfo(np.int64).min

_INT64_MAX = np.iinfo(np.int64).max
_MATMUL_BATCH_SIZE = 128


def inner_product_upper_bounds(
    a: np.ndarray, a_radii: np.ndarray, b: np.ndarray, b_radii: np.ndarray
) -> np.ndarray:
    """Return pairwise inner product upper bounds for two sets of balls, with a margin for rounding error."""
    a_norms = np.linalg.norm(a, axis=1)
    b_norms = np.linalg.norm(b, axis=1)
    return (
        a @ b.T
        + np.outer(a_norms + a_radii, (b_norms + b_radii) * (1 + 1e-9))
        - np.outer(a_norms, b_norms)
    )


class CoverTree:
    """An array-backed cover tree rooted at node 0. Each node's points are a slice of ``order``, centre first.

    The children of a node of radius r cover its points within r / ``BASE``, their centres are further apart than that,
    and the first child shares its parent's centre. A node is a leaf if it has at most ``LEAF_SIZE`` points or if all
    its points are identical.
    """

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(float)
        self.order = np.arange(len(points))
        node_ranges = [(0, len(points))]
        radii = []
        child_ranges = []
        # Build breadth-first, appending to the list during iteration, so that siblings are stored contiguously.
        for start, size in node_ranges:
            members = self.order[start : start + size].copy()
            first_child = len(node_ranges)
            offsets = points[members] - points[members[0]]
            squared_distances = np.einsum("ij,ij->i", offsets, offsets)
            radii.append(np.sqrt(squared_distances.max()))
            if size > LEAF_SIZE and radii[-1] > 0:
                child_labels = _greedy_cover(
                    offsets, squared_distances, squared_distances.max() / BASE**2
                )
                self.order[start : start + size] = members[
                    np.argsort(child_labels, kind="stable")
                ]
                sizes = np.bincount(child_labels)
                node_ranges.extend(
                    zip(start + sizes.cumsum() - sizes, sizes, strict=True)
                )
            child_ranges.append((first_child, len(node_ranges) - first_child))
        self.start, self.size = np.array(node_ranges).T
        self.first_child, self.child_count = np.array(child_ranges).T
        self.radius, self.centre = np.array(radii), points[self.order[self.start]]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of all the given nodes."""
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of the vectors under the given nodes, grouped by node."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


def _greedy_cover(
    points: np.ndarray, squared_norms: np.ndarray, squared_radius: float
) -> np.ndarray:
    """Return each point's ball index, greedily choosing the first uncovered point as the next centre."""
    labels = np.full(len(points), -1)
    remaining = np.arange(len(points))
    n_balls = 0
    while len(remaining):
        # Compute the distances for a batch of candidate centres with one matrix multiplication.
        batch = remaining[:_MATMUL_BATCH_SIZE]
        in_radius = (
            squared_norms[batch, None]
            + squared_norms[remaining]
            - 2 * points[batch] @ points[remaining].T
            <= squared_radius
        )
        uncovered = np.ones(len(remaining), bool)
        for centre, covered in enumerate(in_radius):
            if uncovered[centre]:
                labels[remaining[covered & uncovered]] = n_balls
                uncovered &= ~covered
                n_balls += 1
        remaining = remaining[uncovered]
    return labels


class DualTreeSearch:
    """Find each query's top ``k`` points, excluding self-matches by id and breaking ties by the smaller id.

    ``thresholds`` are per-query lower bounds known from other searches; points scoring below them may be omitted.
    After construction, ``scores`` and ``ids`` hold one row per query, best first, and ``products`` counts the pairs
    scored.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        point_ids: np.ndarray,
        points: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._query_tree = CoverTree(queries)
        self._point_ids = point_ids
        self._points = points
        self._point_tree = CoverTree(points)
        self._floors, self._k = thresholds.copy(), k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

        stack = [(np.array([0]), 0)]
        while stack:
            stack.extend(self._visit(*stack.pop()))

    def _visit(
        self, query_nodes: np.ndarray, point_node: int
    ) -> list[tuple[np.ndarray, int]]:
        """Score the query nodes against a point node's leaf children, and return the pairs still to visit."""
        tree = self._point_tree
        point_nodes = np.array([point_node])
        query_nodes = self._descend(query_nodes, point_nodes)
        if not len(query_nodes):
            return []
        children = (
            tree.children(point_nodes) if tree.child_count[point_node] else point_nodes
        )
        # Visit the most promising children first, to raise the pruning thresholds for the rest.
        children = children[
            np.argsort(
                -tree.centre[children]
                @ self._query_tree.centre[query_nodes].sum(axis=0)
            )
        ]
        leaves = children[tree.child_count[children] == 0]
        internal_nodes = children[tree.child_count[children] > 0]
        batch_ids = tree.size[leaves].cumsum() // _MATMUL_BATCH_SIZE
        for batch in np.split(leaves, np.flatnonzero(np.diff(batch_ids)) + 1):
            unpruned = self._open_pairs(query_nodes, batch)
            query_rows = self._query_tree.rows(query_nodes[unpruned.any(axis=1)])
            point_rows = tree.rows(batch[unpruned.any(axis=0)])
            for start in range(0, len(point_rows), 2 * _MATMUL_BATCH_SIZE):
                self._score(
                    query_rows, point_rows[start : start + 2 * _MATMUL_BATCH_SIZE]
                )
        return [(query_nodes, child) for child in internal_nodes[::-1]]

    def _descend(self, query_nodes: np.ndarray, point_nodes: np.ndarray) -> np.ndarray:
        """Prune query nodes against one point node, and split the rest down to its children's covering radius."""
        tree = self._query_tree
        max_radius = self._point_tree.radius[point_nodes[0]] / BASE
        while len(query_nodes):
            query_nodes = query_nodes[self._open_pairs(query_nodes, point_nodes)[:, 0]]
            needs_split = (tree.radius[query_nodes] > max_radius) & (
                tree.child_count[query_nodes] > 0
            )
            if not needs_split.any():
                break
            query_nodes = np.concatenate(
                (query_nodes[~needs_split], tree.children(query_nodes[needs_split]))
            )
        return query_nodes

    def _open_pairs(
        self, query_nodes: np.ndarray, point_nodes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound is at least the query node's lowest k-th best score."""
        query_tree = self._query_tree
        point_tree = self._point_tree
        sizes = query_tree.size[query_nodes]
        min_thresholds = np.minimum.reduceat(
            self._floors[query_tree.rows(query_nodes)], sizes.cumsum() - sizes
        )
        balls = (
            query_tree.centre[query_nodes],
            query_tree.radius[query_nodes],
            point_tree.centre[point_nodes],
            point_tree.radius[point_nodes],
        )
        return (
            np.maximum(inner_product_upper_bounds(*balls), NO_SCORE)
            >= min_thresholds[:, None]
        )

    def _score(self, query_rows: np.ndarray, point_rows: np.ndarray) -> None:
        point_rows = point_rows[np.argsort(self._point_ids[point_rows])]
        ids, scores = self._point_ids[point_rows], _exact_inner_products(
            self._queries[query_rows], self._points[point_rows]
        )
        self.products += scores.size
        scores[self._query_ids[query_rows, None] == ids] = NO_SCORE
        to_update = np.flatnonzero(scores.max(axis=1) >= self._floors[query_rows])
        query_rows, scores = query_rows[to_update], scores[to_update]

        # Sort descending with bitwise NOT, which reverses integer order and, unlike negation, can't overflow.
        top_k = np.argsort(~scores, axis=1, kind="stable")[:, : self._k]
        scores = np.hstack(
            (self.scores[query_rows], np.take_along_axis(scores, top_k, axis=1))
        )
        ids = np.hstack((self.ids[query_rows], ids[top_k]))
        top_k = np.lexsort((ids, ~scores))[:, : self._k]
        self.scores[query_rows], self.ids[query_rows] = (
            np.take_along_axis(array, top_k, axis=1) for array in (scores, ids)
        )
        self._floors[query_rows] = np.maximum(
            self._floors[query_rows], self.scores[query_rows, -1]
        )


def _exact_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, in floating point when that is exact. Results are clipped to the int64 range."""
    a_float = a.astype(float)
    b_float = b.astype(float)
    if (
        np.abs(a_float).max(initial=0) * np.abs(b_float).max(initial=0) * a.shape[1]
        < 2**53
    ):
        return (a_float @ b_float.T).astype(np.int64)
    return np.clip(
        a.astype(object) @ b.astype(object).T, -_INT64_MAX, _INT64_MAX
    ).astype(np.int64)
