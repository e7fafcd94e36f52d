"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search (MIPS).

The inner product is not a metric, so vectors are scaled by the maximum norm and lifted onto the unit sphere with an
extra coordinate. This reduces MIPS to nearest-neighbour search for the normalised query (Bachrach et al., 2014).
"""

from typing import NamedTuple

import numpy as np

# Floating-point tolerances for distances on the unit sphere and for inner products of unit vectors.
DISTANCE_SLACK = 1e-6
PRODUCT_SLACK = 1e-12
NO_ID = np.iinfo(np.int64).max
CLASSES_PER_OCTAVE = 2
MAX_CLASSES = 16


def _directions_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    scaled_norms = np.maximum(
        np.linalg.norm(vectors / max_abs, axis=1, keepdims=True), PRODUCT_SLACK
    )
    return vectors / max_abs / scaled_norms, (max_abs * scaled_norms).ravel()


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    directions, norms = _directions_and_norms(vectors)
    norms /= norms.max()
    return np.column_stack([directions * norms[:, None], np.sqrt(1 - norms**2)])


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantageTree(NamedTuple):
    """Vectors in tree order. Each node covers a range, split into near and far halves around a vantage point.

    Nodes use binary heap numbering. `vantages` holds each internal node's vantage point as an index into `vectors`.
    `shells` holds the minimum and maximum distance from a node's vectors to its parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
    """Build a tree, splitting by rank rather than radius so that duplicate vectors cannot unbalance it."""
    points = _lift_to_unit_sphere(vectors)
    order = np.argsort(ids, kind="stable")
    n_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
    vantages = np.zeros(n_leaves, np.int64)
    shells = np.zeros((2 * n_leaves, 2))

    def split_node(node: int, start: int, stop: int) -> None:
        if node >= n_leaves:
            return
        node_points = points[order[start:stop]]
        half = (stop - start) // 2
        # Choose the point farthest from the centroid to maximise the spread of distances.
        vantages[node] = order[
            start + np.argmin(node_points @ node_points.mean(axis=0))
        ]
        distances = _chord_distance(node_points @ points[vantages[node]])
        distance_order = np.argsort(distances, kind="stable")
        order[start:stop] = order[start:stop][distance_order]
        shells[2 * node : 2 * node + 2] = distances[
            distance_order[[0, half - 1, half, -1]]
        ].reshape(2, 2)
        split_node(2 * node, start, start + half)
        split_node(2 * node + 1, start + half, stop)

    split_node(1, 0, len(ids))
    return VantageTree(ids[order], vectors[order], np.argsort(order)[vantages], shells)


def build_trees(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> list[VantageTree]:
    """Build one tree per norm bucket, so unit vectors need only one (Yan et al., "Norm-Ranging LSH", 2018).

    Lifted with high-norm vectors, low-norm ones would cluster at the pole, where a relaxed search prunes them all.
    """
    log_norms = np.log2(_directions_and_norms(vectors)[1])
    buckets = np.minimum(
        np.floor(CLASSES_PER_OCTAVE * (log_norms.max() - log_norms)), MAX_CLASSES - 1
    )
    return [
        build_tree(ids[buckets == bucket], vectors[buckets == bucket], leaf_size)
        for bucket in np.unique(buckets)
    ]


class TreeSearch:
    """Search a tree for each query's top-`k` `ids` and `scores`. `found` is false for unfilled result slots.

    A subtree is pruned if its triangle-inequality lower bound exceeds the query's current k-th best distance. Lifting
    puts a lower-norm vector at a minimum offset from every query, and only the distance beyond that offset is scaled
    by `relaxation`. `compared` counts the query-vector pairs that were not pruned.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._points = _lift_to_unit_sphere(tree.vectors)
        self._offsets = _chord_distance(np.linalg.norm(self._points[:, :-1], axis=1))
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._directions = np.column_stack(
            [_directions_and_norms(queries)[0], np.zeros(len(queries))]
        )
        self.ids = np.full((len(queries), k), NO_ID)
        self.scores, self._cosines = np.full((2, len(queries), k), -np.inf)
        self._homes = np.zeros(len(queries), np.int64)
        self.compared = 0

        all_queries = np.arange(len(queries))
        self._descend(1, 0, len(tree.ids), all_queries)
        self._backtrack(1, 0, len(tree.ids), all_queries, np.zeros(len(queries)))
        self.found = self._cosines > -np.inf

    def _gaps(self, node: int, queries: np.ndarray) -> np.ndarray:
        """Return each query's signed distance to the shells of the node's two children (negative inside a shell)."""
        distances = _chord_distance(
            self._directions[queries] @ self._points[self._tree.vantages[node]]
        )
        inner_radii, outer_radii = self._tree.shells[2 * node : 2 * node + 2].T[
            :, :, None
        ]
        return np.maximum(inner_radii - distances, distances - outer_radii)

    def _descend(self, node: int, start: int, stop: int, queries: np.ndarray) -> None:
        """Scan each query's most promising leaf to get an initial pruning radius."""
        if node >= len(self._tree.vantages):
            self._homes[queries] = node
            self._scan(start, stop, queries)
        elif len(queries):
            near_dist, far_dist = self._gaps(node, queries)
            self._descend(
                2 * node, start, (start + stop) // 2, queries[near_dist <= far_dist]
            )
            self._descend(
                2 * node + 1, (start + stop) // 2, stop, queries[near_dist > far_dist]
            )

    def _backtrack(
        self, node: int, start: int, stop: int, queries: np.ndarray, bounds: np.ndarray
    ) -> None:
        min_dist = bounds - DISTANCE_SLACK
        excess_dist = np.maximum(min_dist - self._offsets[start:stop].max(initial=0), 0)
        should_visit = min_dist + (
            self._relaxation - 1
        ) * excess_dist <= _chord_distance(self._cosines[queries, -1])
        queries = queries[should_visit]
        bounds = bounds[should_visit]
        if node >= len(self._tree.vantages):
            self._scan(start, stop, queries[self._homes[queries] != node])
        elif len(queries):
            near_bounds, far_bounds = np.maximum(self._gaps(node, queries), bounds)
            self._backtrack(2 * node, start, (start + stop) // 2, queries, near_bounds)
            self._backtrack(
                2 * node + 1, (start + stop) // 2, stop, queries, far_bounds
            )

    def _scan(self, start: int, stop: int, queries: np.ndarray) -> None:
        ids = self._tree.ids[start:stop]
        cosines = self._directions[queries] @ self._points[start:stop].T
        self.compared += cosines.size
        is_candidate = cosines >= self._cosines[queries, -1:] - PRODUCT_SLACK
        row, column = np.nonzero(is_candidate & (ids != self._query_ids[queries, None]))
        query_idx = queries[row]
        scores = np.zeros(len(row))
        # Matrix product rounding depends on position. Sum in a fixed order so identical vectors tie exactly.
        for query_component, vector_component in zip(
            self._queries.T, self._tree.vectors[start:stop].T
        ):
            scores += query_component[query_idx] * vector_component[column]

        updated = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(updated, k), query_idx])
        to_merge = (
            (self.scores, scores),
            (self.ids, ids[column]),
            (self._cosines, cosines[row, column]),
        )
        scores, ids, cosines = (
            np.concatenate([old[updated].ravel(), new]) for old, new in to_merge
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated], self._cosines[updated] = (
            scores[top_k],
            ids[top_k],
            cosines[top_k],
        )
