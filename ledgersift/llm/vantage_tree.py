"""A per-shard vantage-point tree with batched nearest-neighbour search.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(1993). The tree is stored implicitly in the vector order: each node is a range that starts with its
vantage point, followed by the inner subtree (within the radius) and then the outer subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 32
# Prevents rounding errors from pruning a vector that ties with the current k-th nearest neighbour.
_TOLERANCE = 1e-12


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - point).sum(axis=1))


def _child_ranges(low: int, high: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (low + 1 + high) // 2
    return (low + 1, middle), (middle, high)


@dataclass(frozen=True)
class VantageTree:
    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
    """Build a tree, splitting by distance rank so it stays balanced even with duplicate vectors.

    Each node's vantage point is the vector farthest from its parent's, since outliers split best.
    """
    order = np.argsort(ids, kind="stable")
    radii = np.zeros(len(ids))
    nodes = [(0, len(ids))]
    for low, high in nodes:
        if high - low > _LEAF_SIZE:
            vantage = order[high - 1]
            rest = order[low : high - 1]
            dists = distances(vectors[rest], vectors[vantage])
            nearest_first = np.argsort(dists, kind="stable")
            order[low:high] = np.append(vantage, rest[nearest_first])
            inner, outer = _child_ranges(low, high)
            radii[low] = dists[nearest_first[outer[0] - inner[0]]]
            nodes += [inner, outer]
    return VantageTree(ids[order], vectors[order], radii)


class NearestNeighbours:
    """Tracks each query's ``k`` nearest ``ids`` and their ``distances`` (infinite if unfilled)."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.ids = np.zeros((n_queries, k), np.int64)
        self.distances = np.full((n_queries, k), np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, dists: np.ndarray
    ) -> None:
        """Merge each query's row of candidates into its current top ``k``."""
        may_improve = dists.min(axis=1) <= self.distances[query_indices, -1]
        rows = query_indices[may_improve]
        all_distances = np.hstack([self.distances[rows], dists[may_improve]])
        all_ids = np.hstack(
            [self.ids[rows], np.broadcast_to(ids, dists.shape)[may_improve]]
        )
        top_k = np.lexsort((all_ids, all_distances))[:, : self.ids.shape[1]]
        self.distances[rows] = np.take_along_axis(all_distances, top_k, axis=1)
        self.ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)


class TreeSearch(NearestNeighbours):
    """Finds the `NearestNeighbours` of a batch of queries in one tree.

    By the triangle inequality, a query's distance to a node's boundary is a lower bound on its
    distance to any vector on the other side. That subtree is pruned if ``relaxation`` times the
    bound exceeds the current k-th nearest distance. A relaxation of 1 gives exact results;
    otherwise each returned distance is at most that factor times the true one.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        super().__init__(len(queries), k)
        self._tree = tree
        self._own_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._query_squares = np.square(queries).sum(axis=1)
        self._vector_squares = np.square(tree.vectors).sum(axis=1)
        self._first_leaf = np.full(len(queries), -1)
        self.n_compared = 0
        self._descend(np.arange(len(queries)), 0, len(tree.ids))
        self._sweep(np.arange(len(queries)), 0, len(tree.ids))

    def _descend(self, active: np.ndarray, low: int, high: int) -> None:
        """Search the leaf containing each query to get an initial distance bound."""
        if high - low <= _LEAF_SIZE:
            self._first_leaf[active] = low
            self._search_leaf(active, low, high)
        elif len(active):
            dists = distances(self._queries[active], self._tree.vectors[low])
            is_inside = dists < self._tree.radii[low]
            for child_range, in_child in zip(
                _child_ranges(low, high), (is_inside, ~is_inside)
            ):
                self._descend(active[in_child], *child_range)

    def _sweep(self, active: np.ndarray, low: int, high: int) -> None:
        if high - low <= _LEAF_SIZE:
            self._search_leaf(active[self._first_leaf[active] != low], low, high)
        elif len(active):
            dists = distances(self._queries[active], self._tree.vectors[low])
            self._offer_range(active, low, dists[:, None])
            radius = self._tree.radii[low]
            for child_range, gap in zip(
                _child_ranges(low, high), (dists - radius, radius - dists)
            ):
                bound = self._relaxation * (gap - _TOLERANCE * (dists + radius))
                self._sweep(active[bound <= self.distances[active, -1]], *child_range)

    def _search_leaf(self, active: np.ndarray, low: int, high: int) -> None:
        """Prune most pairs with one matrix product, then compute exact distances for the rest.

        The product loses precision for nearby vectors, so it is used only as a lower bound, after
        subtracting a tolerance larger than the possible rounding error.
        """
        if not len(active):
            return
        queries = self._queries[active]
        vectors = self._tree.vectors[low:high]
        sq_norm_sums = (
            self._query_squares[active, None] + self._vector_squares[low:high]
        )
        sq_lower_bounds = sq_norm_sums * (
            1 - _TOLERANCE * queries.shape[1]
        ) - queries @ (2 * vectors.T)
        rows, columns = np.nonzero(
            ~(sq_lower_bounds > np.square(self.distances[active, -1:]))
        )
        dists = np.full(sq_lower_bounds.shape, np.inf)
        dists[rows, columns] = distances(queries[rows], vectors[columns])
        self._offer_range(active, low, dists)

    def _offer_range(self, active: np.ndarray, low: int, dists: np.ndarray) -> None:
        ids = self._tree.ids[low : low + dists.shape[1]]
        self.n_compared += dists.size
        self.offer(
            active, ids, np.where(ids == self._own_ids[active, None], np.inf, dists)
        )
