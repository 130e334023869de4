"""Vantage-point tree for batched k-nearest-neighbor search over the vectors of one shard.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (1993). The tree
uses an implicit array layout: each subtree is a contiguous range holding its vantage point, then the inner (nearer)
half of the remaining points, then the outer (farther) half. This allows it to be stored as ordinary rows.
"""

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 64

# Relative tolerance on pruning bounds, so that floating-point error never prunes a tied point.
_DISTANCE_TOLERANCE = 1e-9
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class VantageTree:
    """Points in tree order. A node's inner subtree is at distance <= `inner`, its outer subtree at >= `outer`."""

    ids: np.ndarray
    points: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the permutation that puts the points in tree order, and the inner and outer radius at each position."""
    order = np.arange(len(points))
    inner = np.zeros(len(points))
    outer = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low <= LEAF_POINTS:
            continue
        # Pick the point farthest from the centroid, since peripheral points give the widest spread of distances.
        node_points = points[order[low:high]]
        vantage_idx = _distances(node_points, node_points.mean(axis=0)).argmax()
        distances = _distances(node_points, node_points[vantage_idx])
        distances[vantage_idx] = -1
        sorted_idx = np.argsort(distances, kind="stable")
        mid = _midpoint(low, high)
        order[low:high] = order[low:high][sorted_idx]
        inner[low], outer[low] = distances[sorted_idx[mid - low - 1 : mid - low + 1]]
        stack += [(low + 1, mid), (mid, high)]
    return order, inner, outer


class KnnSearch:
    """Find the `k` nearest neighbors of each query, ordered by distance and then id, excluding the query's own id.

    By the triangle inequality, the distance from a query to a subtree's boundary is a lower bound on its distance to
    any point in that subtree. The subtree is pruned if `relaxation` times that bound exceeds the current k-th best
    distance. Unfilled result slots have an infinite distance.

    Each query first searches its own leaf to get an initial bound. A single traversal then visits each node once,
    with all the queries that cannot prune it.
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
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._point_squares = np.square(tree.points).sum(axis=1)
        self._query_squares = np.square(queries).sum(axis=1)
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0
        self._own_leaf = np.zeros(len(queries), np.intp)
        self._descend(0, len(tree.points), np.arange(len(queries)))
        self._sweep(0, len(tree.points), np.arange(len(queries)))

    def _descend(self, low: int, high: int, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if high - low <= LEAF_POINTS:
            self._own_leaf[query_idx] = low
            self._scan(low, high, query_idx)
            return
        _, inner_bounds, outer_bounds = self._gaps(low, query_idx)
        is_inside = inner_bounds <= outer_bounds
        mid = _midpoint(low, high)
        self._descend(low + 1, mid, query_idx[is_inside])
        self._descend(mid, high, query_idx[~is_inside])

    def _sweep(self, low: int, high: int, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if high - low <= LEAF_POINTS:
            self._scan(low, high, query_idx[self._own_leaf[query_idx] != low])
            return
        distances, inner_bounds, outer_bounds = self._gaps(low, query_idx)
        self._offer(low, query_idx, distances[:, None])

        def should_visit(lower_bounds: np.ndarray) -> np.ndarray:
            tolerance = _DISTANCE_TOLERANCE * (distances + self._tree.outer[low])
            return (
                self._relaxation * (lower_bounds - tolerance)
                <= self.distances[query_idx, -1]
            )

        is_inside = inner_bounds <= outer_bounds
        mid = _midpoint(low, high)
        self._sweep(low + 1, mid, query_idx[is_inside | should_visit(inner_bounds)])
        self._sweep(mid, high, query_idx[~is_inside | should_visit(outer_bounds)])

    def _gaps(
        self, vantage_idx: int, query_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries' distances to a vantage point and their lower bounds for its inner and outer subtrees."""
        distances = _distances(self._queries[query_idx], self._tree.points[vantage_idx])
        return (
            distances,
            distances - self._tree.inner[vantage_idx],
            self._tree.outer[vantage_idx] - distances,
        )

    def _scan(self, low: int, high: int, query_idx: np.ndarray) -> None:
        """Prefilter a leaf with a matrix product, then compute exact distances for the candidate pairs."""
        points = self._tree.points[low:high]
        sq_norm_sums = (
            self._query_squares[query_idx, None] + self._point_squares[low:high]
        )
        sq_lower_bounds = (
            sq_norm_sums * (1 - _DISTANCE_TOLERANCE)
            - 2 * self._queries[query_idx] @ points.T
        )
        rows, cols = np.nonzero(
            ~(sq_lower_bounds > np.square(self.distances[query_idx, -1:]))
        )
        distances = np.full(sq_lower_bounds.shape, np.inf)
        batch_size = max(_VALUES_PER_BATCH // points.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            batch_cols = cols[start : start + batch_size]
            distances[batch_rows, batch_cols] = _distances(
                self._queries[query_idx[batch_rows]], points[batch_cols]
            )
        self._offer(low, query_idx, distances)

    def _offer(self, low: int, query_idx: np.ndarray, distances: np.ndarray) -> None:
        self.comparisons += distances.size
        ids = self._tree.ids[low : low + distances.shape[1]]
        distances = np.where(self._query_ids[query_idx, None] == ids, np.inf, distances)
        can_improve = distances.min(axis=1) <= self.distances[query_idx, -1]
        query_idx = query_idx[can_improve]
        distances = distances[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, distances.shape)])
        distances = np.hstack([self.distances[query_idx], distances])
        top_k = np.lexsort((ids, distances))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.distances[query_idx] = np.take_along_axis(distances, top_k, axis=1)


def _midpoint(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=1))
