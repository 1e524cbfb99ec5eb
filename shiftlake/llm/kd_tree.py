"""KD-tree for exact, batched k-nearest-neighbor search using best-first traversal."""

import numpy as np

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
LEAF_SIZE = 128

# Pads every bound by enough to cover floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12


class KdTree:
    """A KD-tree with median splits on the widest dimension and a tight bounding box per node.

    The tree is complete and uses a heap layout: node ``i`` has children ``2i+1`` and ``2i+2``.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        metric: str,
        leaf_size: int = LEAF_SIZE,
    ):
        self._is_euclidean = metric == EUCLIDEAN
        self._first_leaf = (1 << ((len(ids) - 1) // max(2, leaf_size)).bit_length()) - 1
        self._spans = [slice(0, len(ids))]
        order = np.arange(len(ids))
        self._low, self._high = np.empty((2, 2 * self._first_leaf + 1, points.shape[1]))
        for node, span in enumerate(self._spans):
            node_points = points[order[span]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                axis = np.argmax(self._high[node] - self._low[node])
                half = len(node_points) // 2
                order[span] = order[span][np.argpartition(node_points[:, axis], half)]
                middle = span.start + half
                self._spans += [slice(span.start, middle), slice(middle, span.stop)]
        self._ids = ids[order]
        self._points = points[order]
        self._squares = np.square(self._points).sum(axis=1)
        self.leaf_visits = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of each query's top ``k`` points, in descending score order.

        Points must score at least the query's entry in ``min_scores``. Ties go to the smaller ID,
        a query never matches its own ID, and unfilled slots score -inf. On each iteration, every
        query expands the frontier node with the highest upper bound. A query stops once that bound
        falls below its k-th best score.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        frontier = np.full((len(queries), len(self._spans)), -np.inf)
        tolerances = _ROUNDING_TOLERANCE * (
            np.square(queries).sum(axis=1) + self._squares.max()
        )
        active = np.arange(len(queries))
        thresholds = min_scores.copy()
        frontier[:, 0] = self._bounds(queries, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            upper_bounds = frontier[active, nodes] + tolerances[active]
            can_improve = (upper_bounds > -np.inf) & (
                upper_bounds >= thresholds[active]
            )
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf
            is_internal = nodes < self._first_leaf
            expanding = active[is_internal]
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[expanding, children] = self._bounds(
                    queries[expanding], children
                )
            for leaf in np.unique(nodes[~is_internal]):
                query_rows = active[nodes == leaf]
                span = self._spans[leaf]
                self.leaf_visits += len(query_rows)
                leaf_scores = self._scores(queries[query_rows], span)
                is_not_self = query_ids[query_rows, None] != self._ids[span]
                is_match = is_not_self & (leaf_scores >= thresholds[query_rows, None])
                has_match = is_match.any(axis=1)
                query_rows = query_rows[has_match]
                leaf_scores = np.where(
                    is_match[has_match], leaf_scores[has_match], -np.inf
                )
                ids[query_rows], scores[query_rows] = _merge_top_k(
                    ids[query_rows], scores[query_rows], self._ids[span], leaf_scores
                )
                thresholds[query_rows] = np.maximum(
                    thresholds[query_rows], scores[query_rows, -1]
                )
        return ids, scores

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within its node's bounding box."""
        low, high = self._low[nodes], self._high[nodes]
        if self._is_euclidean:
            return -np.square(queries - np.clip(queries, low, high)).sum(axis=1)
        return np.maximum(queries * low, queries * high).sum(axis=1)

    def _scores(self, queries: np.ndarray, span: slice) -> np.ndarray:
        dot_products = queries @ self._points[span].T
        if self._is_euclidean:
            query_squared_norms = np.square(queries).sum(axis=1, keepdims=True)
            return 2 * dot_products - self._squares[span] - query_squared_norms
        return dot_products


def _merge_top_k(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each row's top-k results, keeping the same k."""
    all_ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    all_scores = np.hstack([scores, new_scores])
    top_k = np.lexsort((all_ids, -all_scores))[:, : ids.shape[1]]
    return np.take_along_axis(all_ids, top_k, 1), np.take_along_axis(
        all_scores, top_k, 1
    )
