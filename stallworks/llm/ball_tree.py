"""Maximum inner-product search over one shard of integer vectors, using a ball tree.

See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012: a query's inner product
with any vector in a ball is at most `dot(query, centre) + norm(query) * radius`.
"""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128
MAX_ID = np.iinfo(np.int64).max
NO_SCORE = -MAX_ID

# Relative margin added to bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
# Integer inner products up to this limit are exact in double precision.
_FLOAT64_EXACT_LIMIT = 2.0**52


@dataclass(frozen=True)
class Ball:
    """A node of the tree. `rows` index the shard's vectors; a leaf has no `children`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray) -> Ball:
        """Build a tree over `rows` by median splits along the line through two distant pivots."""
        node_points = points[rows]
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= LEAF_SIZE:
            return cls(rows, centre, radius, ())
        left_pivot = node_points[distances.argmax()]
        right_pivot = node_points[
            np.linalg.norm(node_points - left_pivot, axis=1).argmax()
        ]
        halves = np.array_split(
            rows[np.argsort(node_points @ (right_pivot - left_pivot))], 2
        )
        return cls(
            rows, centre, radius, tuple(cls.around(points, half) for half in halves)
        )


class ShardSearch:
    """Find the top `k` `scores` and their `ids` in one shard for a batch of queries.

    `floors` holds each query's known lower bound on the score. It rises as better vectors are
    found, and nodes bounded below it are pruned. Ties are accepted only up to the id in
    `floor_ids`, which filters out large groups of duplicates. Unfilled slots have `NO_SCORE`.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
        floor_ids: np.ndarray | int = MAX_ID,
    ) -> None:
        self._query_ids = query_ids
        self._exact_queries = queries
        self._k = k
        self._queries = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._queries, axis=1)
        self.floors = floors.copy()
        self.floor_ids = np.full(len(queries), floor_ids)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Visit nodes by descending upper bound, skipping the queries a node cannot improve."""
        points = vectors.astype(np.float64)
        fits_double = (
            self._lengths.max() * np.linalg.norm(points, axis=1).max()
            < _FLOAT64_EXACT_LIMIT
        )
        left, right = (
            (self._queries, points) if fits_double else (self._exact_queries, vectors)
        )
        heap, tiebreaker = [], itertools.count()

        def push_node(node: Ball, query_idx: np.ndarray) -> None:
            bounds = (
                self._queries[query_idx] @ node.centre
                + self._lengths[query_idx] * node.radius
            )
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, query_idx, bounds)
            )

        push_node(Ball.around(points, np.arange(len(points))), np.arange(len(left)))
        while heap:
            *_, node, query_idx, bounds = heapq.heappop(heap)
            # Do not prune when the upper and lower bounds are equal, since a smaller id wins a tie.
            query_idx = query_idx[bounds >= self.floors[query_idx]]
            if len(query_idx) == 0:
                continue
            for child in node.children:
                push_node(child, query_idx)
            if not node.children:
                products = (left[query_idx] @ right[node.rows].T).astype(np.int64)
                self._keep_best(query_idx, ids[node.rows], products)

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, products: np.ndarray
    ) -> None:
        self.products += products.size
        floors = self.floors[query_idx, None]
        is_candidate = (products > floors) | (
            (products == floors) & (ids <= self.floor_ids[query_idx, None])
        )
        rows, columns = np.nonzero(
            is_candidate & (ids != self._query_ids[query_idx, None])
        )
        updated_idx = query_idx[np.unique(rows)]
        merged_query_idx = np.concatenate(
            [np.repeat(updated_idx, self._k), query_idx[rows]]
        )
        merged_scores = np.concatenate(
            [self.scores[updated_idx].ravel(), products[rows, columns]]
        )
        merged_ids = np.concatenate([self.ids[updated_idx].ravel(), ids[columns]])
        order = np.lexsort((merged_ids, -merged_scores, merged_query_idx))
        top_idx = order[
            np.searchsorted(merged_query_idx[order], updated_idx)[:, None]
            + np.arange(self._k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            merged_scores[top_idx],
            merged_ids[top_idx],
        )
        full_idx = updated_idx[self.scores[updated_idx, -1] != NO_SCORE]
        self.floors[full_idx], self.floor_ids[full_idx] = (
            self.scores[full_idx, -1],
            self.ids[full_idx, -1],
        )
