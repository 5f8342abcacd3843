"""Maximum inner product search within a shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from kerf.llm.arrays import run_start_mask, run_starts

NO_SCORE = np.iinfo(np.int64).min
EXACT_DOUBLE_LIMIT = 2.0**52
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class BallTreeNode:
    """A bounding sphere for a subset of matrix rows. Internal nodes have two children, in `halves`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallTreeNode, ...]

    @classmethod
    def around(
        cls, vectors: np.ndarray, rows: np.ndarray, leaf_size: int
    ) -> BallTreeNode:
        """Build the tree by recursive median splits along the axis between two distant points."""
        points = vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_size:
            return cls(rows, centre, radius, ())
        pivot_offsets = points - points[distances.argmax()]
        axis = pivot_offsets[
            np.einsum("ij,ij->i", pivot_offsets, pivot_offsets).argmax()
        ]
        splits = np.array_split(rows[np.argsort(points @ axis)], 2)
        return cls(
            rows,
            centre,
            radius,
            tuple(cls.around(vectors, split, leaf_size) for split in splits),
        )


class TopKSearch:
    """Top-k search state for a batch of queries that traverse the tree together.

    Attributes:
        scores, matches: Each query's scores and ids, best first; `NO_SCORE` marks empty slots.
        kth: The minimum score that can still enter each query's top k. It starts at the lower
            bound from other shards and increases as matches are found.
        compared: Number of inner products computed.
    """

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> None:
        self._queries = queries
        self._own_ids = query_ids
        self._k = k
        self._points = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._points, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.matches = np.zeros((len(queries), k), np.int64)
        self.kth = np.maximum(min_scores, NO_SCORE + 1)
        self.compared = 0

    def run(self, root: BallTreeNode, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Traverse the tree best-first, pruning queries whose upper bound at a node is below `kth`."""
        frontier: list[tuple] = []

        def push_node(node: BallTreeNode, active: np.ndarray) -> None:
            bounds = (
                self._points[active] @ node.centre + self._norms[active] * node.radius
            )
            heapq.heappush(
                frontier, (-bounds.max(), node.rows[0], node, active, bounds)
            )

        push_node(root, np.arange(len(self._queries)))
        while frontier:
            _, _, node, active, bounds = heapq.heappop(frontier)
            if not len(active := active[bounds >= self.kth[active]]):
                continue
            for child in node.halves:
                push_node(child, active)
            if not node.halves:
                self._admit(
                    active,
                    self._products(active, node, vectors[node.rows]),
                    ids[node.rows],
                )

    def _products(
        self, active: np.ndarray, leaf: BallTreeNode, vectors: np.ndarray
    ) -> np.ndarray:
        self.compared += len(active) * len(vectors)
        if (
            self._norms[active].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            < EXACT_DOUBLE_LIMIT
        ):
            return (self._points[active] @ vectors.T.astype(np.float64)).astype(
                np.int64
            )
        return self._queries[active] @ vectors.T

    def _admit(self, active: np.ndarray, products: np.ndarray, ids: np.ndarray) -> None:
        products[self._own_ids[active, None] == ids] = NO_SCORE
        rows, columns = np.nonzero(products >= self.kth[active, None])
        affected = np.unique(active[rows])
        query = np.concatenate((active[rows], np.repeat(affected, self._k)))
        scores = np.concatenate(
            (products[rows, columns], self.scores[affected].ravel())
        )
        matches = np.concatenate((ids[columns], self.matches[affected].ravel()))
        order = np.lexsort((matches, ~scores, query))
        top_k = order[
            np.arange(len(order)) - run_starts(run_start_mask(query[order])) < self._k
        ].reshape(-1, self._k)
        self.scores[affected], self.matches[affected] = scores[top_k], matches[top_k]
        self.kth[affected] = np.maximum(self.kth[affected], self.scores[affected, -1])
