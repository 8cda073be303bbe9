"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2009), over unit vectors."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Clusters do not need to fully converge, because calibration measures the recall they actually achieve.
_LLOYD_ITERATIONS = 10


class KMeansTree(NamedTuple):
    """A tree indexed by node ID, with the root at 0. Sibling IDs are contiguous, as are the leaf IDs in any subtree."""

    centres: np.ndarray
    children: list[range]
    leaf_of: dict[int, int]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching_factor: int, max_leaf_size: float, seed: int
    ) -> KMeansTree:
        """Recursively split the points until each leaf has at most ``max_leaf_size`` points or only identical ones."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(points.shape[1])]
        children = [range(0)]
        node_to_leaf = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            clusters = _k_means(
                node_points,
                min(branching_factor, math.ceil(len(node_points) / max_leaf_size)),
                rng,
            )
            if len(clusters) < 2:
                node_to_leaf[node] = len(node_to_leaf)
                continue
            children[node] = range(len(centres), len(centres) + len(clusters))
            centres += [cluster.mean(axis=0) for cluster in clusters]
            children += [range(0)] * len(clusters)
            stack += zip(children[node], clusters)
        return cls(np.array(centres), children, node_to_leaf)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each point by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node in self.leaf_of:
                leaf_ids[rows] = self.leaf_of[node]
            elif len(rows):
                assignments = _assign_nearest_centre(
                    points[rows], self.centres[self.children[node]]
                )
                stack += [
                    (child, rows[assignments == index])
                    for index, child in enumerate(self.children[node])
                ]
        return leaf_ids

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, always expanding the nearest node in the priority queue."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (children := self.children[node]):
                yield self.leaf_of[node]
                continue
            deltas = self.centres[children.start : children.stop] - point
            for entry in zip(np.vecdot(deltas, deltas).tolist(), children):
                heapq.heappush(queue, entry)


def _assign_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - np.vecdot(centres, centres) / 2).argmax(axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Partition the points into at most ``k`` non-empty clusters, using k-means++ initialization."""
    if k < 2:
        return [points]
    initial_centres = []
    min_distances = np.ones(len(points))
    while len(initial_centres) < k and min_distances.max() > 1e-12:
        initial_centres.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
        min_distances = np.minimum(
            min_distances, np.maximum(1 - points @ initial_centres[-1], 0)
        )
    centres = np.array(initial_centres)
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _assign_nearest_centre(points, centres)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
