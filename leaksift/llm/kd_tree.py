"""K-d trees over vectors of small counts (Bentley, 1975), built and searched breadth-first with numpy."""

from dataclasses import dataclass

import numpy as np

_MAY_GAIN, _MAY_LOSE = 1, 2


@dataclass(frozen=True)
class KdForest:
    """K-d trees stored in shared arrays, where node ``k`` is the root of tree ``k``.

    A node routes vectors whose count in ``dimension`` is below its ``threshold`` to node ``left``, and all
    others to node ``left + 1``. ``left`` is 0 for a leaf.
    """

    dimension: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, tree_ids: np.ndarray, leaf_size: int = 1
    ) -> "KdForest":
        """Build the trees by splitting each node at the mean of its highest-variance dimension.

        Splitting stops when a node has at most ``leaf_size`` points or all its points are equal.
        ``tree_ids`` must contain every integer from 0 to its maximum.
        """
        dimensions, thresholds, lefts = ([np.zeros(0, np.int64)] for _ in range(3))
        nodes, node_offset = tree_ids, 0
        while len(nodes):
            order = np.argsort(nodes, kind="stable")
            points, nodes = points[order], nodes[order]
            sizes = np.bincount(nodes)
            starts = sizes.cumsum() - sizes
            sums = np.add.reduceat(points, starts, dtype=np.int64)
            sum_squares = np.add.reduceat(
                np.square(points, dtype=np.uint16), starts, dtype=np.int64
            )
            scaled_variance = sum_squares * sizes[:, None] - sums**2
            dimension = scaled_variance.argmax(axis=1)
            should_split = scaled_variance.any(axis=1) & (sizes > leaf_size)
            threshold = -(-sums[np.arange(len(sizes)), dimension] // sizes)
            left = 2 * (should_split.cumsum() - 1)
            node_offset = node_offset + len(sizes)
            dimensions.append(dimension)
            thresholds.append(threshold)
            lefts.append(np.where(should_split, node_offset + left, 0))
            points = points[should_split[nodes]]
            nodes = nodes[should_split[nodes]]
            nodes = left[nodes] + (
                points[np.arange(len(nodes)), dimension[nodes]] >= threshold[nodes]
            )
        return cls(
            np.concatenate(dimensions),
            np.concatenate(thresholds).astype(np.int16),
            np.concatenate(lefts),
        )

    def home(self, vectors: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return the leaf whose cell contains each vector."""
        vector_ids, leaves = self.search(
            vectors, tree_ids, may_gain=False, may_lose=False
        )
        return leaves[np.argsort(vector_ids)]

    def search(
        self,
        vectors: np.ndarray,
        tree_ids: np.ndarray,
        may_gain: bool | np.ndarray,
        may_lose: bool = True,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, leaf) pairs for the cells reachable with at most one increment and one decrement.

        Each search path tracks its remaining edit budget, which encodes its distance from the current cell. It
        visits the far side of a split only if that is one step away in a direction the budget still allows.
        """
        vector_ids = np.arange(len(vectors))
        nodes = tree_ids
        counts = vectors.ravel()
        budget = np.full(
            len(vectors), may_gain * _MAY_GAIN + may_lose * _MAY_LOSE, np.uint8
        )
        matched_ids = [vector_ids[:0]]
        matched_leaves = [nodes[:0]]
        while len(nodes):
            left = self.left[nodes]
            if not (is_inner := left > 0).all():
                matched_ids.append(vector_ids[~is_inner])
                matched_leaves.append(nodes[~is_inner])
                inner = np.flatnonzero(is_inner)
                vector_ids = vector_ids[inner]
                nodes = nodes[inner]
                budget = budget[inner]
                left = left[inner]
            delta = (
                counts[vector_ids * vectors.shape[1] + self.dimension[nodes]]
                - self.threshold[nodes]
            )
            step = (
                (delta == -1) * np.uint8(_MAY_GAIN) + (delta == 0) * np.uint8(_MAY_LOSE)
            ) & budget
            far = np.flatnonzero(step)
            nodes = np.concatenate([left + (delta >= 0), left[far] + (delta[far] < 0)])
            vector_ids = np.concatenate([vector_ids, vector_ids[far]])
            budget = np.concatenate([budget, budget[far] - step[far]])
        return np.concatenate(matched_ids), np.concatenate(matched_leaves)
