"""Vantage-point trees over 64-bit fingerprints, with overlapping branches so that no close pair is missed.

Each node computes every point's Hamming distance to its vantage point. By the triangle inequality, the
distances of two points at most `reach` apart differ by at most `reach`. If the inner branch takes
distances up to `radius + reach` and the outer branch those above `radius`, both points share at least one
branch, so no cross-branch comparisons are needed.

The overlap is the tree's overhead, and it shrinks with `reach`. Two fingerprints within 3 bits are within
1 bit on one of their halves, so the search uses two trees. Each is responsible for the pairs that are
close on its own half and may compute distances on that half alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_FULL_MASK = 2**64 - 1
_HALF_MASKS = (2**32 - 1, 2**64 - 2**32)
_NUM_VANTAGE_CANDIDATES = 3
# A split must leave at most this fraction of the node's comparisons, or the overlap outweighs the savings.
_MAX_SPLIT_COST_RATIO = 0.95
_COMPARISONS_PER_BATCH = 2**20


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in `mask`, where `reach` is a matching pair's maximum distance on those bits."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


class Split(NamedTuple):
    metric: HammingMetric
    vantage: np.uint64
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the points routed to the inner and outer branches."""
        distances = self.metric.distances(points, self.vantage)
        return distances <= self.radius + self.metric.reach, distances > self.radius


class Node(NamedTuple):
    """An internal tree node. A child of None represents a leaf."""

    split: Split
    inner: Node | None
    outer: Node | None


def get_split_metrics(
    half: int, max_distance: int
) -> tuple[HammingMetric, HammingMetric]:
    """Return the split metrics for `half` (0 or 1). The 64-bit metric separates points that match on that half."""
    return HammingMetric(_HALF_MASKS[half], max_distance // 2), HammingMetric(
        _FULL_MASK, max_distance
    )


def build(
    points: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: float
) -> Node | None:
    """Build a tree with at most `leaf_size` points per leaf, except where points are too close to split."""
    if len(points) <= max(leaf_size, 1):
        return None
    candidates = points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)]
    cost, split = min(
        _find_best_split(points, metric, vantage)
        for metric in metrics
        for vantage in candidates
    )
    if cost > _MAX_SPLIT_COST_RATIO * len(points) ** 2:
        return None
    return Node(
        split,
        *(
            build(points[branch_mask], metrics, leaf_size)
            for branch_mask in split.sides(points)
        ),
    )


def iter_leaf_indices(tree: Node | None, points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each leaf in order, the indices of the points routed to it by the triangle inequality bounds."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if node is None:
            yield indices
        else:
            inner, outer = node.split.sides(points[indices])
            stack += [(node.outer, indices[outer]), (node.inner, indices[inner])]


def find_close_pairs(
    points: np.ndarray, half: int, max_distance: int, leaf_size: int = 256
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for points within `max_distance`.

    Includes at least every pair that the tree for `half` is responsible for. Pairs may be duplicated.
    """
    for indices in iter_leaf_indices(
        build(points, get_split_metrics(half, max_distance), leaf_size), points
    ):
        leaf_points = points[indices]
        batch_size = max(_COMPARISONS_PER_BATCH // max(len(indices), 1), 1)
        for start in range(0, len(indices), batch_size):
            is_close = (
                np.bitwise_count(
                    leaf_points[start : start + batch_size, None] ^ leaf_points[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _find_best_split(
    points: np.ndarray, metric: HammingMetric, vantage: np.uint64
) -> tuple[int, Split]:
    """Return (comparison count, split) for the radius around `vantage` that minimizes comparisons."""
    cumulative_counts = np.cumsum(
        np.bincount(metric.distances(points, vantage), minlength=65 + metric.reach)
    )
    costs = (
        cumulative_counts[metric.reach :] ** 2
        + (len(points) - cumulative_counts[:65]) ** 2
    )
    return int(costs.min()), Split(metric, vantage, int(costs.argmin()))
