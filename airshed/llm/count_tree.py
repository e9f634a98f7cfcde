"""An R-tree over the count vectors of sets (based on Zhang et al., ICDE 2017).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of the element-wise minimum of two vectors is an upper bound on the overlap of their sets. The same
sum against the upper corner of a bounding box bounds the overlap with all points inside, so a
search can prune whole subtrees.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from airshed.llm import arrays

FANOUT = 8


def count_vectors(tokens: np.ndarray, offsets: np.ndarray, buckets: int) -> np.ndarray:
    """Count each set's tokens per hash bucket."""
    bins = arrays.parent_indices(offsets) * buckets + (
        arrays.mix64(tokens) % buckets
    ).astype(np.int64)
    counts = np.bincount(bins, minlength=(len(offsets) - 1) * buckets)
    return counts.astype(np.int32).reshape(-1, buckets)


@dataclass(frozen=True)
class _Level:
    """The bounding boxes of one tree level. Node ``i``'s children start at index ``i * FANOUT``."""

    corners: np.ndarray
    least_sizes: np.ndarray


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting along the widest dimension."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _sort_leaves(points, np.arange(len(points)))
        level = _Level(points[self._order], points.sum(axis=1)[self._order])
        self._levels = [level]
        while len(level.corners) > FANOUT:
            child_offsets = np.arange(0, len(level.corners), FANOUT)
            level = _Level(
                np.maximum.reduceat(level.corners, child_offsets),
                np.minimum.reduceat(level.least_sizes, child_offsets),
            )
            self._levels.append(level)

    def search(
        self,
        query: np.ndarray,
        predicate: Callable[..., np.ndarray],
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of candidates whose overlap bound satisfies ``predicate``, best first.

        ``predicate(overlap, size, other_size)`` must be monotonic: if true, it must remain true for
        a larger ``overlap`` or a smaller ``other_size``.
        """
        size = query.sum()
        leaves = np.flatnonzero(candidate_mask[self._order])
        for height, level in reversed(list(enumerate(self._levels))):
            ancestors = leaves // FANOUT**height
            is_run_start = arrays.run_start_mask(ancestors)
            nodes = ancestors[is_run_start]
            bounds = np.minimum(level.corners[nodes], query).sum(axis=1)
            passed = predicate(bounds, size, level.least_sizes[nodes])
            leaves = leaves[passed[np.cumsum(is_run_start) - 1]]
        distance = self._levels[0].least_sizes[leaves] - 2 * bounds[passed]
        return self._order[leaves[np.argsort(distance, kind="stable")]]


def _sort_leaves(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= FANOUT:
        return indices
    widest_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_dim], kind="stable")]
    split = 2 ** ((len(indices) - 1).bit_length() - 1)
    return np.append(
        _sort_leaves(points, indices[:split]), _sort_leaves(points, indices[split:])
    )
