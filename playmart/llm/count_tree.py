"""An R-tree over set count vectors, for exact Jaccard similarity search within one shard.

See Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (ICDE 2017). Elements are hashed into groups, and each set is represented by its per-group
counts. The sum of the element-wise minima of two vectors is an upper bound on the sets' overlap.
Replacing one vector with a bounding box's upper corner bounds the overlap with every set in that box.
"""

from __future__ import annotations

import numpy as np

from playmart.llm.ragged import Ragged

GROUP_BITS = 8
FANOUT = 16


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """Return the size of a set of 64-bit hashes, followed by its element count per group."""
    counts = np.bincount(hashes >> 32 & 2**GROUP_BITS - 1, minlength=2**GROUP_BITS)
    return np.concatenate([[len(hashes)], counts], dtype=np.int32)


class CountTree:
    """A bulk-loaded index over one or more sets. Each set must be a sorted, non-empty array of hashes."""

    def __init__(self, sets: Ragged, threshold_percent: int) -> None:
        self._percent = threshold_percent
        self._sizes = sets.lengths
        self._hashes, codes = np.unique(sets.values, return_inverse=True)
        self._codes = Ragged(codes, sets.offsets)

        points = np.stack([count_vector(sets[row]) for row in range(len(sets))])
        self._leaves = _bulk_load_order(points, np.arange(len(sets)))
        # Each level stores the upper corner and minimum set size per node. The bottom level stores the points.
        self._levels = [(points[self._leaves], self._sizes[self._leaves])]
        while len(self._levels[0][0]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(corners), FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the indices of the sets that cannot be pruned by the overlap upper bound."""
        point = count_vector(query)
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            minima = np.minimum(corners[nodes], point)
            max_overlap = np.minimum(minima[:, 0], minima[:, 1:].sum(axis=1))
            nodes = nodes[
                self._reaches(
                    max_overlap, len(query), np.maximum(min_sizes[nodes], max_overlap)
                )
            ]
        return self._leaves[nodes]

    def verify(
        self, query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the similarity threshold and their exact overlaps with the query."""
        if not len(candidates):
            return candidates, candidates
        positions = np.minimum(
            np.searchsorted(self._hashes, query), len(self._hashes) - 1
        )
        in_query = np.zeros(len(self._hashes), bool)
        in_query[positions[self._hashes[positions] == query]] = True
        codes = self._codes.take(candidates)
        overlaps = Ragged(in_query[codes.values], codes.offsets).sums()
        is_similar = self._reaches(overlaps, len(query), self._sizes[candidates])
        return candidates[is_similar], overlaps[is_similar]

    def _reaches(
        self, overlaps: np.ndarray, query_size: int, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            query_size + candidate_sizes - overlaps
        )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by splitting on the widest axis until they fit in a leaf. Power-of-two splits keep nodes full."""
    if len(indices) <= FANOUT:
        return indices
    axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    split = 2 ** ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
