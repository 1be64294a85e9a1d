"""An R-tree over count vectors, for finding the sets that are Jaccard-similar to a given one.

After Zhang et al. (2017), *An Efficient Framework for Exact Set Similarity Search Using Tree
Structure Indexes*. Tokens are hashed into groups, and a set is the point of its counts per group.
Two sets share at most the sum of their coordinates' minima. The upper corner of a box gives that
bound for all points inside, so whole subtrees can be passed over.
"""

from fractions import Fraction

import numpy as np

from curbcast.llm.batches import Ragged, concat_ranges, bounds_to_row_indices

FANOUT = 16


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Whether Jaccard similarity reaches ``threshold``, in integers; for arrays and columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountTree:
    """Indexes non-empty sets of ascending hashes, each with a known limit on its overlaps."""

    def __init__(
        self, sets: Ragged, max_overlaps: np.ndarray, threshold: Fraction
    ) -> None:
        self.tokens, self.bounds = sets
        self.sizes = np.diff(self.bounds)
        self.threshold = threshold

        # With more than about one token per group, unrelated sets would have similar counts.
        self.n_groups = 1 << int(self.sizes.mean()).bit_length()
        cells = (
            bounds_to_row_indices(self.bounds) * self.n_groups
            + self.tokens % self.n_groups
        )
        points = np.bincount(cells, minlength=len(self.sizes) * self.n_groups)
        self.largest_count = points.max()
        points = points.astype(np.min_scalar_type(self.largest_count)).reshape(
            -1, self.n_groups
        )

        # Per level, from the points up: upper corners, smallest sizes and largest overlaps.
        self.order = self._packing_order(points, np.arange(len(points)))
        self.levels = [
            (points[self.order], self.sizes[self.order], max_overlaps[self.order])
        ]
        while len(self.levels[-1][0]) > FANOUT:
            firsts = np.arange(0, len(self.levels[-1][0]), FANOUT)
            parts = zip((np.maximum, np.minimum, np.maximum), self.levels[-1])
            self.levels.append(
                tuple(extreme.reduceat(part, firsts) for extreme, part in parts)
            )

    def candidates(
        self, tokens: np.ndarray, max_overlap: int, wanted: np.ndarray
    ) -> np.ndarray:
        """Those of the ``wanted`` sets that the bound cannot rule out."""
        point = np.bincount(tokens % self.n_groups, minlength=self.n_groups)
        point = np.minimum(point, self.largest_count).astype(self.levels[0][0].dtype)
        nodes = np.zeros(1, np.int64)
        for level in reversed(range(len(self.levels))):
            corners, smallest, max_overlaps = self.levels[level]
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            if level == 0:
                nodes = nodes[wanted[self.order[nodes]]]
            bound = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.uint32)
            bound = np.minimum(
                bound, np.minimum(max_overlaps[nodes], max_overlap), dtype=np.int64
            )
            sizes = np.maximum(smallest[nodes], bound)
            nodes = nodes[is_similar(bound, len(tokens), sizes, self.threshold)]
        return self.order[nodes]

    def verified(
        self, tokens: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``others`` that really are similar enough, and their similarities."""
        sizes = self.sizes[others]
        theirs = self.tokens[concat_ranges(self.bounds[others], sizes)]
        shared = tokens.take(np.searchsorted(tokens, theirs), mode="clip") == theirs
        overlaps = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        linked = is_similar(overlaps, len(tokens), sizes, self.threshold)
        return others[linked], (overlaps / (len(tokens) + sizes - overlaps))[linked]

    def _packing_order(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Bulk loading from the top: halve by size, or else along the widest coordinate."""
        if len(rows) <= FANOUT:
            return rows
        key = self.sizes[rows]
        if key.min() >= float(self.threshold) * key.max():
            key = points[rows, np.ptp(points[rows], axis=0).argmax()]
        halves = np.split(
            rows[np.argsort(key)], [1 << (len(rows) - 1).bit_length() - 1]
        )
        return np.concatenate([self._packing_order(points, half) for half in halves])
