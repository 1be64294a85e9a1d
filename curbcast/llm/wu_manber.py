"""Wu and Manber (1994), *A Fast Algorithm for Multi-Pattern Searching*, applied to word ids.

Scanning with a single cursor would need a slow Python loop, so the text is split into chunks
(lanes) whose cursors all advance in one vectorised operation.
"""

import numpy as np

_LANE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Multi-pattern matcher for the rows of ``patterns``, which are distinct and equal-length."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = int(np.clip(len(patterns).bit_length() + 5, 10, 26))

        # The shift table maps each block hash to the distance to the next possible pattern end.
        self.shifts = np.full(2**self.bits, self.length - self.block + 1, np.uint8)
        flat_patterns = patterns.ravel()
        ends = np.arange(self.length - 1, len(flat_patterns), self.length)
        for distance in reversed(range(self.length - self.block + 1)):
            self.shifts[self._hashes(flat_patterns, ends - distance)] = distance

        keys = self._bucket_keys(flat_patterns, ends)
        self.by_bucket = np.argsort(keys)
        self.keys = keys[self.by_bucket]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        ends = self._possible_ends(text)
        keys = self._bucket_keys(text, ends)
        bucket_cursors, bucket_ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        starts = ends - self.length + 1

        matched_ids = np.full(len(starts), -1)
        while len(
            pending := np.flatnonzero(
                (bucket_cursors < bucket_ends) & (matched_ids < 0)
            )
        ):
            candidate_ids = self.by_bucket[bucket_cursors[pending]]
            windows = text[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[candidate_ids]).all(axis=1)
            matched_ids[pending[is_match]] = candidate_ids[is_match]
            bucket_cursors += 1
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(text), _LANE)
        limits = np.minimum(cursors + _LANE, len(text))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hashes(text, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(ends)

    def _bucket_keys(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash, then sort by prefix hash to narrow candidates."""
        prefix_hashes = self._hashes(text, ends - self.length + self.block)
        return self._hashes(text, ends) << self.bits | prefix_hashes

    def _hashes(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + text[ends - offset].astype(np.uint64)) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
