"""The gap-weighted subsequence kernel on short strings, and its Nyström approximation.

Follows Lodhi et al. (2002), *Text Classification using String Kernels*. Two strings are similar if
they share subsequences of three symbols. Each skipped symbol multiplies a subsequence's weight by
``DECAY``, so an inserted character weakens a match without eliminating it. Strings are padded with
a boundary symbol at both ends, and the kernel is normalised to 1 for identical strings.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

DECAY = 0.5

# Code points are mapped to this many symbols. Symbol 0 marks a string boundary.
_ALPHABET_SIZE = 96
N_SUBSEQUENCES = _ALPHABET_SIZE**3

_STRING_BATCH_SIZE = 256


class Nystroem:
    """A feature map whose inner products approximate the kernel and are exact on the landmarks."""

    def __init__(self, landmarks: Sequence[str]) -> None:
        features = list(_iter_string_features(landmarks))
        self._known = np.flatnonzero(
            np.bincount(np.concatenate([ids for _, ids, _ in features]))
        )
        # Subsequences that appear in no landmark map to a trailing row of zeros.
        self._rows = np.full(N_SUBSEQUENCES, -1, np.int32)
        self._rows[self._known] = np.arange(len(self._known))
        self._landmarks = np.zeros((len(self._known) + 1, len(landmarks)), np.float32)
        for column, ids, values in features:
            np.add.at(self._landmarks[:, column], self._rows[ids], values)

        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(landmarks))
        above_threshold = eigenvalues > 1e-4
        self._whitening = eigenvectors[:, above_threshold] / np.sqrt(
            eigenvalues[above_threshold]
        )

    def kernel(self, strings: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and the landmarks."""
        matrix = np.empty((len(strings), self._landmarks.shape[1]))
        for row, ids, values in _iter_string_features(strings):
            matrix[row] = values @ self._landmarks[self._rows[ids]]
        return matrix

    def coordinates(self, strings: Sequence[str]) -> np.ndarray:
        return self.kernel(strings) @ self._whitening

    def subsequence_weights(self, direction: np.ndarray) -> np.ndarray:
        """Return weights for which :func:`score_strings` gives ``coordinates(strings) @ direction``.

        The sum over landmarks is precomputed, so scoring cost is independent of the landmark count.
        """
        weights = np.zeros(N_SUBSEQUENCES, np.float32)
        coefficients = (self._whitening @ direction).astype(np.float32)
        weights[self._known] = self._landmarks[:-1] @ coefficients
        return weights


def score_strings(weights: np.ndarray, strings: Sequence[str]) -> np.ndarray:
    """Score each non-empty string as the weighted sum of its normalised subsequence features."""
    scores = np.empty(len(strings))
    for rows, ids, decays, norms in _iter_subsequence_batches(strings):
        scores[rows] = np.einsum("t,ts->s", decays, weights.take(ids)) / norms
    return scores


def _iter_string_features(
    strings: Sequence[str],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for rows, ids, decays, norms in _iter_subsequence_batches(strings):
        for row, subsequence_ids, norm in zip(rows, ids.T, norms):
            yield row, subsequence_ids, (decays / norm).astype(np.float32)


def _iter_subsequence_batches(
    strings: Sequence[str],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, subsequence ids, decays and norms for batches of equal-length strings."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = np.cumsum(lengths + 1) - lengths - 1
    all_symbols = _text_to_symbols("\0".join(["", *strings, ""]))
    for length in np.flatnonzero(np.bincount(lengths)):
        positions = np.arange(length + 2)
        first, middle, last = np.array(list(combinations(positions, 3))).T
        decays = DECAY ** (last - first - 2.0)
        gap_weights = np.tril(DECAY ** (positions[:, None] - positions - 1.0), -1)
        same_length_rows = np.flatnonzero(lengths == length)
        for start in range(0, len(same_length_rows), _STRING_BATCH_SIZE):
            rows = same_length_rows[start : start + _STRING_BATCH_SIZE]
            symbols = all_symbols[positions[:, None] + starts[rows]]
            ids = (
                (symbols * _ALPHABET_SIZE**2)[first]
                + (symbols * _ALPHABET_SIZE)[middle]
                + symbols[last]
            )
            yield rows, ids, decays, np.sqrt(_self_kernels(symbols.T, gap_weights))


def _self_kernels(symbols: np.ndarray, gap_weights: np.ndarray) -> np.ndarray:
    """Compute the unnormalised kernel of each string with itself.

    For each middle-symbol match, multiply the gap-weighted matches before and after it, then sum.
    """
    matches = (symbols[:, :, None] == symbols[:, None, :]).astype(np.float64, order="C")
    prefix_matches = gap_weights @ matches @ gap_weights.T
    suffix_matches = gap_weights.T @ matches @ gap_weights
    return np.einsum("sij,sij,sij->s", prefix_matches, matches, suffix_matches)


def _text_to_symbols(text: str) -> np.ndarray:
    """Map characters to symbol ids.

    Digits and a-z have dedicated ids. Other characters wrap around the remaining ids, so nearby
    code points, such as the letters of one alphabet, stay distinct.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    is_digit = (codes >= 48) & (codes <= 57)
    is_letter = (codes >= 97) & (codes <= 122)
    fallback_symbols = 37 + codes % (_ALPHABET_SIZE - 37)
    return np.select(
        [codes == 0, is_digit, is_letter], [0, codes - 47, codes - 86], fallback_symbols
    )
