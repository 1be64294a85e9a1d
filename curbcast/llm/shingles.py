"""Convert texts to sets of word shingles, each encoded as its length and a 56-bit hash."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbcast.llm.batches import Ragged, lengths_to_bounds, concat_ranges
from curbcast.llm.texts import split_words

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_HASH_BITS, _LONGEST = 56, 127


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as integers in ascending order.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    has one shingle, and a text with no words has none. Long shingles sort first because, unlike
    sequences of short stop words, they rarely match by chance.
    """
    words, word_bounds = split_words(texts, string.whitespace.encode())
    words = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(words.dictionary)), np.uint64
    )
    lengths = pc.binary_length(words.dictionary).to_numpy().astype(np.uint64)
    # Pad each text with empty words so that short texts still form a full shingle.
    word_indices = np.insert(
        words.indices.to_numpy(), np.repeat(word_bounds[1:], width - 1), -1
    )
    hashes, lengths = (
        np.append(values, np.uint64(0))[word_indices] for values in (hashes, lengths)
    )

    shingles, total_length = np.zeros((2, len(word_indices) - width + 1), np.uint64)
    for offset in range(width):
        total_length += lengths[offset : offset + len(shingles)]
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 29
    inverted_length = _LONGEST - np.minimum(total_length, _LONGEST)
    shingles = inverted_length << _HASH_BITS | shingles >> 64 - _HASH_BITS

    n_words = np.diff(word_bounds)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = word_bounds[:-1] + (width - 1) * np.arange(len(texts))
    return _distinct_per_row(
        shingles.view(np.int64)[concat_ranges(starts, n_shingles)],
        lengths_to_bounds(n_shingles),
    )


def _distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> Ragged:
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[bounds] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)
