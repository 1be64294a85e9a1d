"""Helpers for limiting Arrow batch sizes within a task and viewing columns as flat NumPy arrays.

Variable-length rows are represented as a ragged array ``(values, bounds)``, where row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20

Batches = Iterable[pa.RecordBatch]
Ragged = tuple[np.ndarray, np.ndarray]


def slices_by_size(sizes: np.ndarray, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``max_bytes``, not counting each one's last row."""
    return _equal_key_slices(lengths_to_bounds(sizes)[:-1, None] // max_bytes)


def slices_by_string_bytes(
    strings: pa.Array, max_bytes: int = SLICE_BYTES
) -> list[slice]:
    return slices_by_size(pc.binary_length(strings).fill_null(0).to_numpy(), max_bytes)


def split_batches(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to roughly ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        for row_slice in slices_by_string_bytes(batch[column]):
            yield batch[row_slice]
    release_memory()


def group_batches_by_size(
    batches: Batches, max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches, starting a new group once the current one reaches ``max_bytes``."""
    group = []
    for batch in batches:
        group.append(batch)
        if sum(buffered.nbytes for buffered in group) >= max_bytes:
            yield group
            group = []
    if group:
        yield group


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def group_batches_by_key(
    batches: Batches, *columns: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator of its batches. Input must be sorted by integer ``columns``."""

    def split_by_key():
        for batch in batches:
            keys = np.column_stack([np.asarray(batch[column]) for column in columns])
            for row_slice in _equal_key_slices(keys):
                yield tuple(keys[row_slice.start].tolist()), batch[row_slice]

    for key, group in groupby(split_by_key(), key=lambda pair: pair[0]):
        yield key, (chunk for _, chunk in group)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def from_binary(strings: pa.Array, dtype: np.dtype | str = "u1") -> Ragged:
    """View a string or binary column as a ragged array of ``dtype``. Nulls become empty rows."""
    strings = strings.cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    bounds = (offsets - offsets[0]) // np.dtype(dtype).itemsize
    return np.frombuffer(data or b"", dtype, bounds[-1], offsets[0]), bounds


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column containing each row's bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Build a list column from values and their row indices, which must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _equal_key_slices(keys: np.ndarray) -> list[slice]:
    change_indices = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    bounds = [0, *change_indices.tolist(), len(keys)] if len(keys) else []
    return [slice(start, stop) for start, stop in pairwise(bounds)]
