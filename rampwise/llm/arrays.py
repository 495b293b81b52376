"""Utilities for ragged arrays within a task, stored as a flat array of values plus row offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class HashIndex:
    """A chained hash table over uint64 keys with vectorised lookups."""

    def __init__(self, keys: np.ndarray):
        slot_bits = len(keys).bit_length() + 2
        self._shift = 64 - slot_bits
        slots = self._slots(keys)
        self._order = np.argsort(slots, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._chains = lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.int32)

    @property
    def keys(self) -> np.ndarray:
        """The keys in insertion order."""
        return self._keys[np.argsort(self._order)]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)

    def matches(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``query_keys`` and ``keys`` of every match, ordered by query index."""
        slots = self._slots(query_keys)
        starts = self._chains[slots]
        lengths = self._chains[1:][slots] - starts
        query_indices = np.flatnonzero(lengths)
        entry_indices = concat_ranges(starts[query_indices], lengths[query_indices])
        query_indices = np.repeat(query_indices, lengths[query_indices])
        is_match = self._keys[entry_indices] == query_keys[query_indices]
        return query_indices[is_match], self._order[entry_indices[is_match]]
