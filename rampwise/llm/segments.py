"""Segment-level caching to tokenise each distinct word only once.

The byte-level BPE pre-tokeniser always splits before a space, and on both sides of a line feed, when a visible
character follows. It also splits where an ASCII letter is followed by a non-letter ASCII character.
A text's token ids are therefore the concatenated ids of the segments between these boundaries.
"""

from collections.abc import Callable
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

from rampwise.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    from_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)

CACHE_SLOTS = 1 << 20
_KEY_BYTES, _MAX_IDS = 24, 11

Encode = Callable[[list[str]], pa.ListArray]

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [code > 0x20 and code not in _UNICODE_SPACE_LEAD_BYTES for code in range(256)]
)


def split_segments(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the segments of all texts and the offset of each text's first segment."""
    data, text_starts = from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    separators = separators[
        _IS_NON_SPACE_LEAD_BYTE[data[1:][separators]] & ~is_boundary[1:][separators]
    ]
    is_boundary[separators] = is_boundary[1:][separators[data[separators] == 0x0A]] = (
        True
    )
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_starts
    )


def _keys(segments: pa.Array) -> np.ndarray:
    """Build cache keys from each segment's leading bytes, with its length (capped at ``_KEY_BYTES``) as last byte."""
    data, offsets = from_binary(segments)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = np.zeros((len(segments), _KEY_BYTES), np.uint8)
    keys[np.arange(_KEY_BYTES) < lengths[:, None]] = data[
        concat_ranges(offsets[:-1], lengths)
    ]
    keys[:, -1] = lengths
    return keys


def rejoin_segments(segments: pa.Array, max_run_length: int) -> pa.StringArray:
    """Concatenate runs of arbitrary segments wherever the pre-tokeniser will split them again."""
    data, offsets = from_binary(segments)
    can_merge = (np.diff(offsets) > 1) & (np.arange(len(segments)) % max_run_length > 0)
    starts = offsets[:-1][can_merge]
    can_merge[can_merge] = (data[starts] == 0x20) & _IS_NON_SPACE_LEAD_BYTE[
        data[starts + 1]
    ]
    return to_binary(data, offsets[~np.append(can_merge, False)]).view(pa.string())


class SegmentCache:
    """Fixed-size, direct-mapped cache of token ids for short segments. A collision evicts the existing entry."""

    def __init__(self, largest_id: int, slots: int = CACHE_SLOTS):
        self._slots = slots
        ids_field = "ids", np.min_scalar_type(largest_id), _MAX_IDS
        self._entry = np.dtype(
            [("key", np.uint64, _KEY_BYTES // 8), ("count", np.uint8), ids_field],
            align=True,
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Cache entries stored as raw bytes, which NumPy copies much faster than structured fields."""
        return np.zeros(self._slots, f"V{self._entry.itemsize}")

    def _encode_distinct(
        self, segments: pa.Array, encode_segments: Encode
    ) -> pa.ListArray:
        key_bytes = _keys(segments)
        keys = key_bytes.view(np.uint64)
        slots = (
            reduce(lambda acc, part: mix64(acc + part), keys.T, GOLDEN_RATIO_64)
            % self._slots
        ).view(np.int64)
        entries = self._table.take(slots).view(self._entry)
        misses = np.flatnonzero((entries["key"] != keys).any(axis=1))
        entries["count"][misses] = 0
        cached_ids = entries["ids"][np.arange(_MAX_IDS) < entries["count"][:, None]]
        cached = to_lists(
            cached_ids.astype(np.int32), lengths_to_offsets(entries["count"])
        )
        encoded = encode_segments(segments.take(misses).to_pylist())

        counts = encoded.value_lengths().to_numpy()
        cacheable = (counts <= _MAX_IDS) & (key_bytes[misses, -1] < _KEY_BYTES)
        new_entries = np.zeros(cacheable.sum(), self._entry)
        new_entries["key"], new_entries["count"] = (
            keys[misses[cacheable]],
            counts[cacheable],
        )
        new_entries["ids"][np.arange(_MAX_IDS) < new_entries["count"][:, None]] = (
            encoded.filter(cacheable).flatten().to_numpy()
        )
        self._table[slots[misses[cacheable]]] = new_entries.view(self._table.dtype)

        source_indices = np.arange(len(segments))
        source_indices[misses] = len(segments) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(source_indices)

    def encode(self, texts: pa.Array, encode_segments: Encode) -> pa.ListArray:
        """Return each text's token ids. Each distinct uncached segment is passed to ``encode_segments`` once."""
        segments, offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        ids, segment_offsets = from_lists(
            self._encode_distinct(dict_encoded.dictionary, encode_segments)
        )
        indices = dict_encoded.indices.to_numpy()
        counts = np.diff(segment_offsets)[indices]
        return to_lists(
            ids[concat_ranges(segment_offsets[indices], counts)],
            lengths_to_offsets(counts)[offsets],
        )
