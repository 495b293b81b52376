"""Vectorised word tokenisation and hashing, operating directly on UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rampwise.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
    to_lists,
)

# Word separator sets. Non-ASCII bytes are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]`` and contains the
    words from ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts on runs of ``separators``, which must include the space. Null texts produce no words."""
        data, text_starts = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        data = data.tobytes().lower() + b" " * 8
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def stems(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``n_bytes`` bytes, for ``n_bytes`` up to 8."""
        return mix64(
            mix64(self._read(self.starts, np.minimum(self.ends - self.starts, n_bytes)))
            + np.uint64(n_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._read(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = self._read(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += row_sums(
            mix64(mix64(blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_extra_blocks),
            np.uint64,
        )
        return mix64(hashes)

    def phrases(self, start_idx: np.ndarray, ngram_sizes: np.ndarray) -> pa.BinaryArray:
        """Return the word n-grams with the given start indices and sizes, each joined by single spaces."""
        word_idx = concat_ranges(start_idx, ngram_sizes)
        lengths = self.ends[word_idx] - self.starts[word_idx]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_idx], lengths)
        ]
        return pc.binary_join(
            to_lists(
                to_binary(word_bytes, lengths_to_offsets(lengths)),
                lengths_to_offsets(ngram_sizes),
            ),
            b" ",
        )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each sliding window of ``window_size`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in reversed(range(window_size)):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def hash_shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hashes of all ``shingle_size``-word shingles in text order, and per-text offsets.

    A shorter text with at least one word produces a single shingle, hashed as a shingle of its own length.
    """
    word_counts = words.counts
    padded_starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[concat_ranges(padded_starts[:-1], word_counts)] = words.hashes()
    n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return rolling_hashes(padded, shingle_size)[
        concat_ranges(padded_starts[:-1], n_shingles)
    ], lengths_to_offsets(n_shingles)
