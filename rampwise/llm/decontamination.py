"""Detect and remove benchmark contamination in training text.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
an n-gram of ``width`` words from a benchmark item; a shorter, non-empty item forms a single window. The hashes
of all windows are broadcast, every n-gram in the corpus is looked up, and each match is verified against the
actual words to rule out hash collisions. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.llm.arrays import (
    HashIndex,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_lists,
)
from rampwise.llm.batches import (
    make_arrow_udf,
    broadcast_object,
    record,
    sanitized_text,
    with_struct_fields,
)
from rampwise.llm.words import NOT_ALPHANUMERIC, Words, rolling_hashes, hash_shingles
from rampwise.storage import materialize

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 << 20
_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 2**32)


class BenchmarkWindowIndex:
    """An index from each distinct window to the benchmark items that contain it."""

    def __init__(self, items: pa.Table, width: int):
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        self._words = words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        hashes, offsets = hash_shingles(words, width)
        item_idx = offsets_to_row_indices(offsets)
        starts = concat_ranges(words.offsets[:-1], np.diff(offsets))
        widths = np.minimum(words.counts, width)[item_idx]
        window_idx = (
            words.phrases(starts, widths).dictionary_encode().indices.to_numpy()
        )
        _, unique_idx = np.unique(window_idx, return_index=True)
        self._index = HashIndex(hashes[unique_idx])
        self._firsts = starts[unique_idx]
        self._widths = widths[unique_idx]
        self._distinct_widths = np.unique(widths).tolist()
        window_idx, item_idx = _distinct_pairs(
            window_idx, encoded_ids.indices.to_numpy()[item_idx]
        )
        self._items = to_lists(
            item_idx.astype(np.int32), lengths_to_offsets(np.bincount(window_idx))
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, start word and window indices of every verified match."""
        hashes = words.hashes()
        empty = np.zeros(0, np.int64)
        matches = [(empty, empty, empty)]
        for width in self._distinct_widths:
            starts, window_idx = self._index.matches(rolling_hashes(hashes, width))
            text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
            candidates = words.phrases(starts, np.full(len(starts), width))
            is_equal = pc.equal(
                candidates,
                self._words.phrases(self._firsts[window_idx], self._widths[window_idx]),
            )
            verified = is_equal.to_numpy(zero_copy_only=False) & (
                starts + width <= words.offsets[text_idx + 1]
            )
            matches.append((text_idx[verified], starts[verified], window_idx[verified]))
        return tuple(map(np.concatenate, zip(*matches)))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.of(texts, NOT_ALPHANUMERIC)
        text_bounds = np.arange(len(texts) + 1)
        text_idx, starts, window_idx = self._occurrences(words)
        widths = self._widths[window_idx]
        hit_text_idx, hit_word_idx = _distinct_pairs(
            np.repeat(text_idx, widths),
            concat_ranges(starts - words.offsets[text_idx], widths),
        )
        text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
        item_idx, item_offsets = from_lists(self._items.take(window_idx))
        item_text_idx, item_idx = _distinct_pairs(
            text_idx[offsets_to_row_indices(item_offsets)], item_idx
        )
        return record(
            n_words=words.counts,
            hit_words=to_lists(
                hit_word_idx.astype(np.int32),
                np.searchsorted(hit_text_idx, text_bounds),
            ),
            item_ids=to_lists(
                self._item_ids.take(item_idx),
                np.searchsorted(item_text_idx, text_bounds),
            ),
        )


def _iter_match_columns(
    benchmark: DataFrame, width: int, bytes_per_pass: int
) -> Iterator[Column]:
    """Lazily build one column per benchmark block, holding that block's matches in the ``text`` column."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        sanitized_text().alias("text"),
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bytes_per_pass
    )

    def build_match_column(block: int) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        broadcast_index = broadcast_object(
            benchmark.sparkSession, BenchmarkWindowIndex(block_items, width)
        )
        return make_arrow_udf(
            lambda texts: broadcast_index.value.scan(texts), _MATCH_SCHEMA
        )(sanitized_text())

    return map(build_match_column, range(num_blocks))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions of matched words) and the sorted matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. If its text exceeds ``bytes_per_pass``, it is broadcast
    in blocks of about that size, with one corpus pass per block; the result is the same. Null texts have no
    words. Item ids are compared as strings, with null treated as the empty string, and are deduplicated.
    """
    match_columns = _iter_match_columns(benchmark, width, bytes_per_pass)
    result = with_struct_fields(docs, next(match_columns))
    for block_matches in match_columns:
        with_block_matches = materialize(result).withColumn("n_words", block_matches)
        merged_columns = {
            name: F.array_union(name, f"n_words.{name}")
            for name in ("hit_words", "item_ids")
        }
        result = with_block_matches.withColumns(
            merged_columns | {"n_words": F.col("n_words.n_words")}
        )
    return result.withColumns(
        {name: F.sort_array(name) for name in ("hit_words", "item_ids")}
    )


def _with_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    return find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, width
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark window, with all columns unchanged."""
    return (
        _with_contamination_matches(docs, benchmark, width)
        .filter(F.size("hit_words") == 0)
        .select("row.*")
    )


def _remove_matched_spans(
    texts: pa.Array, hit_words: pa.Array, marker: bytes
) -> pa.Array:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    redacted = texts.cast(pa.binary()).to_pylist()
    hits, offsets = from_lists(hit_words)
    for row in np.flatnonzero(np.diff(offsets)):
        word_idx = words.offsets[row] + hits[offsets[row] : offsets[row + 1]]
        gaps = np.diff(word_idx) > 1
        spans = np.column_stack(
            [
                words.starts[word_idx[np.append(True, gaps)]],
                words.ends[word_idx[np.append(gaps, True)]],
            ]
        )
        unmatched_spans = list(
            pairwise([0, *(spans.ravel() - words.text_starts[row]), None])
        )[::2]
        redacted[row] = marker.join(
            redacted[row][start:end] for start, end in unmatched_spans
        )
    return pa.array(redacted, pa.string())


def remove_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    marker: str = "[removed]",
) -> DataFrame:
    """Return all documents with each matched span replaced by ``marker``. Other texts and columns are unchanged.

    A marker that contains a word prevents the words on either side of it from forming a new window.
    """
    redact_udf = make_arrow_udf(
        lambda rows: _remove_matched_spans(*rows.flatten(), marker.encode()), "string"
    )
    contaminated_text = F.when(F.size("hit_words") > 0, sanitized_text()).alias("text")
    redacted_row = F.col("row").withField(
        "text", F.coalesce(redact_udf(F.struct(contaminated_text, "hit_words")), "text")
    )
    return (
        _with_contamination_matches(docs, benchmark, width)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )
