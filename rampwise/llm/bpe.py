"""Byte-level byte-pair encoding (BPE) and decoding using a merge ranks file.

Pre-tokenized pieces are bucketed by length into padded matrices, one piece per row. Each iteration merges the
leftmost lowest-rank pair in every row and shifts the rest left. Rows with no merges remaining are removed.
"""

import base64
import heapq
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from rampwise.llm.arrays import (
    HashIndex,
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from rampwise.llm.batches import (
    make_arrow_udf,
    broadcast_object,
    record,
    sanitized_text,
    with_struct_fields,
)
from rampwise.llm.segments import SegmentCache

# Pre-tokenization regex used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
_CELLS_PER_MATRIX = 1 << 18
_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file. Each line contains a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.BinaryArray:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left.astype(np.int64) << 32) | right).view(np.uint64).ravel()


class Vocabulary:
    """A BPE vocabulary with vectorised encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = _build_token_lookup(ranks)
        self._cache = SegmentCache(len(self._tokens))
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = HashIndex(_pair_keys(left, right))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(left.size, _NO_MERGE, np.int32)
        pair_indices, merge_indices = self._pairs.matches(_pair_keys(left, right))
        ranks[pair_indices] = self._merged[merge_indices]
        return ranks.reshape(left.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to each row until none remain. The first and last columns are padding and never merge."""
        result, active = np.full_like(ids, _PADDING), np.arange(len(ids))
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(active):
            pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(pos)), pos]
            done = merged_ids == _NO_MERGE
            if done.any():
                result[active[done], : ids.shape[1]] = ids[done]
                active, ids, ranks, pos, merged_ids = (
                    array[~done] for array in (active, ids, ranks, pos, merged_ids)
                )
            rows = np.arange(len(pos))
            is_prefix = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, pos] = merged_ids
            ranks[rows, pos - 1] = self._pair_ranks(ids[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._pair_ranks(merged_ids, ids[rows, pos + 1])
        return result

    def _merge_bucket(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        data, offsets = from_binary(pieces)
        ids = np.full((len(pieces), width + 2), _PADDING, np.int32)
        ids.ravel()[
            concat_ranges(np.arange(len(pieces)) * (width + 2) + 1, np.diff(offsets))
        ] = self._byte_ids[data]
        ids = self._merge_rows(ids)
        is_token = ids != _PADDING
        return to_lists(ids[is_token], lengths_to_offsets(is_token.sum(axis=1)))

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a long piece with a heap, in the same merge order as ``_merge_rows`` but without quadratic cost."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]

    def encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary map directly to their id."""
        direct_ids = pc.index_in(pieces, self._tokens)
        in_vocab = direct_ids.is_valid().to_numpy(zero_copy_only=False)
        buckets = np.where(
            in_vocab,
            -1,
            np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces).to_numpy()),
        )
        chunks = [to_lists(direct_ids.drop_null(), np.arange(in_vocab.sum() + 1))]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            members, max_rows = (
                pieces.filter(buckets == bucket),
                _CELLS_PER_MATRIX // width,
            )
            chunks += [
                self._merge_bucket(members[i : i + max_rows], width)
                for i in range(0, len(members), max_rows)
            ]
        long_pieces = pieces.filter(buckets == len(BUCKET_WIDTHS)).to_pylist()
        chunks.append(
            pa.array(
                [self._merge_long(piece) for piece in long_pieces], pa.list_(pa.int32())
            )
        )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, encoding each ``SPLIT_PATTERN`` match separately."""
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids, piece_offsets = from_lists(
            self.encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_lists(
            ids,
            piece_offsets[lengths_to_offsets(np.fromiter(map(len, matches), np.int64))],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the same ids as ``encode_texts``, caching frequent words to avoid re-encoding them."""
        return self._cache.encode(texts, self.encode_texts)

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, offsets = from_lists(id_lists)
        is_unknown = ~((ids >= 0) & (ids < len(self._tokens)))
        tokens = self._tokens.take(
            pa.array(np.where(is_unknown, 0, ids).astype(np.int32), mask=is_unknown)
        )
        data, token_offsets = from_binary(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        return to_binary(data, token_offsets[offsets])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning both the token ids and the decoded bytes."""
        ids = self.encode(texts)
        return record(ids=ids, decoded=self.decode(ids))


def _make_vocabulary_udf(
    df: DataFrame,
    ranks_file: str,
    method: Callable[[Vocabulary, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column | str], Column]:
    broadcast_vocab = broadcast_object(
        df.sparkSession, Vocabulary(read_ranks(ranks_file))
    )
    return make_arrow_udf(
        lambda values: method(broadcast_vocab.value, values), return_type
    )


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without a shuffle. Null or empty text yields an empty array.

    Special tokens are encoded as ordinary text. Letter and number classes follow the Unicode version of the
    ``regex`` package. ``ranks_file`` only needs to be available on the driver.
    """
    return docs.withColumn(
        "ids",
        _make_vocabulary_udf(docs, ranks_file, Vocabulary.encode, "array<int>")(
            sanitized_text()
        ),
    )


def decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which may be invalid UTF-8 if the ids split a character.

    Null lists decode to empty bytes. Null or out-of-vocabulary ids decode to U+FFFD.
    """
    return df.withColumn(
        "decoded",
        _make_vocabulary_udf(df, ranks_file, Vocabulary.decode, "binary")("ids"),
    )


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    round_trip_udf = _make_vocabulary_udf(
        docs, ranks_file, Vocabulary.round_trip, "ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, round_trip_udf(sanitized_text()))
