"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Convert each text to a set of word shingles and a signature: the minima of 256 universal hash functions over
   the set, split into 64 bands of 4. Texts with identical sets are deduplicated to one representative.
2. Bucket texts by band. Similar texts share many bands, so each text can drop its largest buckets and still
   share a bucket with every match. This removes the skewed buckets caused by boilerplate.
3. Compare full signatures within each bucket. The connected components form candidate clusters.
4. Verify edges within each cluster on the full shingle sets, then compute connected components. A large
   cluster that is not a group of near-duplicates is first split by prefix filtering on its rarest shingles.

There are no false positives. For a pair exactly at the threshold, steps 2 and 3 each have a false negative rate
of at most ``MAX_FALSE_NEGATIVE_RATE``; the rate is far lower for more similar pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_row_indices,
    unique_per_row,
    row_sums,
    to_binary,
)
from rampwise.llm.batches import make_arrow_udf, record, with_struct_fields
from rampwise.llm.components import connected_components, add_component_roots
from rampwise.llm.linking import MEMBERS_PER_CHUNK, find_spanning_links
from rampwise.llm.prefixes import regroup_by_rare_elements
from rampwise.llm.words import WHITE_SPACE, Words, hash_shingles
from rampwise.operators.keyed import attach, broadcast_if_small
from rampwise.operators.ordering import first_per_group
from rampwise.storage import materialize_with_cleanup, materialize

MAX_FALSE_NEGATIVE_RATE = 1e-6
_CELLS_PER_MATRIX = 1 << 22
_TEXT_BYTES_PER_CALL = 1 << 19
_SIGNATURE_DTYPE = np.dtype("<u2")
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _binomial_lower_bound(trials: int, p: float) -> int:
    """Return the largest k with P(X < k) <= ``MAX_FALSE_NEGATIVE_RATE``, where X ~ Binomial(trials, p)."""
    pmf = (math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cdf <= MAX_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def _rows_as_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash config. Texts match if their ``shingle_words``-gram sets have Jaccard similarity >= ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 64
    band_size: int = 4
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shared_bands < 1:
            raise ValueError(
                "the threshold must be at most 1; a low one needs more or smaller bands"
            )

    @property
    def shared_bands(self) -> int:
        """Minimum number of bands that two matching texts must share."""
        return _binomial_lower_bound(self.bands, self.threshold**self.band_size)

    @property
    def shared_minima(self) -> int:
        """Minimum number of signature values that two matching texts must share."""
        return _binomial_lower_bound(self.bands * self.band_size, self.threshold)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = hash_shingles(
            Words.of(texts, WHITE_SPACE), self.shingle_words
        )
        return unique_per_row(mix64(hashes), offsets)

    def full_sets(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's distinct shingles as 64-bit hashes."""
        values, offsets = self._sets(texts)
        return to_binary(values, offsets * values.itemsize)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signature of each shingle set. Minima are truncated to 16 bits."""
        values, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        num_hashes = self.bands * self.band_size
        factors, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, num_hashes), dtype=np.uint32
        )
        keys = (values >> 16).astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        minima = np.zeros((num_hashes, len(starts)), np.uint32)
        hashed = np.empty_like(keys)
        for factor, shift, row in zip(factors | 1, shifts, minima):
            np.add(np.multiply(keys, factor, out=hashed), shift, out=hashed)
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(texts), num_hashes), _SIGNATURE_DTYPE)
        signatures[sizes > 0] = minima.T
        digests = np.column_stack(
            [
                row_sums(part, offsets, np.uint64)
                for part in (values, mix64(values + GOLDEN_RATIO_64))
            ]
        )
        return record(
            n_shingles=sizes,
            digest=_rows_as_binary(digests),
            signature=_rows_as_binary(signatures),
        )


def _signatures_agree(data: np.ndarray, offsets: np.ndarray, needed: int) -> np.ndarray:
    signatures = data.view(_SIGNATURE_DTYPE).reshape(len(offsets) - 1, -1)
    chunks = np.array_split(
        signatures, math.ceil(len(signatures) * signatures.size / _CELLS_PER_MATRIX)
    )
    return (
        np.vstack(
            [
                (chunk[:, None] == signatures).sum(axis=2, dtype=np.uint16)
                for chunk in chunks
            ]
        )
        >= needed
    )


def _sets_are_similar(
    data: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Test pairwise Jaccard similarity, counting intersections by multiplying incidence matrices of shared shingles."""
    offsets = offsets // 8
    values = data.view(np.uint64)
    sizes = np.diff(offsets)
    order = np.argsort(values, kind="stable")
    adjacent_equal = np.diff(values[order]) == 0
    equals_previous = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = equals_previous | equals_next
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    num_columns = columns.max(initial=0) + 1
    block_width = min(num_columns, max(1, _CELLS_PER_MATRIX // len(sizes)))
    for block_start in range(0, num_columns, block_width):
        start, end = np.searchsorted(columns, [block_start, block_start + block_width])
        incidence = np.zeros((len(sizes), block_width), np.float32)
        incidence[rows[start:end], columns[start:end] - block_start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return threshold.denominator * overlap >= threshold.numerator * (
        sizes[:, None] + sizes - overlap
    )


def _build_lsh_buckets(signatures: DataFrame, settings: MinHash) -> DataFrame:
    """Return each text's ``id``, ``centrality`` and LSH buckets (``groups``), merging buckets with the same members.

    All texts sort their buckets in the same order, by size. Two texts that share ``shared_bands`` buckets therefore
    still share one after each drops its largest ``shared_bands - 1``.
    """
    band_bytes = settings.band_size * _SIGNATURE_DTYPE.itemsize
    bands = signatures.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1))).alias("band")
    )
    postings = bands.selectExpr(
        "id",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("group")
    )
    buckets_per_text = (
        postings.join(
            broadcast_if_small(materialize(buckets.filter("size > 1"))), "bucket"
        )
        .repartition("id")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "group"))).alias("met"),
            F.sum("size").alias("centrality"),
        )
        .filter(F.size("met") >= settings.shared_bands)
    )
    smallest_buckets = F.slice(
        "met.group", 1, F.greatest(F.size("met") - settings.shared_bands + 1, F.lit(0))
    )
    return buckets_per_text.select(
        "id", "centrality", F.array_distinct(smallest_buckets).alias("groups")
    )


def _find_candidates(
    signatures: DataFrame, settings: MinHash, chunk_size: int
) -> DataFrame:
    """Return the ``id``, ``centrality`` and cluster (``group``) of each text not ruled out by its signature."""
    candidates = materialize(_build_lsh_buckets(signatures, settings))
    signatures = signatures.join(
        broadcast_if_small(candidates.select("id")), "id", "left_semi"
    )
    members = candidates.join(signatures, "id").select(
        F.explode("groups").alias("group"),
        "id",
        "centrality",
        F.col("signature").alias("payload"),
    )
    match_fn = partial(_signatures_agree, needed=settings.shared_minima)
    # If signatures cannot resolve a large bucket, keep all its members as candidates to verify on the full sets.
    edges = find_spanning_links(
        members,
        match_fn,
        chunk_size,
        with_many_strays=lambda bucket: bucket.select("id", "centre"),
    )
    clusters = add_component_roots(connected_components(edges)).toDF("id", "group")
    return clusters.join(candidates.select("id", "centrality"), "id")


def _verify_candidates(
    candidates: DataFrame, settings: MinHash, chunk_size: int
) -> DataFrame:
    """Return edges that yield the same connected components as all similar candidate pairs.

    ``candidates`` is the output of ``_find_candidates`` with a ``text`` column added.
    """
    threshold = Fraction(settings.threshold).limit_denominator(10**6)
    match_fn = partial(_sets_are_similar, threshold=threshold)

    def link_with_prefix_filter(cluster: DataFrame) -> DataFrame:
        return find_spanning_links(
            regroup_by_rare_elements(cluster, threshold), match_fn, chunk_size
        )

    sets = candidates.withColumn(
        "payload", make_arrow_udf(settings.full_sets, "binary")("text")
    ).drop("text")
    return find_spanning_links(
        sets.distinct(), match_fn, chunk_size, with_many_strays=link_with_prefix_filter
    )


def _select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` with the composite key (``doc_id``, ``text_hash``), since ids may not be unique."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def _assign_canonical_documents(
    docs: DataFrame, settings: MinHash, chunk_size: int
) -> DataFrame:
    """Return each row's document key and ``n_shingles``, with the smallest key in its component as ``original``."""
    docs = _select_with_document_key(docs, "text")
    doc_key = F.struct(*_DOCUMENT_KEY)
    sketch_udf = make_arrow_udf(
        settings.sketch,
        "n_shingles bigint, digest binary, signature binary",
        _TEXT_BYTES_PER_CALL,
    )
    sketches = with_struct_fields(docs, sketch_udf("text")).drop("text")
    sketches = materialize(sketches.withColumn("id", F.monotonically_increasing_id()))
    can_match = (F.col("n_shingles") > 0) & F.isnotnull("doc_id")

    sets = (
        sketches.filter(can_match)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    )
    duplicate_sets = broadcast_if_small(
        materialize(sets.filter("rows > 1").drop("rows"))
    )
    nodes = attach(sketches, duplicate_sets, ["digest"]).withColumn(
        "node", F.coalesce(F.when(can_match, F.col("first")), "id")
    )
    signatures = nodes.filter(can_match & (F.col("id") == F.col("node"))).select(
        "id", "signature"
    )

    def find_keyed_candidates() -> DataFrame:
        return _find_candidates(signatures, settings, chunk_size).join(
            sketches.select("id", *_DOCUMENT_KEY), "id"
        )

    candidates = docs.join(
        broadcast_if_small(
            materialize_with_cleanup(docs.sparkSession, find_keyed_candidates)
        ),
        _DOCUMENT_KEY,
    )
    components = connected_components(
        _verify_candidates(candidates.drop(*_DOCUMENT_KEY), settings, chunk_size)
    )
    with_roots = attach(nodes, broadcast_if_small(components), ["node"]).withColumn(
        "root", F.nvl("component_id", "node")
    )
    canonical_keys = with_roots.groupBy("root").agg(
        F.min(doc_key).alias("original"), F.count("*").alias("rows")
    )
    with_roots = attach(
        with_roots,
        broadcast_if_small(materialize(canonical_keys.filter("rows > 1"))),
        ["root"],
    )
    return with_roots.select(
        *_DOCUMENT_KEY, "n_shingles", F.coalesce("original", doc_key).alias("original")
    )


def near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    members_per_chunk: int = MEMBERS_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle counts as one
    shingle. Rows with a null id, null text or no words never match and are always kept. Rows that share an id
    are each assigned to a component by their own text.
    """
    assignments = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _assign_canonical_documents(docs, settings, members_per_chunk),
    )
    component = F.col("original.doc_id")
    return assignments.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to one row per component, keeping a row with the smallest id and all its columns unchanged.

    Rows with a null id are always kept.
    """

    def find_duplicate_keys() -> DataFrame:
        assignments = _assign_canonical_documents(
            docs, settings, MEMBERS_PER_CHUNK
        ).dropna(subset="doc_id")
        key_counts = assignments.groupBy(
            *_DOCUMENT_KEY,
            (F.struct(*_DOCUMENT_KEY) == F.col("original")).alias("kept"),
        ).count()
        return key_counts.filter("NOT kept OR count > 1")

    duplicate_keys = materialize_with_cleanup(docs.sparkSession, find_duplicate_keys)
    rows = _select_with_document_key(docs, F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), _DOCUMENT_KEY, "left_anti"
    )
    if not (repeated_canonical_keys := duplicate_keys.filter("kept")).isEmpty():
        exact_duplicates = rows.join(
            broadcast_if_small(repeated_canonical_keys), _DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_group(
                exact_duplicates, _DOCUMENT_KEY, [F.col("row").cast("string")]
            )
        )
    return deduplicated.select("row.*")
