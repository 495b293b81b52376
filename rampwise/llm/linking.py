"""Find which members of a group are connected under a pairwise predicate, without enumerating all pairs.

Each group is split into chunks of bounded size. Members are compared within each chunk, and the group's
most central member is replicated to every chunk. Members connected to this centre need no further comparison
with each other, so even a huge group of near-duplicates is resolved in linear time. The remaining outliers are
compared against all other chunks, block by block, so no link is missed. Each block emits only links that span
its connected components. This takes quadratic time for groups with many outliers, so callers can supply a fallback.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.llm.arrays import from_binary
from rampwise.llm.batches import split_batch
from rampwise.operators.keyed import attach, broadcast_if_small
from rampwise.storage import materialize_with_cleanup, materialize

MEMBERS_PER_CHUNK = 256
BYTES_PER_CHUNK = 2 << 20
# With at most this many outlier chunks, comparing them against the whole group takes only a few passes.
MAX_OUTLIER_CHUNKS = 3

# Takes a block's payloads as bytes and offsets, and returns their adjacency matrix.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _find_block_components(
    members: DataFrame, block_keys: list[str], predicate: PairPredicate
) -> DataFrame:
    """Find the connected components within each block.

    Each member gets its component's smallest id as ``root``, and ``central`` if the component contains a centre.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in (
            part for batch in batches for part in split_batch(batch["members"])
        ):
            ids, groups, is_centre, payloads = blocks.flatten().flatten()
            data, offsets = from_binary(payloads)
            roots, start = np.zeros(len(ids), np.int64), 0
            for size in blocks.value_lengths().to_pylist():
                bounds = offsets[start : start + size + 1]
                roots[start : start + size] = start + _find_component_roots(
                    predicate(data[bounds[0] : bounds[-1]], bounds - bounds[0])
                )
                start += size
            connected_to_centre = np.isin(
                roots, roots[is_centre.to_numpy(zero_copy_only=False)]
            )
            yield pa.record_batch(
                {
                    "group": groups,
                    "id": ids,
                    "root": ids.take(roots),
                    "central": connected_to_centre,
                }
            )

    sorted_members = F.sort_array(
        F.collect_list(F.struct("id", "group", "is_centre", "payload"))
    )
    blocks = (
        members.repartition("group", *block_keys)
        .groupBy("group", *block_keys)
        .agg(sorted_members.alias("members"))
    )
    schema = "group bigint, id bigint, root bigint, central boolean"
    return (
        blocks.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(label_components, schema)
    )


def _chunk_count(members_per_chunk: int) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / members_per_chunk, F.sum("bytes") / BYTES_PER_CHUNK)
    )


def _assign_chunk(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(chunk_count_col))


def _explode_chunks(chunk_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(chunk_count_col) - 1))


def _find_outlier_links(members: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Compare each chunk of a group's outliers against each chunk of the whole group."""
    chunked_outliers = members.filter("stray").withColumn(
        "stray_chunk", _assign_chunk("stray_chunks")
    )
    chunked_members = members.withColumn("chunk", _assign_chunk("chunks"))
    block_members = chunked_outliers.withColumn(
        "chunk", _explode_chunks("chunks")
    ).unionByName(
        chunked_members.withColumn("stray_chunk", _explode_chunks("stray_chunks"))
    )
    return _find_block_components(block_members, ["chunk", "stray_chunk"], predicate)


def find_spanning_links(
    members: DataFrame,
    predicate: PairPredicate,
    members_per_chunk: int = MEMBERS_PER_CHUNK,
    with_many_strays: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``id`` to ``root`` links with the same connected components as all matching pairs within each group.

    ``members`` has the 64-bit ``group`` and ``id``, the binary ``payload`` passed to ``predicate``, and a
    ``centrality`` that should be highest for the member most similar to the others. Centrality affects only
    performance. ``with_many_strays`` is an optional fallback for groups with many outliers. It receives their
    members, each with its group's ``centre`` and the outlier flag ``stray``, and returns the remaining links.
    """

    def compute_links() -> DataFrame:
        materialized = materialize(members.withColumn("bytes", F.length("payload")))
        centre = F.max(F.struct("centrality", "id"))["id"].alias("centre")
        group_stats = materialized.groupBy("group").agg(
            _chunk_count(members_per_chunk).alias("chunks"), centre
        )
        large_groups = broadcast_if_small(materialize(group_stats.filter("chunks > 1")))
        with_stats = (
            attach(materialized, large_groups, ["group"])
            .fillna({"chunks": 1})
            .withColumn("is_centre", F.expr("id <=> centre"))
        )
        centre_chunks = F.when(
            F.col("is_centre"), F.sequence(F.lit(0), F.col("chunks") - 1)
        )
        chunked_members = with_stats.withColumn(
            "chunk",
            F.explode(centre_chunks.otherwise(F.array(_assign_chunk("chunks")))),
        )
        components = materialize(
            _find_block_components(chunked_members, ["chunk"], predicate)
        )
        links = components.select("id", "root")
        outliers = components.filter("NOT central").join(
            large_groups, "group", "left_semi"
        )
        outliers = materialize(
            outliers.select("group", "id", F.lit(True).alias("stray")).distinct()
        )
        if not outliers.isEmpty():
            flagged = attach(
                with_stats, broadcast_if_small(outliers), ["group", "id"]
            ).fillna({"stray": False})
            chunk_counts = (
                flagged.filter("stray")
                .groupBy("group")
                .agg(_chunk_count(members_per_chunk).alias("stray_chunks"))
            )
            chunk_counts = materialize(chunk_counts)
            has_many_outliers = F.col("stray_chunks") > MAX_OUTLIER_CHUNKS
            unresolved = flagged.join(broadcast_if_small(chunk_counts), "group")
            if (
                with_many_strays
                and not chunk_counts.filter(has_many_outliers).isEmpty()
            ):
                links = links.union(
                    with_many_strays(unresolved.filter(has_many_outliers))
                )
                unresolved = unresolved.filter(~has_many_outliers)
            links = links.union(
                _find_outlier_links(unresolved, predicate).select("id", "root")
            )
        return links.filter("id != root")

    return materialize_with_cleanup(members.sparkSession, compute_links)
