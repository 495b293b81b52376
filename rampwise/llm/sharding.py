"""Assign documents to shards using vector bin packing.

Each group of documents is a vector of bytes, tokens and rows, normalised by the capacity of one shard. Among the
shards that can fit its bytes, a group is assigned to the one whose residual capacity has the highest dot product
with it. Bytes are therefore always close to balanced, while tokens and rows are balanced where possible.

The few large groups are packed together first. The rest are hash-partitioned into partitions (lanes) of bounded
size, and each partition packs its groups into its own share of every shard's remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.operators.keyed import attach
from rampwise.operators.ordering import with_row_number
from rampwise.storage import materialize, scratch_scope

RECORD_OVERHEAD_BYTES = 8
GROUPS_PER_PARTITION = 20_000
_LOAD_COLUMNS = ("bytes", "tokens", "rows")
# A group is large if it exceeds this fraction of a partition's share of one shard.
_LARGE_GROUP_FRACTION = 1 / 16
_MAX_LARGE_GROUPS = 100_000
_PACKING_PASSES = 4


def _packing_order(loads: np.ndarray) -> np.ndarray:
    """Order groups into several largest-first passes. Groups filling a sizeable part of a bin go in the first.

    With a single pass, a bin with too many rows could only fill its remaining bytes with the smallest groups.
    """
    descending = np.argsort(-loads.sum(axis=1), kind="stable")
    max_pass = np.maximum(
        _PACKING_PASSES
        - 1
        - np.floor(loads[descending].max(axis=1) * _PACKING_PASSES**2),
        0,
    )
    return descending[
        np.argsort(
            np.minimum(np.arange(len(loads)) % _PACKING_PASSES, max_pass), kind="stable"
        )
    ]


def pack(loads: np.ndarray, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack rows of ``loads`` into bins with ``residual`` capacities; return the assignments and remaining capacities.

    If no bin can fit a group's bytes, the bin with the most free bytes is used. Ties go to the earlier group and bin.
    """
    residual = residual.copy()
    bins = np.zeros(len(loads), np.int32)
    for group in _packing_order(loads):
        load, free_bytes = loads[group], residual[:, 0]
        best_bin = np.where(free_bytes >= load[0], residual @ load, -np.inf).argmax()
        bins[group] = (
            best_bin if free_bytes[best_bin] >= load[0] else free_bytes.argmax()
        )
        residual[bins[group]] -= load
    return bins, residual


def _normalise_loads(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS]) / capacity
    )


def _water_fill(residual: np.ndarray, amount: float) -> np.ndarray:
    """Distribute ``amount`` across bins so that all receiving bins end up with equal residual capacity."""
    descending = np.sort(residual)[::-1]
    level = ((descending.cumsum() - amount) / np.arange(1, len(residual) + 1)).max()
    return np.maximum(residual - level, 0)


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_lane: int
) -> DataFrame:
    """Return the ``shard`` for each ``group_key`` in a materialized table of group loads."""
    num_groups, *totals = groups.agg(
        F.count("*"), *(F.greatest(F.sum(name), F.lit(1)) for name in _LOAD_COLUMNS)
    ).first()
    capacity = np.array(totals) / num_shards
    num_partitions = max(1, math.ceil(num_groups / groups_per_lane))
    max_load = F.greatest(
        *(F.col(name) / float(size) for name, size in zip(_LOAD_COLUMNS, capacity))
    )
    # Normalised loads sum to num_shards in each dimension, so the second term bounds the number of large groups.
    is_large = max_load > max(
        _LARGE_GROUP_FRACTION / num_partitions,
        len(_LOAD_COLUMNS) * num_shards / _MAX_LARGE_GROUPS,
    )
    large_groups = groups.filter(is_large).toArrow().sort_by("group_key")
    bins, residual = pack(
        _normalise_loads(large_groups, capacity),
        np.ones((num_shards, len(_LOAD_COLUMNS))),
    )
    total_residual = np.maximum(residual.sum(axis=0), 1e-12)
    shares = np.column_stack(
        [
            _water_fill(available, amount) / amount
            for available, amount in zip(residual.T, total_residual)
        ]
    )

    def pack_partition(key: tuple, partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("group_key")
        loads = _normalise_loads(partition, capacity)
        # Permute the shards differently in each partition so that packing imbalances cancel out.
        shard_order = (
            np.random.default_rng(key[0].as_py())
            .permutation(num_shards)
            .astype(np.int32)
        )
        assigned_bins, _ = pack(loads, shares[shard_order] * loads.sum(axis=0))
        return pa.table(
            {"group_key": partition["group_key"], "shard": shard_order[assigned_bins]}
        )

    schema = "group_key bigint, shard int"
    small_assignments = (
        groups.filter(~is_large)
        .groupBy(F.pmod("group_key", F.lit(num_partitions)))
        .applyInArrow(pack_partition, schema)
    )
    large_assignments = pa.table(
        {"group_key": large_groups["group_key"], "shard": bins}
    )
    return small_assignments.unionByName(
        groups.sparkSession.createDataFrame(large_assignments, schema)
    )


def with_packing_metrics(
    docs: DataFrame, group: Column | None = None, token_count: Column | None = None
) -> DataFrame:
    """Add the columns required for bin packing: ``size``, ``n_tokens`` and ``group_key``.

    The size is the text's UTF-8 byte length (0 for null) plus ``RECORD_OVERHEAD_BYTES``. By default, tokens are
    whitespace-separated words and identical texts form a group, with null treated as an empty string.
    """
    text = F.coalesce("text", F.lit(""))
    token_count = (
        F.regexp_count(text, F.lit(r"\S+")) if token_count is None else token_count
    )
    return docs.withColumns(
        {
            "size": F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES,
            "n_tokens": F.coalesce(token_count.cast("long"), F.lit(0)),
            "group_key": F.xxhash64(text if group is None else group),
        }
    )


def assign_shards(
    metrics_df: DataFrame, num_shards: int, groups_per_lane: int = GROUPS_PER_PARTITION
) -> DataFrame:
    """Add ``shard`` and ``slot`` (zero-based within a shard, by ``doc_id``) to the output of ``with_packing_metrics``.

    A group is never split across shards, even if it exceeds the capacity; packing tasks see only its totals.
    Duplicate rows get separate slots, and null ids sort first. All input columns are materialized once, so drop
    the text beforehand unless it is needed. Results do not depend on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    rows = materialize(
        metrics_df.drop("shard", "slot").select(
            "doc_id", "group_key", F.struct("*").alias("row")
        )
    )
    sums = (
        F.sum("row.size").alias("bytes"),
        F.sum("row.n_tokens").alias("tokens"),
        F.count("*").alias("rows"),
    )
    assignments = materialize(
        _assign_groups_to_shards(
            materialize(rows.groupBy("group_key").agg(*sums)),
            num_shards,
            groups_per_lane,
        )
    )
    numbered = with_row_number(
        attach(rows, assignments, ["group_key"]), ["shard"], ["doc_id", "group_key"]
    )
    return numbered.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def write_shards(docs: DataFrame, output_path: str, num_shards: int) -> None:
    """Write the documents as Parquet, partitioned by shard. ``output_path`` must not already exist."""
    with scratch_scope(docs.sparkSession):
        assign_shards(with_packing_metrics(docs), num_shards).drop(
            "group_key"
        ).write.partitionBy("shard").parquet(output_path)
