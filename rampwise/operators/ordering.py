"""Skew-resistant row numbers and running totals that avoid processing a whole group in one task.

A window sorts each of its partitions in a single task. These operators use range partitioning instead,
so a large group spans many partitions. Each partition is aggregated independently, and a small
offset table with one row per group and partition holds the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rampwise.operators.keyed import MAX_BROADCAST_ROWS, attach
from rampwise.storage import checkpoint, materialize, staged

SortOrder = Sequence[Column | str]


def _sum_preceding(value_col: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _materialize_sorted_partitions(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Sort into range partitions. Boundaries are randomly sampled, so materialize the result before reusing it."""
    return df.orderBy(*group_cols, *order_by).withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    # Materializing gives Spark size statistics for the offsets, so it does not shuffle the large side of the join.
    return materialize(
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *group_cols,
            "_slice",
            (
                _sum_preceding("_rows", group_window.orderBy("_slice"))
                + 1
                - F.col("_first")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )


def _apply_partition_offsets(
    partitioned_df: DataFrame, offsets_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        attach(partitioned_df, offsets_df, [*group_cols, "_slice"], match_nulls=True)
        .withColumn("position", F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``position`` (1-based row number per group) and ``group_size``. The sort order must have no ties.

    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    partitioned_df = materialize(
        _materialize_sorted_partitions(df, group_cols, order_by)
    )
    return _apply_partition_offsets(
        partitioned_df,
        _compute_partition_offsets(partitioned_df, group_cols),
        group_cols,
    )


def sort_with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Like ``with_row_number``, but scan the input once and return sorted rows, ready to write without another sort.

    Checkpointing and broadcast joins both preserve partition order. The rows are sorted again only if
    the offset table is too large to broadcast.
    """
    with staged(df.sparkSession, df) as staged_df:
        partitioned_df = checkpoint(
            _materialize_sorted_partitions(staged_df, group_cols, order_by)
        )
    offsets_df = _compute_partition_offsets(partitioned_df, group_cols)
    if offsets_df.count() <= MAX_BROADCAST_ROWS:
        return _apply_partition_offsets(
            partitioned_df, F.broadcast(offsets_df), group_cols
        )
    return _apply_partition_offsets(partitioned_df, offsets_df, group_cols).orderBy(
        *group_cols, "position"
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, weight: str
) -> DataFrame:
    """Add ``weight_before`` (exclusive running total of ``weight`` per group) and ``group_weight`` (group total)."""
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "_slice",
            _sum_preceding("_weight", group_window.orderBy("_slice")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_weight"),
        )
    )
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    local_totals_df = partitioned_df.withColumn(
        "_in_slice", _sum_preceding(weight, partition_window)
    )
    return (
        attach(local_totals_df, offsets_df, [*group_cols, "_slice"], match_nulls=True)
        .withColumn("weight_before", F.col("_offset") + F.col("_in_slice"))
        .drop("_slice", "_offset", "_in_slice")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark pushes limits of up to 1,000 below the shuffle, so a hot key shuffles few rows per task.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows overall, numbered from 1. Only those rows reach the final task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
