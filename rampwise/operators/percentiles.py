"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module computes
cumulative value counts across range partitions, then finds the two adjacent values with a regular aggregate.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rampwise.operators.ordering import with_running_total

MEDIAN = Fraction(1, 2)


def _value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    grouped = df.groupBy(*group_cols, F.col(value_col).alias("value"))
    return grouped.agg(F.count("*").alias("rows"), F.count(value_col).alias("known"))


def value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct ``value``, as input for this module's aggregate functions.

    ``rows`` is the value's row count. ``known`` is its non-null count, which is 0 for the null value.
    """
    return with_running_total(
        _value_counts(df, group_cols, value_col), group_cols, ["value"], "known"
    )


def group_size_distribution(df: DataFrame, size_col: str) -> DataFrame:
    """Return the ``value_distribution`` of a column of group sizes.

    Sizes that sum to n have fewer than sqrt(2n) distinct values, which is 1.4 million for
    a trillion rows, so no range partitioning is needed.
    """
    preceding_window = Window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return _value_counts(df, [], size_col).withColumns(
        {
            "weight_before": F.coalesce(
                F.sum("known").over(preceding_window), F.lit(0)
            ),
            "group_weight": F.sum("known").over(Window.partitionBy()),
        }
    )


def is_quantile_start(num_bins: int) -> Column:
    """Flag the lowest value of each equal-frequency bin. At most ``num_bins`` values per group are flagged."""
    scaled_start = f"weight_before * {num_bins}"
    scaled_end = f"(weight_before + known) * {num_bins} - 1"
    return F.expr(
        f"known > 0 AND ({scaled_end}) div group_weight * group_weight >= {scaled_start}"
    )


def _scaled_position(share: Fraction) -> Column:
    """Return the index ``share * (n - 1)``, scaled by the denominator of ``share`` to keep it an integer."""
    return (F.col("group_weight") - 1) * share.numerator


def value_at_or_below(share: Fraction) -> Column:
    """Aggregate function: return the largest value less than or equal to the percentile."""
    is_candidate = F.col("weight_before") * share.denominator <= _scaled_position(share)
    return F.max(F.when(is_candidate, F.col("value")))


def value_at_or_above(share: Fraction) -> Column:
    """Aggregate function: return the smallest value at or above the percentile, safe for exact comparisons."""
    is_candidate = (F.col("weight_before") - 1) * share.denominator < _scaled_position(
        share
    )
    return F.max(F.when(is_candidate, F.col("value")))


def percentile(share: Fraction) -> Column:
    """Aggregate function: return the linearly interpolated percentile, or null if there are no values."""
    lower = value_at_or_below(share).cast("double")
    upper = value_at_or_above(share).cast("double")
    scale = share.denominator
    upper_weight = F.max(_scaled_position(share)) % scale
    return F.when(lower == upper, lower).otherwise(
        (lower * (scale - upper_weight) + upper * upper_weight) / scale
    )
