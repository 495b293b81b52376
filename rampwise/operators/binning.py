"""Quantile bins and equal-width histograms."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.operators.percentiles import percentile
from rampwise.storage import materialize


def quantile_edges(distribution_df: DataFrame, num_bins: int) -> list[float]:
    """Return the deduplicated edges that split a ``value_distribution`` into ``num_bins`` equal-frequency bins."""
    if num_bins < 1:
        return []
    edges = distribution_df.agg(
        *(percentile(Fraction(i, num_bins)) for i in range(num_bins + 1))
    ).first()
    return sorted(set(edges) - {None})


def quantile_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return a value's 1-based bin number. Bins include their upper edge; the first also includes its lower edge."""
    cases = [
        F.when(value <= upper, bin_no)
        for bin_no, upper in enumerate(edges[1:], start=1)
    ]
    return F.coalesce(*cases, F.lit(None).cast("int"))


def bin_bounds(bin_no: Column, edges: Sequence[float]) -> dict[str, Column]:
    """Return the ``lower_edge`` and ``upper_edge`` columns for a bin number."""
    bounds = F.lit(list(edges)).cast("array<double>")
    return {
        "lower_edge": F.get(bounds, bin_no - 1),
        "upper_edge": F.get(bounds, bin_no),
    }


def bin_numbers_df(spark: SparkSession, num_bins: int, output_col: str) -> DataFrame:
    """Return the bin numbers 1 to ``num_bins``, for reports that include empty bins."""
    return spark.range(1, num_bins + 1, numPartitions=1).select(
        F.col("id").cast("int").alias(output_col)
    )


def histogram(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Count non-missing values in ``num_bins`` equal-width bins between their minimum and maximum.

    Bins include their lower edge; the last also includes its upper edge. A constant column gets a range of 1.
    Returns ``bin_no``, ``lower_edge``, ``upper_edge`` and ``rows``. The result is empty if there are no values.
    """
    counts = materialize(df.groupBy(value_col).agg(F.count("*").alias("rows"))).dropna()
    low, high = counts.agg(F.min(value_col), F.max(value_col)).first()
    if low is None:
        return df.sparkSession.createDataFrame(
            [], "bin_no int, lower_edge double, upper_edge double, rows bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_no = F.least(
        1 + F.floor((F.col(value_col) - low) * num_bins / (high - low)), F.lit(num_bins)
    )
    bin_width = (high - low) / num_bins
    return (
        counts.select(bin_no.cast("int").alias("bin_no"), "rows")
        .unionByName(
            bin_numbers_df(df.sparkSession, num_bins, "bin_no").withColumn(
                "rows", F.lit(0)
            )
        )
        .groupBy("bin_no")
        .agg(
            (low + (F.col("bin_no") - 1) * bin_width).alias("lower_edge"),
            (low + F.col("bin_no") * bin_width).alias("upper_edge"),
            F.sum("rows").alias("rows"),
        )
    )
