"""Rollup support for reports with subtotal and grand total rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL_LABEL = "all"


def expand_for_rollup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each row per rollup level of the string columns ``keys``, setting rolled-up keys to ``all``.

    Grouping the result by ``keys`` acts like ``rollup``, but allows transformations before aggregating.
    One row of nulls is added at the grand total level, so that the total exists even for empty input.
    """
    levels = [
        F.struct(
            *keys[:depth], *(F.lit(TOTAL_LABEL).alias(key) for key in keys[depth:])
        )
        for depth in range(len(keys) + 1)
    ]
    expanded_df = df.select(
        F.inline(F.array(*levels)), *(name for name in df.columns if name not in keys)
    )
    grand_total_df = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(TOTAL_LABEL).alias(key) for key in keys)
    )
    return expanded_df.unionByName(grand_total_df, allowMissingColumns=True)
