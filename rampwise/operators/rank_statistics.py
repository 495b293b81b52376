"""Exact rank statistics of a value against a binary label: Spearman's correlation and ROC AUC.

Both are derived from the total and positive row counts of each distinct value. Rows are aggregated
to those counts before sorting, so ties add no cost and no pairwise comparison is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import clip
from rampwise.operators.keyed import count_labels
from rampwise.operators.ordering import with_running_total

MIN_CORRELATION_ROWS = 3


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, label_col: str
) -> DataFrame:
    """Return one row per group and distinct value, as input for this module's aggregate functions.

    ``rows`` counts the value's labelled rows and ``positives`` counts those labelled 1. ``centred_rank`` is
    the mean rank of the value's rows minus the mean rank of the group.
    """
    counts_df = count_labels(df, [*group_cols, value_col], label_col)
    centred_rank = (
        F.col("weight_before") + (F.col("rows") - F.col("group_weight")) / 2.0
    )
    return with_running_total(counts_df, group_cols, [value_col], "rows").withColumn(
        "centred_rank", centred_rank
    )


def _positive_rank_sum() -> Column:
    return F.sum(F.col("positives") * F.col("centred_rank"))


def _positive_negative_pair_count() -> Column:
    return F.sum("positives").cast("double") * (F.sum("rows") - F.sum("positives"))


def spearman() -> Column:
    """Aggregate function: return Spearman's correlation, or null for fewer than three rows or a constant variable.

    The ranks of a binary label are a linear function of the label, so the label is used directly.
    """
    rank_sum_sq = F.sum(F.col("rows") * F.col("centred_rank") * F.col("centred_rank"))
    label_sum_sq = F.try_divide(_positive_negative_pair_count(), F.sum("rows"))
    correlation = F.try_divide(_positive_rank_sum(), F.sqrt(rank_sum_sq * label_sum_sq))
    return F.when(F.sum("rows") >= MIN_CORRELATION_ROWS, clip(correlation, -1.0, 1.0))


def roc_area() -> Column:
    """Aggregate function: return ROC AUC, the probability that a positive outranks a negative (ties count as 0.5)."""
    return 0.5 + F.try_divide(_positive_rank_sum(), _positive_negative_pair_count())
