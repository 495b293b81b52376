"""Ratio, sum and correlation expressions that handle nulls, zeros and constant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed doubles that match to this many decimal places are treated as ties when ranking.
COMPARISON_DECIMALS = 9


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_for_comparison(value: Column) -> Column:
    """Return a scaled, rounded sort key that ignores floating-point error caused by summation order."""
    return F.rint(value * 10.0**COMPARISON_DECIMALS)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def row_count(weight: str | None = None) -> Column:
    """Return the row count of a group, optionally weighted by the ``weight`` column."""
    return F.count("*") if weight is None else sum_or_zero(weight)


def weighted_mean(value_col: str, weight: str | None = None) -> Column:
    """Return the mean of a group's non-null values, optionally weighted by the ``weight`` column."""
    if weight is None:
        return F.avg(value_col)
    return F.try_divide(
        F.sum(F.col(value_col) * F.col(weight)),
        F.sum(F.when(F.isnotnull(value_col), F.col(weight))),
    )


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of a group's non-null pairs, or null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    # Merging partial aggregates can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
