"""Rolling aggregates over a time series with one row per group and date.

Each window partition is bounded by the number of dates rather than the number of flights, so it
stays small even for the busiest airport.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class Frame:
    """A sliding window frame, with cumulative frames ``through`` its end and ``before`` its start.

    Every statistic is null if the frame has fewer than ``min_periods`` non-null values.
    """

    rows: WindowSpec
    through: WindowSpec
    before: WindowSpec

    @classmethod
    def last_observed(cls, group_cols: Sequence[str], date_col: str, n: int) -> "Frame":
        """Build a row frame over the last ``n`` observed dates, including the current one, regardless of gaps."""
        between = Window.partitionBy(*group_cols).orderBy(date_col).rowsBetween
        return cls(
            between(1 - n, 0),
            between(_UNBOUNDED_PRECEDING, 0),
            between(_UNBOUNDED_PRECEDING, -n),
        )

    @classmethod
    def days_before(
        cls, group_cols: Sequence[str], date_col: str, days: int
    ) -> "Frame":
        """Build a range frame over the preceding ``days`` calendar days, excluding the current row's date."""
        between = (
            Window.partitionBy(*group_cols).orderBy(F.unix_date(date_col)).rangeBetween
        )
        return cls(
            between(-days, -1),
            between(_UNBOUNDED_PRECEDING, -1),
            between(_UNBOUNDED_PRECEDING, -days - 1),
        )

    def share(self, count_col: str, total_col: str, min_periods: int) -> Column:
        """Return the rolling sum of ``count_col`` divided by the rolling sum of ``total_col``."""
        return self._given_enough(
            total_col,
            min_periods,
            self._total(F.sum(count_col)) / self._total(F.sum(total_col)),
        )

    def mean(self, value_col: str, min_periods: int) -> Column:
        """Return the rolling mean of the non-null values."""
        return self._given_enough(
            value_col, min_periods, F.avg(value_col).over(self.rows)
        )

    def median(self, value_col: str, min_periods: int) -> Column:
        """Return the exact rolling median of the non-null values."""
        return self._given_enough(
            value_col, min_periods, F.percentile(value_col, 0.5).over(self.rows)
        )

    def _total(self, integer_agg: Column) -> Column:
        # Subtract cumulative totals: Spark recomputes sliding frames per row but updates expanding ones incrementally.
        return integer_agg.over(self.through) - F.coalesce(
            integer_agg.over(self.before), F.lit(0)
        )

    def _given_enough(
        self, value_col: str, min_periods: int, statistic: Column
    ) -> Column:
        return F.when(self._total(F.count(value_col)) >= min_periods, statistic)
