"""Analyses of how booking load and wheelchair requests (SSRs) correlate with difficulty.

Inputs are flights with ``pnr_rows``, ``ssr_rate`` and ``difficult`` columns. They are scanned more than
once, so callers should materialize them first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import pearson, sum_or_zero
from rampwise.operators.binning import (
    bin_bounds,
    bin_numbers_df,
    quantile_bin,
    quantile_edges,
)
from rampwise.operators.keyed import count_labels
from rampwise.operators.logistic import fit_logistic
from rampwise.operators.percentiles import group_size_distribution
from rampwise.storage import materialize

QUINTILES = 5
LOAD_CURVE_BINS = 8
NO_LOAD_BIN = 0


@dataclass(frozen=True)
class LoadBins:
    """Flights and their load distribution, reusable for quantile binning with any number of bins.

    Equal loads share a bin, so there can be fewer bins than requested, and none if the load is constant.
    """

    flights: DataFrame
    loads: DataFrame

    @classmethod
    def of(cls, flights: DataFrame) -> "LoadBins":
        """Create an instance by computing the load distribution of ``flights``."""
        return cls(flights, group_size_distribution(flights, "pnr_rows"))

    def assign(self, num_bins: int = QUINTILES) -> DataFrame:
        """Add ``load_bin``, ``lower_edge`` and ``upper_edge`` columns to the flights."""
        edges = quantile_edges(self.loads, num_bins)
        return self._binned(edges).withColumns(bin_bounds(F.col("load_bin"), edges))

    def requests_by_load(self, num_bins: int = QUINTILES) -> DataFrame:
        """Correlate SSR rate with difficulty within each load bin.

        Empty bins are included. Flights with a null load go in bin 0 with an SSR rate of 0.
        """
        edges = quantile_edges(self.loads, num_bins)
        ssr_rate = F.when(F.isnotnull("difficult"), F.zeroifnull("ssr_rate"))
        all_bins = bin_numbers_df(self.flights.sparkSession, len(edges) - 1, "load_bin")
        bounds = bin_bounds(F.col("load_bin"), edges)
        return (
            self._binned(edges)
            .filter(F.lit(len(edges) > 1))
            .fillna(NO_LOAD_BIN, "load_bin")
            .unionByName(all_bins, allowMissingColumns=True)
            .groupBy("load_bin")
            .agg(
                *(
                    F.when(F.col("load_bin") != NO_LOAD_BIN, edge).alias(name)
                    for name, edge in bounds.items()
                ),
                F.count("difficult").alias("flights"),
                F.avg("difficult").alias("mean_difficult"),
                F.avg(ssr_rate).alias("mean_ssr_dense"),
                pearson(ssr_rate, F.col("difficult")).alias("corr_ssr_dense_difficult"),
            )
        )

    def difficulty_curve(self) -> DataFrame:
        """Return the difficulty rate and mean load for each non-empty bin."""
        return self._curve(LOAD_CURVE_BINS, "pnr_rows", "mean_load")

    def request_curve(self) -> DataFrame:
        """Return the difficulty rate and mean SSR rate for each non-empty bin."""
        return self._curve(QUINTILES, "ssr_rate", "mean_ssr")

    def _binned(self, edges: list[float]) -> DataFrame:
        return self.flights.withColumn(
            "load_bin", quantile_bin(F.col("pnr_rows"), edges)
        )

    def _curve(self, max_bins: int, column: str, mean_alias: str) -> DataFrame:
        num_bins = min(
            max_bins, self.flights.select("pnr_rows").dropna().distinct().count()
        )
        return (
            self._binned(quantile_edges(self.loads, num_bins))
            .dropna(subset="load_bin")
            .groupBy("load_bin")
            .agg(
                F.count("*").alias("flights"),
                F.avg(column).alias(mean_alias),
                F.avg("difficult").alias("mean_diff"),
            )
        )


def fit_ssr_effect(flights: DataFrame) -> DataFrame:
    """Fit a logistic regression of ``difficult`` on log load and SSR rate.

    Returns one row per ``term``. ``coefficient`` and ``std_error`` are null if no finite estimate can be determined.
    """
    feature_columns = ["log_load", "ssr_rate"]
    label_counts = materialize(
        count_labels(
            flights.withColumn("log_load", F.ln("pnr_rows")),
            feature_columns,
            "difficult",
        )
    ).dropna()
    model = fit_logistic(label_counts, feature_columns)
    estimates = {
        "coefficient": model.coefficients if model else [],
        "std_error": model.std_errors if model else [],
    }
    return (
        label_counts.agg(sum_or_zero("rows").alias("flights"))
        .select(
            F.posexplode(F.lit(["intercept", *feature_columns])).alias("index", "term"),
            "flights",
        )
        .select(
            "term",
            *(
                F.get(F.lit(values).cast("array<double>"), "index").alias(name)
                for name, values in estimates.items()
            ),
            "flights",
        )
    )
