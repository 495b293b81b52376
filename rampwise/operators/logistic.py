"""Unpenalised logistic regression on a few inputs, with standard errors.

MLlib returns its last iterate when the likelihood has no finite maximum, as with separable classes.
Effect estimates must report that case instead, so this module runs Newton's method, one aggregation per iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
STEP_TOLERANCE = 1e-8
# With standardised inputs, an information matrix eigenvalue below these thresholds means that the
# inputs are collinear or that a coefficient is diverging.
MIN_INFORMATION = 1e-9
MIN_RELATIVE_INFORMATION = 1e-13


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients and their standard errors: the intercept first, then one per input."""

    coefficients: list[float]
    std_errors: list[float]


def _evaluate_log_likelihood(
    design_df: DataFrame, terms: Sequence[str], beta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and the Fisher information matrix at ``beta``."""
    coefficients = F.lit(beta.tolist())
    log_odds = sum(
        F.get(coefficients, index) * F.col(term) for index, term in enumerate(terms)
    )
    # Compute both probabilities directly, because 1 - p loses precision when p is close to 1.
    row_stats = (
        design_df.withColumn("z", log_odds)
        .selectExpr("*", "1 / (1 + exp(-z)) AS p", "1 / (1 + exp(z)) AS q")
        .selectExpr(
            *terms,
            "positives * least(z, 0) - negatives * greatest(z, 0) - rows * log1p(exp(-abs(z))) AS fit",
            "positives * q - negatives * p AS residual",
            "rows * p * q AS variance",
        )
    )
    log_likelihood, *sums = row_stats.selectExpr(
        "sum(fit)",
        *(f"sum(residual * {term})" for term in terms),
        *(
            f"sum(variance * {term_i} * {term_j})"
            for term_i in terms
            for term_j in terms
        ),
    ).first()
    num_terms = len(terms)
    return (
        log_likelihood,
        np.array(sums[:num_terms]),
        np.array(sums[num_terms:]).reshape(num_terms, num_terms),
    )


def _maximise_likelihood(
    design_df: DataFrame, terms: Sequence[str], beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the maximum likelihood estimate and information matrix, or None if no unique finite maximum exists."""
    best_log_likelihood = -np.inf
    step = np.zeros_like(beta)
    for _ in range(MAX_STEPS):
        log_likelihood, gradient, information = _evaluate_log_likelihood(
            design_df, terms, beta + step
        )
        if log_likelihood < best_log_likelihood and not np.isclose(
            log_likelihood, best_log_likelihood, rtol=1e-10
        ):
            step = step / 2
            continue
        best_log_likelihood = log_likelihood
        beta = beta + step
        min_eigenvalue, *_, max_eigenvalue = np.linalg.eigvalsh(information)
        if min_eigenvalue < max(
            MIN_INFORMATION, MIN_RELATIVE_INFORMATION * max_eigenvalue
        ):
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < STEP_TOLERANCE * (1 + np.abs(beta).max()):
            return beta + step, information
    raise ArithmeticError(f"the likelihood still rises after {MAX_STEPS} steps")


def fit_logistic(counts: DataFrame, inputs: Sequence[str]) -> LogisticFit | None:
    """Fit a logistic regression to the ``rows`` and ``positives`` counts per combination of inputs.

    Returns None if the likelihood has no unique finite maximum.
    ``counts`` is read once per iteration, so it should be materialized.
    """
    num_rows, num_positives, weighted_sums, ranges = counts.agg(
        F.sum("rows"),
        F.sum("positives"),
        F.array(*(F.sum(F.col("rows") * F.col(name)) for name in inputs)),
        F.array(*(F.max(name) - F.min(name) for name in inputs)),
    ).first()
    if not num_rows or num_positives in (0, num_rows) or not all(ranges):
        return None

    means = [total / num_rows for total in weighted_sums]
    standardised = [F.lit(1.0)] + [
        (F.col(name) - mean) / scale for name, mean, scale in zip(inputs, means, ranges)
    ]
    terms = {f"x{index}": term for index, term in enumerate(standardised)}
    design_df = counts.withColumns(
        terms | {"negatives": F.col("rows") - F.col("positives")}
    )
    initial_beta = np.array(
        [np.log(num_positives / (num_rows - num_positives))] + [0.0] * len(inputs)
    )
    solution = _maximise_likelihood(design_df, list(terms), initial_beta)
    if solution is None:
        return None

    beta, information = solution
    to_input_scale = np.diag(1 / np.array([1.0, *ranges]))
    to_input_scale[0, 1:] = -np.array(means) / ranges
    covariance = to_input_scale @ np.linalg.inv(information) @ to_input_scale.T
    return LogisticFit(
        (to_input_scale @ beta).tolist(), np.sqrt(np.diag(covariance)).tolist()
    )
