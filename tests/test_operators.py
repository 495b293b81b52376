from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rampwise.operators import logistic
from rampwise.operators.binning import histogram, quantile_bin, quantile_edges
from rampwise.operators.graph import solve_fixed_point, multi_source_bfs
from rampwise.operators.isotonic import apply_isotonic, fit_isotonic
from rampwise.operators.keyed import attach, count_labels, upsert_by_key
from rampwise.operators.logistic import fit_logistic
from rampwise.operators.ordering import with_row_number, with_running_total
from rampwise.operators.percentiles import (
    group_size_distribution,
    value_distribution,
    percentile,
    value_at_or_above,
)
from rampwise.operators.rank_statistics import rank_distinct_values, roc_area, spearman
from rampwise.operators.totals import expand_for_rollup
from tests import plain_python
from tests.support import assert_same_rows, collect_column, pairwise_roc_auc, table


@pytest.fixture(scope="module")
def sample():
    """Return sample data with a hot key, a null key and many tied values."""
    rng = np.random.default_rng(7)
    values = rng.integers(-30, 30, 600) / 4
    return pd.DataFrame(
        {
            "id": range(600),
            "group": rng.choice(
                np.array(["hot", "warm", "cold", None]), 600, p=[0.7, 0.15, 0.05, 0.1]
            ),
            "x": values,
            "label": (values + rng.normal(0, 6, 600) > 2).astype(int),
        }
    )


@pytest.fixture
def rows(spark, sample, many_slices):
    return table(
        spark, "id long, group string, x double, label long", sample.to_dict("records")
    )


def split_by_group(sample):
    return [
        (None if pd.isna(key) else key, group)
        for key, group in sample.groupby("group", dropna=False)
    ]


@pytest.mark.parametrize(
    ("match_nulls", "expected"), [(False, [1, 1, None, None]), (True, [1, 1, 2, None])]
)
def test_attach_does_not_drop_or_duplicate_rows(spark, match_nulls, expected):
    facts = table(spark, "id int, key string", [(1, "a"), (2, "a"), (3, None), (4, "")])
    lookup = table(spark, "key string, value int", [("a", 1), (None, 2), ("unused", 3)])
    assert (
        collect_column(attach(facts, lookup, ["key"], match_nulls), "value", "id")
        == expected
    )


def test_upsert_by_key_matches_null_keys(spark):
    existing = table(spark, "key string, value int", [("a", 1), (None, 2)])
    updates = table(spark, "key string, value int", [(None, 3), ("b", 4)])
    assert_same_rows(
        upsert_by_key(existing, updates, ["key"]), [("a", 1), (None, 3), ("b", 4)]
    )


def test_row_numbers_continue_across_partitions(rows, sample):
    numbered = with_row_number(rows, ["group"], [F.desc("x"), "id"]).select(
        "id", "position", "group_size"
    )
    expected = [
        (row_id, position, len(group))
        for _, group in split_by_group(sample)
        for position, row_id in enumerate(
            group.sort_values(["x", "id"], ascending=[False, True]).id, start=1
        )
    ]
    assert_same_rows(numbered, expected)


def test_running_totals_continue_across_partitions(rows, sample):
    totals = with_running_total(rows, [], ["id"], "label")
    assert (
        collect_column(totals, "weight_before", "id")
        == (sample.label.cumsum() - sample.label).tolist()
    )
    assert set(collect_column(totals, "group_weight", "id")) == {sample.label.sum()}


def test_percentiles_match_numpy(rows, sample):
    quantiles = [
        Fraction(0),
        Fraction(1, 7),
        Fraction(1, 2),
        Fraction(19, 20),
        Fraction(1),
    ]
    with_nulls = rows.withColumn("x", F.when(F.col("id") % 9 > 0, F.col("x")))
    result = (
        value_distribution(with_nulls, ["group"], "x")
        .groupBy("group")
        .agg(*map(percentile, quantiles))
    )
    expected = [
        (
            key,
            *np.quantile(
                group.x[group.id % 9 > 0], [float(quantile) for quantile in quantiles]
            ),
        )
        for key, group in split_by_group(sample)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("sizes", "share", "expected"),
    [
        ([1, 2, 3, 10], Fraction(95, 100), (8.95, 10)),
        (
            list(range(101)),
            Fraction(7, 100),
            (7.0, 7),
        ),  # 0.07 * 100 exceeds 7 in floating point
        ([None], Fraction(1, 2), (None, None)),
    ],
)
def test_percentile_positions_are_exact(spark, sizes, share, expected):
    distribution = group_size_distribution(
        table(spark, "size long", [(size,) for size in sizes]), "size"
    )
    assert (
        distribution.agg(percentile(share), value_at_or_above(share)).first()
        == expected
    )


def test_equal_values_share_a_quantile_bin(spark):
    loads = table(spark, "id int, load long", list(enumerate([1, 1, 1, 1, 2, 3, None])))
    edges = quantile_edges(group_size_distribution(loads, "load"), 5)
    assert edges == [1, 2, 3]
    assert collect_column(
        loads.withColumn("bin", quantile_bin(F.col("load"), edges)), "bin", "id"
    ) == [1, 1, 1, 1, 1, 2, None]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 5, 10, None], [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]),
        ([3, 3], [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    assert_same_rows(
        histogram(table(spark, "x double", [(value,) for value in values]), "x", 2),
        expected,
    )


def test_rank_statistics_match_reference_implementations(rows, sample):
    result = (
        rank_distinct_values(rows, ["group"], "x", "label")
        .groupBy("group")
        .agg(spearman(), roc_area())
    )
    expected = [
        (
            key,
            group.x.rank().corr(group.label.rank()),
            pairwise_roc_auc(group.x, group.label),
        )
        for key, group in split_by_group(sample)
    ]
    assert_same_rows(result, expected)


def test_rank_statistics_are_null_when_undefined(spark):
    cases = {
        "two rows": [(1, 0), (2, 1)],
        "one value": [(1, 0), (1, 1), (1, 1)],
        "one class": [(1, 0), (2, 0), (3, 0)],
    }
    pairs = table(
        spark,
        "name string, x int, label int",
        [(name, *pair) for name in cases for pair in cases[name]],
    )
    result = (
        rank_distinct_values(pairs, ["name"], "x", "label")
        .groupBy("name")
        .agg(spearman(), roc_area())
    )
    assert_same_rows(
        result,
        [("two rows", None, 1.0), ("one value", None, 0.5), ("one class", None, None)],
    )


def test_rollup_returns_grand_total_for_empty_input(spark):
    expanded = expand_for_rollup(
        table(spark, "a string, b string, x int", []), ["a", "b"]
    )
    assert expanded.groupBy("a", "b").agg(F.count("x")).collect() == [("all", "all", 0)]


def test_apply_isotonic_interpolates_and_clips_out_of_range_inputs(spark):
    labelled = table(
        spark,
        "x double, label int",
        [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (-np.inf, 0)],
    )
    model = fit_isotonic(count_labels(labelled, ["x"], "label"), "x")
    points = table(spark, "x double", [(0.0,), (0.15,), (0.25,), (0.9,), (np.inf,)])
    assert collect_column(
        apply_isotonic(points, model, "x", "y"), "y", "x"
    ) == pytest.approx([0, 0.25, 0.5, 1, 1])


def test_isotonic_fit_is_exact_across_partitions(rows, sample):
    counts = count_labels(rows, ["x"], "label")
    predictions = apply_isotonic(counts, fit_isotonic(counts, "x"), "x", "y")
    assert_same_rows(
        predictions.select("x", "y"),
        zip(*plain_python.isotonic(sample.x, sample.label)),
    )


def test_logistic_fit_returns_mle_and_standard_errors(rows, sample):
    fit = fit_logistic(count_labels(rows, ["x", "id"], "label"), ["x", "id"])
    design_matrix = np.column_stack([np.ones(len(sample)), sample.x, sample.id])
    probs = 1 / (1 + np.exp(-design_matrix @ fit.coefficients))
    fisher_information = design_matrix.T @ (
        design_matrix * (probs * (1 - probs))[:, None]
    )
    assert design_matrix.T @ (sample.label - probs) == pytest.approx(
        [0, 0, 0], abs=1e-7
    )
    assert fit.std_errors == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(fisher_information))), rel=1e-7
    )


@pytest.mark.parametrize(
    "counts",
    [
        pytest.param(
            [(0, 0, 5, 0), (1, 1, 5, 0), (2, 0, 5, 5), (3, 1, 5, 5)], id="separable"
        ),
        pytest.param(
            [(0, 0, 5, 2), (1, 0, 5, 3), (2, 0, 5, 2), (1, 1, 5, 5)],
            id="partly separable",
        ),
        pytest.param([(0, 0, 5, 2), (1, 2, 5, 3), (2, 4, 5, 1)], id="collinear"),
        pytest.param([(0, 7, 5, 2), (1, 7, 5, 3)], id="constant input"),
        pytest.param([(0, 0, 5, 0), (1, 1, 5, 0), (2, 0, 5, 0)], id="one class"),
        pytest.param([], id="no rows"),
    ],
)
def test_logistic_fit_returns_none_without_unique_finite_mle(spark, counts):
    assert (
        fit_logistic(
            table(spark, "a double, b double, rows long, positives long", counts),
            ["a", "b"],
        )
        is None
    )


def test_logistic_fit_raises_when_iteration_limit_is_reached(rows, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        fit_logistic(count_labels(rows, ["x"], "label"), ["x"])


def test_multi_source_bfs_follows_edge_direction_and_breaks_ties_by_lowest_source(
    spark,
):
    pairs = ["ZM", "AM", "MN", "NO", "OM", "OA", "ZZ", "UA"]
    edges = table(spark, "source string, target string", pairs)
    visited = multi_source_bfs(edges, table(spark, "node string", ["A", "Z"]))
    assert_same_rows(
        visited,
        [("A", 0, "A"), ("Z", 0, "Z"), ("M", 1, "A"), ("N", 2, "A"), ("O", 3, "A")],
    )


def test_fixed_point_solves_each_linear_system(spark):
    rng = np.random.default_rng(3)
    terms, expected = [], []
    for system in ("first", "second"):
        constants, coefficients = rng.random(5), rng.random((5, 5)) / 50
        terms += [
            (system, node, None, constant) for node, constant in enumerate(constants)
        ]
        terms += [
            (system, node, source, factor)
            for (node, source), factor in np.ndenumerate(coefficients)
        ]
        expected += [
            (system, *pair)
            for pair in enumerate(np.linalg.solve(np.eye(5) - coefficients, constants))
        ]
    systems = table(spark, "system string, node int, source int, factor double", terms)
    assert_same_rows(solve_fixed_point(systems, "system", 0.1), expected)
