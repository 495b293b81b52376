from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rampwise.model import trees
from rampwise.model.ensemble import DifficultyModel, FoldClassifiers
from rampwise.model.explain import (
    explain_scores,
    compute_feature_importances,
    get_top_features,
)
from rampwise.model.folds import (
    explode_training_folds,
    with_fold_assignments,
    with_time_folds,
)
from rampwise.model.forecast import backtest
from rampwise.model.inputs import compute_class_balance
from rampwise.model.recalibration import recalibrate_scores
from rampwise.model.trees import to_bins, tree_depth
from rampwise.queries import extract, models
from rampwise.queries.extract_sql import SCORED
from tests import plain_python
from tests.support import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    pairwise_roc_auc,
    table,
)


@pytest.fixture(scope="module")
def classifiers(features):
    return FoldClassifiers.train(features)


@pytest.fixture(scope="module")
def model(classifiers):
    return classifiers.calibrate()


@pytest.fixture(scope="module")
def risks(medium_extract):
    return (
        connect_duckdb(medium_extract)
        .sql(f"FROM ({SCORED}) ORDER BY dep_ts NULLS LAST, flight_id")
        .df()
    )


def make_hourly_flights(spark, labels):
    """Create flights one hour apart, with descending IDs and an uninformative feature."""
    start = datetime(2024, 1, 1)
    rows = [
        (-hour, start + timedelta(hours=hour), hour % 3, label)
        for hour, label in enumerate(labels)
    ]
    return table(
        spark,
        "flight_id long, dep_ts timestamp_ntz, probability double, difficult int",
        rows,
    )


def fit_exhaustive_tree(features, gradients, hessians, depth, settings):
    """Fit a tree to the loss gradients and Hessians by exhaustive split search and return each row's leaf value."""

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings.l2_penalty)

    splits = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        ]
        if depth
        else []
    )
    splits = [
        left
        for left in splits
        if min(hessians[left].sum(), hessians[~left].sum()) >= settings.min_leaf_cover
    ]
    best_split = max(
        splits, key=lambda left: score_node(left) + score_node(~left), default=None
    )
    leaf_values = np.full(
        len(features),
        -settings.learning_rate
        * gradients.sum()
        / (hessians.sum() + settings.l2_penalty),
    )
    if best_split is not None and score_node(best_split) + score_node(
        ~best_split
    ) > score_node(...):
        for mask in (best_split, ~best_split):
            leaf_values[mask] = fit_exhaustive_tree(
                features[mask], gradients[mask], hessians[mask], depth - 1, settings
            )
    return leaf_values


def paths(forest, row):
    """Yield each tree with the node indices on the row's decision path."""
    bins = to_bins(row[None], forest.edges)[:, 0]
    for tree in forest.trees:
        path = [1]
        for _ in range(tree_depth(tree)):
            node = tree[path[-1]]
            path.append(2 * path[-1] + int(bins[node["input"]] > node["last_left_bin"]))
        yield tree, path


def test_time_folds_use_expanding_window_and_calibrate_on_subsequent_flights(
    spark, many_slices
):
    folds = with_time_folds(make_hourly_flights(spark, [0] * 12))
    assert collect_column(folds, "calibration_fold", "dep_ts") == [None] * 4 + [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    sizes = (
        explode_training_folds(folds)
        .groupBy("fold")
        .agg(F.count("*"), F.max("flight_position"))
    )
    assert_same_rows(sizes, [(0, 4, 4), (1, 6, 6), (2, 8, 8), (3, 10, 10)])


@pytest.mark.parametrize(("count", "copies"), [(0, 1), (4, 1), (5, 1), (23, 1), (7, 3)])
def test_fold_assignments_match_sort_based_time_folds(spark, count, copies):
    times = [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 15, 0, 1)]
    rows = [(times[i % 3], 12 - i if i > 2 else None) for i in range(count)]
    flights = table(spark, "dep_ts timestamp_ntz, flight_id long", rows * copies)
    assert_same_rows(
        with_fold_assignments(flights), with_time_folds(flights).drop("flight_position")
    )


def test_training_does_not_materialize_sorted_copy_of_features(classifiers, features):
    assert sorted(classifiers.flights.inputFiles()) == sorted(features.inputFiles())


def test_fewer_than_five_flights_produce_no_folds(spark):
    flights = make_hourly_flights(spark, [0, 1, 0, 1])
    assert (
        with_time_folds(flights).select("calibration_fold", "training_folds").collect()
        == [(None, 0)] * 4
    )
    assert (
        recalibrate_scores(flights).drop("flight_id").collect() == [(50, "Medium")] * 4
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], (0, 0, 0.5, 1, True)),
        ([0, 0], (0, 2, 1e-6, 2, True)),
        ([1, 1, 1, 0], (3, 1, 0.75, 1, False)),
    ],
)
def test_compute_class_balance(spark, labels, expected):
    assert compute_class_balance(make_hourly_flights(spark, labels)).first() == expected


def test_fold_classifiers_query_predicts_all_held_out_flights(spark, small_extract):
    folds = (
        models.time_folds(spark, small_extract)
        .selectExpr("flight_id", "calibration_fold AS fold")
        .dropna()
    )
    predictions = models.fold_classifiers(spark, small_extract).where(
        "raw_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(predictions.select("flight_id", "fold"), folds)


def test_score_and_explanation_queries_return_same_scores(spark, small_extract):
    scored = (
        models.train_and_score_flights(spark, small_extract)
        .toPandas()
        .sort_values("flight_id")
    )
    explained = models.explain_flight_scores(spark, small_extract)
    assert len(scored) == extract.flights(spark, small_extract).count()
    assert collect_column(explained, "fds") == pytest.approx(
        scored.fds.tolist(), abs=1e-6
    )
    assert pairwise_roc_auc(scored.fds, scored.difficult) > 0.75


def test_feature_importance_query_flags_top_15_by_gain(spark, small_extract):
    ranked = (
        models.feature_importance(spark, small_extract)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert ranked.in_top_15.tolist() == [True] * 15 + [False] * 25
    assert (
        ranked.importance_gain.is_monotonic_decreasing
        and ranked.importance_gain.sum() == pytest.approx(1)
    )


def test_each_fold_exceeds_auc_threshold_on_held_out_flights(classifiers, features):
    predictions = classifiers.held_out_predictions().toPandas()
    assert predictions.groupby("fold").size().tolist() == [features.count() // 5] * 4
    assert predictions.raw_probability.between(0, 1).all()
    for _, fold in predictions.groupby("fold"):
        assert pairwise_roc_auc(fold.raw_probability, fold.difficult) > 0.7


def test_scores_are_calibrated_and_cover_every_flight(model, features):
    scored = model.score(features).toPandas()
    assert len(scored) == features.count() and scored.fds.between(0, 100).all()
    assert pairwise_roc_auc(scored.fds, scored.difficult) > 0.75
    assert scored.fds.mean() == pytest.approx(100 * scored.difficult.mean(), abs=5)


def test_model_save_and_load_preserves_scores(spark, model, features, output):
    model.save(spark, output)
    reloaded = DifficultyModel.load(spark, output)
    assert_same_rows(
        *(m.score(features).select("flight_id", "fds") for m in (reloaded, model))
    )


def test_importances_sum_to_one_and_top_features_include_turn_slack(spark, model):
    importances = compute_feature_importances(spark, model)
    assert importances.agg(F.count("*"), F.sum("importance_gain")).first() == (
        40,
        pytest.approx(1),
    )
    assert "turn_slack" in collect_column(
        get_top_features(importances), "feature", "importance_rank"
    )


def test_contributions_sum_to_score_and_low_turn_slack_increases_it(model, features):
    scored = model.score(features).select(
        "flight_id", "turn_slack", F.col("fds").alias("score")
    )
    explained = explain_scores(model, features).join(scored, "flight_id").toPandas()
    contributions = explained.filter(like="_points")
    assert explained.fds.to_numpy() == pytest.approx(explained.score, abs=1e-6)
    assert (
        explained.baseline_fds + contributions.sum(axis=1)
    ).to_numpy() == pytest.approx(explained.fds, abs=1e-9)
    assert explained.turn_slack.rank().corr(explained.turn_slack_points.rank()) < -0.3

    has_positive_contribution = contributions.max(axis=1) > 0
    top_reasons = (
        explained.main_reasons[has_positive_contribution].str.split(", ").str[0]
    )
    assert (top_reasons + "_points").equals(
        contributions[has_positive_contribution].idxmax(axis=1)
    )


@pytest.mark.parametrize(
    "labels",
    [[1] * 10, [0] * 8 + [1, 1], [0, 1]],
    ids=["one class", "positives come too late", "too few flights"],
)
def test_scores_default_to_50_without_usable_folds(spark, labels, output):
    flights = make_hourly_flights(spark, labels)
    DifficultyModel.train(flights).save(spark, output)
    constant_model = DifficultyModel.load(spark, output)
    assert constant_model.score(flights).select("fds", "fds_bucket").collect() == [
        (50, "Medium")
    ] * len(labels)
    assert compute_feature_importances(spark, constant_model).collect() == [
        ("probability", 0)
    ]
    assert explain_scores(constant_model, flights).drop("flight_id").first() == (
        50,
        "Medium",
        "",
        50,
        0,
    )


def test_calibration_curve_matches_reference_isotonic_regression(
    spark, medium_extract, risks
):
    curve = (
        models.isotonic_calibration(spark, medium_extract)
        .toPandas()
        .sort_values("probability")
    )
    probabilities, fitted = plain_python.isotonic(risks.probability, risks.difficult)
    assert curve.probability.tolist() == probabilities.tolist()
    assert curve.calibrated.to_numpy() == pytest.approx(fitted, abs=1e-12)
    assert (curve.flights.sum(), curve.difficult_flights.sum()) == (
        len(risks),
        risks.difficult.sum(),
    )


def test_recalibrated_scores_are_averaged_across_four_folds(
    spark, medium_extract, risks
):
    fold_size = len(risks) // 5
    folds = [
        risks[len(risks) - folds_from_end * fold_size :][:fold_size]
        for folds_from_end in (4, 3, 2, 1)
    ]
    curves = [plain_python.isotonic(fold.probability, fold.difficult) for fold in folds]
    expected = 100 * np.mean(
        [np.interp(risks.probability, *curve) for curve in curves], axis=0
    )
    result = models.calibrated_ensemble_scores(spark, medium_extract).drop(
        "calibrated_bucket"
    )
    assert_same_rows(result, zip(risks.flight_id, expected))


def test_backtest_beats_random_baseline_without_label_leakage(spark, medium_extract):
    flights = extract.flights(spark, medium_extract)
    forecasts = backtest(flights).toPandas()
    dates = sorted(
        day for (day,) in flights.select("dep_date").dropna().distinct().collect()
    )
    assert sorted(set(forecasts.dep_date)) == dates[-(len(dates) // 5) :]
    assert pairwise_roc_auc(forecasts.forecast_probability, forecasts.difficult) > 0.6

    cutoff_date = dates[-30]
    label = F.col("difficult")
    flipped = flights.withColumn(
        "difficult",
        F.when(F.col("dep_date") >= cutoff_date, 1 - label).otherwise(label),
    )
    unaffected = forecasts[forecasts.dep_date <= cutoff_date]
    assert_same_rows(
        backtest(flipped)
        .where(F.col("dep_date") <= cutoff_date)
        .select("flight_id", "forecast_probability"),
        zip(unaffected.flight_id, unaffected.forecast_probability),
    )
