from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rampwise.llm.fingerprints import (
    SAMPLES,
    compute_fingerprints,
    fingerprint_similarity,
    term_weights,
    compute_weighted_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

WEIGHT_PAIRS = (
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1, 1, 1, 1], [2, 2, 2, 2]),
    ([500, 1, 3, 0], [100, 7, 3, 40]),
    ([0.01, 0.5, 2.5, 0.2], [0.3, 0.5, 0.25, 0.7]),
    ([1, 2, 0, 0], [0, 0, 1, 2]),
    ([3, 1, 4, 1], [3, 1, 4, 1]),
)


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    num_trials, num_samples = 1000, 16
    rows = [
        (pair_id, trial, side, trial * 1000 + term, float(weight))
        for pair_id, pair in enumerate(WEIGHT_PAIRS)
        for trial in range(num_trials)
        for side, weights in enumerate(pair)
        for term, weight in enumerate(weights)
    ]
    weights = table(
        spark, "pair int, trial int, side int, term long, weight double", rows
    )
    fingerprints = compute_weighted_fingerprints(
        weights, ["pair", "trial", "side"], num_samples
    )
    pairs = fingerprints.groupBy("pair", "trial").agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    collision_rates = dict(
        pairs.groupBy("pair")
        .agg(F.avg(fingerprint_similarity(F.col("one"), F.col("other"))))
        .collect()
    )
    for pair_id, pair in enumerate(WEIGHT_PAIRS):
        jaccard = np.min(pair, axis=0).sum() / np.max(pair, axis=0).sum()
        assert collision_rates[pair_id] == pytest.approx(
            jaccard, abs=4 * np.sqrt(jaccard * (1 - jaccard) / num_trials / num_samples)
        )


def test_term_weights_equal_term_frequencies(spark):
    texts = [generate_text(1, 500), "A a\tb\N{IDEOGRAPHIC SPACE}B  É é a", "one"]
    term_counts = [Counter(text.lower().split()).values() for text in texts]
    expected = [
        (doc_id, float(count))
        for doc_id, doc_counts in enumerate(term_counts)
        for count in doc_counts
    ]
    assert_same_rows(term_weights(documents(spark, texts)).drop("term"), expected)


def test_duplicate_doc_ids_use_max_weight_per_term(spark):
    fingerprints = collect_by_doc_id(
        compute_fingerprints(
            documents(spark, [(1, "a a b"), (1, "a c"), (2, "a a b c")]), samples=16
        )
    )
    assert fingerprints[1].fingerprint == fingerprints[2].fingerprint


def test_fingerprints_match_only_for_equal_bags_of_words_and_use_no_python_udfs(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "Two  Words"), (None, "words two")]
    result = compute_fingerprints(
        with_conflicting_columns(
            documents(spark, rows), "terms", "weight", "fingerprint"
        )
    )
    fingerprints = {
        doc_id: row.fingerprint for doc_id, row in collect_by_doc_id(result).items()
    }
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[4] == fingerprints[None]
    )
    assert len(set(fingerprints.values())) == len(EDGE_CASE_TEXTS) - 2 and set(
        map(len, fingerprints.values())
    ) == {8 * SAMPLES}
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert compute_fingerprints(documents(spark, []), samples=2).collect() == []
