from itertools import pairwise, product

import numpy as np
import pytest

from rampwise.llm.crf import ChainCrf
from rampwise.llm.quality import drop_low_quality, score_quality, train_quality
from rampwise.llm.queries import line_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, connect_duckdb, table

OFFSETS = np.array([0, 0, 4, 5, 5, 11, 11])


def good_text(seed, lines):
    return "\n".join(generate_text((seed, line), 30) for line in range(lines))


def junk_text(seed, lines):
    return "\n".join("$$$ ### ".join(words((seed, line), 20)) for line in range(lines))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (junk_text, good_text)[doc_id % 2](doc_id, 1 + doc_id % 5)
            for doc_id in range(80)
        ],
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (0, 0),
        (1, None),
        (2, 1),
        (None, 1),
        (999, 0),
    ]
    return train_quality(
        docs_df.union(docs_df),
        table(spark, "doc_id long, quality int", labels),
        max_lines=200,
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(11, 3))
    labels = rng.integers(2, size=11)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))

    def sufficient_stats(path, start, end):
        transition_counts = np.bincount(
            [2 * prev + curr for prev, curr in pairwise(path)], minlength=4
        )
        return np.append(np.array(path) @ features[start:end], transition_counts)

    parameters = np.append(crf.weights, crf.transitions)
    marginals = []
    loss = 0
    gradient = 0
    for start, end in pairwise(np.unique(OFFSETS)):
        paths = list(product((0, 1), repeat=end - start))
        path_stats = np.array([sufficient_stats(path, start, end) for path in paths])
        observed = labels[start:end]
        probabilities = (
            np.exp(path_stats @ parameters) / np.exp(path_stats @ parameters).sum()
        )
        marginals += list(probabilities @ np.array(paths))
        loss -= np.log(probabilities[paths.index(tuple(observed))])
        gradient += probabilities @ path_stats - sufficient_stats(observed, start, end)
    assert crf.marginals(features @ crf.weights, OFFSETS) == pytest.approx(marginals)
    assert crf.loss(features, labels, OFFSETS) == (
        pytest.approx(loss),
        pytest.approx(gradient),
    )


def test_mixed_document_score_is_fraction_of_text_in_good_lines(spark, model):
    good = good_text("new", 3)
    junk = junk_text("new", 2)
    (scored,) = score_quality(
        documents(spark, [f"{good}\n\n{junk}\n{good}"]), model
    ).collect()
    assert (scored.n_lines, scored.bad_lines) == (8, [4, 5])
    assert scored.score == pytest.approx(
        2 * len(good) / (2 * len(good) + len(junk)), abs=0.05
    )


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, good_text("a", 2)),
        (50, junk_text("b", 2)),
        *[(51, good_text("c", 1))] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "n_lines")
    scores = {
        doc_id: row.score
        for doc_id, row in collect_by_doc_id(score_quality(docs_df, model)).items()
    }
    assert scores[0] == scores[1] == scores[2] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[50] < 0.05 < 0.95 < min(scores[None], scores[51])
    assert_same_rows(
        drop_low_quality(docs_df, model),
        [row for row in docs_df.collect() if scores[row.doc_id] >= 0.3],
    )


def test_model_trained_without_labels_keeps_prose(spark):
    untrained = train_quality(
        documents(spark, []), table(spark, "doc_id long, quality int", [])
    )
    assert list(
        collect_by_doc_id(
            drop_low_quality(
                documents(spark, [good_text(0, 2), junk_text(0, 2)]), untrained
            )
        )
    ) == [0]
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_classifies_held_out_documents_accurately(spark, medium_extract):
    scored_pdf = (
        line_quality(spark, medium_extract)
        .toPandas()
        .merge(connect_duckdb(medium_extract).table("labels").df())
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.95
