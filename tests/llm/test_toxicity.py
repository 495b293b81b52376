import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rampwise.llm.queries import toxicity_scores
from rampwise.llm.toxicity import (
    PASSAGE_WORDS,
    PuSettings,
    TermRows,
    ToxicityModel,
    _extract_term_counts,
    drop_toxic,
    fit_weights,
    score_toxicity,
    train_from_labels,
    train_toxicity,
)
from rampwise.llm.training import is_held_out, get_valid_labels
from rampwise.sources.tables import read_table, table_path, write_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, connect_duckdb, pairwise_roc_auc, table

# Nonsense words used as placeholders for real insults.
INSULTS = ("grobbish", "SNURGLE", "plonkwit", "dweezle", "frumpkin", "blatherpot")


def text(seed, is_toxic):
    return " ".join(
        [
            generate_text(seed, 60),
            *random.Random(str(seed)).sample(INSULTS, 3 * is_toxic),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus that is 20% toxic, with only a third of the toxic documents labelled."""
    docs_df = documents(
        spark,
        [
            *(text(seed, seed % 5 == 0) for seed in range(900)),
            *EDGE_CASE_TEXTS,
            (None, "no id"),
        ],
    )
    positives_df = table(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in (*range(0, 900, 15), 0, None, 5000)],
    )
    return train_toxicity(
        with_conflicting_columns(docs_df, "confirmed", "terms"),
        positives_df,
        0.2,
        PuSettings(texts_per_lane=300),
    )


def test_detects_toxic_text_when_most_positives_are_unlabelled(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [text(f"new {i}", i % 2) for i in range(200)]), "score"
    )
    assert_same_rows(drop_toxic(docs_df, model), docs_df.where("doc_id % 2 = 0"))


def test_detects_toxicity_at_end_of_text_and_scores_edge_cases_low(spark, model):
    toxic_at_end = f"{generate_text('long', 1500)} {' '.join(INSULTS)}"
    scores = collect_by_doc_id(
        score_toxicity(
            documents(spark, [*EDGE_CASE_TEXTS, (None, toxic_at_end)]), model
        )
    )
    assert scores.pop(None).score > 0.5
    assert all(0 <= row.score < 0.1 for row in scores.values())


def test_long_text_is_flagged_for_toxic_passage_but_not_scattered_terms(spark, model):
    concentrated = f"{generate_text('before', 30_000)} {' '.join(INSULTS)} {generate_text('after', 30_000)}"
    scattered = " ".join(
        f"{generate_text(seed, PASSAGE_WORDS)} {insult}"
        for seed, insult in enumerate(INSULTS * 10)
    )
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, [concentrated, scattered]), model)
    )
    assert scores[1].score < 0.5 < scores[0].score


def test_score_is_max_passage_score_regardless_of_adjacent_texts(model):
    rng, texts = random.Random(2), []
    for length in (0, 1, 50, PASSAGE_WORDS, PASSAGE_WORDS + 1, 900):
        texts.append(
            [
                rng.choice(INSULTS) if rng.random() < 0.01 else word
                for word in words(length, length)
            ]
        )

    def max_passage_score(tokens):
        passages = (
            tokens[i : i + PASSAGE_WORDS]
            for i in range(max(len(tokens) - PASSAGE_WORDS, 0) + 1)
        )
        return max(
            model.scores(pa.array([" ".join(passage)]))[0].as_py()
            for passage in passages
        )

    texts = [tokens for text in texts for tokens in (text, INSULTS)]
    assert model.scores(pa.array(map(" ".join, texts))).to_pylist() == list(
        map(max_passage_score, texts)
    )


def train_and_score_with_duplicates(spark, num_duplicates):
    """Train on 900 texts plus duplicates of the first (toxic) one, then score that text and 200 unseen texts."""
    seeds = [*range(900), *[0] * num_duplicates]
    docs_df = documents(spark, [text(seed, seed % 5 == 0) for seed in seeds])
    labels = [(doc_id, int(seed % 5 == 0)) for doc_id, seed in enumerate(seeds)][::3]
    model = train_from_labels(
        docs_df,
        table(spark, "doc_id long, toxic int", labels),
        PuSettings(max_confirmed=60),
    )
    texts = [text(0, True), *(text(f"new {i}", i % 2) for i in range(200))]
    return model.scores(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def scores_without_copies(spark):
    return train_and_score_with_duplicates(spark, 0)


@pytest.mark.parametrize("share", [0.05, 1 / 3])
def test_duplicate_toxic_training_texts_do_not_change_scores(
    spark, scores_without_copies, share
):
    scores = train_and_score_with_duplicates(spark, round(900 * share / (1 - share)))
    assert [score >= 0.5 for score in scores] == [True, *[False, True] * 100]
    assert scores == pytest.approx(scores_without_copies)


def test_texts_differing_only_in_word_order_are_not_deduplicated(spark, model):
    texts = [
        " ".join(random.Random(seed).sample(words("shared", 40), 40))
        for seed in range(50)
    ]
    assert _extract_term_counts(
        documents(spark, texts * 2), model.vocabulary
    ).count() == len(texts)


def test_save_and_load_preserves_scores(spark, model, output):
    model.save(spark, output)
    texts = pa.array([text(seed, seed % 2) for seed in range(20)])
    assert ToxicityModel.load(spark, output).scores(texts) == model.scores(texts)


def test_negative_class_risk_estimate_stays_non_negative():
    # Each labelled positive has a unique term, so overfitting them would push the risk estimate to -0.3.
    positives = TermRows.of(np.arange(20), np.arange(21), np.full(20, 100))
    unlabelled = TermRows.of(np.zeros(0, int), np.zeros(201, int), np.full(200, 100))
    weights = fit_weights(positives, unlabelled, 20, 0.3, PuSettings())
    assert (
        unlabelled.chances(weights).mean() - 0.3 * positives.chances(weights).mean()
        > -0.02
    )


def test_drops_invalid_and_conflicting_labels(spark):
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)],
    )
    assert get_valid_labels(labels_df, "toxic").collect() == [(1, 1)]


@pytest.mark.parametrize("texts", [[], [None, "some words"]])
def test_drops_nothing_without_positive_labels(spark, texts):
    docs_df = documents(spark, texts)
    assert_same_rows(
        drop_toxic(
            docs_df,
            train_from_labels(docs_df, table(spark, "doc_id long, toxic int", [])),
        ),
        docs_df,
    )


def test_ranks_held_out_documents_without_label_leakage(
    spark, medium_extract, tmp_path
):
    result = toxicity_scores(spark, medium_extract).toArrow()
    scored_pdf = result.to_pandas().merge(
        connect_duckdb(medium_extract).table("labels").df()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert pairwise_roc_auc(held_out_pdf.score, held_out_pdf.toxic) > 0.75
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.03

    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    write_table(
        read_table(spark, medium_extract, "labels").withColumn("toxic", flipped_label),
        str(tmp_path),
        "labels",
    )
    pq.write_table(
        pq.read_table(table_path(medium_extract, "documents")),
        table_path(str(tmp_path), "documents"),
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), result)
