import pytest

import corpus_pipeline
from rampwise.sources.tables import read_table, write_table
from rampwise.storage import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def labelled(medium_extract):
    return (
        connect_duckdb(medium_extract)
        .sql("FROM documents JOIN labels USING (doc_id) ORDER BY doc_id")
        .df()
    )


def test_each_stage_drops_only_its_target_rows(spark, medium_extract, labelled):
    (passage,) = read_table(spark, medium_extract, "benchmark").select("text").first()
    clean_texts = labelled[
        (labelled.quality == 1)
        & (labelled.toxic == 0)
        & labelled.n_chars.between(1500, 2500)
    ].text
    # Synthetic cases. Reverse the word order so that no text accidentally contains a benchmark passage.
    first, second, third, fourth = (
        " ".join(text.split(" ")[::-1]) for text in clean_texts[:4]
    )
    expected_drops = {
        "toxicity": {10: f"{third} idiot moron loser scum trash"},
        "quality": {20: "BUY!! NOW$$$ ### " * 40, 21: None, 22: EDGE_CASE_TEXTS[2]},
        "near_duplicates": {30: first, 31: f"{second} One more."},
        "decontamination": {40: f"{fourth} {passage}"},
    }
    rows = [
        (1, first),
        (1, first),
        (2, second),
        *(row for cases in expected_drops.values() for row in cases.items()),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "hit_words", "ids"
    )

    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_rows, docs_df = collect_by_doc_id(docs_df), materialize(
            stage(spark, docs_df, medium_extract)
        )
        assert collect_by_doc_id(docs_df) == {
            doc_id: row
            for doc_id, row in input_rows.items()
            if doc_id not in expected_drops[name]
        }
    encoded_df = encode(spark, docs_df, medium_extract)
    assert sorted(encoded_df.select("doc_id", "round_trips").collect()) == [
        (1, True),
        (2, True),
    ]


def test_each_stage_handles_null_blank_and_duplicate_rows(
    spark, medium_extract, labelled
):
    (clean_text,) = labelled[
        (labelled.quality == 1)
        & (labelled.toxic == 0)
        & labelled.n_chars.between(1500, 2500)
    ].text[:1]
    # Synthetic rows: a reversed clean text (duplicated, and with a null ID), plus null and blank texts.
    text = " ".join(clean_text.split(" ")[::-1])
    text_rows = [(1, text), (1, text), (None, text)]
    blank_rows = [(2, None), (3, ""), (4, " \n"), (None, None)]
    docs_df = documents(spark, text_rows + blank_rows)
    stages = dict(corpus_pipeline.STAGES)
    encoded_df = stages.pop("byte_pair_encoding")(spark, docs_df, medium_extract)
    expected = [
        (doc_id, bool(doc_text), True) for doc_id, doc_text in text_rows + blank_rows
    ]
    assert_same_rows(
        encoded_df.selectExpr("doc_id", "n_tokens > 0", "round_trips"), expected
    )
    expected_by_stage = {
        "quality": text_rows,
        "near_duplicates": text_rows[1:] + blank_rows,
    }
    for name, stage in stages.items():
        assert_same_rows(
            stage(spark, docs_df, medium_extract),
            expected_by_stage.get(name, text_rows + blank_rows),
        )


def test_empty_input_returns_empty_result(spark, medium_extract, output):
    for name in ("documents", "labels", "benchmark"):
        write_table(read_table(spark, medium_extract, name).limit(0), output, name)
    result_df = corpus_pipeline.run(spark, output)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trips"],
        0,
    )


def test_pipeline_deduplicates_and_drops_low_quality_and_toxic_texts(
    spark, medium_extract, labelled
):
    result_pdf = corpus_pipeline.run(spark, medium_extract).drop("ids").toPandas()
    retained_pdf = (
        connect_duckdb(medium_extract).table("documents").df().merge(result_pdf)
    )
    assert retained_pdf.round_trips.all() and retained_pdf.text.is_unique
    retention_rates = (
        labelled.text.isin(retained_pdf.text)
        .groupby([labelled.quality, labelled.toxic])
        .mean()
    )
    assert (
        retention_rates[1, 0] > 0.85
        and retention_rates[0, 0] < 0.03
        and retention_rates[1, 1] < 0.4
    )
