from pathlib import Path

import pytest

from rampwise.llm import cli
from rampwise.llm.queries import END_ID, RANKS_FILE, TOKENIZER_FILE, get_vocabulary_path
from rampwise.llm.token_files import TokenSequences
from rampwise.llm.warc import write_archives
from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support import table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that accepts strings or DataFrames as arguments and returns the output path."""
    monkeypatch.setattr(cli, "start_session", lambda master: spark)

    def next_temp_path() -> str:
        return str(tmp_path / str(len(list(tmp_path.iterdir()))))

    def to_cli_arg(value) -> str:
        if isinstance(value, str):
            return value
        value.write.parquet(path := next_temp_path())
        return path

    def run_command(*args) -> str:
        cli.main([*map(to_cli_arg, args), output_path := next_temp_path()])
        return output_path

    return run_command


def test_saved_classifiers_filter_corpus(spark, run):
    # Synthetic data: nonsense words simulate toxic text, and repeated symbols simulate low-quality text.
    suffixes = ("", "", "", " grobbish snurgle plonkwit", " $$$ ###" * 60)
    docs = documents(
        spark,
        [generate_text(doc_id, 40) + suffixes[doc_id % 5] for doc_id in range(100)],
    )
    labels = docs.selectExpr(
        "doc_id", "int(doc_id % 5 = 3) AS toxic", "int(doc_id % 5 != 4) AS quality"
    )
    toxicity_model = run("train-toxicity", docs, labels)
    quality_model = run("train-quality", docs, labels)
    filtered_path = run(
        "drop-poor", run("drop-toxic", docs, toxicity_model), quality_model
    )
    assert set(collect_by_doc_id(spark.read.parquet(filtered_path))) == {
        doc_id for doc_id in range(100) if doc_id % 5 < 3
    }
    with pytest.raises(SystemExit, match="holds no toxicity classifier"):
        run("drop-toxic", docs, quality_model)


def test_commands_can_be_chained(spark, run):
    docs = documents(
        spark, ["Hello world", "hello  WORLD", "two and two make four"]
    ).selectExpr("*", "'a.txt' AS path")
    benchmark = table(spark, "item_id int, text string", [(1, "Two make four.")])
    deduplicated_path = run("deduplicate", docs)
    redacted_df = spark.read.parquet(
        run("decontaminate", "--spans", deduplicated_path, benchmark)
    )
    assert collect_by_doc_id(redacted_df)[2].text == "two and [removed]"
    clean_path = run("shard", run("decontaminate", deduplicated_path, benchmark), "2")
    (encoded,) = spark.read.parquet(
        run("encode", clean_path, get_vocabulary_path(RANKS_FILE))
    ).collect()
    assert encoded.ids == [15496, 995]
    packed = TokenSequences(
        run(
            "pack",
            "--length",
            "3",
            clean_path,
            get_vocabulary_path(TOKENIZER_FILE),
            str(END_ID),
        )
    )
    assert [sequence["input_ids"].to_pylist() for sequence in packed] == [
        [15496, 995, END_ID]
    ]
    assert (
        len(
            spark.read.parquet(run("fingerprint", "--samples", "2", clean_path))
            .first()
            .fingerprint
        )
        == 16
    )
    assert spark.read.parquet(run("licenses", clean_path)).first().origin == "none"


def test_audit_fails_when_sealed_archive_is_modified(spark, run, output):
    pages = table(
        spark, "url string, html string", [("https://example.org", "<p>Made up.</p>")]
    ).coalesce(1)
    archive_path = Path(
        output, write_archives(pages, output, "2025-01-01T00:00:00Z").first().file
    )
    merkle_trees_path = run("seal", output)
    run("audit", merkle_trees_path, output)
    archive_path.write_bytes(archive_path.read_bytes()[:-1])
    with pytest.raises(SystemExit, match="records that differ: 1;"):
        run("audit", merkle_trees_path, output)


def test_invalid_input_exits_with_error_message(spark, run, tmp_path):
    with pytest.raises(SystemExit, match="is absent"):
        run("deduplicate", str(tmp_path / "nothing"))
    with pytest.raises(SystemExit, match=r"lacks the columns \['path'\]"):
        run("licenses", documents(spark, []))
    with pytest.raises(SystemExit, match="name a new output"):
        cli.main(["deduplicate", str(tmp_path), str(tmp_path)])
