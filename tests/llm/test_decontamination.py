import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rampwise.llm.decontamination import (
    BenchmarkWindowIndex,
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from rampwise.llm.queries import benchmark_overlap
from rampwise.llm.queries_sql import BENCHMARK_OVERLAP
from rampwise.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb, table


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def brute_force_contamination(text, items, ngram_size):
    def tokenize(value):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(ngram_size, len(item_words := tokenize(item_text)))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        starts = [i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams]
        hit_positions.update(
            start + offset for start in starts for offset in range(size)
        )
        matched_ids.update(["" if item_id is None else str(item_id)] if starts else [])
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "bytes_per_pass", [10**6, 60], ids=["one pass", "several passes"]
)
def test_find_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = random.Random(3)

    def generate_random_text(num_words):
        return "".join(
            rng.choice("abcAé7") + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [(i * 3, generate_random_text(i + 2)) for i in range(7)]
    items += [
        items[4],
        (9, "ÉCOLE"),
        (None, "two words"),
        (50, None),
        (51, "?!"),
        (100, items[5][1]),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(generate_random_text, range(80))]),
        (4, "Two  Words"),
        (None, items[3][1]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_words", "item_ids")
    result = find_contamination(docs, benchmark(spark, items), 4, bytes_per_pass)
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", "n_words", "hit_words", "item_ids"), expected
    )


def test_ignores_hash_collisions_and_cross_document_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = BenchmarkWindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d e"]}), 3
    )
    matches = index.scan(pa.array(["x y a", "b c d e"]))
    assert matches.field("hit_words").to_pylist() == [[], [1, 2, 3]]


def test_removes_only_contaminated_spans_or_documents(spark):
    items = benchmark(spark, [(1, "one two three four"), (2, "é x")])
    texts = ["Ça, ONE two; three four! and é x", "one two é x three", "one two", None]
    docs = with_conflicting_columns(documents(spark, texts), "hit_words")
    redacted_df = remove_spans(docs, items, 3)
    assert redacted_df.columns == docs.columns
    expected_texts = [
        "Ça, [removed]! and [removed]",
        "one two [removed] three",
        *texts[2:],
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(expected_texts))
    assert_same_rows(drop_contaminated(docs, items, 3), docs.filter("doc_id > 1"))


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, ["a b"]), benchmark(spark, [])
    ).collect() == [(0, "a b")]
    assert (
        remove_spans(documents(spark, []), benchmark(spark, [(1, "a b")])).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_sql(spark, medium_extract):
    expected = connect_duckdb(medium_extract).sql(BENCHMARK_OVERLAP).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, medium_extract), expected)
