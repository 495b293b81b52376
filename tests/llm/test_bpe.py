import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rampwise.llm.bpe import (
    BUCKET_WIDTHS,
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    read_ranks,
)
from rampwise.llm.queries import RANKS_FILE, bpe_round_trip, get_vocabulary_path
from rampwise.llm.segments import SegmentCache
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb, table


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("stlA1'. \n\t\x1c\x85\xa0 　é漢—", max_size=30), max_size=8))
def test_segment_cache_matches_full_text_encoding(vocabulary, library, texts):
    small_cache = SegmentCache(largest_id=60_000, slots=7)
    for batch in (texts, texts[::-1]):
        token_ids = small_cache.encode(
            pa.array(batch, pa.string()), vocabulary.encode_texts
        )
        assert token_ids.to_pylist() == list(map(library, batch))


def test_trailing_whitespace_is_encoded_independently_of_next_text(vocabulary, library):
    rng = random.Random(1)
    texts = [
        "end\n\n",
        "next",
        *("".join(rng.choices("sA1'.  \n\n\r\xa0é—", k=9)) for _ in range(20_000)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_segments_with_common_prefix_do_not_collide(vocabulary, library):
    for text in (letter * size for size in range(1, 30) for letter in "a\x00é"):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [library(text)]


@pytest.mark.parametrize("letters", ["a", "ab", "=-", "etaoinshré漢"])
def test_merges_leftmost_first_at_bucket_boundaries(vocabulary, library, letters):
    rng = random.Random(letters)
    texts = [
        "".join(rng.choices(letters, k=width + delta))
        for width in BUCKET_WIDTHS
        for delta in (-1, 0, 1, 900)
    ]
    assert vocabulary.encode_texts(texts).to_pylist() == list(map(library, texts))


def test_edge_case_and_duplicate_rows_round_trip(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    ranks_file = get_vocabulary_path(RANKS_FILE)
    result = decode(
        encode(
            with_conflicting_columns(documents(spark, rows), "ids", "decoded"),
            ranks_file,
        ),
        ranks_file,
    )
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)
    assert decode(encode(documents(spark, []), ranks_file), ranks_file).collect() == []


def test_unknown_ids_decode_to_replacement_character(spark):
    df = table(spark, "ids array<int>", [([64, -1, None, 10**6],), (None,)])
    decoded = decode(df, get_vocabulary_path(RANKS_FILE)).select("decoded")
    assert_same_rows(decoded, [("a���".encode(),), (b"",)])


def test_corpus_digests_match_tiktoken(spark, small_extract, library):
    def compute_digests(text):
        token_ids = library(text)
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )

    rows = (
        connect_duckdb(small_extract)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert_same_rows(
        bpe_round_trip(spark, small_extract),
        [(doc_id, *compute_digests(text)) for doc_id, text in rows],
    )
