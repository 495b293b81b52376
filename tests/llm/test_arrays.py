import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rampwise.llm.arrays import (
    HashIndex,
    from_lists,
    unique_per_row,
    row_sums,
    to_lists,
)
from rampwise.llm.batches import split_batch
from rampwise.llm.words import WHITE_SPACE, Words, hash_shingles

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.lists(st.integers(0, 4))))
def test_sums_and_deduplicates_values_per_row(rows):
    values, offsets = from_lists(pa.array(rows, pa.list_(pa.int64())))
    assert row_sums(values, offsets).tolist() == list(map(sum, rows))
    assert to_lists(*unique_per_row(values, offsets)).to_pylist() == [
        sorted(set(row)) for row in rows
    ]


@property_test_settings
@given(st.lists(st.integers(0, 20)), st.lists(st.integers(0, 20)))
def test_hash_index_returns_all_matches(keys, probe_keys):
    matches = HashIndex(np.array(keys, np.uint64)).matches(
        np.array(probe_keys, np.uint64)
    )
    expected = [
        (i, j)
        for i, probe_key in enumerate(probe_keys)
        for j, key in enumerate(keys)
        if key == probe_key
    ]
    assert list(zip(*matches)) == expected


@property_test_settings
@given(
    st.lists(
        st.none()
        | st.text("aAé\x00 \n", max_size=40)
        | st.text("ab", min_size=7, max_size=18)
    )
)
def test_shingle_hashes_match_iff_words_match(texts):
    tokenized = [
        re.findall(r"[^ \n]+", (text or "").replace("A", "a")) for text in texts
    ]
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in tokenized
    ]
    hashes, offsets = hash_shingles(
        Words.of(pa.array(["skipped", *texts])[1:], WHITE_SPACE), 3
    )
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_split_batch_limits_multi_row_chunk_size_and_preserves_rows():
    texts = ["x" * size for size in (1, 500, 2, 3, 40, 40, 40, 0)]
    chunks = list(split_batch(pa.array(texts), 100))
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)
    assert pa.concat_arrays(chunks).to_pylist() == texts
