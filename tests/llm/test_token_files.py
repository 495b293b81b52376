import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rampwise.errors import InputError
from rampwise.llm.queries import (
    END_ID,
    TOKENIZER_FILE,
    token_sequences,
    get_vocabulary_path,
)
from rampwise.llm.token_files import (
    TextEncoder,
    TokenSequences,
    read_documents,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb


def encode_texts(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_token_layout(rows):
    """Return (doc_id, start offset, token count, token bytes) for each row, in input order."""
    token_arrays = [
        np.array([*ids, END_ID], "<u4")
        for ids in encode_texts(text for _, text in rows)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, token_arrays)
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(Path(get_vocabulary_path(name)).read_text(encoding="utf-8"))
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices("stlA1'.   \n\t\x1c\x85\xa0é漢", k=30))
            for _ in range(2000)
        ),
    ]
    assert encoder.encode(pa.array(texts).fill_null("")).to_pylist() == encode_texts(
        texts, name
    )


def test_documents_and_sequences_round_trip_across_batches_and_files(
    spark, output, many_slices
):
    # "#" has the same token ID as the end-of-document marker.
    rows = [
        (None, "#"),
        (-5, "a#b"),
        (-5, "a#b"),
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 3 * n) for n in range(30))]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows[::-1]), "file", "start"
    ).repartition(3)
    index_df = write_token_files(
        docs_df,
        output,
        get_vocabulary_path(TOKENIZER_FILE),
        END_ID,
        32,
        sequences_per_batch=3,
    )
    expected = get_token_layout(rows)
    assert index_df.count() > 1
    assert_same_rows(read_documents(spark, output), expected)

    sequences = TokenSequences(output)
    assert {
        len(row[name])
        for row in sequences
        for name in ("input_ids", "attention_mask", "end_mask")
    } == {32}
    token_stream = np.concatenate(
        [row["input_ids"].filter(row["attention_mask"]) for row in sequences]
    )
    assert token_stream.astype("<u4").tobytes() == b"".join(
        token_bytes for *_, token_bytes in expected
    )

    allocated_before = pa.total_allocated_bytes()
    last_sequence = sequences[-1]
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not last_sequence["input_ids"].buffers()[1].is_mutable
    )
    assert last_sequence["doc_ids"][-1].as_py() == rows[-1][0]


def test_preserves_token_ids_wider_than_16_bits(spark, output):
    write_token_files(
        documents(spark, [None]),
        output,
        get_vocabulary_path(TOKENIZER_FILE),
        end_id=70_000,
    )
    assert TokenSequences(output)[0]["input_ids"][0].as_py() == 70_000


def test_empty_input_writes_no_sequences_and_non_empty_output_is_rejected(
    spark, output
):
    args = documents(spark, []), output, get_vocabulary_path(TOKENIZER_FILE), END_ID
    write_token_files(*args)
    assert read_documents(spark, output).collect() == list(TokenSequences(output)) == []
    with pytest.raises(InputError, match="not empty"):
        write_token_files(*args)


def test_corpus_checksums_match_reference(spark, small_extract):
    rows = (
        connect_duckdb(small_extract)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in get_token_layout(rows)
    ]
    assert_same_rows(token_sequences(spark, small_extract), expected)
