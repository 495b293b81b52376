"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "Two  Words",
    "ÉCOLE école \N{GRINNING FACE}\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE} 漢字 \x00\x1c\x85 end ",
    "it's   THEY'LL 'll  \n\n  12,345.6 <|endoftext|> ### ",
    "x" * 20_000,
    "a b\r\n" * 5_000,
)
_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sta", "the", "vo", "wy", "zé")


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words)).capitalize() + "."


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with operator internals, plus a dotted name Spark could parse as a nested field."""
    return docs.withColumns(
        {
            name: F.lit("own")
            for name in ("row", "id", "group", "odd.name", *column_names)
        }
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
