"""Corpus preprocessing: filter out toxic, low-quality, near-duplicate and contaminated documents, then tokenize.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Both classifiers are
trained on its labelled documents, and each stage processes all of its input documents.

Each stage reads the full text and returns empty output for empty input. The four filters read only ``doc_id``
and ``text``, and pass all columns through unchanged, regardless of column names or null values.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.llm import bpe
from rampwise.llm.batches import sanitized_text
from rampwise.llm.decontamination import drop_contaminated
from rampwise.llm.minhash import drop_near_duplicates
from rampwise.llm.quality import drop_low_quality
from rampwise.llm.queries import (
    RANKS_FILE,
    quality_model,
    toxicity_model,
    get_vocabulary_path,
)
from rampwise.llm.toxicity import drop_toxic
from rampwise.session import repartition_small_scan
from rampwise.sources.tables import read_table
from rampwise.storage import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the positive-unlabelled toxicity classifier scores 0.5 or higher.

    Null or empty text gets the lowest score. Duplicate rows and rows with a null ID get no special handling.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with less than 30% of their text in high-quality lines.

    Documents with null or blank text are dropped. Duplicate rows and rows with a null ID get no special handling.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates (80% five-word shingle overlap).

    Duplicate rows are reduced to one. Documents with no words or a null ID never match and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Documents with null or empty text are kept. Duplicate rows and rows with a null ID get no special handling.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether decoding reproduces its text.

    Emits one row per input row, including duplicates. Null or empty text has no tokens. Extra columns are dropped.
    """
    return bpe.encode_and_decode(docs, get_vocabulary_path(RANKS_FILE)).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitized_text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""

    def run_stages() -> DataFrame:
        docs = repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        for stage in filter_stages:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)
