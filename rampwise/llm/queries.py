"""Predefined queries over a corpus folder containing the ``documents``, ``labels`` and ``benchmark`` tables.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.llm import bpe, quality, toxicity
from rampwise.llm.crf import ChainCrf
from rampwise.llm.decontamination import find_contamination
from rampwise.llm.minhash import MinHash, near_duplicates
from rampwise.llm.sharding import assign_shards, with_packing_metrics
from rampwise.llm.token_files import read_documents, write_token_files
from rampwise.llm.training import is_held_out
from rampwise.session import repartition_small_scan
from rampwise.sources.tables import read_table
from rampwise.storage import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 24


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )


def _read_training_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        df.filter(~is_held_out())
        for df in (_read_documents(spark, folder), read_table(spark, folder, "labels"))
    ]


def quality_model(spark: SparkSession, folder: str) -> ChainCrf:
    """Train the quality classifier, excluding held-out documents."""
    return quality.train_quality(*_read_training_tables(spark, folder))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, which has seen no held-out document."""
    return toxicity.train_from_labels(*_read_training_tables(spark, folder))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by the quality of its lines and flag whether it meets the quality threshold."""
    scored = quality.score_quality(
        _read_documents(spark, folder), quality_model(spark, folder)
    )
    n_bad_lines = F.size("bad_lines").cast("long")
    return scored.select(
        *_prediction_columns(quality.QUALITY_THRESHOLD),
        "n_lines",
        n_bad_lines.alias("n_bad_lines")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the confirmed examples."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, folder), toxicity_model(spark, folder)
    )
    return scored.select(*_prediction_columns(toxicity.TOXICITY_THRESHOLD))


def token_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Arrow files of token sequences and return each document's offset, length and checksum."""
    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_path, get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_ID
    )
    return read_documents(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks_file = get_vocabulary_path(RANKS_FILE, tokenizer_dir)
    return bpe.encode_and_decode(_read_documents(spark, folder), ranks_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    metrics_df = (
        with_packing_metrics(_read_documents(spark, folder))
        .withColumn("text_crc32", checksum)
        .drop("text")
    )
    return assign_shards(metrics_df, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matched items."""
    return find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents transitively at 85% Jaccard similarity of five-word shingles and flag the one to keep."""
    return near_duplicates(_read_documents(spark, folder), MinHash(threshold=0.85))
