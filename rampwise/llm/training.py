"""Helpers for selecting bounded training samples and persisting classifier parameters."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.errors import InputError
from rampwise.llm.batches import sanitized_text
from rampwise.operators.ordering import first_per_group
from rampwise.storage import publish_note, read_text_file

FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping null, non-binary and conflicting labels."""
    cast_labels = labels.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    mean_labels = (
        cast_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    return mean_labels.filter("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )


def sample_by_hash(doc_ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``doc_id`` hash, so the result is independent of partitioning."""
    return doc_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def join_texts(sample_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner-join ``text`` onto the sample, one row per ``doc_id``. A broadcast join avoids shuffling the corpus."""
    joined_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .withColumn("text", sanitized_text())
    )
    return first_per_group(joined_df, ["doc_id"], [F.xxhash64("text")])


def save_parameters(
    spark: SparkSession, path: str, model_type: str, **parameters: np.ndarray
) -> None:
    """Atomically write model parameters to a new JSON file at full precision, keyed by ``model_type``."""
    publish_note(
        spark,
        path,
        json.dumps(
            {model_type: {name: values.tolist() for name, values in parameters.items()}}
        ),
    )


def load_parameters(spark: SparkSession, path: str, model_type: str) -> dict[str, list]:
    """Load a ``save_parameters`` file. Raise ``InputError`` if it is missing or holds another model type."""
    payload = json.loads(read_text_file(spark, path) or "{}")
    if model_type not in payload:
        raise InputError(f"{path} holds no {model_type}")
    return payload[model_type]
