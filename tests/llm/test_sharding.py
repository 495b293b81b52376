import random

import numpy as np
import pytest

from rampwise.llm.queries import SHARDS, balanced_shards
from rampwise.llm.sharding import (
    assign_shards,
    with_packing_metrics,
    pack,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb


def generate_mixed_texts(count):
    """Generate texts with varying word lengths and counts so that byte, token and row counts diverge."""
    rng = random.Random(0)
    return [
        f"{i} " + f"{'w' * rng.choice((1, 12))} " * rng.randint(1, 60)
        for i in range(count)
    ]


def assert_contiguous_slots(sharded_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_pack_selects_feasible_bin_with_highest_dot_product():
    residual = np.array([[0.9, 0.1, 0.1], [0.5, 0.9, 0.1], [0.1, 9.0, 9.0]])
    bins, remaining_capacity = pack(
        np.array([[0.2, 0.0, 0.1], [0.4, 0.8, 0.0]]), residual
    )
    assert bins.tolist() == [0, 1]
    assert remaining_capacity[:2] == pytest.approx(
        np.array([[0.7, 0.1, 0.0], [0.1, 0.1, 0.1]])
    )
    assert pack(np.array([[2.0, 2.0, 2.0]]), residual)[0].tolist() == [0]


def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(spark, many_slices):
    docs_df = with_packing_metrics(documents(spark, generate_mixed_texts(6000))).drop(
        "text"
    )
    sharded, resharded = (
        assign_shards(df, 6, groups_per_lane=1000)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_same_rows(sharded, resharded)
    sharded = sharded.toPandas()
    loads = sharded.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert ((loads.max() / loads.min()).to_numpy() < [1.003, 1.05, 1.1]).all()
    assert_contiguous_slots(sharded)


@pytest.mark.parametrize(
    "hot_text", [None, "many copies " * 100], ids=["light", "overfilling"]
)
def test_hot_key_stays_in_one_shard_and_other_shards_stay_balanced(spark, hot_text):
    sharded_pdf = assign_shards(
        with_packing_metrics(
            documents(spark, [hot_text] * 1000 + generate_mixed_texts(2000))
        ),
        6,
    ).toPandas()
    (hot_shard,) = sharded_pdf[sharded_pdf.doc_id < 1000].shard.unique()
    sizes = (
        sharded_pdf.groupby("shard")["size"].sum().drop([hot_shard] if hot_text else [])
    )
    assert sizes.max() / sizes.min() < 1.003
    assert_contiguous_slots(sharded_pdf)


def test_writes_all_edge_case_and_duplicate_rows(spark, output):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    write_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "size", "position"),
        output,
        30,
    )
    written_df = spark.read.parquet(output)
    expected = [(*row, len((row[1] or "").encode()) + 8, "own") for row in rows]
    assert_same_rows(written_df.select("doc_id", "text", "size", "position"), expected)
    assert_contiguous_slots(written_df.toPandas())
    assert assign_shards(with_packing_metrics(documents(spark, [])), 3).collect() == []


def test_corpus_shards_are_balanced_and_colocate_duplicate_texts(spark, medium_extract):
    sharded_pdf = (
        balanced_shards(spark, medium_extract)
        .toPandas()
        .merge(connect_duckdb(medium_extract).table("documents").df())
    )
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        sizes.index.tolist() == list(range(SHARDS)) and sizes.max() / sizes.min() < 1.01
    )
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(sharded_pdf)
