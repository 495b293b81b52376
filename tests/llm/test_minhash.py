import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rampwise.llm.components import connected_components
from rampwise.llm.linking import find_spanning_links
from rampwise.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from rampwise.llm.prefixes import regroup_by_rare_elements
from rampwise.llm.queries import near_duplicate_groups
from rampwise.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, connect_duckdb, table


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def test_signature_match_rate_estimates_jaccard_similarity():
    texts = [
        " ".join(words(pair, 400)[side * 100 :][:300])
        for pair in range(100)
        for side in (0, 1)
    ]
    signatures = MinHash().sketch(pa.array(texts)).field("signature").to_pylist()
    min_hashes = np.array([np.frombuffer(signature, "<u2") for signature in signatures])
    match_rates = (min_hashes[::2] == min_hashes[1::2]).mean(axis=1)
    jaccard = 196 / 396
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.std() == pytest.approx(
        np.sqrt(jaccard * (1 - jaccard) / 256), rel=0.25
    )


def test_connected_components_maps_paths_stars_and_cycles_to_min_node(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (301, 302),
        (302, 300),
        (300, 301),
    ]
    result_df = connected_components(
        table(spark, "a long, b long", [*edges, *edges, (None, 7), (None, None)])
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_large_group_connected_by_center_needs_linear_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def link_all_pairs(_, offsets):
        comparisons.add((len(offsets) - 1) ** 2)
        return np.ones((len(offsets) - 1,) * 2, bool)

    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id", "id % 7 AS centrality", "X'00' AS payload"
    )
    edges = find_spanning_links(
        members_df, link_all_pairs, members_per_chunk=20
    ).collect()
    assert len(edges) == 2999 and comparisons.value < 3000 * 25
    assert set(reference_connected_components(range(3000), edges).values()) == {0}


def test_regrouping_splits_shared_boilerplate_and_keeps_near_duplicates_together(spark):
    sets = {
        doc_id: [*range(90), *range(1000 * doc_id, 1000 * doc_id + 10)]
        for doc_id in range(1, 200)
    }
    sets |= {201: sets[1][:-1], 202: [*sets[2], -1]}
    rows = [
        (0, doc_id, True, 0, np.array(elements, np.int64).tobytes())
        for doc_id, elements in sets.items()
    ]
    members_df = table(
        spark,
        "group long, id long, stray boolean, centrality long, payload binary",
        rows,
    )
    regrouped_df = regroup_by_rare_elements(members_df, Fraction(85, 100)).select(
        "id", "group"
    )
    assert_same_rows(regrouped_df, [(1, 1), (201, 1), (2, 2), (202, 2)])


def test_components_match_brute_force_when_groups_span_many_chunks(spark):
    rng = random.Random(2)
    base_words = words("base", 150)
    chain_words = [f"w{i}" for i in range(400)]

    def make_variant(num_edits):
        positions = set(rng.sample(range(len(base_words)), num_edits))
        return " ".join(
            f"edit{rng.randrange(2)}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    borderline = [make_variant(rng.randint(1, 3)) for _ in range(70)]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 120, 6)]
    at_threshold = [" ".join(words("edge", 104)[:size]) for size in (104, 89)]
    below_threshold = [" ".join(words("below", 104)[:size]) for size in (104, 88)]
    boilerplate = [
        f"{generate_text('shared', 60)} {generate_text(seed, 25)}" for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO words",
        *borderline,
        *chain,
        *at_threshold,
        *below_threshold,
        *boilerplate,
    ]
    rng.shuffle(texts)

    shingles = dict(enumerate(map(shingle_set, texts)))
    pairs = combinations(shingles.items(), 2)
    roots = reference_connected_components(
        shingles,
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 85 * len(a | b)
        ],
    )
    result_df = near_duplicates(
        documents(spark, texts), MinHash(threshold=0.85), members_per_chunk=8
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, len(shingles[doc_id]), root, doc_id == root)
            for doc_id, root in roots.items()
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    expected = [
        (1, text),
        (2, "another text under a used id"),
        (3, None),
        (4, None),
        (None, text),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(2, f"{text} more"), (1, text), (5, text), *expected]),
        "kept",
        "rows",
        "_rank",
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text", "kept"), [(*row, "own") for row in expected]
    )


def test_handles_heavily_duplicated_rows_and_ids(spark):
    rows = (
        [(5, generate_text(0, 100))] * 20_000
        + [(7, f"{generate_text(0, 100)} {i}") for i in range(600)]
        + [(7, "other")]
    )
    counts_df = (
        near_duplicates(documents(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert_same_rows(counts_df, [(5, 5, 20_000), (7, 5, 600), (7, 7, 1)])


def test_empty_input_returns_no_components(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="bands"):
        MinHash(threshold=0.5)
    assert MinHash(threshold=0.5, bands=128, band_size=2).shared_bands > 1


def test_near_duplicate_groups_match_reference_sql(spark, medium_extract):
    expected = (
        connect_duckdb(medium_extract).sql(NEAR_DUPLICATE_GROUPS).to_arrow_table()
    )
    assert_same_rows(near_duplicate_groups(spark, medium_extract), expected)
