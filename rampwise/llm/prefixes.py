"""Prefix filtering to split a large group of sets without separating any similar pair (Xiao et al., 2008).

When each set's elements are sorted by ascending frequency, the first element that two similar sets share falls
within a short prefix of both. For texts generated from one template, the prefixes hold only the words specific
to each text, so the texts are separated regardless of how much boilerplate they share.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.llm.arrays import from_binary, to_lists
from rampwise.llm.batches import make_arrow_udf
from rampwise.llm.components import connected_components, add_component_roots
from rampwise.operators.keyed import attach
from rampwise.storage import materialize


def _to_int64_lists(sets: pa.Array) -> pa.ListArray:
    data, offsets = from_binary(sets)
    return to_lists(data.view(np.int64), offsets // 8)


def _prefix_length(min_overlap_ratio: Fraction) -> Column:
    """Return the prefix length that must contain a shared element, given a set's ``size`` and minimum overlap."""
    max_unshared_ratio = 1 - min_overlap_ratio
    return F.expr(
        f"int(size * {max_unshared_ratio.numerator}L div {max_unshared_ratio.denominator}) + 1"
    )


def regroup_by_rare_elements(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members that pass the prefix filter, each with a new ``group`` that contains all its matches.

    ``members`` has ``group``, ``id`` and a ``payload`` holding a set of 64-bit integers. Only pairs with
    at least one member flagged as ``stray`` are searched for.
    """
    elements = make_arrow_udf(_to_int64_lists, "array<bigint>")("payload").alias(
        "elements"
    )
    sets = materialize(
        members.select(
            "group", "id", "stray", F.xxhash64("payload").alias("digest"), elements
        )
    )
    member_cols = ["group", "id", "stray", "digest", "size"]
    join_keys = ["group", "element"]
    exploded = sets.withColumn("size", F.size("elements")).select(
        *member_cols, F.explode("elements").alias("element")
    )
    rarest_first = F.sort_array(F.collect_set(F.struct("count", "element")))
    prefixes = materialize(
        attach(exploded, exploded.groupBy(*join_keys).count(), join_keys)
        .repartition("id")
        .groupBy(*member_cols)
        .agg(F.slice(rarest_first, 1, _prefix_length(threshold)).alias("prefix"))
        .select(*member_cols, F.posexplode("prefix").alias("place", "entry"))
        .filter("entry.count > 1")
        # The smaller set of a pair has a higher overlap ratio, so an even shorter prefix is enough.
        .withColumn(
            "early", F.col("place") < _prefix_length(2 * threshold / (1 + threshold))
        )
        .select("group", "id", "stray", "early", "entry.element")
    )
    can_link = F.bool_or("early") & F.bool_or("stray")
    representatives = prefixes.groupBy(*join_keys).agg(
        F.when(can_link, F.min("id")).alias("first")
    )
    groups = add_component_roots(
        connected_components(
            attach(prefixes, representatives, join_keys).select("id", "first")
        )
    )
    return members.select("id", "centrality", "payload").join(
        groups.toDF("id", "group"), "id"
    )
