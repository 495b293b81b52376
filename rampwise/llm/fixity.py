"""Audit replicas of WARC archives with Merkle trees.

The leaves of an archive's tree are its records. Each internal node covers a fixed range of offsets and
hashes its children in order, so two replicas' trees have the same shape even when records are missing.
Each site can build and persist its own trees; an audit reads only the branches that lead to a difference.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.errors import InputError
from rampwise.llm.files import create_output_folder
from rampwise.llm.warc import hash_records
from rampwise.operators.keyed import broadcast_if_small
from rampwise.session import run_concurrently
from rampwise.sources.tables import read_table, table_path
from rampwise.storage import (
    exists,
    materialize_with_cleanup,
    materialize,
    publish_note,
    read_text_file,
)

# Bytes spanned by a node at each level. The first level holds the records, the last each file's root.
SPANS = (1, 2**16, 2**22, 2**28, 2**62)
_SPANS_FILE = "spans.json"


def _sha256(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(" ", *parts), 256))


def _range_start(span: int) -> Column:
    return F.col("offset") - F.col("offset") % span


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for a replica's archives: one materialized table of ``file``, ``offset`` and ``hash`` per level."""

    spans: tuple[int, ...]
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, records: DataFrame, spans: tuple[int, ...] = SPANS) -> "MerkleTrees":
        """Build the trees from the output of ``hash_records``. Each span must evenly divide the next."""
        leaf_hash = _sha256(
            F.lit("record"), F.col("offset"), F.col("length"), F.hex("sha256")
        )
        levels = [materialize(records.withColumn("hash", leaf_hash))]
        child_hashes = F.transform(
            F.sort_array(F.collect_list(F.struct("offset", "hash"))),
            lambda node: F.hex(node.hash),
        )
        for span in spans[1:]:
            ranges = levels[-1].groupBy("file", _range_start(span).alias("offset"))
            levels.append(
                materialize(
                    ranges.agg(
                        _sha256(F.lit(f"range {span}"), child_hashes).alias("hash")
                    )
                )
            )
        return cls(spans, tuple(levels))

    def save(self, folder: str) -> None:
        """Write one table per level to a new ``folder``, then write the spans file as the completion marker."""
        spark = self.levels[0].sparkSession
        folder = create_output_folder(spark, folder)
        for span, nodes in zip(self.spans, self.levels):
            nodes.write.parquet(table_path(folder, f"span_{span}"))
        publish_note(spark, f"{folder}/{_SPANS_FILE}", json.dumps(self.spans))

    @staticmethod
    def are_saved_in(spark: SparkSession, folder: str) -> bool:
        """Return whether ``save`` has finished writing to ``folder``."""
        return exists(spark, f"{folder}/{_SPANS_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MerkleTrees":
        """Load trees written by ``save``."""
        if not cls.are_saved_in(spark, folder):
            raise InputError(f"{folder} holds no finished Merkle trees")
        spans = tuple(json.loads(read_text_file(spark, f"{folder}/{_SPANS_FILE}")))
        return cls(
            spans, tuple(read_table(spark, folder, f"span_{span}") for span in spans)
        )

    @property
    def roots(self) -> DataFrame:
        """The root ``hash`` of each ``file``, covering all of its bytes."""
        return self.levels[-1].select("file", "hash")


def _filter_child_nodes(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    return nodes.withColumn("parent", _range_start(span)).join(
        parents, ["file", "parent"], "left_semi"
    )


def _find_hash_mismatches(primary: DataFrame, replica: DataFrame) -> DataFrame:
    joined = primary.alias("primary").join(
        replica.alias("replica"), ["file", "offset"], "full"
    )
    return joined.filter(~F.col("primary.hash").eqNullSafe(F.col("replica.hash")))


def locate_differences(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Compare the roots, and descend level by level into only those nodes whose hashes differ.

    Returns one row per ``file`` and ``offset`` at which the records differ: their ``length``, ``record_id`` and
    ``target_uri``, and each side's hash and state, which is ``intact``, ``damaged`` or ``missing``.
    ``repair_from`` names the only intact side; it is null if both or neither are intact.
    """
    if primary.spans != replica.spans:
        raise ValueError("the trees were built with different spans")
    mismatches = _find_hash_mismatches(primary.levels[-1], replica.levels[-1])
    for level in reversed(range(len(primary.spans) - 1)):
        parents = broadcast_if_small(
            materialize(mismatches.select("file", F.col("offset").alias("parent")))
        )
        span = primary.spans[level + 1]
        mismatches = _find_hash_mismatches(
            *(
                _filter_child_nodes(trees.levels[level], parents, span)
                for trees in (primary, replica)
            )
        )

    def get_state(side: str) -> Column:
        intact = F.col(f"{side}.intact")
        return F.when(intact, "intact").when(~intact, "damaged").otherwise("missing")

    sides = ("primary", "replica")
    primary_intact, replica_intact = (get_state(side) == "intact" for side in sides)

    def resolve_column(name: str) -> Column:
        primary_value, replica_value = (F.col(f"{side}.{name}") for side in sides)
        return (
            F.when(primary_intact, primary_value)
            .otherwise(F.coalesce(replica_value, primary_value))
            .alias(name)
        )

    return mismatches.select(
        "file",
        "offset",
        *map(resolve_column, ("length", "record_id", "target_uri")),
        *(get_state(side).alias(f"{side}_state") for side in sides),
        *(F.lower(F.hex(f"{side}.sha256")).alias(f"{side}_sha256") for side in sides),
        F.when(primary_intact > replica_intact, "primary")
        .when(primary_intact < replica_intact, "replica")
        .alias("repair_from"),
    )


def audit_replicas(
    spark: SparkSession, primary: str, replica: str, spans: tuple[int, ...] = SPANS
) -> DataFrame:
    """Build Merkle trees for two archive folders and compare them with ``locate_differences``.

    Identical folders, including empty ones, yield no rows. All records of an absent or empty file are ``missing``.
    Records are keyed by offset, as in a crawl index, so a moved record is missing at its original offset.
    """

    def build_trees(folder: str) -> MerkleTrees:
        return MerkleTrees.build(hash_records(spark, folder), spans)

    def audit() -> DataFrame:
        return locate_differences(
            *run_concurrently(
                spark, lambda: build_trees(primary), lambda: build_trees(replica)
            )
        )

    return materialize_with_cleanup(spark, audit)


def audit_against_trees(spark: SparkSession, trees: str, archives: str) -> DataFrame:
    """Return the changes in an archive folder since its trees were saved. The saved trees are the primary side."""
    saved_trees = MerkleTrees.load(spark, trees)

    def audit() -> DataFrame:
        return locate_differences(
            saved_trees,
            MerkleTrees.build(hash_records(spark, archives), saved_trees.spans),
        )

    return materialize_with_cleanup(spark, audit)
