"""A versioned, partitioned Parquet table with a single writer and concurrent readers.

Overwriting partitions in place would lose data if the job failed mid-write. Instead, an update writes
to a new folder and then commits a small versioned manifest that lists the current folders of every
partition. Until the commit, readers see the previous version. Old files are never deleted here, because
readers may still be using them; ``superseded`` lists the paths eligible for cleanup.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rampwise.errors import InputError
from rampwise.operators.keyed import upsert_by_key
from rampwise.storage import list_folder, publish_note, read_text_file, staged

NO_VERSION = -1
FOLDERS_PER_MERGE = 8

MergeFunction = Callable[[DataFrame | None, DataFrame], DataFrame]


def _folder_count_after_compaction(appends: int) -> int:
    """Return the folder count after tiered compaction: the digit sum of ``appends`` in base ``FOLDERS_PER_MERGE``."""
    return appends and appends % FOLDERS_PER_MERGE + _folder_count_after_compaction(
        appends // FOLDERS_PER_MERGE
    )


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path``, partitioned by a non-null date, month or bucket number column.

    A write whose ``version`` equals the current version is skipped, so a stream that passes its batch
    ID as the version gets exactly-once semantics.
    """

    spark: SparkSession
    path: str
    partition_column: str

    def version(self) -> int:
        """Return the latest version number, or ``NO_VERSION`` before the first update."""
        return max(self._versions(), default=NO_VERSION)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        manifest = self._manifest(self.version())
        folders = (
            paths
            for value, paths in manifest["folders"].items()
            if partitions is None or value in partitions
        )
        return self._scan(manifest, folders)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. The size is bounded by the number of dates or buckets."""
        partitions_df = rows.select(
            F.col(self.partition_column).cast("string")
        ).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def update(
        self, changes: DataFrame, combine: MergeFunction, version: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``changes`` with ``combine(existing rows, changes)``.

        On the first update, the existing rows are None. ``combine`` must not leave any partition empty.
        """
        self._change(changes, combine, version, folders_after=lambda _: 1)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Insert rows with new keys and replace rows with existing keys. The keys must determine the partition."""
        self.update(
            changes,
            lambda old, new: new if old is None else upsert_by_key(old, new, keys),
            version,
        )

    def append(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Append rows for merge-on-read. Readers must apply ``merge``, which reduces rows to one state per key.

        The latest folders of a partition are compacted periodically, so its folder count and write
        amplification grow only logarithmically with the number of appends.
        """

        def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
            return (
                merge(old.unionByName(new))
                if old is not None and old.inputFiles()
                else new
            )

        self._change(changes, combine, version, _folder_count_after_compaction)

    def superseded(self) -> list[str]:
        """Return the paths of older manifests and of the data folders that only they reference."""
        *old_versions, current_version = self._versions() or [NO_VERSION]

        def get_referenced_folders(*versions: int) -> set[str]:
            return {
                folder
                for version in versions
                for folder in chain(*self._manifest(version)["folders"].values())
            }

        unused = sorted(
            get_referenced_folders(*old_versions)
            - get_referenced_folders(current_version)
        )
        return [f"{self.path}/{folder}" for folder in unused] + [
            self._manifest_path(v) for v in old_versions
        ]

    def _change(
        self,
        changes: DataFrame,
        combine: MergeFunction,
        version: int | None,
        folders_after: Callable[[int], int],
    ) -> None:
        # Materialize even if the write is skipped: a stream commits its state only once the batch is consumed.
        with staged(self.spark, changes) as changes:
            current_version = self.version()
            version = current_version + 1 if version is None else version
            if version < current_version:
                raise InputError(
                    f"{self.path} is past version {version}; has its stream lost its checkpoint?"
                )
            affected_partitions = self.partitions_of(changes)
            if None in affected_partitions:
                raise InputError(
                    f"rows for {self.path} have no {self.partition_column}"
                )
            if current_version != NO_VERSION and (
                version == current_version or not affected_partitions
            ):
                return

            manifest = (
                {"folders": {}, "changes": {}}
                if current_version == NO_VERSION
                else self._manifest(current_version)
            )
            output_folder = f"data/write=v{version}-{uuid4().hex}"
            replaced = []
            for partition in affected_partitions:
                write_count = manifest["changes"][partition] = (
                    manifest["changes"].get(partition, 0) + 1
                )
                folders, retained_count = (
                    manifest["folders"].setdefault(partition, []),
                    folders_after(write_count) - 1,
                )
                replaced.append(folders[retained_count:])
                folders[retained_count:] = [
                    f"{output_folder}/{self.partition_column}={partition}"
                ]
            merged_df = combine(
                (
                    None
                    if current_version == NO_VERSION
                    else self._scan(manifest, replaced)
                ),
                changes,
            )
            rebalanced_df = merged_df.hint("rebalance", self.partition_column)
            rebalanced_df.write.partitionBy(self.partition_column).parquet(
                f"{self.path}/{output_folder}"
            )
            manifest["schema"] = merged_df.schema.toNullable().jsonValue()
            publish_note(self.spark, self._manifest_path(version), json.dumps(manifest))

    def _versions(self) -> list[int]:
        names = [
            entry.name for entry in list_folder(self.spark, f"{self.path}/manifests")
        ]
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version}.json"

    def _manifest(self, version: int) -> dict:
        if version == NO_VERSION:
            raise InputError(f"{self.path} holds no table yet")
        return json.loads(read_text_file(self.spark, self._manifest_path(version)))

    def _scan(self, manifest: dict, folders: Iterable[list[str]]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self.path}/{folder}" for folder in chain(*folders)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*schema.names)
