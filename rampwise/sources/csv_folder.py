"""Read a raw extract from a single folder of CSV files of any size.

Each table is a file ``<name>.csv`` or a folder of that name containing part files. Tables are identified
by file name, and every column is read as a string.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.errors import InputError
from rampwise.session import run_concurrently
from rampwise.sources.csv_records import read_text_csv
from rampwise.sources.discovery import FACT_FILE_KEYS, select_source_files
from rampwise.sources.tables import RawTables
from rampwise.storage import list_folder

FILE_KEYS = FACT_FILE_KEYS | {
    "airports": ("airportsdata", "airports"),
    "playbook": ("playbook",),
}
OPTIONAL_ROLES = ("playbook",)


@dataclass(frozen=True)
class CsvFolder:
    """A CSV input folder with a resolved path for each file role."""

    spark: SparkSession
    paths: dict[str, str]

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> "CsvFolder":
        """Resolve the source files. Raise ``InputError`` on an ambiguous match or a missing required file."""
        file_names = [entry.name for entry in list_folder(spark, folder)]
        if not file_names:
            raise InputError(f"{folder} is absent or empty")
        listing = spark.range(1, numPartitions=1).select(
            F.lit(folder).alias("folder"),
            F.posexplode(F.lit(file_names)).alias("file_id", "file_name"),
        )
        paths = {}
        for row in select_source_files(listing, FILE_KEYS).collect():
            if row.status == "found":
                paths[row.file_role] = f"{folder}/{file_names[row.file_id]}"
            elif row.status == "ambiguous" or row.file_role not in OPTIONAL_ROLES:
                raise InputError(
                    f"the {row.file_role} file is {row.status} in {folder}; it has {file_names}"
                )
        return cls(spark, paths)

    def tables(self) -> RawTables:
        """Read flights, bookings, bags and airports."""
        read = partial(read_text_csv, self.spark)
        fact_readers = [
            partial(read, self.paths[role]) for role in ("flights", "bookings", "bags")
        ]
        airports_reader = partial(
            read, self.paths["airports"], row_number="airport_row"
        )
        return RawTables(*run_concurrently(self.spark, *fact_readers, airports_reader))

    def playbook(self) -> DataFrame | None:
        """Read the playbook, if the folder has one."""
        return (
            read_text_csv(self.spark, self.paths["playbook"])
            if "playbook" in self.paths
            else None
        )

    def fingerprint(self) -> str:
        """Return a hash of the file names, sizes and modification times, for detecting input changes."""
        listings = [
            (role, list_folder(self.spark, path))
            for role, path in sorted(self.paths.items())
        ]
        return hashlib.sha256(repr(listings).encode()).hexdigest()
