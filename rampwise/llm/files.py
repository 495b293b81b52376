"""Direct file I/O from Spark tasks, on storage shared by all executors."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.errors import InputError
from rampwise.storage import qualify_path, list_folder, make_folder


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:")
        )
    return FileSystem.from_uri(quote(path, safe="/:@"))


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. A non-empty folder is rejected, never cleared."""
    if list_folder(spark, folder):
        raise InputError(f"{folder} is not empty; name a new folder")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped rather than copied."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


def read_parquet(path: str) -> pa.Table:
    """Read a small Parquet table without Spark."""
    file_system, resolved_path = _resolve_filesystem(path)
    return pq.read_table(resolved_path, filesystem=file_system)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A failed task therefore never exposes partial output to readers, and its retry writes the same file.
    """
    file_system, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing by its ``path`` column, with roughly one file per partition."""
    return files.repartitionByRange(max(files.count(), 1), F.col("path"))
