"""Utilities for Hadoop-compatible file systems and for scratch tables in the shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rampwise.errors import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_RUN_ID = uuid4().hex
_BLOCK_BYTES = 1 << 16
_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


@dataclass(frozen=True, order=True)
class DirectoryEntry:
    """A file or subfolder in a directory listing."""

    name: str
    size: int
    modified_ms: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether a path exists and is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[DirectoryEntry]:
    """List a folder non-recursively, sorted by name. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        DirectoryEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` unless ``path`` is a regular file or a folder with a ``_SUCCESS`` marker."""
    if not exists(spark, path):
        raise InputError(f"{path} is absent; run the job that writes it first")
    if is_folder(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        raise InputError(f"{path} is half-written; run the job that writes it again")


def read_blocks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Lazily yield the contents of a file in blocks of bytes.

    As in Spark's readers, the file is decompressed if it has an extension such as ``.gz``.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    stream = fs.open(hadoop_path)
    try:
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        while block := bytes(stream.readNBytes(_BLOCK_BYTES)):
            yield block
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    return b"".join(read_blocks(spark, path)).decode() if exists(spark, path) else None


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file. The path must not already exist."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text_file(spark, temp_path, text)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    fs, hadoop_path = _get_filesystem_and_path(
        spark, tempfile.mkdtemp(prefix="rampwise-")
    )
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    """Get or create this application's subfolder of the checkpoint directory. It is deleted on application exit."""
    checkpoint_dir = _get_checkpoint_dir(spark).rstrip("/")
    root = f"{checkpoint_dir}/rampwise-{_RUN_ID}"
    fs, hadoop_path = _get_filesystem_and_path(spark, root)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that all executors can access. It is deleted on application exit."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, scratch_paths: list[str]
) -> DataFrame:
    path = new_scratch_path(spark, "table")
    scratch_paths.append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a Parquet scratch table that is deleted with the current ``scratch_scope``, if any.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column pruning in
    every query, and gives the planner accurate size statistics for choosing broadcast joins.
    """
    return _materialize_to_parquet(rows.sparkSession, rows, _scratch_tables.get([]))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory. Unlike a scratch table, this preserves partitioning and order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables created inside the ``with`` block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    outer_scope_paths = _scratch_tables.get([])
    with scratch_scope(spark):
        return _materialize_to_parquet(spark, build(), outer_scope_paths)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Open a ``scratch_scope`` and yield ``rows`` materialized as a scratch table bound to the session ``spark``."""
    with scratch_scope(spark):
        yield _materialize_to_parquet(spark, rows, _scratch_tables.get())
