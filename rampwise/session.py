"""SparkSession setup, configuration and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# None of these settings affects results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("rampwise").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the whole-stage codegen method size at the JVM's JIT compilation limit.

    Stages with many columns exceed that limit and would otherwise run much more slowly in the interpreter.
    """
    return changed_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's SparkContext."""
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a file scan that has fewer partitions than cores. Larger scans are returned unchanged."""
    parallelism = get_parallelism(df)
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, unique_col)
    )


def in_new_method(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, since the JVM does not JIT-compile very large methods.

    No data is shuffled, because ``coalesce`` never increases the number of partitions.
    """
    return rows.coalesce(1 << 20)
