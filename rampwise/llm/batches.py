"""Helpers for applying vectorised functions to a column in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def split_batch[Batch: (pa.Array, pa.RecordBatch)](
    batch: Batch, max_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or has a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap an Arrow array function as a Spark UDF.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for each reference to its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_batch(batch, max_bytes))

    return F.arrow_udf(apply, return_type).asNondeterministic()


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def record(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, overwriting existing columns of the same name."""
    first, *rest = df.select(struct).schema[0].dataType.names
    return df.withColumn(first, struct).withColumns(
        {name: F.col(first)[name] for name in (first, *rest)}
    )


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))
