"""Time-series splits, so that a model is always evaluated on flights later than its training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.operators.ordering import SortOrder, with_row_number

FOLDS = 4
# A single train/test split holds out 1 / HELD_OUT_PARTS of the rows.
HELD_OUT_PARTS = 5


def with_time_folds(flights: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a chronological ``flight_position``, ``calibration_fold`` and ``training_folds``.

    Each of the last ``num_folds`` blocks of ``n // (num_folds + 1)`` flights is the calibration set of one fold,
    which trains on all earlier flights. A flight is therefore training data for the last ``training_folds`` folds.
    Null departure times sort last. No folds are assigned if there are too few flights for a block.
    """
    numbered_df = with_row_number(
        flights, [], [F.asc_nulls_last("dep_ts"), "flight_id"]
    )
    blocks_after = F.expr(
        f"(group_size - position) div nullifzero(group_size div {num_folds + 1})"
    )
    return (
        numbered_df.withColumns(
            {
                "calibration_fold": F.when(
                    blocks_after < num_folds, num_folds - 1 - blocks_after
                ).cast("int"),
                "training_folds": F.least(
                    F.zeroifnull(blocks_after), F.lit(num_folds)
                ).cast("int"),
            }
        )
        .withColumnRenamed("position", "flight_position")
        .drop("group_size")
    )


def _time_sort_key(dep_ts: Column, flight_id: Column) -> Column:
    """Build a sort key that matches the ordering used by ``with_time_folds``."""
    return F.struct(
        F.isnull(dep_ts).alias("undated"),
        dep_ts.alias("dep_ts"),
        flight_id.alias("flight_id"),
    )


def with_fold_assignments(flights: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``calibration_fold`` and ``training_folds``, as in ``with_time_folds``, to a wide, materialized table.

    Only timestamps and ids are sorted; each row is then compared with the first key of every calibration block.
    Falls back to sorting full rows if duplicate keys span a fold boundary, since comparison cannot separate them.
    """
    keys_df = flights.select("dep_ts", "flight_id")
    num_rows = flights.count()
    starts = [
        num_rows + 1 - (num_folds - fold) * (num_rows // (num_folds + 1))
        for fold in range(num_folds)
    ]
    boundary_df = with_time_folds(keys_df, num_folds).filter(
        F.col("flight_position").isin(*starts, *(pos - 1 for pos in starts))
    )
    string_keys_df = boundary_df.select(
        "flight_position", *(F.col(name).cast("string") for name in keys_df.columns)
    )
    boundary_keys = {position: key for position, *key in string_keys_df.collect()}
    if num_rows <= num_folds or any(
        boundary_keys[start] == boundary_keys[start - 1] for start in starts
    ):
        return with_time_folds(flights, num_folds).drop("flight_position")

    def is_at_or_after(start: int) -> Column:
        start_key = (
            F.lit(text).cast(field.dataType)
            for text, field in zip(boundary_keys[start], keys_df.schema)
        )
        return (
            _time_sort_key(*map(F.col, keys_df.columns)) >= _time_sort_key(*start_key)
        ).cast("int")

    block_index = sum(map(is_at_or_after, starts))
    return flights.withColumns(
        {
            "calibration_fold": F.nullifzero(block_index) - 1,
            "training_folds": num_folds - block_index,
        }
    )


def explode_training_folds(flights: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Explode the output of ``with_time_folds`` into one row per flight and ``fold`` that trains on it."""
    exploded_df = flights.withColumn("fold", F.explode(F.lit(list(range(num_folds)))))
    return exploded_df.filter(F.col("fold") >= num_folds - F.col("training_folds"))


def with_held_out(
    df: DataFrame, order_by: SortOrder, num_parts: int = HELD_OUT_PARTS
) -> DataFrame:
    """Add ``held_out``, which is true for the last ``n // num_parts`` rows in the given order."""
    numbered_df = with_row_number(df, [], order_by)
    is_held_out = F.expr(f"position > group_size - group_size div {num_parts}")
    return numbered_df.withColumn("held_out", is_held_out).drop(
        "position", "group_size"
    )
