"""Key-based joins, upserts, filters and aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import sum_or_zero
from rampwise.storage import materialize

MAX_BROADCAST_ROWS = 1_000_000
# Approximate size of MAX_BROADCAST_ROWS narrow rows in a broadcast join.
MAX_BROADCAST_BYTES = 128 << 20
_BLOCK_DAYS = 64
# Per-block overhead, excluding dates and values: the key, array headers and hash table entry.
_BYTES_PER_BLOCK = 256


def _prepare_null_safe_join(
    right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[Column], list[str]]:
    """Return ``right_df`` with aliased join keys, the null-safe join conditions, and the aliases."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return (
        right_df.withColumnsRenamed(key_aliases),
        conditions,
        list(key_aliases.values()),
    )


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left join ``lookup``, which must have at most one row per key. No rows are dropped or duplicated.

    Join keys containing a null match nothing unless ``match_nulls`` is set.

    No join hint is applied: Spark broadcasts the lookup only if it is under the broadcast threshold.
    Above that, adaptive query execution splits a skewed key across tasks, but only if both sides come
    directly from a shuffle, which a lookup just grouped by these keys would not. The null-safe
    comparison hashes differently from the grouping, which forces that shuffle on the lookup side.
    """
    lookup, conditions, key_aliases = _prepare_null_safe_join(lookup, keys)
    if not match_nulls:
        conditions += [F.isnotnull(key) for key in keys]
    return rows.join(lookup, conditions, "left").drop(*key_aliases)


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def _block(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _BLOCK_DAYS)


@dataclass(frozen=True)
class DailyLookup:
    """Lookup table of numeric measures by group and date, packed into arrays per block of days.

    With one row per date, keys would use most of the lookup's memory. Packing allows up to several
    million dates to be broadcast; larger lookups use a sort-merge join.
    """

    blocks: DataFrame
    groups: Sequence[str]
    date: str
    measures: Sequence[str]

    @classmethod
    def store(
        cls,
        daily_df: DataFrame,
        group_cols: Sequence[str],
        date_col: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "DailyLookup":
        """Materialize a lookup from at most one row per group and date. All other columns must be numeric."""
        measures = [
            name for name in daily_df.columns if name not in (*group_cols, date_col)
        ]
        grouped = daily_df.groupBy(*group_cols, _block(date_col).alias("_block"))
        grouped = grouped.agg(
            F.collect_list(F.struct(F.col(date_col).alias("_dates"), *measures)).alias(
                "_days"
            )
        )
        array_cols = (
            F.col("_days")[name].alias(name) for name in ("_dates", *measures)
        )
        blocks = materialize(grouped.select(*group_cols, "_block", *array_cols))
        (size_bytes,) = blocks.agg(
            sum_or_zero(_BYTES_PER_BLOCK + F.size("_dates") * (4 + 8 * len(measures)))
        ).first()
        return cls(
            blocks.hint("broadcast" if size_bytes <= max_broadcast_bytes else "merge"),
            group_cols,
            date_col,
            measures,
        )

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Left join the measures onto ``rows`` by group and date, using ``attach``."""
        joined_df = attach(
            rows.withColumn("_block", _block(self.date)),
            self.blocks,
            [*self.groups, "_block"],
        )
        return (
            joined_df.withColumn(
                "_day", F.array_position("_dates", F.col(self.date)).cast("int") - 1
            )
            .withColumns({name: F.get(name, "_day") for name in self.measures})
            .drop("_block", "_dates", "_day")
        )


def upsert_by_key(
    rows: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``rows``, replacing all rows with a matching key. Key comparison is null-safe."""
    update_keys, conditions, _ = _prepare_null_safe_join(updates.select(*keys), keys)
    return rows.join(update_keys, conditions, "left_anti").unionByName(updates)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given parsed columns.

    Spark would push ``dropna`` below the parsing step, where it prunes no files but parses these columns
    two more times. Filtering with a generator that emits zero or one row avoids this predicate pushdown.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(all_not_null(columns), F.array(F.lit(1))))
    ).drop("_kept")


def count_labels(rows: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Count the non-null (``rows``) and positive (``positives``) values of a 0/1 label per key."""
    return rows.groupBy(*keys).agg(
        F.count(label_col).alias("rows"), sum_or_zero(label_col).alias("positives")
    )


def sum_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union ``dfs`` and sum the non-key columns per non-null key. Columns with no values for a key are null."""
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sum_exprs = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return drop_null_rows(rows, keys).groupBy(*keys).agg(*sum_exprs)
