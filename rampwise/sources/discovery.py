"""Source file discovery: match the files in each folder to roles by file name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File name keywords for each role, in priority order. A file is assigned the first matching role,
# so bookings, whose file names also mention flights, must come before flights.
FACT_FILE_KEYS = {
    "bookings": ("pnrflightleveldata", "pnrflightlevel", "pnrflight"),
    "flights": ("flightleveldata", "flights"),
    "bags": ("bagleveldata", "bags"),
}


def is_csv_file() -> Column:
    """Check whether ``file_name`` ends in ``.csv``, to exclude backups and other unrelated files."""
    return F.col("file_name").endswith(".csv")


def select_source_files(
    files_df: DataFrame, roles: Mapping[str, Sequence[str]] = FACT_FILE_KEYS
) -> DataFrame:
    """Select one file per ``folder`` and role from a listing with ``file_name`` and ``file_id``.

    Names are lowercased and stripped of non-alphanumeric characters before matching. The highest-priority
    keyword found in a folder is used, and ``candidates`` counts the files that match it. ``status`` is ``missing``,
    ``found`` or ``ambiguous``. ``file_id`` is set only for ``found``, so the result is independent of listing order.
    """
    role_keywords = [
        (role, keyword) for role, keywords in roles.items() for keyword in keywords
    ]
    normalized_name = F.when(
        is_csv_file(), F.regexp_replace(F.lower("file_name"), r"[^\p{L}\p{N}]", "")
    )
    match_rank = F.coalesce(
        *(
            F.when(F.contains("plain_name", F.lit(keyword)), rank)
            for rank, (_, keyword) in enumerate(role_keywords)
        )
    )
    matches_df = (
        files_df.withColumn("plain_name", normalized_name)
        .groupBy("folder", match_rank.alias("key_rank"))
        .agg(F.count("*").alias("candidates"), F.min("file_id").alias("file_id"))
        .withColumn(
            "file_role", F.get(F.lit([role for role, _ in role_keywords]), "key_rank")
        )
    )
    match_struct = F.struct("key_rank", "candidates", "file_id")
    best_matches_df = (
        matches_df.groupBy("folder")
        .agg(
            *(
                F.min(F.when(F.col("file_role") == role, match_struct)).alias(role)
                for role in roles
            )
        )
        .unpivot("folder", list(roles), "file_role", "best")
    )
    match_count = F.coalesce("best.candidates", F.lit(0))
    return best_matches_df.select(
        "folder",
        "file_role",
        F.when(match_count == 0, "missing")
        .when(match_count == 1, "found")
        .otherwise("ambiguous")
        .alias("status"),
        match_count.alias("candidates"),
        F.when(match_count == 1, F.col("best.file_id")).alias("file_id"),
    )
