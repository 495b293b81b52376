"""Partner deliveries: folders that each contain a flights, a bookings and a bags file in their own layout.

Each folder is accepted or rejected as a unit, independently of the others. The number of Spark stages
is constant, regardless of the number of folders and layouts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.operators.keyed import broadcast_if_small
from rampwise.session import repartition_small_scan
from rampwise.sources.csv_files import parse_files, records
from rampwise.sources.discovery import select_source_files
from rampwise.sources.headers import FIELDS, KEY_FIELDS, SCHEDULE_FIELDS, RecordLayout
from rampwise.sources.standard import parse_bags, parse_bookings, parse_flights
from rampwise.storage import materialize

LOADED = "loaded"
# In order of precedence: a folder gets the first status that applies to any of its three file roles.
STATUSES = ("missing_file", "ambiguous_file", "unreadable_file", "missing_key", LOADED)
SOURCE_COLUMNS = ("folder", "file_id", "file_name", "record_no")


def _field_positions() -> Column:
    """Build a map from each field of the file's role to its position in the file's header."""
    positions_by_role = [
        F.when(
            F.col("file_role") == role,
            F.map_from_arrays(
                F.lit([field.name for field in fields]),
                F.array(*(field.position_in("header") for field in fields)),
            ),
        )
        for role, fields in FIELDS.items()
    ]
    return F.coalesce(*positions_by_role)


def _missing_keys() -> Column:
    unresolved = F.map_keys(
        F.map_filter("positions", lambda _, position: position.isNull())
    )
    required = [
        field.name for fields in FIELDS.values() for field in fields if field.required
    ]
    return F.array_intersect(unresolved, F.lit(required))


def _role_status() -> Column:
    return (
        F.when(F.col("status") == "missing", "missing_file")
        .when(F.col("status") == "ambiguous", "ambiguous_file")
        .when(F.isnotnull("problem"), "unreadable_file")
        .when(F.size("missing_keys") > 0, "missing_key")
        .otherwise(LOADED)
    )


@dataclass(frozen=True)
class Deliveries:
    """Delivery folders whose source files have been selected, parsed and validated.

    ``files`` is the table of file contents, and ``roles`` has one row per folder and role.
    """

    files: DataFrame
    roles: DataFrame

    @classmethod
    def inspect(cls, files_df: DataFrame, keep_records: bool = True) -> "Deliveries":
        """Parse and validate the selected files once and materialize the result, with records if ``keep_records``."""
        selection_df = materialize(select_source_files(files_df))
        lookup_df = broadcast_if_small(selection_df.drop("folder"))
        parsed_df = (
            parse_files(
                repartition_small_scan(files_df, "file_id").join(lookup_df, "file_id")
            )
            .withColumn("positions", _field_positions())
            .withColumn("missing_keys", _missing_keys())
        )
        roles_df = parsed_df.unionByName(
            selection_df.filter(F.isnull("file_id")), allowMissingColumns=True
        )
        roles_df = roles_df.withColumn("status", _role_status())
        return cls(
            files_df,
            materialize(roles_df if keep_records else roles_df.drop("records")),
        )

    def folders(self) -> DataFrame:
        """Return each ``folder`` with its ``status``."""
        statuses = F.lit(list(STATUSES))
        worst_rank = F.min(F.array_position(statuses, F.col("status"))).cast("int")
        return self.roles.groupBy("folder").agg(
            F.element_at(statuses, worst_rank).alias("status")
        )

    def header_mapping(self) -> DataFrame:
        """Return the source column mapped to each key and schedule field, for each readable file."""
        layout = RecordLayout()
        mappings = [
            F.struct(
                F.lit(field.name).alias("canonical_name"),
                F.expr(layout[field.name]).alias("source_column"),
                F.lit(field.required).alias("is_required"),
            )
            for field in (*KEY_FIELDS, *SCHEDULE_FIELDS)
        ]
        return (
            self.roles.filter(F.isnotnull("file_id") & F.isnull("problem"))
            .withColumnRenamed("header", "fields")
            .select("file_id", "positions", F.inline(F.array(*mappings)))
            .filter(F.map_contains_key("positions", F.col("canonical_name")))
            .drop("positions")
        )

    def rejections(self) -> DataFrame:
        """Return the validation errors of each rejected folder, with one row per error and available name.

        ``available`` is a column name from the file if a key is missing, otherwise a file name from the folder.
        """
        errors_df = self.roles.filter(F.col("status") != LOADED).withColumn(
            "detail",
            F.when(
                F.isnotnull("file_id"),
                F.coalesce("problem", F.array_join("missing_keys", ", ")),
            ),
        )
        is_missing_key = F.col("status") == "missing_key"
        error_columns = ["folder", "file_role", "status", "file_name", "detail"]
        file_names_df = self.files.select(
            "folder", F.col("file_name").alias("available")
        )
        return (
            errors_df.filter(is_missing_key)
            .select(*error_columns, F.explode("header").alias("available"))
            .unionByName(
                errors_df.filter(~is_missing_key)
                .select(*error_columns)
                .join(file_names_df, "folder")
            )
        )

    def _loaded_records(self, role: str) -> DataFrame:
        """Return accepted folders' records. Rejections are rare, so the anti join usually avoids a shuffle."""
        rejected_df = broadcast_if_small(
            self.roles.filter(F.col("status") != LOADED).select("folder")
        )
        return records(
            self.roles.filter(F.col("file_role") == role).join(
                rejected_df, "folder", "left_anti"
            )
        )

    def flights(self) -> DataFrame:
        """Return standardized flights from all accepted folders, with source metadata."""
        return parse_flights(
            self._loaded_records("flights"), RecordLayout(), SOURCE_COLUMNS
        )

    def bookings(self) -> DataFrame:
        """Return standardized bookings from all accepted folders, with source metadata."""
        return parse_bookings(
            self._loaded_records("bookings"), RecordLayout(), SOURCE_COLUMNS
        )

    def bags(self) -> DataFrame:
        """Return standardized bags from all accepted folders, with source metadata."""
        return parse_bags(self._loaded_records("bags"), RecordLayout(), SOURCE_COLUMNS)
