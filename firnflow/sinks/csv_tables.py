"""Schemas, sort order and decimal precision of the seven published CSV tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.functions.numeric import format_fixed_point
from firnflow.schemas import to_ddl
from firnflow.sources.filesystem import literal_glob

# RFC 4180 quoting without whitespace trimming, so that arbitrary strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_ROWS_PER_FILE = 2_000_000

# Empty fields are read as null in these string columns, and as the empty string in all others.
_NULLABLE_STRING_COLUMNS = {"glacier"}


@dataclass(frozen=True)
class CsvTable:
    """A directory of sorted CSV part files, each with a header.

    Attributes:
        name: The table's subdirectory in the output directory.
        order: Sort columns.
        columns: Column types by name. An integer denotes a double written with that many decimal places.
        across_parts: Whether to sort globally rather than only within each partition.
    """

    name: str
    order: tuple[str, ...]
    columns: dict[str, str | int]
    across_parts: bool = True

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite the table. Empty input produces a header-only file, so no stale results remain.

        Sorting scans the input twice, unless it is already range-partitioned by stake id.
        """
        df = df.select(*self.columns)
        if self.order:
            df = (
                df.orderBy(*self.order)
                if self.across_parts
                else df.sortWithinPartitions(*self.order)
            )
        writer = df.select(
            *(self._as_written(name).alias(name) for name in self.columns)
        ).write
        writer.mode("overwrite").options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        ).csv(f"{folder}/{self.name}")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared schema, failing on malformed records."""
        schema = {
            name: "double" if isinstance(dtype, int) else dtype
            for name, dtype in self.columns.items()
        }
        reader = spark.read.schema(to_ddl(schema)).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        fill_cols = [
            name
            for name, dtype in schema.items()
            if dtype == "string" and name not in _NULLABLE_STRING_COLUMNS
        ]
        return reader.csv(literal_glob(f"{folder}/{self.name}")).fillna("", fill_cols)

    def _as_written(self, name: str) -> Column:
        dtype = self.columns[name]
        return (
            format_fixed_point(F.col(name), dtype)
            if isinstance(dtype, int)
            else F.col(name).cast(dtype)
        )


DISPLACEMENTS = CsvTable(
    "displacements_list",
    ("stake_id", "date_end"),
    {
        "stake_id": "string",
        "glacier": "string",
        "date_start": "date",
        "date_end": "date",
        "dt_days": "bigint",
        **dict.fromkeys(["dx", "dy", "dz", "daily_segment_speed"], 5),
    },
)
# A control stake can produce most of the issues on a single date. A global sort would send them all to one task.
ISSUES = CsvTable(
    "trajectory_issues",
    ("stake_id", "date"),
    {"stake_id": "string", "issue_type": "string", "date": "date", "details": "string"},
    across_parts=False,
)
STAKE_HISTORY = CsvTable(
    "stake_historic",
    ("stake_id",),
    {
        "stake_id": "string",
        "glacier": "string",
        "n_points": "bigint",
        "valid_segments": "bigint",
        "first_date": "date",
        "last_date": "date",
        "dt_days": "bigint",
        "total_dx_m": 3,
        "total_dy_m": 3,
        "total_dz_m": 5,
        "mean_speed_m_per_year": 2,
        "historic_vx_m_per_day": 5,
        "historic_vy_m_per_day": 5,
        "has_outlier_value": "boolean",
    },
)
CAMPAIGN_SUMMARY = CsvTable(
    "campaign_summary",
    ("stake_id", "campaign"),
    {
        "stake_id": "string",
        "campaign": "string",
        "n_measurements": "bigint",
        "status": "string",
    },
)
PREDICTIONS = CsvTable(
    "predictions",
    ("stake_id",),
    {
        "stake_id": "string",
        "date": "date",
        "target_date": "date",
        "delta_t_days": "bigint",
        **dict.fromkeys(["x", "y", "x_pred", "y_pred", "delta_x", "delta_y"], 3),
        "prediction_status": "string",
        "prediction_status_detail": "string",
    },
)
VALIDATION_SUMMARY = CsvTable(
    "validation_summary",
    (),
    {
        "n_stakes": "bigint",
        **dict.fromkeys(["mean_abs_err_x_m", "mean_abs_err_y_m", "mean_err_dist_m"], 3),
        **dict.fromkeys(["rmse_dist_m", "median_err_dist_m"], 3),
    },
)
VALIDATION_DETAILS = CsvTable(
    "validation_details",
    ("stake_id",),
    {
        "stake_id": "string",
        "start_date": "date",
        "obs_date": "date",
        "delta_t_days": "bigint",
        **dict.fromkeys(
            ["x_start", "y_start", "x_obs", "y_obs", "x_pred", "y_pred"], 3
        ),
        **dict.fromkeys(["err_x_m", "err_y_m", "err_dist_m"], 3),
    },
)

CSV_TABLES = (
    DISPLACEMENTS,
    ISSUES,
    STAKE_HISTORY,
    CAMPAIGN_SUMMARY,
    PREDICTIONS,
    VALIDATION_SUMMARY,
    VALIDATION_DETAILS,
)
