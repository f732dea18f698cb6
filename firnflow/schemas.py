"""Input table schemas and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = dict[str, str]

FIX_VALUE_SCHEMA: Schema = {
    "stake_id": "string",
    "fix_date": "date",
    "x": "double",
    "y": "double",
    "z": "double",
    "source_file": "string",
}
CELL_COLUMNS = ("stake_cell", "date_cell", "x_cell", "y_cell", "z_cell", "comment_cell")

TABLE_SCHEMAS: dict[str, Schema] = {
    "fixes": {"fix_id": "bigint", **FIX_VALUE_SCHEMA, "received_at": "timestamp"},
    "holdout_fixes": {
        "fix_id": "bigint",
        **FIX_VALUE_SCHEMA,
        "received_at": "timestamp",
    },
    "visit_notes": {
        "note_id": "bigint",
        "stake_id": "string",
        "visit_date": "date",
        "gps_comment": "string",
        "source_file": "string",
        "received_at": "timestamp",
    },
    "fix_revisions": {
        "revision_id": "bigint",
        "fix_id": "bigint",
        "change_kind": "string",
        **FIX_VALUE_SCHEMA,
        "revised_at": "timestamp",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "stake_id": "string",
        "as_of_date": "date",
        "target_date": "date",
    },
    "sheet_rows": {
        "row_id": "bigint",
        "source_file": "string",
        "sheet_name": "string",
        "row_index": "int",
        **dict.fromkeys(CELL_COLUMNS, "string"),
        "received_at": "timestamp",
    },
    "workbooks": {
        "file_path": "string",
        "modified_at": "timestamp",
        "file_bytes": "binary",
    },
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return rows.select(*(F.col(name).cast(dtype) for name, dtype in schema.items()))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimiser can treat as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
        )
    )


def require_columns(table: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnError`` listing any ``columns`` that are missing from the table."""
    missing = [name for name in columns if name not in table.columns]
    if missing:
        raise MissingColumnError(
            f"Missing required column in {table_name}: {', '.join(missing)}"
        )
