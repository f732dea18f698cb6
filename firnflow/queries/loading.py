"""Queries that ingest workbooks and raw sheet rows into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators import sheets
from firnflow.plans import ingest
from firnflow.queries import inputs
from firnflow.scale.workspace import new_scratch_path
from firnflow.sources.workbooks import (
    decode_workbooks,
    get_file_statuses,
    get_sheet_rows,
)


def check_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each workbook can be loaded, along with any missing sheets or headers."""
    return get_file_statuses(decode_workbooks(inputs.workbooks(spark, folder)))


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read every data row in the workbook folders, with cells as strings."""
    return get_sheet_rows(inputs.workbook_folders(spark, folder).decode(spark))


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the workbook folders into tables, quarantine invalid data and return the measurements."""
    decoded = inputs.workbook_folders(spark, folder).decode(spark)
    return ingest.ingest_workbooks(
        decoded, new_scratch_path(spark, "ingest")
    ).measurements


def load_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the typed measurements parsed from the raw sheet rows."""
    return ingest.store_measurements(
        inputs.sheet_rows(spark, folder), new_scratch_path(spark, "load")
    )


def load_monitoring_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the visit log parsed from the raw sheet rows, with lost and new stakes flagged."""
    return ingest.store_monitoring_log(
        inputs.sheet_rows(spark, folder), new_scratch_path(spark, "load")
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return sheet rows without a valid measurement so that field crews can correct them."""
    return ingest.store_rejected_rows(
        inputs.sheet_rows(spark, folder), new_scratch_path(spark, "load")
    )


def parse_survey_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalised string and parsed value for each distinct manually entered date."""
    return sheets.parse_survey_dates(inputs.sheet_rows(spark, folder))
