"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators.cleaning import Cleaning
from firnflow.operators.forecast import with_status
from firnflow.operators.validation import build_holdout_pairs
from firnflow.scale.crowding import ensure_min_parallelism
from firnflow.scale.workspace import new_scratch_path
from firnflow.sources.folders import WorkbookFolders, unpack_workbooks
from firnflow.sources.tables import read_table


def fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw historical fixes."""
    return read_table(spark, folder, "fixes")


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fixes for the holdout season."""
    return read_table(spark, folder, "holdout_fixes")


def notes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the visit log."""
    return read_table(spark, folder, "visit_notes")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw field sheet rows, with all cells as strings."""
    return ensure_min_parallelism(read_table(spark, folder, "sheet_rows"))


def workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table containing the field workbook files."""
    return ensure_min_parallelism(read_table(spark, folder, "workbooks"))


def workbook_folders(spark: SparkSession, folder: str) -> WorkbookFolders:
    """Unpack the workbooks to a scratch path, using the folder layout delivered by field crews."""
    return unpack_workbooks(
        workbooks(spark, folder), new_scratch_path(spark, "workbooks")
    )


def cleaning(spark: SparkSession, folder: str) -> Cleaning:
    """Create the cleaning operator for the historical fixes."""
    return Cleaning(fixes(spark, folder))


def tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stake's cleaned track."""
    return cleaning(spark, folder).tracks()


def histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stake's cleaned track and a summary of its raw fixes."""
    return cleaning(spark, folder).histories()


def stakes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stake's history and prediction status."""
    return with_status(histories(spark, folder), notes(spark, folder))


def load_holdout_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history and first holdout observation of each stake eligible for validation."""
    return build_holdout_pairs(histories(spark, folder), holdout(spark, folder))
