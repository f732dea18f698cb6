"""Ingest field data into stored tables, quarantining invalid rows and workbooks.

Each job overwrites its tables in the output folder, so ingestion is idempotent.
"""

import logging
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firnflow.operators import sheets
from firnflow.scale.concurrent import run_concurrently
from firnflow.scale.workspace import checkpoint_with_metrics
from firnflow.schemas import TABLE_SCHEMAS, empty_table
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.parquet_tables import replace_table
from firnflow.sources.workbooks import (
    IGNORED,
    NOT_OPENED,
    OK,
    RAW,
    UNUSABLE,
    VALIDATION,
    decode_workbooks,
    get_file_statuses,
)

logger = logging.getLogger(__name__)

EMPTY, NONE_USABLE = "empty", "none_usable"
PARTITION_COLUMNS = {
    "measurements": ("folder", "campaign"),
    "monitoring_log": ("folder",),
}

_ROW_LOCATION_COLUMNS = ("folder", "sheet_name", "row_index")
_MEASUREMENT_COLUMNS = (
    "stake_id",
    "date",
    "x",
    "y",
    "z",
    "glacier",
    "campaign",
    "phase",
    "source_order",
)


class WorkbookTables(NamedTuple):
    """The tables produced by loading workbooks. Field names match the stored table names.

    The ``ledger`` records each workbook's status, measurement count, rejected row count and content digest.
    """

    measurements: DataFrame
    monitoring_log: DataFrame
    quarantined_rows: DataFrame
    quarantined_workbooks: DataFrame
    ledger: DataFrame

    def writes(self, folder: str) -> dict[str, Callable[[], DataFrame]]:
        """Build one job per table that writes it to the folder and returns the stored table."""
        return {
            name: partial(
                replace_table, df, folder, name, PARTITION_COLUMNS.get(name, ())
            )
            for name, df in self._asdict().items()
        }


class Delivery(NamedTuple):
    """A batch of loaded workbooks: its tables, file counts by (folder, status), and total sheet row count."""

    tables: WorkbookTables
    verdicts: Counter[tuple[str, str]]
    n_rows: int

    def signal(self, folder: str) -> str:
        """Return a folder's load status: ``empty``, ``none_usable``, ``some_unusable`` or ``ok``."""
        has_unusable = any(
            self.verdicts[folder, status] for status in (*UNUSABLE, *NOT_OPENED)
        )
        if self.verdicts[folder, OK]:
            return "some_unusable" if has_unusable else "ok"
        return NONE_USABLE if has_unusable else EMPTY


def store_measurements(
    sheet_rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the measurements among raw sheet rows, separated by campaign, and warn of unreadable dates."""
    observation = Observation()
    cells = sheets.read_cells(sheet_rows, settings).observe(
        observation, _count_bad_dates().alias("n_bad_dates")
    )
    stored = replace_table(
        sheets.measurements(cells, settings), folder, "measurements", ["campaign"]
    )
    _warn_of_bad_dates(**observation.get)
    return stored


def store_monitoring_log(
    sheet_rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the visit log parsed from raw sheet rows. Coordinate and comment columns are optional."""
    cells = sheets.read_cells(sheet_rows, settings, sheets.OPTIONAL_LOG_COLUMNS)
    return replace_table(
        sheets.monitoring_log(cells, settings), folder, "monitoring_log"
    )


def store_rejected_rows(
    sheet_rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine the raw sheet rows that do not produce a valid measurement."""
    return replace_table(
        sheets.rejected_rows(sheets.read_cells(sheet_rows, settings)),
        folder,
        "quarantined_rows",
    )


def load_workbooks(files: DataFrame, settings: Settings = DEFAULTS) -> Delivery:
    """Decode each workbook and parse each cell once, logging warnings for invalid data. No tables are written yet.

    A file with any defect is rejected as a whole, including its valid sheets.

    Args:
        files: A DataFrame with ``file_path`` and ``file_bytes`` columns.
    """
    return load_decoded(decode_workbooks(files, settings), settings)


def load_decoded(decoded: DataFrame, settings: Settings = DEFAULTS) -> Delivery:
    """Like ``load_workbooks``, but take the output of ``decode_workbooks`` or of a folder source's ``decode``."""
    status_keys = {
        "_".join(key): key
        for key in product((RAW, VALIDATION), (OK, *UNUSABLE, *NOT_OPENED))
    }
    metric_name = F.when(F.isnull("sheet_name"), F.concat_ws("_", "folder", "verdict"))
    metrics = {name: F.count_if(metric_name == name) for name in status_keys} | {
        "n_rows": F.count("sheet_name")
    }
    records, counts = checkpoint_with_metrics(
        _parse_records(decoded, settings), n_bad_dates=_count_bad_dates(), **metrics
    )
    status_counts = Counter(
        {key: counts[name] for name, key in status_keys.items() if counts.get(name)}
    )
    delivery = Delivery(
        _split_into_tables(records, settings), status_counts, counts.get("n_rows", 0)
    )
    _warn_of_unusable_workbooks(delivery)
    _warn_of_bad_dates(counts.get("n_bad_dates", 0))
    return delivery


def get_workbook_schemas(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> dict[str, dict[str, str]]:
    """Return the schema of each table produced by ``load_workbooks``, without reading any data."""
    decoded = decode_workbooks(empty_table(spark, TABLE_SCHEMAS["workbooks"]), settings)
    tables = _split_into_tables(_parse_records(decoded, settings), settings)
    return {name: dict(df.dtypes) for name, df in tables._asdict().items()}


def ingest_workbooks(
    decoded: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> WorkbookTables:
    """Write the tables produced by ``load_decoded`` to the folder and return the stored tables."""
    return WorkbookTables(
        **run_concurrently(
            decoded.sparkSession, load_decoded(decoded, settings).tables.writes(folder)
        )
    )


def parse_file_path() -> dict[str, Column]:
    """Return column expressions that extract ``folder`` and ``source_file`` from ``file_path``."""
    return {
        "folder": F.substring_index("file_path", "/", 1),
        "source_file": F.substring_index("file_path", "/", -1),
    }


def _parse_records(decoded: DataFrame, settings: Settings) -> DataFrame:
    """Return the status record of each non-ignored workbook and the parsed sheet rows of the usable ones."""
    status = F.col("verdict")
    records = decoded.filter(
        (status == OK) | (F.isnull("sheet_name") & (status != IGNORED))
    )
    return sheets.parse_cells(records.withColumns(parse_file_path()), settings)


def _split_into_tables(records: DataFrame, settings: Settings) -> WorkbookTables:
    workbooks = get_file_statuses(records, "digest", "error")
    cells = records.filter(F.isnotnull("sheet_name"))
    row_flags = cells.select("file_path", F.isnull("reason").alias("is_measurement"))
    ledger = (
        workbooks.unionByName(row_flags, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.max("verdict").alias("verdict"),
            F.count_if("is_measurement").alias("n_measurements"),
            F.count_if(~F.col("is_measurement")).alias("n_rejected"),
            F.max("digest").alias("digest"),
        )
    )
    measurements = sheets.measurements(cells, settings, _ROW_LOCATION_COLUMNS)
    return WorkbookTables(
        measurements=measurements.select(
            "folder", "source_file", "sheet_name", "row_index", *_MEASUREMENT_COLUMNS
        ),
        monitoring_log=sheets.monitoring_log(cells, settings, _ROW_LOCATION_COLUMNS),
        quarantined_rows=sheets.rejected_rows(cells, ["folder"]),
        quarantined_workbooks=workbooks.filter(F.col("verdict") != OK).drop("digest"),
        ledger=ledger,
    )


def _count_bad_dates() -> Column:
    return F.count_if(F.col("reason") == sheets.BAD_DATE)


def _warn_of_unusable_workbooks(delivery: Delivery) -> None:
    for (folder, status), n_files in delivery.verdicts.items():
        if status != OK:
            logger.warning(
                "Quarantined in folder %s as %s: %d workbook(s)",
                folder,
                status,
                n_files,
            )
    for folder in (RAW, VALIDATION):
        if delivery.signal(folder) == NONE_USABLE:
            logger.warning(
                "No workbook in folder %s is usable: do sheet names and headers match the settings?",
                folder,
            )


def _warn_of_bad_dates(n_bad_dates: int = 0) -> None:
    if n_bad_dates:
        logger.warning(
            "%d rows have a position but an unreadable date, and give no measurement",
            n_bad_dates,
        )
