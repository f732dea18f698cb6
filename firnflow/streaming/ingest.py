"""Streaming ingestion of workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firnflow.plans.ingest import PARTITION_COLUMNS, load_decoded, get_workbook_schemas
from firnflow.scale.concurrent import run_concurrently
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.append_table import AppendTable
from firnflow.sources.folders import WorkbookFolders
from firnflow.streaming.job import StreamJob


def build_workbook_ingest_job(
    spark: SparkSession,
    source_folders: WorkbookFolders,
    folder: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int = 1_000,
) -> StreamJob:
    """Build a job that appends each non-empty workbook exactly once to the tables from ``get_ingested_tables``.

    The job's output table is the ledger. It is written last, so a file in the ledger is also in the other tables. File
    names are never reprocessed; use ``WorkbookMirror`` to track files that are overwritten, deleted or restored.
    """
    tables = get_ingested_tables(spark, folder, settings)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        loaded = load_decoded(batch, settings).tables
        writes = {
            name: partial(tables[name].append, rows, batch_id)
            for name, rows in loaded._asdict().items()
        }
        write_ledger = writes.pop("ledger")
        run_concurrently(spark, writes)
        write_ledger()

    stream = source_folders.watch(
        spark, f"{folder}/deliveries", files_per_batch, settings
    )
    return StreamJob(
        stream, folder, tables["ledger"], ingest_batch, knows_its_end=False
    )


def get_ingested_tables(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> dict[str, AppendTable]:
    """Return the ingest job's tables, keyed by their field names in ``WorkbookTables``."""
    return {
        name: AppendTable(
            spark, f"{folder}/{name}", schema, PARTITION_COLUMNS.get(name, ())
        )
        for name, schema in get_workbook_schemas(spark, settings).items()
    }
