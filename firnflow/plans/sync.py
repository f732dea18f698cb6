"""Incrementally sync the ingested tables with folders in which workbooks are added, overwritten and deleted.

Changes are detected by comparing content digests with the ledger, never by modification time, and only changed files
are decoded. Affected files go into a write-ahead log before any table is modified, and the ledger is committed last.
After an interrupted update, the next one therefore reprocesses those files, even if their content has since reverted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.plans.ingest import (
    PARTITION_COLUMNS,
    WorkbookTables,
    parse_file_path,
    load_decoded,
    get_workbook_schemas,
)
from firnflow.scale.concurrent import run_concurrently
from firnflow.scale.workspace import checkpoint_with_count
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.append_table import AppendTable
from firnflow.sinks.keyed_table import KeyedTable
from firnflow.sources.folders import WorkbookFolders
from firnflow.sources.workbook_source import FILES_PER_TASK


class WorkbookMirror:
    """Maintains the ``ingest_workbooks`` tables in a folder, bucketed by file. Use the same settings for every update."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark, self._settings = spark, settings
        self._begun = AppendTable(
            spark, f"{folder}/begun_files", {"file_path": "string"}
        )
        self._tables = {
            name: KeyedTable(
                spark,
                f"{folder}/{name}",
                schema,
                "file_path" if "file_path" in schema else "source_file",
                settings.table_buckets,
                PARTITION_COLUMNS.get(name, ()),
            )
            for name, schema in get_workbook_schemas(spark, settings).items()
        }

    def tables(self) -> WorkbookTables:
        """Read the stored tables. After an update they match a full reload of the folders."""
        return WorkbookTables(
            **{name: table.read() for name, table in self._tables.items()}
        )

    def update(self, folders: WorkbookFolders) -> DataFrame:
        """Sync the tables and return one row for each workbook previously or currently in the folders.

        ``change`` is ``added``, ``withdrawn``, ``replaced`` or ``unchanged``. ``verdict`` is null for a deleted file.
        ``n_before`` and ``n_after`` count each file's stored measurements. Rows are deleted for files that are now
        unusable or cannot be opened; the latter are retried on every update.
        """
        ledger = self._tables["ledger"]
        committed_version = ledger.version()
        previous_ledger = ledger.read()
        uncommitted_files = (
            self._begun.read(after=committed_version or 0)
            .distinct()
            .withColumn("was_begun", F.lit(True))
        )
        files = (
            folders.fingerprints(self._spark)
            .join(
                previous_ledger.select("file_path", F.col("digest").alias("loaded")),
                "file_path",
                "full",
            )
            .join(uncommitted_files, "file_path", "full")
        )
        is_up_to_date = (F.col("digest") == F.col("loaded")) & F.isnull("was_begun")
        pending_files, n_pending = checkpoint_with_count(
            files.filter(~is_up_to_date.eqNullSafe(True))
        )
        if n_pending:
            self._reload(folders, pending_files, n_pending)
        return _diff_ledgers(previous_ledger, ledger.read())

    def _reload(
        self, folders: WorkbookFolders, pending_files: DataFrame, n_pending: int
    ) -> None:
        n_partitions = max(
            n_pending // FILES_PER_TASK, self._spark.sparkContext.defaultParallelism
        )
        existing_files = pending_files.filter(F.isnotnull("name")).repartition(
            n_partitions, "file_path"
        )
        tables = load_decoded(
            folders.decode_some(existing_files, self._settings), self._settings
        ).tables
        file_keys = pending_files.select("file_path").withColumns(parse_file_path())
        version = self._begun.append(pending_files)
        write_jobs = {
            name: partial(self._tables[name].replace, file_keys, df, version)
            for name, df in tables._asdict().items()
        }
        write_ledger = write_jobs.pop("ledger")
        run_concurrently(self._spark, write_jobs)
        write_ledger()


def _diff_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("verdict"), "withdrawn")
        .when(F.col("old.digest").eqNullSafe(F.col("digest")), "unchanged")
        .otherwise("replaced")
    )
    previous_entries = before.select(
        "file_path", F.struct("digest", "n_measurements").alias("old")
    )
    return previous_entries.join(after, "file_path", "full").select(
        "file_path",
        change_type.alias("change"),
        "verdict",
        F.coalesce("old.n_measurements", F.lit(0)).alias("n_before"),
        F.coalesce("n_measurements", F.lit(0)).alias("n_after"),
    )
