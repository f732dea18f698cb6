"""End-to-end pipeline from fixes to displacements, issues, summaries, forecasts, validation metrics and map layers.

A run publishes all its outputs atomically as a new snapshot in the output folder. Until it completes, readers see the
previous snapshot, complete and unchanged. An interrupted run can safely be restarted.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.functions.numeric import root_mean_square, round_to
from firnflow.operators import (
    coverage,
    forecast,
    layers,
    motion,
    trajectories,
    validation,
)
from firnflow.operators.cleaning import FIX_COLUMNS, Cleaning, ClusteredFixes
from firnflow.operators.verdicts import OUTLIER
from firnflow.plans.ingest import EMPTY, Delivery, load_decoded
from firnflow.scale.concurrent import run_concurrently
from firnflow.scale.workspace import checkpoint_rows, staged_and_measured
from firnflow.schemas import require_columns
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks import csv_tables
from firnflow.sinks.editions import SnapshotStore
from firnflow.sinks.map_layers import (
    LAYER_GEOMETRY_TYPES,
    build_layer_writers,
    read_layer,
)
from firnflow.sinks.parquet_tables import read_partitions, replace_table
from firnflow.sources.folders import WorkbookFolders
from firnflow.sources.row_files import RowFolders
from firnflow.sources.workbooks import OK, RAW, VALIDATION

logger = logging.getLogger(__name__)

REPORT = "run_report"
REFUSED_WORKBOOKS = "refused_workbooks"

_PUBLISHED_FIELDS = ("fix_date", "x", "y", "z")
_REFUSED_SCHEMA = {
    "file_path": "string",
    "verdict": "string",
    "missing": "array<string>",
    "error": "string",
}
_REPORT_SCHEMA = {
    "n_stakes": "bigint",
    "recent_campaigns": "array<string>",
    **dict.fromkeys(
        ["n_recent_stakes", "n_single_point", "n_outlier_stakes"], "bigint"
    ),
    **dict.fromkeys(["n_segments", "n_predicted", "n_validated"], "bigint"),
    "rmse_dist_m": "double",
}


class DeliveryRejectedError(RuntimeError):
    """Raised when a delivery has no usable history, as publishing it would replace all results with empty ones."""


class Analysis(NamedTuple):
    """Intermediate results shared by all outputs, to avoid rescanning the fixes.

    ``stakes`` holds the per-stake records with their status and holdout observation. It is a Parquet table on shared
    storage, so each output benefits from column pruning. Its tracks omit ``fix_id``, which no output includes.
    """

    stakes: DataFrame
    issues: DataFrame
    counts: DataFrame


def survey_run(
    spark: SparkSession,
    folders: WorkbookFolders | RowFolders,
    output: str,
    settings: Settings = DEFAULTS,
    validate: bool = True,
    on_published: Callable[[str], None] | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Load folders of workbooks and pass them to ``publish_delivery``. The target date comes from the settings."""
    folders = folders if validate else replace(folders, validation=None)
    delivery = load_decoded(folders.decode(spark, settings), settings)
    if validate and delivery.signal(VALIDATION) == EMPTY:
        logger.warning(
            "No workbook in the validation folder %s: going on without validation",
            folders.validation,
        )
    return publish_delivery(delivery, output, settings, on_published, allow_empty)


def publish_delivery(
    delivery: Delivery,
    output: str,
    settings: Settings = DEFAULTS,
    on_published: Callable[[str], None] | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Publish a delivery's tables, including the quarantine tables, alongside its ``archive_run`` outputs.

    Fixes with the same date are ordered by survey, file, sheet and row.

    Raises:
        DeliveryRejectedError: If the history has no usable workbook and ``allow_empty`` is false. The current
            snapshot is left in place, and ``refused_workbooks`` reports why each file was rejected.
    """
    tables = delivery.tables
    if not (allow_empty or delivery.verdicts[RAW, OK]):
        with _get_rejected_deliveries(
            tables.ledger.sparkSession, output
        ).drafting() as rejection_path:
            tables.quarantined_workbooks.write.parquet(rejection_path)
        summary = ", ".join(
            f"{n} {status}"
            for (folder, status), n in delivery.verdicts.items()
            if folder == RAW
        )
        raise DeliveryRejectedError(
            f"Nothing was published: the history has no usable workbook ({summary or 'no files'}). See {rejection_path}"
        )

    if delivery.n_rows <= settings.crowded_rows:
        settings = replace(settings, crowded_stakes=())
    is_order_null = F.isnull("source_order").alias("lacks_order")
    sort_key = F.struct(
        is_order_null, "source_order", "source_file", "sheet_name", "row_index"
    )
    fixes = tables.measurements.withColumn("fix_id", sort_key).withColumnRenamed(
        "date", "fix_date"
    )
    in_raw = F.col("folder") == RAW
    in_validation = F.col("folder") == VALIDATION
    analysis = analyse(
        fixes.filter(in_raw),
        tables.monitoring_log.filter(in_raw),
        fixes.filter(in_validation),
        settings,
    )
    return publish(analysis, output, settings, on_published, tables.writes)


def refused_workbooks(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest delivery's files and their rejection reasons, or no rows if it was not rejected."""
    rejections = _get_rejected_deliveries(spark, output)
    latest = rejections.current()
    return read_partitions(
        spark, rejections.folder, [latest.path] if latest else [], _REFUSED_SCHEMA
    )


def archive_run(
    fixes: DataFrame | ClusteredFixes,
    notes: DataFrame | None,
    holdout: DataFrame | None,
    output: str,
    settings: Settings = DEFAULTS,
    validate: bool = True,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Publish the seven CSV tables and the map layers, and return the one-row run report.

    Args:
        fixes: The history of uncleaned fixes.
        notes: Optional visit log.
        holdout: Optional later fixes to validate the forecasts against.
        output: Root folder for the snapshots.
        settings: Supplies the target date and the speed limit.
        validate: If false, the validation tables are empty and the validation layer is omitted.
        on_published: Called with each output's name after it is written, before it is visible to readers.

    Raises:
        MissingColumnError: If an input is missing a required column. Raised before anything is written.
    """
    return publish(
        analyse(fixes, notes, holdout if validate else None, settings),
        output,
        settings,
        on_published,
    )


def analyse(
    fixes: DataFrame | ClusteredFixes,
    notes: DataFrame | None,
    holdout: DataFrame | None,
    settings: Settings,
) -> Analysis:
    """Clean the fixes once and materialize the intermediate results that the outputs need."""
    require_columns(fixes, [*FIX_COLUMNS, "source_file"], "fixes")
    cleaning = Cleaning(fixes.select(*FIX_COLUMNS, "source_file"), settings)
    stake_records = forecast.with_lost_order(cleaning.dossiers(), notes, settings)
    stake_records = validation.with_observations(
        stake_records, cleaning.fixes.limit(0) if holdout is None else holdout
    )
    stake_records = stake_records.withColumn(
        "track", F.transform("track", lambda fix: fix.dropFields("fix_id"))
    )
    stake_records, metrics = staged_and_measured(
        stake_records, "dossiers", newest_order=F.max(F.array_max("surveys"))
    )
    stakes = forecast.assign_status(
        stake_records.withColumn(
            "newest_order", F.lit(metrics.get("newest_order")).cast("long")
        )
    )

    issues = trajectories.extract_trajectory_issues(stake_records)
    counts = stake_records.select("stake_id", "counts").dropna()
    if cleaning.crowded is not None:
        issues = issues.union(
            checkpoint_rows(trajectories.trajectory_issues(cleaning.crowded_verdicts()))
        )
        counts = counts.union(
            checkpoint_rows(
                coverage.count_fixes_by_campaign(cleaning.crowded, settings)
            )
        )
    return Analysis(stakes, issues, counts)


def publish(
    analysis: Analysis,
    output: str,
    settings: Settings,
    on_published: Callable[[str], None] | None = None,
    more_outputs: Callable[[str], Mapping[str, Callable[[], object]]] | None = None,
) -> DataFrame:
    """Write the tables, layers and report of an analysis concurrently as a new snapshot, and return the report.

    ``more_outputs`` takes the snapshot path and returns named jobs that write additional outputs to it.
    Small outputs are submitted first, so a run that is interrupted early leaves little orphaned data.
    """
    stakes = analysis.stakes
    spark = analysis.stakes.sparkSession
    forecasts = forecast.position_forecast(stakes, settings)
    details = validation.validation_details(stakes.filter(validation.is_validated()))
    small_tables = (
        (
            csv_tables.VALIDATION_SUMMARY,
            partial(validation.validation_summary, details, settings),
        ),
        (csv_tables.VALIDATION_DETAILS, lambda: details),
    )
    large_tables = (
        (
            csv_tables.DISPLACEMENTS,
            partial(
                trajectories.displacement_segments,
                _range_partition_tracks(stakes),
                settings,
            ),
        ),
        (
            csv_tables.CAMPAIGN_SUMMARY,
            partial(coverage.campaign_summary, analysis.counts),
        ),
        (csv_tables.STAKE_HISTORY, partial(motion.stake_summary, stakes, settings)),
        (csv_tables.PREDICTIONS, lambda: forecasts),
        (csv_tables.ISSUES, lambda: analysis.issues),
    )
    features = dict(reversed(map_layers(stakes, forecasts, details, settings).items()))

    def write_table(
        table: csv_tables.CsvTable, build_df: Callable[[], DataFrame], edition: str
    ) -> None:
        table.write(build_df(), edition)

    with SnapshotStore(spark, output).drafting() as snapshot_path:
        jobs = {
            REPORT: lambda: replace_table(
                _build_run_report(analysis, settings), snapshot_path, REPORT
            ),
            **{
                table.name: partial(write_table, table, build_df, snapshot_path)
                for table, build_df in small_tables
            },
            **build_layer_writers(
                features, snapshot_path, settings, wkt_from_vertices=True
            ),
            **{
                table.name: partial(write_table, table, build_df, snapshot_path)
                for table, build_df in large_tables
            },
            **(more_outputs(snapshot_path) if more_outputs else {}),
        }
        return run_concurrently(spark, jobs, on_published)[REPORT]


def map_layers(
    stakes: DataFrame,
    forecasts: DataFrame,
    details: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Build the four layers, keyed by name, from ``assign_status``, ``position_forecast`` and ``validation_details``."""
    features = (
        layers.historic_layer(stakes, settings),
        layers.prediction_layer(forecasts, settings, with_vertices=True),
        layers.unpredicted_layer(forecasts, settings, with_vertices=True),
        layers.validation_layer(details, settings, with_vertices=True),
    )
    return dict(zip(LAYER_GEOMETRY_TYPES, features))


def _range_partition_tracks(stakes: DataFrame) -> DataFrame:
    """Range-partition the tracks by stake ID, using one array per field to reduce shuffle size."""
    field_arrays = stakes.select(
        "stake_id", *(F.col("track")[name].alias(name) for name in _PUBLISHED_FIELDS)
    )
    return field_arrays.repartitionByRange("stake_id").select(
        "stake_id", F.arrays_zip(*_PUBLISHED_FIELDS).alias("track")
    )


def _get_rejected_deliveries(spark: SparkSession, output: str) -> SnapshotStore:
    """Return the store of deliveries rejected since the current snapshot. It starts empty for each new snapshot."""
    current = SnapshotStore(spark, output).current()
    return SnapshotStore(
        spark, f"{output}/{REFUSED_WORKBOOKS}/since-{current.number if current else 0}"
    )


def _build_run_report(analysis: Analysis, settings: Settings) -> DataFrame:
    """Compute three single-row aggregates in parallel and merge them into one report row."""
    error_distance = F.when(
        validation.is_validated(), validation.forecast_error_distance()
    )
    totals = analysis.stakes.agg(
        F.count("*").alias("n_stakes"),
        F.count_if(F.col("n_points") == 1).alias("n_single_point"),
        F.coalesce(F.sum("n_segments"), F.lit(0)).alias("n_segments"),
        F.count_if(forecast.is_predicted()).alias("n_predicted"),
        F.count(error_distance).alias("n_validated"),
        round_to(root_mean_square(error_distance), 4).alias("rmse_dist_m"),
    )
    outliers = analysis.issues.filter(F.col("issue_type") == OUTLIER)
    recent_coverage = coverage.recent_campaign_coverage(
        analysis.counts.select(F.map_keys("counts").alias("seen")), settings
    )
    summaries = (
        totals,
        outliers.agg(F.count_distinct("stake_id").alias("n_outlier_stakes")),
        recent_coverage.withColumnRenamed(
            "stakes_with_recent_campaigns", "n_recent_stakes"
        ),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return combined.agg(*(F.max(name).alias(name) for name in _REPORT_SCHEMA))


def describe_published_outputs(spark: SparkSession, edition: str | None) -> DataFrame:
    """Return each table's and layer's row count and earliest target date. Counts are zero without a snapshot."""
    outputs = {
        ("table", table.name): edition and table.read(spark, edition)
        for table in csv_tables.CSV_TABLES
    }
    outputs |= {
        ("layer", name): edition and read_layer(spark, edition, name)
        for name in LAYER_GEOMETRY_TYPES
    }

    def describe_output(kind: str, name: str, df: DataFrame | None) -> DataFrame:
        df = spark.range(0) if df is None else df
        target_date = (
            F.min("target_date")
            if "target_date" in df.columns
            else F.lit(None).cast("date")
        )
        return df.agg(
            F.lit(kind).alias("kind"),
            F.lit(name).alias("output_name"),
            F.count("*").alias("n_rows"),
            target_date.alias("target_date"),
        )

    return reduce(
        DataFrame.union,
        (describe_output(kind, name, df) for (kind, name), df in outputs.items()),
    )
