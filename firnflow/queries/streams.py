"""Queries that run each streaming job to completion by replaying the stored tables in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from firnflow.queries import inputs
from firnflow.scale.workspace import new_scratch_path
from firnflow.sources.tables import read_table
from firnflow.streaming import alerts, ingest, monitors, tracks
from firnflow.streaming.inputs import REPLAY_BATCHES, replay_table


def _replay_as_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return replay_table(
        read_table(spark, folder, name), new_scratch_path(spark, name), name
    )


def _run_track_revision_stream(
    spark: SparkSession, folder: str, result: str
) -> DataFrame:
    output_path = new_scratch_path(spark, "stream")
    n_fixes = inputs.fixes(spark, folder).count()
    tracks.track_revisions(
        _replay_as_stream(spark, folder, "fixes"),
        output_path,
        results=[result],
        expected_fixes=n_fixes,
    ).catch_up()
    return tracks.read_result_as_of(spark, output_path, result)


def stream_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each workbook exactly once as it arrives and return the ingestion ledger."""
    files_per_batch = max(
        1, math.ceil(read_table(spark, folder, "workbooks").count() / REPLAY_BATCHES)
    )
    source_folders = inputs.workbook_folders(spark, folder)
    output_path = new_scratch_path(spark, "stream")
    return (
        ingest.build_workbook_ingest_job(
            spark, source_folders, output_path, files_per_batch=files_per_batch
        )
        .catch_up()
        .drop("digest")
    )


def stream_campaign_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts per survey, ignoring duplicate deliveries of sheet rows."""
    sheet_rows = _replay_as_stream(spark, folder, "sheet_rows")
    return monitors.campaign_progress(
        sheet_rows, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_last_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stake's latest position, updated as fixes arrive."""
    return monitors.last_positions(
        _replay_as_stream(spark, folder, "fixes"), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly fix counts and the lag between measurement and arrival."""
    return monitors.arrival_lag(
        _replay_as_stream(spark, folder, "fixes"), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_field_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fieldwork sessions for each glacier. Late fixes may extend or merge sessions."""
    return monitors.field_sessions(
        _replay_as_stream(spark, folder, "fixes"), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_clean_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned fixes. Late fixes may revise earlier keep/drop decisions."""
    fixes = _replay_as_stream(spark, folder, "fixes")
    output_path = new_scratch_path(spark, "stream")
    n_fixes = inputs.fixes(spark, folder).count()
    return tracks.clean_trajectories(
        fixes, output_path, results=[tracks.KEPT_FIXES], expected_fixes=n_fixes
    ).catch_up()


def stream_trajectory_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the issue log of dropped fixes and single-fix tracks. Late fixes may add or retract issues."""
    return _run_track_revision_stream(spark, folder, tracks.ISSUES)


def stream_displacement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segments between cleaned fixes. Late fixes may split, merge or update segments."""
    return _run_track_revision_stream(spark, folder, tracks.SEGMENTS)


def stream_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each new fix with its stake's forecast and flag large errors as alerts."""
    new_fixes = _replay_as_stream(spark, folder, "holdout_fixes")
    return alerts.forecast_errors(
        new_fixes, inputs.fixes(spark, folder), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_refound_stakes(spark: SparkSession, folder: str) -> DataFrame:
    """Join lost-stake reports to later fixes of the same stake."""
    notes = _replay_as_stream(spark, folder, "visit_notes")
    fixes = _replay_as_stream(spark, folder, "fixes")
    return alerts.refound_stakes(
        notes, fixes, new_scratch_path(spark, "stream")
    ).catch_up()
