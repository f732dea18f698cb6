"""Queries that publish tables and map layers, individually or as end-to-end runs."""

import datetime as dt
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.operators import coverage, layers, motion, trajectories, validation
from firnflow.operators.cleaning import Cleaning
from firnflow.operators.forecast import position_forecast, waypoints
from firnflow.plans import survey
from firnflow.plans.ingest import load_decoded
from firnflow.queries import forecasts, inputs
from firnflow.scale.workspace import prepare_lookup, checkpoint_rows, new_scratch_path
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks import csv_tables
from firnflow.sinks.editions import get_current_snapshot
from firnflow.sinks.map_layers import (
    read_layer_catalog,
    publish_layers,
    read_geometries,
)
from firnflow.sinks.waypoints import write_waypoints
from firnflow.sources.folders import unpack_workbooks
from firnflow.sources.workbooks import OK, RAW, UNUSABLE, VALIDATION

_NEXT_SEASON = Settings(target_date=dt.date(2026, 12, 20))


class _SimulatedInterruptError(Exception):
    """Raised to simulate an interrupted run."""


def _simulate_interrupt(output_name: str) -> None:
    raise _SimulatedInterruptError(output_name)


def _publish_and_read_table(table: csv_tables.CsvTable, rows: DataFrame) -> DataFrame:
    output_path = new_scratch_path(rows.sparkSession, "outputs")
    table.write(rows, output_path)
    return table.read(rows.sparkSession, output_path)


def trajectory_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the log of dropped fixes and of stakes measured only once."""
    return _publish_and_read_table(
        csv_tables.ISSUES,
        trajectories.trajectory_issues(inputs.cleaning(spark, folder).verdicts()),
    )


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return measurement coverage by stake and campaign."""
    counts = checkpoint_rows(
        coverage.count_fixes_by_campaign(inputs.fixes(spark, folder))
    )
    return _publish_and_read_table(
        csv_tables.CAMPAIGN_SUMMARY, coverage.campaign_summary(counts)
    )


def export_displacements(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the cleaned segments, at fixed precision."""
    tracks = Cleaning(inputs.fixes(spark, folder), in_id_order=True).tracks()
    return _publish_and_read_table(
        csv_tables.DISPLACEMENTS, trajectories.displacement_segments(tracks)
    )


def export_stake_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the stake summaries, at fixed precision."""
    histories = Cleaning(inputs.fixes(spark, folder), in_id_order=True).histories()
    return _publish_and_read_table(
        csv_tables.STAKE_HISTORY, motion.stake_summary(histories)
    )


def export_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the forecast positions, at millimetre precision."""
    return _publish_and_read_table(
        csv_tables.PREDICTIONS,
        checkpoint_rows(forecasts.position_forecast(spark, folder)),
    )


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish per-stake and aggregate holdout errors, and return the per-stake errors."""
    details = checkpoint_rows(forecasts.validation_details(spark, folder))
    output_path = new_scratch_path(spark, "outputs")
    csv_tables.VALIDATION_DETAILS.write(details, output_path)
    csv_tables.VALIDATION_SUMMARY.write(
        validation.validation_summary(details), output_path
    )
    return csv_tables.VALIDATION_DETAILS.read(spark, output_path)


def historic_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build a line feature with summary attributes from each predicted stake's cleaned track."""
    return layers.historic_layer(inputs.stakes(spark, folder))


def prediction_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build line features from each stake's last position to its forecast position."""
    return layers.prediction_layer(forecasts.position_forecast(spark, folder))


def unpredicted_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build a point feature at each unpredicted stake's last position, with the reason it has no forecast."""
    return layers.unpredicted_layer(forecasts.position_forecast(spark, folder))


def validation_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build line features showing forecast errors, from the predicted to the observed position."""
    return layers.validation_layer(forecasts.validation_details(spark, folder))


def _publish_layer_edition(spark: SparkSession, folder: str) -> str:
    stakes = checkpoint_rows(
        validation.with_observations(
            inputs.stakes(spark, folder), inputs.holdout(spark, folder)
        )
    )
    details = validation.validation_details(stakes.filter(validation.is_validated()))
    features = survey.map_layers(stakes, position_forecast(stakes), details)
    return publish_layers(spark, features, new_scratch_path(spark, "outputs"))


def export_map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four layers as one dataset, then read it back and describe each feature."""
    return layers.describe_features(
        read_geometries(spark, _publish_layer_edition(spark, folder))
    )


def binary_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four layers, then read back each feature's well-known binary (WKB) and bounding box."""
    return layers.describe_binary_geometries(
        read_geometries(spark, _publish_layer_edition(spark, folder))
    )


def gis_layer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four layers as GeoParquet, and return the files' geospatial metadata."""
    return read_layer_catalog(spark, _publish_layer_edition(spark, folder))


def export_waypoints(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return latitude/longitude waypoints for locating each stake."""
    points = checkpoint_rows(waypoints(forecasts.position_forecast(spark, folder)))
    write_waypoints(points, new_scratch_path(spark, "outputs"))
    return points


def archive_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all tables and layers from the stored fixes, and return the run report."""
    fixes = inputs.fixes(spark, folder)
    notes = inputs.notes(spark, folder)
    holdout = inputs.holdout(spark, folder)
    return survey.archive_run(fixes, notes, holdout, new_scratch_path(spark, "outputs"))


def survey_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all tables and layers from the field workbooks, and return the run report."""
    workbooks = inputs.workbook_folders(spark, folder)
    output_path = new_scratch_path(spark, "outputs")
    return survey.survey_run(spark, workbooks, output_path, allow_empty=True)


def survey_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a restart, and describe the outputs visible to readers afterwards.

    A full run is published first. A second run, for the next season and without validation, is interrupted
    after its first output and then restarted. No output from the first or the interrupted run may remain.
    """
    workbooks = inputs.workbook_folders(spark, folder)
    output_path = new_scratch_path(spark, "outputs")
    run_survey = partial(
        survey.survey_run, spark, workbooks, output_path, allow_empty=True
    )
    run_survey()
    with suppress(_SimulatedInterruptError):
        run_survey(_NEXT_SEASON, validate=False, on_published=_simulate_interrupt)
    run_survey(_NEXT_SEASON, validate=False)
    return survey.describe_published_outputs(
        spark, get_current_snapshot(spark, output_path)
    )


def publish_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Exercise atomic publishing of two snapshots, and describe the visible outputs at each of four stages.

    The current season's run is interrupted after its first output, then rerun to completion. This is repeated
    for the next season, without validation. A new reader must see no data at stage 1, the first snapshot at
    stages 2 and 3, and the second snapshot at stage 4.
    """
    fixes = inputs.fixes(spark, folder)
    notes = inputs.notes(spark, folder)
    holdout = inputs.holdout(spark, folder)
    output_path = new_scratch_path(spark, "outputs")
    stages = []
    for settings, season_holdout in ((DEFAULTS, holdout), (_NEXT_SEASON, None)):
        analysis = survey.analyse(fixes, notes, season_holdout, settings)
        for on_published in (_simulate_interrupt, None):
            with suppress(_SimulatedInterruptError):
                survey.publish(analysis, output_path, settings, on_published)
            visible_outputs = survey.describe_published_outputs(
                spark, get_current_snapshot(spark, output_path)
            )
            stages.append(
                checkpoint_rows(
                    visible_outputs.select(F.lit(len(stages) + 1).alias("stage"), "*")
                )
            )
    return reduce(DataFrame.union, stages)


def delivery_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an invalid delivery, and report file status counts and publish results by delivery and folder.

    The first delivery contains all workbooks. The second targets the same output path with only the invalid ones.
    """
    all_workbooks = inputs.workbooks(spark, folder)
    output_path = new_scratch_path(spark, "outputs")
    history_table = csv_tables.STAKE_HISTORY
    file_statuses = (OK, *UNUSABLE)
    report_rows = []

    def submit_delivery(name: str, workbooks: DataFrame) -> DataFrame:
        delivery = load_decoded(
            unpack_workbooks(workbooks, new_scratch_path(spark, name)).decode(spark)
        )
        is_published = True
        try:
            survey.publish_delivery(delivery, output_path)
        except survey.DeliveryRejectedError:
            is_published = False
        n_stored = (
            history_table.read(spark, snapshot).count()
            if (snapshot := get_current_snapshot(spark, output_path))
            else 0
        )
        for role in (RAW, VALIDATION):
            counts = (delivery.verdicts[role, status] for status in file_statuses)
            report_rows.append(
                (name, role, *counts, delivery.signal(role), is_published, n_stored)
            )
        return delivery.tables.ledger

    valid_files = (
        submit_delivery("whole", all_workbooks)
        .filter(F.col("verdict") == OK)
        .select("file_path")
    )
    submit_delivery(
        "broken",
        all_workbooks.join(prepare_lookup(valid_files), "file_path", "left_anti"),
    )
    count_fields = ", ".join(f"n_{status} bigint" for status in file_statuses)
    schema = f"delivery string, folder string, {count_fields}, signal string, published boolean, n_stakes_stored bigint"
    return spark.createDataFrame(report_rows, schema)
