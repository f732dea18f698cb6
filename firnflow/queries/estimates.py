"""Queries using sketches, sampling and trained models. They are evaluated on accuracy, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.models import (
    forecasting,
    regimes,
    risk,
    smoothing,
    surface,
    survey_offsets,
)
from firnflow.operators import resurvey, sketches
from firnflow.queries import forecasts, inputs, tracks
from firnflow.scale.workspace import new_scratch_path
from firnflow.sinks.parquet_tables import replace_table


def _store_campaign_sketches(spark: SparkSession, folder: str) -> DataFrame:
    campaign_sketches = sketches.campaign_sketches(inputs.fixes(spark, folder))
    return replace_table(
        campaign_sketches, new_scratch_path(spark, "summaries"), "campaign_sketches"
    )


def _fit_survey_adjustment(
    spark: SparkSession, folder: str
) -> survey_offsets.SurveyAdjustment:
    return survey_offsets.adjust_surveys(
        inputs.cleaning(spark, folder).verdicts(carry=["source_file"])
    )


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of the holdout error."""
    return sketches.approx_error_quantiles(forecasts.validation_details(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate segment speed quantiles per glacier and year."""
    return sketches.approx_speed_quantiles(tracks.displacement_segments(spark, folder))


def approx_stake_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-campaign and cumulative distinct stake counts from stored sketches."""
    return sketches.approx_stake_counts(_store_campaign_sketches(spark, folder))


def approx_campaign_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of stakes shared by each pair of campaigns from stored sketches."""
    return sketches.approx_campaign_overlap(_store_campaign_sketches(spark, folder))


def resurvey_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic 10% sample of the predicted stakes, stratified by glacier and speed."""
    return resurvey.resurvey_sample(inputs.stakes(spark, folder))


def learned_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """A forecast from each stake's recent pace and the learned seasonal cycle, with its hold-out error."""
    return forecasting.learned_forecast(
        inputs.histories(spark, folder), inputs.holdout(spark, folder)
    )


def search_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the search radius around each forecast that contains the stake with 90% probability."""
    return forecasting.search_radius(
        inputs.histories(spark, folder), inputs.holdout(spark, folder)
    )


def flow_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Group moving stakes into six clusters by speed and direction."""
    return regimes.flow_regimes(inputs.tracks(spark, folder))


def loss_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each monitored stake's probability of going missing next season."""
    return risk.loss_risk(inputs.stakes(spark, folder), inputs.holdout(spark, folder))


def smooth_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate smoothed positions and time-varying velocities along each track, with uncertainties."""
    return smoothing.smooth_trajectories(inputs.tracks(spark, folder))


def velocity_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate a velocity field with uncertainty, on a 100 m grid that coarsens far from the stakes."""
    return surface.velocity_surface(inputs.tracks(spark, folder))


def survey_offset_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Correct every fix for the systematic offset of its survey file."""
    return _fit_survey_adjustment(spark, folder).fixes


def survey_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each survey file's offset and its standard error, to detect base station setup errors."""
    return _fit_survey_adjustment(spark, folder).files
