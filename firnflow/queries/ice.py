"""Queries for temporal and spatial ice flow analysis."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators import flow_field, ice_flow, spatial
from firnflow.queries import inputs


def glacier_speed_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summer and winter speeds by glacier and year."""
    return ice_flow.glacier_speed_by_season(inputs.tracks(spark, folder))


def speed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect speed spikes relative to each stake's trailing average."""
    return ice_flow.speed_changes(inputs.tracks(spark, folder))


def yearly_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each stake's position on 1 January of each year."""
    return ice_flow.yearly_positions(inputs.tracks(spark, folder))


def height_change_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual surface height change by glacier and height band."""
    return ice_flow.height_change_by_band(inputs.tracks(spark, folder))


def clipped_glacier_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each glacier's mean speed after sigma clipping outlier stakes."""
    return ice_flow.clipped_glacier_speed(inputs.tracks(spark, folder))


def velocity_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median velocity per cell of a 250 m grid."""
    return flow_field.velocity_grid(inputs.tracks(spark, folder))


def trace_flowlines(spark: SparkSession, folder: str) -> DataFrame:
    """Trace a flowline from each grid cell for up to 50 years and return its endpoint."""
    return flow_field.trace_flowlines(velocity_grid(spark, folder))


def neighbour_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate velocities for new stakes from their nearest neighbours with a known velocity."""
    return spatial.neighbour_velocity(inputs.tracks(spark, folder))


def strain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute strain rates between pairs of nearby stakes."""
    return spatial.strain_rates(inputs.tracks(spark, folder))


def stake_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of stakes, linking those at most 150 m apart."""
    return spatial.stake_networks(inputs.tracks(spark, folder))
