"""Queries for stake trajectories and motion."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators import (
    monitoring,
    motion,
    raw_order,
    robust_slopes,
    simplify,
    trajectories,
)
from firnflow.operators.cleaning import Cleaning
from firnflow.queries import inputs
from firnflow.scale.workspace import new_scratch_path
from firnflow.sinks.trajectory_table import store_trajectories


def raw_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw fixes in survey order, with the displacement from the previous row."""
    return raw_order.raw_trajectories(inputs.fixes(spark, folder))


def last_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stake's latest raw fix, flagged as stale if it predates the most recent survey."""
    return raw_order.last_positions(inputs.fixes(spark, folder))


def clean_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fixes left after removing same-day duplicates and speed outliers."""
    return trajectories.clean_trajectories(inputs.tracks(spark, folder))


def bucketed_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fixes bucketed and sorted by stake, then clean them without a shuffle."""
    bucketed_fixes = store_trajectories(
        inputs.fixes(spark, folder), new_scratch_path(spark, "trajectories")
    )
    return trajectories.clean_trajectories(Cleaning(bucketed_fixes).tracks())


def displacement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the displacement and speed between consecutive cleaned fixes."""
    return trajectories.displacement_segments(inputs.tracks(spark, folder))


def stake_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stake's measurement history, net displacement, mean speed, velocity and outlier flag."""
    return motion.stake_summary(inputs.histories(spark, folder))


def stake_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stake's position, speed and direction."""
    return motion.stake_velocity(inputs.tracks(spark, folder))


def velocity_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return stake velocities. Short histories fall back to their only segment, then to the glacier median."""
    return motion.velocity_fallback(inputs.tracks(spark, folder))


def regression_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the least-squares velocity and RMS residual of each track."""
    return motion.regression_velocity(inputs.tracks(spark, folder))


def robust_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's median pairwise slope (Theil-Sen), which is robust to outliers that pass the speed filter."""
    return robust_slopes.robust_velocity(inputs.tracks(spark, folder))


def spot_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the velocity at each spot, combining the tracks of all stakes in its replacement chain."""
    chains = monitoring.replacement_chains(inputs.notes(spark, folder))
    return motion.spot_velocity(inputs.tracks(spark, folder), chains)


def simplify_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fixes needed to approximate each track within a 0.5 m tolerance."""
    return simplify.simplify_tracks(inputs.tracks(spark, folder))
