"""Flatten trajectories into tables of kept fixes, dropped fixes and displacement segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.labels import glacier_of
from firnflow.functions.numeric import format_nearest_decimal
from firnflow.functions.tracks import (
    days_between_points,
    speed_between,
    consecutive_pairs,
)
from firnflow.operators.verdicts import DUPLICATE_DATE, KEPT, OUTLIER
from firnflow.settings import DEFAULTS, Settings

ONLY_ONE_POINT = "ONLY_ONE_POINT"


def clean_trajectories(tracks: DataFrame) -> DataFrame:
    """Return one row per kept fix, numbered from 1 within its stake."""
    points = tracks.select("stake_id", F.posexplode("track").alias("position", "point"))
    seq = (F.col("position") + 1).cast("long").alias("seq")
    return points.select(
        "stake_id",
        seq,
        "point.fix_id",
        "point.fix_date",
        "point.x",
        "point.y",
        "point.z",
    )


def trajectory_issues(verdicts: DataFrame) -> DataFrame:
    """Return one row per dropped fix, with the reason, and one per stake that was measured only once."""
    is_only_row = F.col("is_only_row")
    verdict = F.col("verdict")
    details = (
        F.when(is_only_row, "single measurement")
        .when(verdict == DUPLICATE_DATE, "zero time difference")
        .otherwise(F.concat(format_nearest_decimal(F.col("speed"), 2), F.lit(" m/day")))
    )
    return verdicts.filter(is_only_row | (verdict != KEPT)).select(
        "stake_id",
        F.when(is_only_row, ONLY_ONE_POINT).otherwise(verdict).alias("issue_type"),
        F.col("fix_date").alias("date"),
        details.alias("details"),
    )


def extract_trajectory_issues(stake_summaries: DataFrame) -> DataFrame:
    """Build ``trajectory_issues`` from per-stake summaries that include the ``dropped`` points."""
    verdict = F.when(F.isnull("speed"), DUPLICATE_DATE).otherwise(OUTLIER)
    dropped_fixes = stake_summaries.select(
        "stake_id", F.inline("dropped"), F.lit(False).alias("is_only_row")
    )
    single_fix_stakes = stake_summaries.filter(F.col("n_points") == 1)
    single_fix_stakes = single_fix_stakes.select(
        "stake_id", "last_fix.fix_date", F.lit(True).alias("is_only_row")
    )
    return trajectory_issues(
        dropped_fixes.withColumn("verdict", verdict).unionByName(
            single_fix_stakes, allowMissingColumns=True
        )
    )


def get_consecutive_fix_pairs(tracks: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive kept fixes: ``stake_id`` and the points ``start`` and ``end``."""
    return tracks.select("stake_id", F.inline(consecutive_pairs(F.col("track"))))


def displacement_segments(
    tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute displacement and speed between consecutive kept fixes. Heights are reported but not validated."""
    start, end = F.col("start"), F.col("end")
    speed = speed_between(start, end)
    return get_consecutive_fix_pairs(tracks).select(
        "stake_id",
        glacier_of("stake_id", settings).alias("glacier"),
        start["fix_date"].alias("date_start"),
        end["fix_date"].alias("date_end"),
        days_between_points(start, end).cast("double").alias("dt_days"),
        *((end[axis] - start[axis]).alias(f"d{axis}") for axis in "xyz"),
        speed.alias("daily_segment_speed"),
        (speed * settings.days_per_year).alias("annualized_speed"),
    )
