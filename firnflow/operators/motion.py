"""Displacement and velocity estimates for each stake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.labels import glacier_of
from firnflow.functions.numeric import planar_length, round_to
from firnflow.functions.tracks import (
    days_between_points,
    last_point,
    axis_rate,
    speed_between,
    consecutive_pairs,
)
from firnflow.scale.medians import aggregate_with_medians
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

# A fitted slope (m/day) or residual (m) below these thresholds is rounding noise and is reported as 0.
_SLOPE_RESOLUTION = 1e-8
_RESIDUAL_RESOLUTION = 0.005


def stake_velocity(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each stake's last kept position and its velocity, which is null if there are too few segments."""
    track = F.col("track")
    return tracks.select(
        "stake_id",
        glacier_of("stake_id", settings).alias("glacier"),
        "n_segments",
        last_point(track)["fix_date"].alias("last_kept_date"),
        last_point(track)["x"].alias("x"),
        last_point(track)["y"].alias("y"),
        "vx",
        "vy",
        (planar_length("vx", "vy") * settings.days_per_year).alias("speed_m_per_year"),
    )


def get_measured_velocities(
    tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``stake_velocity`` rows with a non-null velocity."""
    return stake_velocity(tracks.filter(F.isnotnull("vx")), settings)


def summary_columns(settings: Settings = DEFAULTS) -> list[Column]:
    """Build the ``stake_summary`` columns, except ``stake_id``, as expressions over a stake's history."""
    track = F.col("track")
    first, last = track[0], last_point(track)

    def null_if_no_segments(value: Column) -> Column:
        return F.when(F.col("n_segments") > 0, value)

    height_change = F.aggregate(
        consecutive_pairs(track),
        F.lit(0.0),
        lambda acc, pair: F.coalesce(acc + (pair.end.z - pair.start.z), acc),
    )
    net_speed = F.nullif(
        speed_between(first, last) * settings.days_per_year, F.lit(0.0)
    )
    return [
        glacier_of("stake_id", settings).alias("glacier"),
        F.col("n_points"),
        F.col("n_segments").alias("valid_segments"),
        first["fix_date"].alias("first_date"),
        F.when(F.col("n_points") > 1, F.col("last_fix.fix_date")).alias("last_date"),
        null_if_no_segments(days_between_points(first, last))
        .cast("long")
        .alias("dt_days"),
        null_if_no_segments(last["x"] - first["x"]).alias("total_dx_m"),
        null_if_no_segments(last["y"] - first["y"]).alias("total_dy_m"),
        null_if_no_segments(height_change).alias("total_dz_m"),
        round_to(net_speed, 2).alias("mean_speed_m_per_year"),
        F.col("vx").alias("historic_vx_m_per_day"),
        F.col("vy").alias("historic_vy_m_per_day"),
        F.col("has_outlier_value"),
    ]


def stake_summary(histories: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize each stake. Counts, dates and the outlier flag cover all its rows; the rest use its cleaned track.

    The mean speed is based on net displacement rather than path length, and is null when the net
    displacement is zero.
    """
    return histories.select("stake_id", *summary_columns(settings))


def velocity_fallback(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate each stake's velocity using the first available ``method``.

    ``GLOBAL`` uses the full history, ``LAST`` the latest segment of a short history, and ``GLACIER`` the median
    over the glacier's ``GLOBAL`` stakes. ``NONE`` means no estimate is available.
    """
    track = F.col("track")

    def estimate_velocity(axis: str) -> Column:
        last_segment_velocity = axis_rate(
            F.try_element_at(track, F.lit(-2)), last_point(track), axis
        )
        return F.coalesce(f"v{axis}", last_segment_velocity).alias(f"v{axis}")

    method = F.when(F.isnotnull("vx"), "GLOBAL").when(F.col("n_segments") > 0, "LAST")
    stakes = checkpoint_rows(
        tracks.select(
            "stake_id",
            glacier_of("stake_id", settings).alias("glacier"),
            method.alias("method"),
            estimate_velocity("x"),
            estimate_velocity("y"),
        )
    )
    glacier_medians = aggregate_with_medians(
        stakes.filter(
            (F.col("method") == "GLOBAL") & F.col("glacier").isNotNull()
        ).select("glacier", "vx", "vy"),
        ["glacier"],
        {"glacier_vx": "vx", "glacier_vy": "vy"},
        max_gathered=settings.crowded_rows,
    )
    # One row per configured glacier, so the broadcast does not grow with the data.
    return stakes.join(F.broadcast(glacier_medians), "glacier", "left").select(
        "stake_id",
        "glacier",
        F.coalesce(
            "method",
            F.when(F.col("glacier_vx").isNotNull(), "GLACIER").otherwise("NONE"),
        ).alias("method"),
        F.coalesce("vx", "glacier_vx").alias("vx"),
        F.coalesce("vy", "glacier_vy").alias("vy"),
    )


def regression_velocity(tracks: DataFrame) -> DataFrame:
    """Compute the least-squares velocity and RMS residual of each track with at least three fixes.

    Positions are detrended by subtracting the chord between the first and last fix. This keeps the values
    small, preserving millimetre precision on long tracks far from the coordinate origin.
    """
    track = F.col("track")
    first = F.col("first")
    fix = F.col("fix")
    chord_slopes = [
        axis_rate(track[0], last_point(track), axis).alias(f"chord_{axis}")
        for axis in "xy"
    ]
    detrended = (
        tracks.filter(F.size(track) >= 3)
        .select("stake_id", track[0].alias("first"), *chord_slopes, track)
        .withColumn("fix", F.explode(track))
        .withColumn("day", days_between_points(first, fix))
        .withColumns(
            {
                axis: fix[axis] - first[axis] - F.col(f"chord_{axis}") * F.col("day")
                for axis in "xy"
            }
        )
    )
    day_variance = F.var_pop("day")
    slopes = {axis: F.covar_pop(axis, "day") / day_variance for axis in "xy"}
    residual_variance = sum(
        F.var_pop(axis) - slope * slope * day_variance for axis, slope in slopes.items()
    )

    def snap_to_zero(value: Column, resolution: float) -> Column:
        return F.when(F.abs(value) < resolution, 0.0).otherwise(value)

    return detrended.groupBy("stake_id").agg(
        F.count("*").alias("n_kept"),
        *(
            snap_to_zero(
                F.max(f"chord_{axis}") + slopes[axis], _SLOPE_RESOLUTION
            ).alias(f"v{axis}")
            for axis in "xy"
        ),
        snap_to_zero(
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))), _RESIDUAL_RESOLUTION
        ).alias("residual_m"),
    )


def spot_velocity(
    tracks: DataFrame, chains: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute one velocity per location from the segments of all stakes in its replacement chain.

    ``spot_id`` is the root stake from ``replacement_chains``, or the stake's own id if it has no predecessor
    or its chain contains a cycle. The offset between a stake and its replacement is not ice motion and
    is excluded.
    """
    track = F.col("track")
    first, last = track[0], last_point(track)
    stakes = tracks.select(
        "stake_id",
        "n_segments",
        first["fix_date"].alias("first_date"),
        last["fix_date"].alias("last_date"),
        *((last[axis] - first[axis]).alias(f"d{axis}") for axis in "xy"),
    )
    total_days = F.when(
        F.sum("n_segments") >= settings.min_segments,
        F.sum(F.datediff("last_date", "first_date")),
    )
    return (
        stakes.join(chains.select("stake_id", "root_id"), "stake_id", "left")
        .groupBy(F.coalesce("root_id", "stake_id").alias("spot_id"))
        .agg(
            F.count("*").alias("n_stakes"),
            F.max(F.struct("last_date", "stake_id"))["stake_id"].alias(
                "latest_stake_id"
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_segments").alias("n_segments"),
            *((F.sum(f"d{axis}") / total_days).alias(f"v{axis}") for axis in "xy"),
        )
    )
