"""Build historical training examples with the same features used at prediction time.

A *trial* contains the points ``first``, ``recent`` (the latest kept fixes, newest first), ``last_fix`` (the origin
of the standard forecast) and ``observed`` (the target). To avoid leakage, a forecast may use only the target's date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.numeric import median_of_three, planar_length
from firnflow.functions.tracks import days_between_points, axis_rate
from firnflow.settings import Settings

_RECENT_FIXES = 7

# Expected distance of a valid fix from its extrapolated position: GPS noise plus a fraction of annual displacement.
_NOISE_M = 0.15
_DISPLACEMENT_FRACTION = 0.1


def _get_recent_points(track: Column, index: Column) -> Column:
    """Return the latest points up to ``index``, newest first, padding short tracks with their first point."""
    return F.array(
        *(track[F.greatest(index - lag, F.lit(0))] for lag in range(_RECENT_FIXES))
    )


def build_backtest_trials(tracks: DataFrame, settings: Settings) -> DataFrame:
    """Build one trial for each kept fix with enough preceding history to estimate a velocity."""
    track = F.col("track")

    def build_trial(index: Column) -> Column:
        return F.struct(
            track[0].alias("first"),
            _get_recent_points(track, index).alias("recent"),
            track[index + 1].alias("observed"),
        )

    origin_indices = F.sequence(F.lit(settings.min_segments), F.size(track) - 2)
    trials = tracks.filter(F.size(track) > settings.min_segments + 1).select(
        F.inline(F.transform(origin_indices, build_trial))
    )
    return _with_robust_estimates(
        trials.withColumn("last_fix", F.col("recent")[0]), settings
    )


def build_holdout_trials(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Build one trial for each row from ``build_holdout_pairs``, preserving the input columns."""
    track = F.col("track")
    return _with_robust_estimates(
        pairs.withColumns(
            {"first": track[0], "recent": _get_recent_points(track, F.size(track) - 1)}
        ),
        settings,
    )


def _with_robust_estimates(trials: DataFrame, settings: Settings) -> DataFrame:
    """Add velocity and start position estimates that follow recent changes but are robust to a single outlier.

    ``pace_x`` and ``pace_y`` are the median velocity over three intervals with no shared endpoints. ``start_x`` and
    ``start_y`` are the latest fix's position, corrected if it is more than twice ``tolerance`` from the median of
    itself and the extrapolations of the two previous fixes. ``days`` is the time from that fix to the observation.
    """
    recent = [F.col("recent")[lag] for lag in range(_RECENT_FIXES)]

    def estimate_velocity(axis: str) -> Column:
        latest_rate = axis_rate(recent[1], recent[0], axis)
        rates = (
            F.coalesce(axis_rate(recent[lag + 2], recent[lag], axis), latest_rate)
            for lag in (0, 1, 4)
        )
        return median_of_three(*rates)

    def estimate_correction(axis: str) -> Column:
        residuals = [
            fix[axis]
            + F.col(f"pace_{axis}") * days_between_points(fix, recent[0])
            - recent[0][axis]
            for fix in recent[1:3]
        ]
        return median_of_three(F.lit(0.0), *residuals)

    annual_displacement = planar_length("pace_x", "pace_y") * settings.days_per_year
    is_outlier = planar_length("dissent_x", "dissent_y") > 2 * F.col("tolerance")
    corrections = {
        axis: F.when(is_outlier, F.col(f"dissent_{axis}")).otherwise(0.0)
        for axis in "xy"
    }
    return (
        trials.withColumns({f"pace_{axis}": estimate_velocity(axis) for axis in "xy"})
        .withColumns(
            {
                "days": days_between_points(recent[0], F.col("observed")),
                "tolerance": _NOISE_M + _DISPLACEMENT_FRACTION * annual_displacement,
                **{f"dissent_{axis}": estimate_correction(axis) for axis in "xy"},
            }
        )
        .withColumns(
            {f"start_{axis}": recent[0][axis] + corrections[axis] for axis in "xy"}
        )
    )
