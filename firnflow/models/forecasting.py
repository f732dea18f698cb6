"""Seasonal forecasting and search radius calibration for the baseline forecast.

Both are fitted only on historical trials from ``build_backtest_trials``. Hold-out coordinates are used only
for evaluation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.dates import days_between
from firnflow.functions.numeric import planar_length
from firnflow.functions.tracks import axis_rate
from firnflow.models.seasons import (
    effective_days,
    fit_seasonal_cycle,
    horizon_integrals,
)
from firnflow.models.trials import build_backtest_trials, build_holdout_trials
from firnflow.operators.forecast import extrapolate_coordinate
from firnflow.operators.validation import (
    build_holdout_pairs,
    horizon_class,
    forecast_error,
    forecast_error_distance,
)
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

_RADIUS_FLOOR_M = 0.1
_RADIUS_DISPLACEMENT_FRACTION = 0.05
_FACTOR_BINS_PER_DOUBLING = 64
_DEFAULT_RADIUS_FACTOR = 2.0


def learned_forecast(
    histories: DataFrame, holdout: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each scorable stake from its recent velocity and the seasonal cycle, and include the baseline error."""
    histories = checkpoint_rows(
        histories.select("stake_id", "track", "last_fix", "vx", "vy")
    )
    adjusted_days = effective_days(
        horizon_integrals(), fit_seasonal_cycle(histories, settings)
    )
    predicted = {
        axis: F.col(f"start_{axis}") + F.col(f"pace_{axis}") * adjusted_days
        for axis in "xy"
    }
    return build_holdout_trials(
        build_holdout_pairs(histories, holdout), settings
    ).select(
        "stake_id",
        F.col("observed.fix_date").alias("obs_date"),
        forecast_error_distance().alias("baseline_err_m"),
        *(predicted[axis].alias(f"{axis}_pred") for axis in "xy"),
        planar_length(
            *(predicted[axis] - F.col("observed")[axis] for axis in "xy")
        ).alias("err_dist_m"),
    )


def _baseline_velocity(axis: str) -> Column:
    return axis_rate(F.col("first"), F.col("recent")[0], axis)


def _estimate_uncertainty() -> Column:
    """Estimate baseline uncertainty from the distance to a robust forecast plus a fraction of the displacement."""
    forecast_diffs = (
        extrapolate_coordinate(
            F.col("last_fix"), axis, _baseline_velocity(axis), "observed.fix_date"
        )
        - (F.col(f"start_{axis}") + F.col(f"pace_{axis}") * F.col("days"))
        for axis in "xy"
    )
    displacement = planar_length("pace_x", "pace_y") * F.col("days")
    return (
        planar_length(*forecast_diffs)
        + _RADIUS_DISPLACEMENT_FRACTION * displacement
        + _RADIUS_FLOOR_M
    )


def fit_radius_factors(
    tracks: DataFrame, settings: Settings = DEFAULTS, coverage: float = 0.9
) -> dict[str, float]:
    """Return the uncertainty multiplier that achieves the target coverage of backtest errors, per horizon class.

    Multipliers are counted in logarithmic bins about 1% wide. The counts merge exactly, and the range of a double
    bounds the number of bins.
    """
    error = planar_length(
        *(forecast_error(axis, _baseline_velocity(axis)) for axis in "xy")
    )
    factor_bin = F.ceil(
        F.log2(F.greatest(error / _estimate_uncertainty(), F.lit(0.01)))
        * _FACTOR_BINS_PER_DOUBLING
    )
    horizon_window = Window.partitionBy("horizon")
    cdf = F.sum("count").over(horizon_window.orderBy("step")) / F.sum("count").over(
        horizon_window
    )
    quantile_bins = (
        build_backtest_trials(tracks, settings)
        .groupBy(
            horizon_class(F.col("days")).alias("horizon"), factor_bin.alias("step")
        )
        .count()
        .withColumn("covered", cdf)
        .filter(F.col("covered") >= coverage)
        .groupBy("horizon")
        .agg(F.min("step"))
    )
    return {
        horizon: 2.0 ** (bin_idx / _FACTOR_BINS_PER_DOUBLING)
        for horizon, bin_idx in quantile_bins.collect()
    }


def search_radius(
    histories: DataFrame,
    holdout: DataFrame,
    settings: Settings = DEFAULTS,
    coverage: float = 0.9,
) -> DataFrame:
    """Return a search radius around each scorable stake's baseline forecast and whether it covers the observation."""
    histories = checkpoint_rows(
        histories.select("stake_id", "track", "last_fix", "vx", "vy")
    )
    factor = F.lit(_DEFAULT_RADIUS_FACTOR)
    for horizon, fitted_factor in fit_radius_factors(
        histories, settings, coverage
    ).items():
        factor = F.when(
            horizon_class(F.col("days")) == horizon, fitted_factor
        ).otherwise(factor)
    return (
        build_holdout_trials(build_holdout_pairs(histories, holdout), settings)
        .select(
            "stake_id",
            days_between("last_fix.fix_date", "observed.fix_date").alias(
                "delta_t_days"
            ),
            forecast_error_distance().alias("err_dist_m"),
            (factor * _estimate_uncertainty()).alias("radius_m"),
        )
        .withColumn("covered", F.col("err_dist_m") <= F.col("radius_m"))
    )
