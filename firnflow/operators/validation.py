"""Score forecasts against hold-out observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.dates import days_between
from firnflow.functions.labels import glacier_group
from firnflow.functions.numeric import planar_length, root_mean_square
from firnflow.functions.tracks import (
    POINT_FIELDS,
    last_point,
    point,
    axis_rate,
    consecutive_pairs,
)
from firnflow.operators.forecast import PREDICTED, is_predicted, extrapolate_coordinate
from firnflow.scale.medians import aggregate_with_medians
from firnflow.scale.workspace import checkpoint_rows
from firnflow.schemas import require_columns
from firnflow.settings import DEFAULTS, Settings

VALIDATED = "validated"
ALL = "all"

SHORT_HORIZON_DAYS = 120
YEAR_HORIZON_DAYS = 400


def get_first_observations(holdout: DataFrame) -> DataFrame:
    """Return each stake's earliest hold-out fix, without cleaning, as the point struct ``observed``."""
    require_columns(holdout, ["stake_id", *POINT_FIELDS], "hold-out fixes")
    return holdout.groupBy("stake_id").agg(F.min(point()).alias("observed"))


def with_observations(stakes: DataFrame, holdout: DataFrame) -> DataFrame:
    """Left join ``observed`` on ``stake_id``. It is null for stakes missing from the hold-out."""
    return stakes.join(get_first_observations(holdout), "stake_id", "left")


def _validation_outcome() -> Column:
    return (
        F.when(F.isnull("last_fix"), "no_history")
        .when(F.isnull("observed"), "not_observed")
        .when(F.col("observed.fix_date") <= F.col("last_fix.fix_date"), "not_later")
        .when(F.isnull("vx"), "no_velocity")
        .otherwise(VALIDATED)
    )


def is_validated() -> Column:
    """Check whether a stake's velocity, ``last_fix`` and ``observed`` allow its forecast to be scored."""
    return _validation_outcome() == VALIDATED


def build_holdout_pairs(histories: DataFrame, holdout: DataFrame) -> DataFrame:
    """Join each history to its ``observed`` point and keep the rows that can be scored.

    The first observation is selected before its date is checked, so a stake is dropped if that date is
    on or before its last fix. Prediction status is ignored.
    """
    return histories.join(get_first_observations(holdout), "stake_id").filter(
        is_validated()
    )


def holdout_exclusions(histories: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return every stake in either input with its outcome: validated, or the reason it was excluded."""
    return histories.join(get_first_observations(holdout), "stake_id", "full").select(
        "stake_id",
        F.col("last_fix.fix_date").alias("start_date"),
        F.col("observed.fix_date").alias("obs_date"),
        _validation_outcome().alias("outcome"),
    )


def forecast_error(axis: str, velocity: Column) -> Column:
    """Return predicted minus observed along one axis, extrapolating ``last_fix`` to the date of ``observed``."""
    observed = F.col("observed")
    return (
        extrapolate_coordinate(F.col("last_fix"), axis, velocity, observed["fix_date"])
        - observed[axis]
    )


def forecast_error_distance() -> Column:
    """Return the planar distance between the standard forecast and the observed position."""
    return planar_length(*(forecast_error(axis, F.col(f"v{axis}")) for axis in "xy"))


def validation_details(pairs: DataFrame) -> DataFrame:
    """Return the start, observation, forecast and error for each row of ``build_holdout_pairs``."""
    start = F.col("last_fix")
    observed = F.col("observed")
    velocities = {axis: F.col(f"v{axis}") for axis in "xy"}
    return pairs.select(
        "stake_id",
        start["fix_date"].alias("start_date"),
        observed["fix_date"].alias("obs_date"),
        days_between(start["fix_date"], observed["fix_date"]).alias("delta_t_days"),
        *(start[axis].alias(f"{axis}_start") for axis in "xy"),
        *(observed[axis].alias(f"{axis}_obs") for axis in "xy"),
        *(velocities[axis].alias(f"v{axis}_est") for axis in "xy"),
        *(
            extrapolate_coordinate(
                start, axis, velocities[axis], observed["fix_date"]
            ).alias(f"{axis}_pred")
            for axis in "xy"
        ),
    ).select(
        "*",
        (F.col("x_pred") - F.col("x_obs")).alias("err_x_m"),
        (F.col("y_pred") - F.col("y_obs")).alias("err_y_m"),
        planar_length("err_x_m", "err_y_m").alias("err_dist_m"),
    )


def compute_error_metrics(
    errors: DataFrame,
    group_keys: Sequence[str],
    settings: Settings,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the count, mean, RMS and exact median of ``err_dist_m`` per group, plus any ``extra_aggs``."""
    return aggregate_with_medians(
        errors,
        group_keys,
        {"median_err_dist_m": "err_dist_m"},
        F.count("err_dist_m").alias("n_stakes"),
        *extra_aggs,
        F.avg("err_dist_m").alias("mean_err_dist_m"),
        root_mean_square("err_dist_m").alias("rmse_dist_m"),
        max_gathered=settings.crowded_rows,
    )


def validation_summary(details: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise ``validation_details`` as one row of error metrics, or no rows if no stake was scored."""
    mean_abs_errors = (
        F.avg(F.abs(f"err_{axis}_m")).alias(f"mean_abs_err_{axis}_m") for axis in "xy"
    )
    return compute_error_metrics(
        details.select("err_x_m", "err_y_m", "err_dist_m"),
        [],
        settings,
        *mean_abs_errors,
    )


def validation_breakdown(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute error and bias by glacier and status, with ``all`` for subtotals. ``pairs`` must include a status."""
    status = F.when(is_predicted(), PREDICTED).otherwise(
        F.col("prediction_status_detail")
    )
    errors = pairs.select(
        glacier_group(settings),
        status.alias("status"),
        *(
            forecast_error(axis, F.col(f"v{axis}")).alias(f"err_{axis}_m")
            for axis in "xy"
        ),
    ).withColumn("err_dist_m", planar_length("err_x_m", "err_y_m"))
    for dimension in ("glacier", "status"):
        errors = errors.withColumn(dimension, F.explode(F.array(dimension, F.lit(ALL))))
    biases = (F.avg(f"err_{axis}_m").alias(f"bias_{axis}_m") for axis in "xy")
    return compute_error_metrics(
        errors, ["glacier", "status"], settings, *biases
    ).select(
        "glacier",
        "status",
        "n_stakes",
        "bias_x_m",
        "bias_y_m",
        "median_err_dist_m",
        "rmse_dist_m",
    )


def worst_forecasts(
    details: DataFrame, settings: Settings = DEFAULTS, top_n: int = 20
) -> DataFrame:
    """Return each glacier's ``top_n`` largest forecast errors and their share of its total squared error."""
    errors = checkpoint_rows(
        details.select(glacier_group(settings), "stake_id", "err_dist_m")
    )
    squared_error = F.pow("err_dist_m", 2.0)
    totals = errors.groupBy("glacier").agg(F.sum(squared_error).alias("total"))
    # Spark applies the rank limit before the shuffle. The broadcast is small: one total per configured glacier.
    rank = F.row_number().over(
        Window.partitionBy("glacier").orderBy(F.desc("err_dist_m"), "stake_id")
    )
    return (
        errors.withColumn("position", rank)
        .filter(F.col("position") <= top_n)
        .join(F.broadcast(totals), "glacier")
        .select(
            "glacier",
            "position",
            "stake_id",
            "err_dist_m",
            F.try_divide(squared_error, "total").alias("squared_error_share"),
        )
    )


def forecast_model_comparison(
    pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the accuracy of four velocity estimators on the same stakes, start points and observations."""
    track = F.col("track")

    def segment_mean(axis: str) -> Column:
        total = F.aggregate(
            consecutive_pairs(track),
            F.lit(0.0),
            lambda acc, segment: acc + axis_rate(segment.start, segment.end, axis),
        )
        return total / (F.size(track) - 1)

    estimators = {
        "whole_history": lambda axis: axis_rate(track[0], last_point(track), axis),
        "last_segment": lambda axis: axis_rate(
            F.element_at(track, -2), last_point(track), axis
        ),
        "segment_mean": segment_mean,
        "stationary": lambda axis: F.lit(0.0),
    }
    method_errors = [
        F.struct(
            F.lit(name).alias("method"),
            planar_length(
                *(forecast_error(axis, estimator(axis)) for axis in "xy")
            ).alias("err_dist_m"),
        )
        for name, estimator in estimators.items()
    ]
    return compute_error_metrics(
        pairs.select(F.inline(F.array(*method_errors))), ["method"], settings
    ).select(
        "method", "n_stakes", "mean_err_dist_m", "median_err_dist_m", "rmse_dist_m"
    )


def horizon_class(days: Column) -> Column:
    """Classify a forecast horizon as ``short`` (within a field season), ``year`` (up to the next) or ``long``."""
    return (
        F.when(days <= SHORT_HORIZON_DAYS, "short")
        .when(days <= YEAR_HORIZON_DAYS, "year")
        .otherwise("long")
    )


def rolling_backtest(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Predict each kept fix from the preceding fixes, and summarise the errors by year and horizon."""
    track = F.col("track")
    backtest_cases = (
        tracks.filter(F.size(track) > settings.min_segments + 1)
        .select(
            track[0].alias("first"),
            F.slice(track, settings.min_segments + 1, F.size(track)).alias("later"),
        )
        .select(
            "first",
            F.inline(consecutive_pairs(F.col("later"))).alias("last_fix", "observed"),
        )
    )
    errors = backtest_cases.select(
        F.year("observed.fix_date").alias("obs_year"),
        horizon_class(days_between("last_fix.fix_date", "observed.fix_date")).alias(
            "horizon"
        ),
        planar_length(
            *(
                forecast_error(axis, axis_rate(F.col("first"), F.col("last_fix"), axis))
                for axis in "xy"
            )
        ).alias("err_dist_m"),
    )
    return compute_error_metrics(errors, ["obs_year", "horizon"], settings).select(
        "obs_year",
        "horizon",
        F.col("n_stakes").alias("n_forecasts"),
        F.col("mean_err_dist_m").alias("mean_err_m"),
        F.col("median_err_dist_m").alias("median_err_m"),
        F.col("rmse_dist_m").alias("rmse_m"),
    )
