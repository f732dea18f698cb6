"""Determine which stakes are eligible for a forecast and predict their positions on a target date.

A forecast extrapolates from the stake's latest fix, even if cleaning rejects it, using the velocity of the
cleaned track. ``forecasts_from_rejected_fixes`` reports the forecasts affected by that choice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.dates import days_between
from firnflow.functions.numeric import planar_length
from firnflow.functions.projection import utm_to_lat_lon
from firnflow.functions.tracks import last_point, axis_rate
from firnflow.operators.monitoring import get_lost_reports
from firnflow.schemas import TABLE_SCHEMAS, require_columns
from firnflow.settings import DEFAULTS, Settings

PREDICTED = "predicted"
UNPREDICTED = "unpredicted"

# Reasons why a stake gets no forecast, in order of precedence.
LOST = "lost"
NOT_MONITORED = "not anymore monitored"
TOO_FEW_FIXES = "single measurement"


def with_status(
    histories: DataFrame, notes: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``prediction_status`` and ``prediction_status_detail`` to stake histories. The notes are optional.

    A stake is lost if its *first* lost report is no older than its latest fix, and no longer monitored if
    it missed the latest survey. Both rules compare survey orders, so neither applies when an order is null.
    """
    return assign_status(with_lost_order(histories, notes, settings))


def with_lost_order(
    stakes: DataFrame, notes: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``lost_order``, the survey order of each stake's first lost report, or null."""
    if notes is None:
        return stakes.withColumn("lost_order", F.lit(None).cast("long"))
    first_lost = (
        get_lost_reports(notes, settings)
        .groupBy("stake_id")
        .agg(F.min("source_order").alias("lost_order"))
    )
    return stakes.join(first_lost, "stake_id", "left")


def assign_status(stakes: DataFrame) -> DataFrame:
    """Add the ``with_status`` columns to histories that already have ``lost_order``."""
    reason = (
        F.when(F.col("lost_order") >= F.col("source_order"), LOST)
        .when(F.col("source_order") < F.col("newest_order"), NOT_MONITORED)
        .when(F.isnull("vx"), TOO_FEW_FIXES)
    )
    return stakes.withColumns(
        {
            "prediction_status": F.when(reason.isNull(), PREDICTED).otherwise(
                UNPREDICTED
            ),
            "prediction_status_detail": F.coalesce(reason, F.lit("")),
        }
    ).drop("lost_order")


def is_predicted() -> Column:
    """Return whether a stake's ``prediction_status`` makes it eligible for a forecast."""
    return F.col("prediction_status") == PREDICTED


def prediction_status(stakes: DataFrame) -> DataFrame:
    """Select the stake id and status columns from ``with_status`` output."""
    return stakes.select("stake_id", "prediction_status", "prediction_status_detail")


def extrapolate_coordinate(
    start: Column, axis: str, speed: Column, date: Column | str
) -> Column:
    """Linearly extrapolate one coordinate of the point ``start`` forward or backward to a date."""
    return start[axis] + speed * days_between(start["fix_date"], date)


def _extrapolate_to_target_date(start: Column, axis: str, settings: Settings) -> Column:
    return extrapolate_coordinate(
        start, axis, F.col(f"v{axis}"), F.lit(settings.target_date)
    )


def position_forecast(stakes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extrapolate ``with_status`` rows to the target date. Unpredicted stakes keep their velocity, with no forecast."""
    start = F.col("last_fix")
    target_date = F.lit(settings.target_date)
    predicted = {
        axis: F.when(is_predicted(), _extrapolate_to_target_date(start, axis, settings))
        for axis in "xy"
    }
    return stakes.select(
        "stake_id",
        start["fix_id"].alias("start_fix_id"),
        start["fix_date"].alias("date"),
        target_date.alias("target_date"),
        days_between(start["fix_date"], target_date).alias("delta_t_days"),
        *(start[axis].alias(axis) for axis in "xy"),
        *(predicted[axis].alias(f"{axis}_pred") for axis in "xy"),
        *((predicted[axis] - start[axis]).alias(f"delta_{axis}") for axis in "xy"),
        *(F.col(f"v{axis}").alias(f"v{axis}_est") for axis in "xy"),
        "prediction_status",
        "prediction_status_detail",
    )


def waypoints(forecasts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a waypoint per ``position_forecast`` row: the forecast position, falling back to the last known one.

    ``latitude`` and ``longitude`` are null for a point outside the coordinate system's grid.
    """

    def choose_value(forecast: Column | str, fallback: Column | str) -> Column:
        return F.nvl2("x_pred", forecast, fallback)

    points = forecasts.select(
        "stake_id",
        choose_value(F.lit("forecast"), F.lit("last_seen")).alias("kind"),
        choose_value("target_date", "date").alias("position_date"),
        *(choose_value(f"{axis}_pred", axis).alias(axis) for axis in "xy"),
    )
    lat_lon = utm_to_lat_lon(F.col("x"), F.col("y"), settings.crs)
    return points.withColumn("degrees", lat_lon).select(*points.columns, "degrees.*")


def compare_forecasts(
    old: DataFrame, new: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status change and new forecast for each stake in either of two ``with_status`` tables.

    ``shift_m`` is the distance between the old and new forecasts for the target date, if both exist.
    """
    status = F.when(is_predicted(), PREDICTED).otherwise(
        F.col("prediction_status_detail")
    )
    before, after = (
        position_forecast(stakes, settings).withColumn("status", status)
        for stakes in (old, new)
    )
    before = before.select(
        "stake_id",
        *(F.col(name).alias(f"old_{name}") for name in ("status", "x_pred", "y_pred")),
    )
    change_type = (
        F.when(F.isnull("old_status"), "added")
        .when(F.isnull("status"), "removed")
        .when(F.col("old_status") != F.col("status"), "status_changed")
        .otherwise("same_status")
    )
    return before.join(after, "stake_id", "full").select(
        *(
            "stake_id",
            "old_status",
            F.col("status").alias("new_status"),
            change_type.alias("change"),
        ),
        *("vx_est", "vy_est", "x_pred", "y_pred"),
        planar_length(
            *(F.col(f"{axis}_pred") - F.col(f"old_{axis}_pred") for axis in "xy")
        ).alias("shift_m"),
    )


def forecasts_from_rejected_fixes(
    stakes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find forecasts that start from a rejected fix, with their distance to a forecast from the last kept fix."""
    start = F.col("last_fix")
    last_kept = last_point(F.col("track"))
    alternative = {
        axis: _extrapolate_to_target_date(last_kept, axis, settings) for axis in "xy"
    }
    shift = planar_length(
        *(
            alternative[axis] - _extrapolate_to_target_date(start, axis, settings)
            for axis in "xy"
        )
    )
    return stakes.filter(
        is_predicted() & (start["fix_id"] != last_kept["fix_id"])
    ).select(
        "stake_id",
        start["fix_id"].alias("start_fix_id"),
        last_kept["fix_id"].alias("kept_fix_id"),
        *(alternative[axis].alias(f"{axis}_alt") for axis in "xy"),
        shift.alias("shift_m"),
    )


def forecast_as_of(
    requests: DataFrame, day_states: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a forecast for each request from the history up to its ``as_of_date``, or the full history if null.

    Cleaning never looks ahead, so its result is reused for every cutoff. An as-of join unions the distinct cutoffs
    with the stake's daily states, both bounded by the number of dates, and forward-fills the state to each cutoff.

    Args:
        requests: ``request_id``, ``stake_id``, ``as_of_date`` and ``target_date``.
        day_states: ``Cleaning.day_states`` for at least the requested stakes.
    """
    require_columns(requests, TABLE_SCHEMAS["forecast_requests"], "forecast requests")
    cutoffs = requests.select(
        "stake_id", F.col("as_of_date").alias("fix_date")
    ).distinct()
    running_window = (
        Window.partitionBy("stake_id")
        .orderBy(F.asc_nulls_last("fix_date"), F.isnull("state"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_states = (
        day_states.unionByName(cutoffs, allowMissingColumns=True)
        .withColumn("known", F.last("state", ignorenulls=True).over(running_window))
        .filter(F.isnull("state"))
        .select(
            F.col("stake_id").alias("known_stake"),
            F.col("fix_date").alias("cutoff"),
            "known.*",
        )
    )
    join_condition = (F.col("stake_id") == F.col("known_stake")) & F.col(
        "as_of_date"
    ).eqNullSafe(F.col("cutoff"))

    start = F.col("last_fix")
    n_segments = F.coalesce(F.col("n_kept") - 1, F.lit(0)).cast("long")
    days = days_between(start["fix_date"], "target_date")
    displacement = {
        axis: F.when(
            n_segments >= settings.min_segments,
            axis_rate(F.col("first_kept"), F.col("last_kept"), axis) * days,
        )
        for axis in "xy"
    }
    return requests.join(as_of_states, join_condition, "left").select(
        "request_id",
        start["fix_id"].alias("start_fix_id"),
        days.alias("delta_t_days"),
        n_segments.alias("n_segments"),
        *(displacement[axis].alias(f"delta_{axis}") for axis in "xy"),
        *((start[axis] + displacement[axis]).alias(f"{axis}_pred") for axis in "xy"),
    )
