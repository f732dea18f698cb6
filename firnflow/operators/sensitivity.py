"""Sensitivity analysis of the two cleaning assumptions: a valid first fix and the speed limit.

Both reports clean each stake multiple times using a single shuffle of its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.tracks import (
    bind,
    clean_track,
    days_between_points,
    group_by_anchor,
    last_point,
    point,
    velocity,
)
from firnflow.operators.cleaning import (
    FIX_COLUMNS,
    Cleaning,
    aggregate_by_stake,
    sorted_points,
    with_velocity,
)
from firnflow.operators.crowded_stakes import get_kept_fixes
from firnflow.operators.validation import (
    compute_error_metrics,
    is_validated,
    forecast_error_distance,
    with_observations,
)
from firnflow.operators.verdicts import explode_speed_limits
from firnflow.scale.workspace import prepare_lookup

SPEED_LIMITS = (0.25, 0.5, 1.0, 2.0, 5.0, 10.0)


def suspect_first_fixes(cleaning: Cleaning) -> DataFrame:
    """Find stakes that keep at least as many fixes when their first day is excluded, with the resulting velocity."""
    settings = cleaning.settings
    fixes = cleaning.ordinary.select(*FIX_COLUMNS)
    if cleaning.crowded is not None:
        first_days = prepare_lookup(
            cleaning.crowded.groupBy("stake_id").agg(
                F.min("fix_date").alias("fix_date")
            )
        )
        later_fixes = cleaning.crowded.join(
            first_days, ["stake_id", "fix_date"], "left_anti"
        )
        for history in (cleaning.crowded, later_fixes):
            fixes = fixes.unionByName(
                get_kept_fixes(history, [settings.max_speed]).select(*FIX_COLUMNS)
            )

    def clean_without_first_day(points: Column) -> Column:
        later_points = F.filter(
            points, lambda fix: days_between_points(points[0], fix) > 0
        )
        return F.when(
            days_between_points(points[0], last_point(points)) > 0,
            clean_track(later_points, settings.max_speed),
        )

    track = F.col("track")
    alternative_track = F.col("second_track")
    return (
        aggregate_by_stake(
            fixes,
            clean_track(sorted_points(), settings.max_speed).alias("track"),
            bind(sorted_points(), clean_without_first_day).alias("second_track"),
        )
        .filter(F.size(alternative_track) >= F.size(track))
        .select(
            "stake_id",
            track[0]["fix_id"].alias("first_fix_id"),
            track[0]["fix_date"].alias("first_date"),
            F.size(track).cast("long").alias("n_kept"),
            F.size(alternative_track).cast("long").alias("n_kept_without"),
            *(
                velocity(alternative_track, axis, settings.min_segments).alias(
                    f"v{axis}_without"
                )
                for axis in "xy"
            ),
        )
    )


def speed_limit_sweep(
    cleaning: Cleaning, holdout: DataFrame, max_speeds: Sequence[float] = SPEED_LIMITS
) -> DataFrame:
    """Compute kept, duplicate and outlier counts and forecast error metrics for each speed limit."""
    settings = cleaning.settings
    trials = _sweep_regular_stakes(cleaning.ordinary, max_speeds)
    if cleaning.crowded is not None:
        trials = trials.unionByName(_sweep_skewed_stakes(cleaning.crowded, max_speeds))

    scored = with_observations(with_velocity(trials, settings), holdout).select(
        "max_speed",
        F.size("track").alias("n_kept"),
        "n_duplicates",
        (F.col("n_rows") - F.size("track") - F.col("n_duplicates")).alias("n_outliers"),
        F.when(is_validated(), forecast_error_distance()).alias("err_dist_m"),
    )
    # Add a placeholder row per limit so every limit appears in the result even when there are no fixes.
    scored = scored.unionByName(
        holdout.sparkSession.range(1).select(explode_speed_limits(max_speeds)),
        allowMissingColumns=True,
    )
    count_cols = ("n_kept", "n_duplicates", "n_outliers")
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    return compute_error_metrics(scored, ["max_speed"], settings, *totals).select(
        "max_speed",
        *count_cols,
        F.col("n_stakes").alias("n_validated"),
        "median_err_dist_m",
        "rmse_dist_m",
    )


def _sweep_regular_stakes(fixes: DataFrame, max_speeds: Sequence[float]) -> DataFrame:
    def add_duplicate_count(acc: Column, group: Column) -> Column:
        return acc + F.size(
            F.filter(
                group["points"],
                lambda fix: days_between_points(group["anchor"], fix) == 0,
            )
        )

    def build_trial_result(anchor_groups: Column) -> Column:
        return F.struct(
            F.slice(anchor_groups["anchor"], 2, F.size(anchor_groups)).alias("track"),
            F.aggregate(anchor_groups, F.lit(0), add_duplicate_count).alias(
                "n_duplicates"
            ),
        )

    def run_trial(limit: Column | float) -> Column:
        return bind(group_by_anchor(points, limit), build_trial_result)

    def run_all_trials(strictest: Column) -> Column:
        """Evaluate every speed limit, reusing the strictest limit's result if it has no outliers."""
        has_no_outliers = F.size(strictest["track"]) + strictest[
            "n_duplicates"
        ] == F.size(points)
        return F.transform(
            F.lit(sorted(set(map(float, max_speeds)))),
            lambda limit: F.struct(
                limit.alias("max_speed"),
                F.when(has_no_outliers, strictest)
                .otherwise(run_trial(limit))
                .alias("trial"),
            ),
        )

    points = F.col("points")
    trials = bind(run_trial(min(max_speeds)), run_all_trials)
    return (
        aggregate_by_stake(
            fixes, sorted_points().alias("points"), F.count("*").alias("n_rows")
        )
        .withColumn("last_fix", last_point(points))
        .select("stake_id", "n_rows", "last_fix", F.inline(trials))
        .select("stake_id", "n_rows", "last_fix", "max_speed", "trial.*")
    )


def _sweep_skewed_stakes(fixes: DataFrame, max_speeds: Sequence[float]) -> DataFrame:
    kept_fixes = prepare_lookup(
        get_kept_fixes(fixes, max_speeds).select(
            "stake_id", "fix_date", "max_speed", point().alias("kept")
        )
    )
    raw_stats = fixes.groupBy("stake_id").agg(
        F.count("*").alias("n_rows"), F.max(point()).alias("last_fix")
    )
    return (
        fixes.join(kept_fixes, ["stake_id", "fix_date"])
        .filter(point() >= F.col("kept"))
        .groupBy("stake_id", "max_speed", "kept")
        .count()
        .groupBy("stake_id", "max_speed")
        .agg(
            F.sort_array(F.collect_list("kept")).alias("track"),
            F.sum(F.col("count") - 1).alias("n_duplicates"),
        )
        .join(raw_stats, "stake_id")
    )
