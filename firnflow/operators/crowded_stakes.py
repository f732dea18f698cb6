"""Exact cleaning of skewed stakes, which have too many fixes for a single task.

Cleaning keeps at most one fix per day: the first within the speed limit from the anchor. That fix is nearly
always among the day's first few rows, so a draft track is built from this shortlist, whose size is bounded
by the number of days. Days where truncation may have affected the result are then verified against all their
rows, in parallel. On a mismatch, the draft is correct up to that day and the rest is recomputed from the
corrected fix. The result accounts for every row, and most tables need a single pass.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.tracks import is_within_max_speed, point, speed_between
from firnflow.operators.verdicts import (
    DUPLICATE_DATE,
    KEPT,
    OUTLIER,
    explode_speed_limits,
    with_verdicts,
)
from firnflow.scale.crowding import repeat_rows
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

FIRST_SHORTLIST = 16
LATER_SHORTLIST = 128
# Shortlist row budget, split across a track's days after a mismatch so that a second mismatch is rare.
DRAFT_ROWS = 500_000

# The largest rank limit that Spark pushes down before the shuffle.
_LONGEST_SHORTLIST = 1_000

# If every segment is within the speed limit, so is the end-to-end speed, up to floating-point error.
_REACH_SLACK = 1 + 1e-9

_TRACK = ["stake_id", "max_speed"]
_DAY = [*_TRACK, "fix_date"]


def get_kept_fixes(fixes: DataFrame, max_speeds: Sequence[float]) -> DataFrame:
    """Return the fixes that cleaning keeps under each speed limit, with the limit as ``max_speed``."""
    speed_limits = explode_speed_limits(max_speeds)
    rows = fixes.select("stake_id", "fix_date", point("z").alias("point"))
    pending = rows.select("*", speed_limits)
    shortlist = _get_first_rows_per_day(
        rows, ["stake_id", "fix_date"], FIRST_SHORTLIST
    ).select("*", speed_limits)

    finalized_dfs = []
    while True:
        days, metrics = checkpoint_with_metrics(
            _draft_days(shortlist),
            doubtful=F.count_if("is_doubtful"),
            dates=F.approx_count_distinct("fix_date"),
        )
        if metrics["doubtful"] == 0:
            break
        is_mismatch = ~F.col("point").eqNullSafe(F.col("kept"))
        verified, n_mismatches = checkpoint_with_count(
            _find_first_valid_successors(pending, days), is_mismatch
        )
        if n_mismatches == 0:
            break

        restarts = prepare_lookup(
            verified.filter(is_mismatch)
            .groupBy(_TRACK)
            .agg(F.min("point").alias("restart"))
        )
        restart = F.col("restart")
        is_final = restart.isNull() | (F.col("fix_date") < restart["fix_date"])
        finalized_dfs.append(
            _select_kept_fixes(days.join(restarts, _TRACK, "left").filter(is_final))
        )

        pending = checkpoint_rows(_filter_reachable_rows(pending, restarts))
        successors = _filter_reachable_rows(verified.drop("kept"), restarts)
        size = min(
            max(DRAFT_ROWS // metrics["dates"], LATER_SHORTLIST), _LONGEST_SHORTLIST
        )
        shortlist = _get_first_rows_per_day(pending, _DAY, size).unionByName(
            successors, allowMissingColumns=True
        )
    return reduce(DataFrame.unionByName, finalized_dfs, _select_kept_fixes(days))


def _get_first_rows_per_day(rows: DataFrame, day: list[str], size: int) -> DataFrame:
    """Return the first ``size`` rows per day. Spark applies the rank limit before the shuffle, which avoids skew.

    ``is_cut`` flags the row at the rank limit, after which the day may have been truncated.
    """
    rank = F.row_number().over(Window.partitionBy(day).orderBy("point"))
    return (
        rows.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .select(*rows.columns, (F.col("rank") == size).alias("is_cut"))
    )


def _draft_days(shortlist: DataFrame) -> DataFrame:
    """Clean the shortlist and return each day's ``anchor``, ``kept`` point and whether truncation could affect it."""
    flagged_point = F.col("point").withField("is_cut", F.col("is_cut"))
    stakes = shortlist.groupBy(_TRACK).agg(
        F.sort_array(F.collect_list(flagged_point)).alias("points")
    )
    candidate = F.col("point").dropFields("is_cut")
    kept = F.min(F.when(F.col("verdict") == KEPT, candidate))
    cutoff_point = F.min(F.when(F.col("point.is_cut"), candidate))
    return (
        with_verdicts(stakes, F.col("max_speed"))
        .groupBy(*_TRACK, F.col("point.fix_date").alias("fix_date"))
        .agg(
            F.min("anchor").alias("anchor"),
            kept.alias("kept"),
            (cutoff_point.isNotNull() & (kept.isNull() | (kept > cutoff_point))).alias(
                "is_doubtful"
            ),
        )
    )


def _find_first_valid_successors(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Return the anchor's first valid successor among all rows of each unverified day, with the draft's kept point."""
    unverified_days = prepare_lookup(
        days.filter("is_doubtful").select(*_DAY, "anchor", "kept")
    )
    return (
        rows.join(unverified_days, _DAY)
        .filter(
            is_within_max_speed(F.col("anchor"), F.col("point"), F.col("max_speed"))
        )
        .groupBy(_DAY)
        .agg(F.min("point").alias("point"), F.min("kept").alias("kept"))
    )


def _filter_reachable_rows(rows: DataFrame, restarts: DataFrame) -> DataFrame:
    """Filter to the restart points and later rows reachable within the speed limit. No other row can be kept."""
    restart = F.col("restart")
    candidate = F.col("point")
    is_reachable = (candidate > restart) & is_within_max_speed(
        restart, candidate, F.col("max_speed") * _REACH_SLACK
    )
    return (
        rows.join(restarts, _TRACK)
        .filter((candidate == restart) | is_reachable)
        .drop("restart")
    )


def _select_kept_fixes(days: DataFrame) -> DataFrame:
    return days.filter(F.col("kept").isNotNull()).select(*_TRACK, "kept.*")


def get_daily_endpoints(fixes: DataFrame) -> DataFrame:
    """Reduce the fixes to the first and last row per stake, day and ``file_order``.

    Segments between days start and end at these rows, and the first holds the group's row count as ``n_rows``,
    so they produce the same stake history as the full input.
    """
    first = F.struct(F.min("point").alias("point"), F.count("*").alias("n_rows"))
    last = F.struct(
        F.max("point").alias("point"), F.lit(0).cast("long").alias("n_rows")
    )
    return (
        fixes.select("stake_id", "fix_date", point("z").alias("point"), "file_order")
        .groupBy("stake_id", "fix_date", "file_order")
        .agg(F.array(first, last).alias("ends"))
        .select("stake_id", "file_order", F.inline("ends"))
        .select("stake_id", "point.*", "n_rows", "file_order")
    )


def classify_fixes(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Add ``verdict``, ``anchor`` and ``speed`` to every row, given the kept fixes of each stake.

    A row only needs its day's anchor and kept fix, so rows are classified in their existing partitions. If a
    kept fix occurs more than once, one copy is kept and the others are marked as duplicates.
    """
    day = ["stake_id", "fix_date"]
    preceding_window = (
        Window.partitionBy("stake_id")
        .orderBy("fix_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = prepare_lookup(
        rows.select(day)
        .distinct()
        .join(kept.select(*day, point().alias("kept")), day, "left")
        .withColumn("anchor", F.max("kept").over(preceding_window))
    )
    row_point, kept_point = point(), F.col("kept")
    joined = rows.join(days, day)

    def assign_verdict(
        df: DataFrame, is_duplicate: Column, default_verdict: str
    ) -> DataFrame:
        return df.select(
            *rows.columns,
            F.when(is_duplicate, DUPLICATE_DATE)
            .otherwise(default_verdict)
            .alias("verdict"),
            F.when(is_duplicate, kept_point).otherwise(F.col("anchor")).alias("anchor"),
        )

    rank = F.row_number().over(Window.partitionBy(day).orderBy(rows.columns))
    variants = (
        joined.filter(row_point == kept_point)
        .groupBy(joined.columns)
        .count()
        .withColumn("variant", rank)
    )
    matched = assign_verdict(
        repeat_rows(variants, "count"),
        (F.col("variant") > 1) | (F.col("copy") > 0),
        KEPT,
    )
    unmatched = assign_verdict(
        joined.filter(~row_point.eqNullSafe(kept_point)),
        row_point > kept_point,
        OUTLIER,
    )
    return unmatched.unionByName(matched).withColumn(
        "speed", speed_between(F.col("anchor"), row_point)
    )
