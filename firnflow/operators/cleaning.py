"""Rebuild each stake's track, dropping same-day duplicates and fixes that exceed the speed limit.

A stake's fixes are ordered by date, then ``fix_id``. The first is always kept. Each later fix is validated
against the last *kept* fix (its anchor), so a window over adjacent rows is not sufficient. Non-skewed
stakes are collected in one shuffle and folded in the JVM. Skewed stakes, such as a control stake that every
crew logs, are never collected into one task: ``crowded_stakes`` cleans them with the rows distributed.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.labels import parse_campaign, parse_source_order
from firnflow.functions.tracks import (
    POINT_FIELDS,
    bind,
    clean_track,
    get_rejected_points,
    get_valid_indices,
    last_point,
    point,
    speed_between,
    consecutive_pairs,
    velocity,
)
from firnflow.operators import crowded_stakes
from firnflow.operators.verdicts import KEPT, with_verdicts
from firnflow.scale.crowding import split_skewed_keys, split_known_skewed_keys
from firnflow.scale.workspace import checkpoint_rows
from firnflow.schemas import require_columns
from firnflow.settings import DEFAULTS, Settings

FIX_COLUMNS = ("stake_id", *POINT_FIELDS, "z")


class ClusteredFixes(NamedTuple):
    """Fixes that need no shuffle: non-skewed stakes bucketed by id, with any skewed stakes held separately."""

    ordinary: DataFrame
    crowded: DataFrame | None

    @property
    def columns(self) -> list[str]:
        """The column names shared by both DataFrames."""
        return self.ordinary.columns

    def select(self, *columns: str) -> "ClusteredFixes":
        """Select the given columns from both DataFrames."""
        return ClusteredFixes(
            *(None if df is None else df.select(*columns) for df in self)
        )


def split_skewed_stakes(
    fixes: DataFrame | ClusteredFixes, settings: Settings
) -> tuple[DataFrame, DataFrame | None]:
    """Split fixes into non-skewed and skewed stakes (or None), counting rows only if the skewed keys are unknown."""
    if isinstance(fixes, ClusteredFixes):
        return fixes
    if settings.crowded_stakes is None:
        return split_skewed_keys(fixes, "stake_id", settings.crowded_rows)
    return split_known_skewed_keys(fixes, "stake_id", settings.crowded_stakes)


def aggregate_by_stake(
    df: DataFrame, *aggregates: Column, in_id_order: bool = False
) -> DataFrame:
    """Group by stake and apply aggregates that collect its rows. The input must not contain skewed stakes.

    Repartitions first, because partial aggregation into lists would not reduce the shuffle size. Spark then
    sorts by the grouping key, and a leading hash avoids comparing ids with a common prefix.
    """
    partitioned = (
        df.repartitionByRange("stake_id") if in_id_order else df.repartition("stake_id")
    )
    return (
        partitioned.groupBy(F.xxhash64("stake_id").alias("id_hash"), "stake_id")
        .agg(*aggregates)
        .drop("id_hash")
    )


def sorted_points(*extra_fields: str) -> Column:
    """Collect a group's rows into an array of points in survey order."""
    return F.sort_array(F.collect_list(point(*extra_fields)))


def with_velocity(tracks: DataFrame, settings: Settings) -> DataFrame:
    """Add each ``track``'s ``n_segments`` and its velocity ``vx``, ``vy``, which is null with too few segments."""
    track = F.col("track")
    velocity_cols = {
        f"v{axis}": velocity(track, axis, settings.min_segments) for axis in "xy"
    }
    return tracks.withColumns(
        {"n_segments": (F.size(track) - 1).cast("long"), **velocity_cols}
    )


class Cleaning:
    """Clean a table of fixes and expose the results as DataFrames for downstream analyses.

    The constructor counts rows per stake to detect skew, unless the settings list the skewed stakes or the
    fixes come from ``open_trajectories``.

    Args:
        fixes: Rows with non-null ``stake_id``, ``fix_date``, ``fix_id``, ``x`` and ``y``, and a nullable
            ``z``. ``fix_id`` orders the fixes within a day and may be of any sortable type.
        settings: Supplies the speed limit and the minimum number of segments for a velocity.
        in_id_order: Range-partition tracks and histories by id. This costs a scan to find the range bounds,
            but avoids another shuffle when the result is sorted by stake.
    """

    def __init__(
        self,
        fixes: DataFrame | ClusteredFixes,
        settings: Settings = DEFAULTS,
        in_id_order: bool = False,
    ) -> None:
        require_columns(fixes, FIX_COLUMNS, "fixes")
        self.settings = settings
        self.in_id_order = in_id_order
        self.ordinary, self._crowded = split_skewed_stakes(fixes, settings)
        self._is_clustered = isinstance(fixes, ClusteredFixes)
        self.fixes = _union_optional(*fixes) if self._is_clustered else fixes

    @cached_property
    def crowded(self) -> DataFrame | None:
        """The rows of the skewed stakes, if any. Checkpointed in one scan because they are read several times."""
        return None if self._crowded is None else checkpoint_rows(self._crowded)

    @cached_property
    def _crowded_kept(self) -> DataFrame:
        return crowded_stakes.get_kept_fixes(
            self.crowded, [self.settings.max_speed]
        ).select(*FIX_COLUMNS)

    def _telling_rows(
        self, file_order: Column, *non_skewed_cols: Column
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return all rows of non-skewed stakes, and each day's first, last and kept row for any skewed stakes."""
        extra_cols = (
            F.lit(1).alias("n_rows"),
            file_order.alias("file_order"),
            *non_skewed_cols,
        )
        non_skewed_rows = self.ordinary.select(*FIX_COLUMNS, *extra_cols)
        if self.crowded is None:
            return non_skewed_rows, None
        daily_endpoints = crowded_stakes.get_daily_endpoints(
            self.crowded.withColumn("file_order", file_order)
        )
        return non_skewed_rows, _union_optional(daily_endpoints, self._crowded_kept)

    def _per_stake(
        self, df: DataFrame, skewed_df: DataFrame | None, *aggregates: Column
    ) -> DataFrame:
        """Aggregate non-skewed and reduced skewed rows by stake, avoiding a shuffle of the former if possible."""
        if self.in_id_order or not self._is_clustered:
            return aggregate_by_stake(
                _union_optional(df, skewed_df),
                *aggregates,
                in_id_order=self.in_id_order,
            )
        skewed_agg = (
            None
            if skewed_df is None
            else aggregate_by_stake(
                _union_optional(df.limit(0), skewed_df), *aggregates
            )
        )
        return _union_optional(df.groupBy("stake_id").agg(*aggregates), skewed_agg)

    def tracks(self) -> DataFrame:
        """Return one row per stake: ``stake_id``, the ``track`` of kept fixes, ``n_segments``, ``vx`` and ``vy``."""
        skewed_df = None if self.crowded is None else self._crowded_kept
        track = clean_track(sorted_points("z"), self.settings.max_speed).alias("track")
        return with_velocity(
            self._per_stake(self.ordinary.select(*FIX_COLUMNS), skewed_df, track),
            self.settings,
        )

    def histories(self) -> DataFrame:
        """Return ``tracks`` plus per-stake statistics on the raw fixes, computed in one shuffle.

        Adds ``n_points``; ``last_fix``, the latest point; ``has_outlier_value``, whether two consecutive
        rows exceed the speed limit; ``source_order``, the survey order of the latest fix that has one;
        ``surveys``, the stake's distinct survey orders; and ``newest_order``, the maximum across the whole
        table. Spark prunes any of these that a query does not use. Requires the ``source_file`` column.
        """
        stakes = self._gathered(
            clean_track(sorted_points("z"), self.settings.max_speed).alias("track")
        )
        max_order = self.fixes.select(
            F.max(parse_source_order("source_file", self.settings))
        )
        return with_velocity(stakes, self.settings).withColumn(
            "newest_order", max_order.scalar()
        )

    def dossiers(self) -> DataFrame:
        """Compute all per-stake columns needed by a full run in one scan, one shuffle and one fold.

        Returns ``histories`` without ``newest_order``, plus the ``dropped`` points (see ``get_rejected_points``)
        and ``counts``, a map from campaign to the stake's row count. Both are null for skewed stakes.
        """
        points = F.col("points")
        kept_indices = F.col("kept")
        has_all_rows = F.col("is_whole")
        stakes = self._gathered(
            sorted_points("z").alias("points"),
            F.sort_array(F.collect_list("campaign")).alias("campaigns"),
            F.max(has_all_rows).alias("is_whole"),
            per_row=[
                parse_campaign("source_file", self.settings).alias("campaign"),
                F.lit(True).alias("is_whole"),
            ],
        )
        derived_cols = {
            "track": F.transform(kept_indices, lambda i: points[i]),
            "dropped": F.when(has_all_rows, get_rejected_points(points, kept_indices)),
            "counts": F.when(has_all_rows, _run_lengths(F.col("campaigns"))),
        }
        stakes = stakes.withColumn(
            "kept", get_valid_indices(points, self.settings.max_speed)
        ).withColumns(derived_cols)
        return with_velocity(
            stakes.drop("points", "kept", "campaigns", "is_whole"), self.settings
        )

    def _gathered(
        self, *aggregates: Column, per_row: Sequence[Column] = ()
    ) -> DataFrame:
        """Compute the aggregates and raw-fix statistics per stake. ``per_row`` columns are null for skewed stakes."""
        require_columns(self.fixes, ["source_file"], "fixes")
        max_speed = self.settings.max_speed

        def exceeds_max_speed(points: Column) -> Column:
            return F.exists(
                consecutive_pairs(points),
                lambda pair: speed_between(pair["start"], pair["end"]) > max_speed,
            )

        dated_order = F.when(
            F.col("file_order").isNotNull(), F.struct("fix_date", "file_order")
        )
        return self._per_stake(
            *self._telling_rows(
                parse_source_order("source_file", self.settings), *per_row
            ),
            *aggregates,
            F.sum("n_rows").alias("n_points"),
            last_point(sorted_points("z")).alias("last_fix"),
            F.coalesce(bind(sorted_points("z"), exceeds_max_speed), F.lit(False)).alias(
                "has_outlier_value"
            ),
            F.max(dated_order)["file_order"].alias("source_order"),
            F.collect_set("file_order").alias("surveys"),
        )

    def day_states(self, requested_stakes: DataFrame) -> DataFrame:
        """Return the cumulative end-of-day ``state`` of each stake in ``requested_stakes``, for each day with a fix.

        ``state`` holds the points ``last_fix``, ``first_kept`` and ``last_kept``, and the count ``n_kept``.
        """
        rows = _union_optional(*self._telling_rows(F.lit(0)))
        rows = rows.join(
            requested_stakes.select("stake_id").distinct(), "stake_id", "left_semi"
        )
        stakes = rows.groupBy("stake_id").agg(sorted_points().alias("points"))
        kept_point = F.when(F.col("verdict") == KEPT, F.col("point"))
        daily_fixes = (
            with_verdicts(stakes, self.settings.max_speed)
            .groupBy("stake_id", F.col("point.fix_date").alias("fix_date"))
            .agg(F.max("point").alias("last_fix"), F.max(kept_point).alias("kept"))
        )
        running_window = (
            Window.partitionBy("stake_id")
            .orderBy("fix_date")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        state = F.struct(
            "last_fix",
            F.first("kept").over(running_window).alias("first_kept"),
            F.last("kept", ignorenulls=True).over(running_window).alias("last_kept"),
            F.count("kept").over(running_window).alias("n_kept"),
        )
        return daily_fixes.select("stake_id", "fix_date", state.alias("state"))

    def verdicts(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return every input row, including duplicates, with its ``verdict``, ``anchor`` and ``speed`` from the anchor.

        Preserves ``stake_id``, ``fix_date``, ``fix_id``, ``x``, ``y`` and the columns in ``carry``.
        ``is_only_row`` flags stakes that have exactly one row.
        """
        stakes = self._per_stake(
            self.ordinary,
            None,
            sorted_points(*carry).alias("points"),
            (F.count("*") == 1).alias("is_only_row"),
        )
        anchor = (
            F.col("anchor").dropFields(*carry).alias("anchor") if carry else "anchor"
        )
        classified = with_verdicts(stakes, self.settings.max_speed).select(
            "stake_id", "point.*", "verdict", anchor, "speed", "is_only_row"
        )
        return (
            classified
            if self.crowded is None
            else classified.unionByName(self.crowded_verdicts(carry))
        )

    def crowded_verdicts(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return ``verdicts`` for the skewed stakes only. Requires at least one skewed stake."""
        rows = self.crowded.select("stake_id", *POINT_FIELDS, *carry)
        return crowded_stakes.classify_fixes(rows, self._crowded_kept).withColumn(
            "is_only_row", F.lit(False)
        )


def _union_optional(df: DataFrame, other: DataFrame | None) -> DataFrame:
    return df if other is None else df.unionByName(other, allowMissingColumns=True)


def _run_lengths(values: Column) -> Column:
    """Return a map from each value in a sorted array to its number of occurrences."""

    def build_entries(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(values[start], (end - start).cast("long")),
        )

    run_ends = F.transform(
        values, lambda value, i: F.when(~value.eqNullSafe(F.get(values, i + 1)), i + 1)
    )
    return F.map_from_entries(bind(F.array_compact(run_ends), build_entries))
