"""Incrementally maintain kept fixes, issues and segments from a stream of out-of-order fixes.

A late fix can change the verdict of any later fix, but of no earlier one. Each batch therefore *restates* (recomputes)
the affected stakes from a start date. A non-skewed stake is recomputed in full from the streaming state. A skewed stake
is recomputed from its earliest new date, using a table of its rows and the last kept fix before that date as the
anchor. No other history is read.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnflow.functions.tracks import point
from firnflow.operators import trajectories
from firnflow.operators.cleaning import Cleaning
from firnflow.scale.concurrent import run_concurrently
from firnflow.scale.crowding import skew_aware_left_join
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from firnflow.schemas import Schema, empty_table
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.append_table import AppendTable
from firnflow.sinks.keyed_table import KeyedTable
from firnflow.sources.filesystem import find, write_text
from firnflow.streaming.histories import (
    DEFAULT_GROUPS,
    estimate_group_count,
    accumulate_histories,
)
from firnflow.streaming.job import StreamJob

KEPT_FIXES = "clean_trajectories"
ISSUES = "trajectory_issues"
SEGMENTS = "displacement_segments"
RESTATED_STAKES = "restated_stakes"


class _ResultSpec(NamedTuple):
    """A result table's schema, its date column, and the function that derives it from a ``Cleaning``."""

    schema: Schema
    date: str
    of: Callable[[Cleaning], DataFrame]


_POINT_SCHEMA = {
    "stake_id": "string",
    "fix_date": "date",
    "fix_id": "bigint",
    "x": "double",
    "y": "double",
}
_FIX_SCHEMA = {**_POINT_SCHEMA, "z": "double"}
_RESULT_SPECS = {
    KEPT_FIXES: _ResultSpec(
        _POINT_SCHEMA,
        "fix_date",
        lambda cleaning: trajectories.clean_trajectories(cleaning.tracks()),
    ),
    ISSUES: _ResultSpec(
        {
            "stake_id": "string",
            "issue_type": "string",
            "date": "date",
            "details": "string",
        },
        "date",
        lambda cleaning: trajectories.trajectory_issues(cleaning.verdicts()),
    ),
    SEGMENTS: _ResultSpec(
        {
            "stake_id": "string",
            "glacier": "string",
            "date_start": "date",
            "date_end": "date",
        }
        | dict.fromkeys(
            ["dt_days", "dx", "dy", "dz", "daily_segment_speed", "annualized_speed"],
            "double",
        ),
        "date_end",
        lambda cleaning: trajectories.displacement_segments(
            cleaning.tracks(), cleaning.settings
        ),
    ),
}


def clean_trajectories(
    fixes: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    results: Sequence[str] = tuple(_RESULT_SPECS),
    expected_fixes: int | None = None,
) -> StreamJob:
    """Build a job that keeps the selected ``get_current_tables`` tables equal to cleaning all fixes seen so far.

    The job's output table is the first of ``results``. The cost of computing changes is independent of history length,
    but writing them rewrites the affected buckets. If batches touch most buckets, ``track_revisions`` is far cheaper.
    ``expected_fixes`` estimates the stream's eventual size. It sizes a new job's state and does not affect results.
    """
    tables = get_current_tables(fixes.sparkSession, folder, settings)
    builder = _RestatementBuilder(fixes, folder, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        restatement = builder.restate(batch_df, batch_id)
        restatement.store(
            {name: partial(restatement.merge, name, tables[name]) for name in results}
        )

    return StreamJob(
        _build_history_stream(fixes, folder, expected_fixes),
        folder,
        tables[results[0]],
        process_batch,
    )


def track_revisions(
    fixes: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    results: Sequence[str] = tuple(_RESULT_SPECS),
    expected_fixes: int | None = None,
) -> StreamJob:
    """Build a job that appends each batch's restated rows to the revision tables, at a cost independent of history.

    The job's output table records each restated ``stake_id`` and the ``since`` date from which its previously written
    rows are superseded. The other ``get_revision_tables`` tables hold the replacement rows under the same batch ID;
    segments are dated by their end date. Use ``read_result_as_of`` to reconstruct a full result. See
    ``clean_trajectories`` for ``expected_fixes``.
    """
    tables = get_revision_tables(fixes.sparkSession, folder)
    builder = _RestatementBuilder(fixes, folder, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        restatement = builder.restate(batch_df, batch_id)
        restatement.store(
            {
                name: partial(tables[name].append, restatement.rows(name), batch_id)
                for name in results
            }
        )
        tables[RESTATED_STAKES].append(restatement.stakes, batch_id)

    return StreamJob(
        _build_history_stream(fixes, folder, expected_fixes),
        folder,
        tables[RESTATED_STAKES],
        process_batch,
    )


def read_result_as_of(
    spark: SparkSession,
    folder: str,
    name: str,
    as_of: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a snapshot of a ``track_revisions`` result as of a batch, by default the latest committed one.

    A row is valid unless a later batch restated its stake from that row's date or earlier. Partially written batches
    are ignored, and the result is empty if the job has not run yet. All rows of the last batch are valid, so only
    earlier rows are joined to the restatements that have not been fully superseded.
    """
    tables = get_revision_tables(spark, folder)
    spec = _RESULT_SPECS[name]
    version = tables[RESTATED_STAKES].version(until=as_of)
    if version is None:
        return empty_table(spark, spec.schema)
    join_key = F.concat_ws(":", "batch", "stake_id").alias("origin")
    later_batches = (
        Window.partitionBy("stake_id")
        .orderBy(F.desc("batch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    restatements = (
        tables[RESTATED_STAKES]
        .read(until=version, numbered=True)
        .withColumn("void", F.min("since").over(later_batches))
    )

    def is_before_cutoff(date_col: str) -> Column:
        return F.isnull("void") | (F.col(date_col) < F.col("void"))

    valid_ranges = restatements.filter(
        (F.col("batch") < version) & is_before_cutoff("since")
    ).select(join_key, "since", "void")
    df = tables[name].read(until=version - 1, numbered=True).select("*", join_key)
    df = skew_aware_left_join(
        df, prepare_lookup(valid_ranges), "origin", settings.crowded_rows
    )
    valid_df = df.filter(F.isnotnull("since") & is_before_cutoff(spec.date)).select(
        *spec.schema
    )
    return valid_df.union(tables[name].read(after=version - 1, until=version))


def get_current_tables(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> dict[str, KeyedTable]:
    """Return the tables written by ``clean_trajectories``, keyed by name."""
    return {
        name: KeyedTable(
            spark, f"{folder}/{name}", spec.schema, "stake_id", settings.table_buckets
        )
        for name, spec in _RESULT_SPECS.items()
    }


def get_revision_tables(spark: SparkSession, folder: str) -> dict[str, AppendTable]:
    """Return the tables written by ``track_revisions``, keyed by name."""
    schemas = {name: spec.schema for name, spec in _RESULT_SPECS.items()}
    schemas[RESTATED_STAKES] = {"stake_id": "string", "since": "date"}
    return {
        name: AppendTable(spark, f"{folder}/{name}", schema)
        for name, schema in schemas.items()
    }


def _build_history_stream(
    fixes: DataFrame, folder: str, expected_fixes: int | None
) -> DataFrame:
    """Apply ``accumulate_histories`` with the job's original state group count, persisted in a marker file's name."""
    spark = fixes.sparkSession
    if marker_files := find(spark, folder, "_state_groups=*"):
        return accumulate_histories(fixes, int(marker_files[0].rpartition("=")[2]))
    n_groups = (
        DEFAULT_GROUPS
        if expected_fixes is None
        else estimate_group_count(expected_fixes)
    )
    write_text(spark, f"{folder}/_state_groups={n_groups}", "")
    return accumulate_histories(fixes, n_groups)


class _Restatement(NamedTuple):
    """The stakes restated by a batch, each with its ``since`` date, and the cleanings that cover those dates.

    Each cleaning is paired with the per-stake start dates to filter its output by, or with None if its stakes are
    restated in full.
    """

    stakes: DataFrame
    cleanings: Sequence[tuple[Cleaning, DataFrame | None]]
    batch_id: int
    own_writes: Mapping[str, Callable[[], object]]

    def store(self, writes: Mapping[str, Callable[[], object]]) -> None:
        run_concurrently(self.stakes.sparkSession, {**writes, **self.own_writes})

    def rows(self, name: str) -> DataFrame:
        spec = _RESULT_SPECS[name]

        def get_restated_rows(
            cleaning: Cleaning, start_dates: DataFrame | None
        ) -> DataFrame:
            df = spec.of(cleaning)
            if start_dates is not None:
                df = df.join(start_dates, "stake_id").filter(
                    F.col(spec.date) >= F.col("since")
                )
            return df.drop("is_crowded", "since")

        return reduce(DataFrame.unionByName, starmap(get_restated_rows, self.cleanings))

    def merge(self, name: str, table: KeyedTable) -> None:
        table.replace(
            self.stakes,
            self.rows(name),
            self.batch_id,
            F.col(_RESULT_SPECS[name].date) >= F.col("since"),
        )


class _RestatementBuilder:
    """Builds restatements from ``accumulate_histories`` batches and the stored history of skewed stakes."""

    def __init__(self, fixes: DataFrame, folder: str, settings: Settings) -> None:
        self._settings = settings
        self._crowded_fixes = AppendTable(
            fixes.sparkSession, f"{folder}/crowded_fixes", _FIX_SCHEMA
        )
        self._crowded_tracks = KeyedTable(
            fixes.sparkSession, f"{folder}/crowded_tracks", _FIX_SCHEMA, "stake_id"
        )

    def restate(self, batch_df: DataFrame, batch_id: int) -> _Restatement:
        is_skewed = F.col("is_crowded")
        is_restated = F.col("fix_date") >= F.col("since")
        batch_df, metrics = checkpoint_with_metrics(
            batch_df, crowded_since=F.min(F.when(is_skewed, F.unix_date("fix_date")))
        )
        stakes = prepare_lookup(
            batch_df.groupBy("stake_id", "is_crowded").agg(
                F.min("fix_date").alias("since")
            )
        )
        no_skew_settings = replace(self._settings, crowded_stakes=())
        non_skewed_cleaning = Cleaning(batch_df.filter(~is_skewed), no_skew_settings)
        if metrics.get("crowded_since") is None:
            return _Restatement(stakes, [(non_skewed_cleaning, None)], batch_id, {})

        self._crowded_fixes.append(
            batch_df.filter(is_skewed).sortWithinPartitions("fix_date"), batch_id
        )
        skewed_stakes = prepare_lookup(stakes.filter(is_skewed))
        recent_fixes = self._crowded_fixes.read(until=batch_id)
        recent_fixes = recent_fixes.filter(
            F.col("fix_date") >= F.date_from_unix_date(F.lit(metrics["crowded_since"]))
        )
        prior_fixes = (
            self._crowded_tracks.read()
            .join(skewed_stakes, "stake_id")
            .filter(~is_restated)
        )
        anchors = (
            prior_fixes.groupBy("stake_id")
            .agg(F.max(point("z")).alias("anchor"))
            .select("stake_id", "anchor.*")
        )
        inputs = (
            recent_fixes.join(skewed_stakes, "stake_id").filter(is_restated),
            anchors,
        )
        skewed_fixes, n_rows = checkpoint_with_count(
            reduce(DataFrame.union, (df.select(*_FIX_SCHEMA) for df in inputs))
        )
        skewed_cleaning = Cleaning(
            skewed_fixes,
            (
                no_skew_settings
                if n_rows <= self._settings.crowded_rows
                else self._settings
            ),
        )
        skewed_restatement = _Restatement(
            skewed_stakes, [(skewed_cleaning, skewed_stakes)], batch_id, {}
        )
        merge_tracks = partial(
            skewed_restatement.merge, KEPT_FIXES, self._crowded_tracks
        )
        return _Restatement(
            stakes,
            [(non_skewed_cleaning, None), *skewed_restatement.cleanings],
            batch_id,
            {"crowded_tracks": merge_tracks},
        )
