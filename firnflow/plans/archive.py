"""The persisted archive of fixes and the velocity table derived from it.

Each change rewrites only the buckets that contain the affected stakes. Changes are atomic and
idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.functions.labels import UNKNOWN, parse_campaign
from firnflow.operators.cleaning import Cleaning
from firnflow.operators.motion import stake_velocity
from firnflow.scale.workspace import prepare_lookup, checkpoint_rows
from firnflow.schemas import (
    FIX_VALUE_SCHEMA,
    TABLE_SCHEMAS,
    conform_to_schema,
    require_columns,
)
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.append_table import AppendTable
from firnflow.sinks.keyed_table import KeyedTable

# Origins of archived fixes. Fix ids are unique only within an origin.
HISTORY = "history"
HOLDOUT = "holdout"

_KEY_COLUMNS = ["origin", "fix_id"]
_DEDUP_COLUMNS = ["stake_id", "fix_date", "x", "y"]
_ARCHIVE_SCHEMA = {
    "fix_id": "bigint",
    **FIX_VALUE_SCHEMA,
    "revised": "boolean",
    "origin": "string",
    "campaign": "string",
}
_APPLIED_REVISIONS_SCHEMA = {
    "origin": "string",
    "fix_id": "bigint",
    "revised_at": "timestamp",
    "revision_id": "bigint",
}
_REJECTED_REVISIONS_SCHEMA = {**TABLE_SCHEMAS["fix_revisions"], "reason": "string"}
_VELOCITIES_SCHEMA = {
    "stake_id": "string",
    "glacier": "string",
    "n_segments": "bigint",
    "last_kept_date": "date",
    **dict.fromkeys(["x", "y", "vx", "vy", "speed_m_per_year"], "double"),
    "touched": "boolean",
}


class _PendingArchive(NamedTuple):
    """An unwritten archive: its history, a labelling function, and each change's delete keys and new rows."""

    history: DataFrame
    label: Callable[[DataFrame], DataFrame]
    changes: list[tuple[DataFrame | None, DataFrame]]

    def rows(self, with_repeats: bool = False) -> DataFrame:
        """Apply the changes to the history. Deduplication partitions by ``fix_id`` so the joins reuse its shuffle."""
        rows = (
            self.history
            if with_repeats
            else self.history.repartition("fix_id").distinct()
        )
        parts = [conform_to_schema(self.label(rows), _ARCHIVE_SCHEMA)]
        for delete_keys, new_rows in self.changes:
            if delete_keys is not None:
                match_key = F.struct("origin", "stake_id")
                deletes = (
                    delete_keys.groupBy("fix_id")
                    .agg(F.collect_set(match_key).alias("owners"))
                    .hint("shuffle_hash")
                )
                is_retained = F.isnull("owners") | ~F.array_contains(
                    "owners", match_key
                )
                parts = [
                    part.join(deletes, "fix_id", "left")
                    .filter(is_retained)
                    .drop("owners")
                    for part in parts
                ]
            parts.append(conform_to_schema(new_rows, _ARCHIVE_SCHEMA))
        return reduce(DataFrame.unionByName, parts)


class FixArchive:
    """One row per fix, bucketed by stake and partitioned by campaign, stored alongside its derived tables.

    Each change uses two write-ahead logs. The applied revisions log stops later merges from applying stale
    revisions, and the touched stakes log records which stakes need their velocities recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self._fixes = KeyedTable(
            spark,
            f"{folder}/archive",
            _ARCHIVE_SCHEMA,
            "stake_id",
            settings.table_buckets,
            ["campaign"],
        )
        self._velocities = KeyedTable(
            spark,
            f"{folder}/velocities",
            _VELOCITIES_SCHEMA,
            "stake_id",
            settings.table_buckets,
        )
        self._applied = AppendTable(
            spark, f"{folder}/applied_revisions", _APPLIED_REVISIONS_SCHEMA
        )
        self._touched = AppendTable(
            spark, f"{folder}/touched_stakes", {"stake_id": "string"}
        )
        self._quarantine = AppendTable(
            spark, f"{folder}/quarantined_revisions", _REJECTED_REVISIONS_SCHEMA
        )
        self._is_founding, self._draft = False, None

    @contextmanager
    def founding(self) -> Iterator[None]:
        """Batch the initial load and all changes made in this block into a single write on exit.

        If the block is interrupted, no archive is written and it must be rerun. An existing one is updated as usual.
        """
        self._is_founding = self._fixes.version() is None
        try:
            yield
            if self._draft is not None:
                self._fixes.replace_all(self._draft.rows(), len(self._draft.changes))
        finally:
            self._is_founding, self._draft = False, None

    def fixes(self) -> DataFrame:
        """Return the fixes with their ``origin``, ``campaign`` and a flag for those supplied by a revision."""
        return self._fixes.read() if self._draft is None else self._draft.rows()

    def folders(self) -> list[str]:
        """Return the folders that contain exactly the current fixes, readable by any Parquet reader."""
        return self._fixes.folders()

    def quarantined_revisions(self) -> DataFrame:
        """Return the rejected revisions with their ``reason``."""
        return self._quarantine.read()

    def is_as_created(self) -> bool:
        """Return True if no revisions have been merged and no hold-out has been promoted yet."""
        return self._version() == 0

    def create(self, fixes: DataFrame) -> None:
        """Create the archive from a table of fixes, dropping duplicate rows. Does nothing if it already exists."""
        require_columns(fixes, ["fix_id", *FIX_VALUE_SCHEMA], "fixes")
        pending = _PendingArchive(
            fixes.select("fix_id", *FIX_VALUE_SCHEMA),
            partial(self._labelled, origin=HISTORY),
            [],
        )
        if not self._is_founding:
            self._fixes.replace_all(pending.rows(), 0)
        elif self._draft is None:
            self._draft = pending

    def apply_revisions(self, revisions: DataFrame, origin: str = HISTORY) -> None:
        """Merge the latest valid revision of each fix, ordered by ``revised_at`` and ``revision_id``.

        An upsert replaces all values or inserts the fix, and a delete removes it. Unknown change kinds and
        incomplete upserts are quarantined. Looking up the stakes of the revised fixes scans the archive's ids.
        """
        require_columns(revisions, TABLE_SCHEMAS["fix_revisions"], "fix revisions")
        change_kind = F.col("change_kind")
        is_complete = F.least(
            *(F.isnotnull(name) for name in FIX_VALUE_SCHEMA if name != "z")
        )
        reason = F.when(
            change_kind.isNull() | ~change_kind.isin("upsert", "delete"), "unknown_kind"
        ).when((change_kind == "upsert") & ~is_complete, "incomplete_upsert")
        rejected = (
            revisions.withColumn("reason", reason)
            .filter(F.isnotnull("reason"))
            .distinct()
        )
        self._quarantine.append(
            rejected.join(self._quarantine.read(), "revision_id", "left_anti")
        )

        order_columns = ["revised_at", "revision_id"]
        latest_revisions = (
            revisions.filter(reason.isNull())
            .groupBy("fix_id")
            .agg(
                F.max(F.struct(*order_columns, "change_kind", *FIX_VALUE_SCHEMA)).alias(
                    "last"
                )
            )
            .select("fix_id", "last.*")
        )
        applied = self._applied.read().filter(F.col("origin") == origin)
        applied = applied.groupBy("fix_id").agg(
            F.max(F.struct(*order_columns)).alias("applied")
        )
        # Use >= so the last logged revision can be reapplied, because its merge may have been interrupted.
        is_latest = F.isnull("applied") | (F.struct(*order_columns) >= F.col("applied"))
        latest_revisions = checkpoint_rows(
            self._labelled(
                latest_revisions.join(applied, "fix_id", "left").filter(is_latest),
                origin,
                True,
            )
        )
        self._applied.append(latest_revisions)
        self._change(
            latest_revisions.filter(change_kind == "upsert"),
            self._searched().join(latest_revisions, _KEY_COLUMNS, "left_semi"),
        )

    def promote(self, holdout: DataFrame, origin: str = HOLDOUT) -> None:
        """Insert the hold-out fixes that are not archived yet, deduplicated by stake, date and position.

        Each hold-out table needs its own ``origin``, such as its season, since ids are not unique across
        tables. Raises ``ValueError``, and inserts nothing, if a new fix's id collides with an archived one.
        """
        require_columns(holdout, ["fix_id", *FIX_VALUE_SCHEMA], "hold-out fixes")
        candidates = holdout.groupBy(_DEDUP_COLUMNS).agg(
            F.min(F.struct("fix_id", "z", "source_file")).alias("first")
        )
        archived = self._searched()
        holdout_dates = F.broadcast(holdout.select("fix_date").distinct())
        existing_keys = (
            archived.join(holdout_dates, "fix_date", "left_semi")
            .select(_DEDUP_COLUMNS)
            .distinct()
        )
        new_rows = checkpoint_rows(
            candidates.join(existing_keys, _DEDUP_COLUMNS, "left_anti").select(
                *_DEDUP_COLUMNS, "first.*"
            )
        )
        if not new_rows.join(
            archived.filter(F.col("origin") == origin), "fix_id", "left_semi"
        ).isEmpty():
            raise ValueError(
                f"Origin {origin!r} already has other fixes with these ids; choose a new origin"
            )
        self._change(self._labelled(new_rows, origin))

    def campaign_totals(self) -> DataFrame:
        """Count the historical fixes, promoted fixes and distinct stakes per campaign."""
        return (
            self.fixes()
            .groupBy(F.coalesce("campaign", F.lit(UNKNOWN)).alias("campaign"))
            .agg(
                F.count_if(F.col("origin") == HISTORY).alias("n_before"),
                F.count_if(F.col("origin") != HISTORY).alias("n_added"),
                F.count_distinct("stake_id").alias("n_stakes"),
            )
        )

    def refresh_velocities(self) -> DataFrame:
        """Incrementally refresh the stored velocity table from the archive and return it.

        The first call computes every stake. Later calls recompute only the stakes that have, or had, a fix that
        changed since the last refresh, and mark them ``touched``. Stakes with no remaining fixes are deleted.
        """
        self._version()
        current_version = self._velocities.version()
        target_version = self._touched.version() or 0
        if current_version is None:
            self._velocities.replace_all(
                self._velocities_of(self.fixes(), touched=False), target_version
            )
        elif current_version < target_version:
            touched_stakes = prepare_lookup(
                self._touched.read(after=current_version).distinct()
            )
            fixes = checkpoint_rows(
                self._fixes.read(near=touched_stakes).join(
                    touched_stakes, "stake_id", "left_semi"
                )
            )
            self._velocities.replace(
                touched_stakes, self._velocities_of(fixes, touched=True), target_version
            )
        return self._velocities.read()

    def _velocities_of(self, fixes: DataFrame, touched: bool) -> DataFrame:
        velocities = stake_velocity(
            Cleaning(fixes, self.settings).tracks(), self.settings
        )
        return velocities.withColumn("touched", F.lit(touched))

    def _version(self) -> int:
        """Return the archive's current version. Raises ``FileNotFoundError`` if there is no archive."""
        version = (
            self._fixes.version() if self._draft is None else len(self._draft.changes)
        )
        if version is None:
            raise FileNotFoundError(
                f"No archive at {self._fixes.path}: create it first"
            )
        return version

    def _searched(self) -> DataFrame:
        """Return the fixes without deduplicating them, for lookups that tolerate duplicate rows."""
        return (
            self._fixes.read()
            if self._draft is None
            else self._draft.rows(with_repeats=True)
        )

    def _labelled(
        self, rows: DataFrame, origin: str, revised: bool = False
    ) -> DataFrame:
        campaign = parse_campaign("source_file", self.settings)
        return rows.withColumns(
            {"origin": F.lit(origin), "revised": F.lit(revised), "campaign": campaign}
        )

    def _change(
        self, new_rows: DataFrame, deleted_rows: DataFrame | None = None
    ) -> None:
        version = self._version() + 1
        affected_keys = new_rows.select("stake_id", *_KEY_COLUMNS)
        affected_keys = checkpoint_rows(
            affected_keys
            if deleted_rows is None
            else affected_keys.union(deleted_rows.select(affected_keys.columns))
        )
        self._touched.append(affected_keys.select("stake_id").distinct())
        if self._draft is None:
            self._fixes.replace(affected_keys, new_rows, version)
        else:
            self._draft.changes.append(
                (None if deleted_rows is None else affected_keys, new_rows)
            )
