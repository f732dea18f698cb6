"""Queries that update the stored archive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from firnflow.plans import season
from firnflow.plans.archive import FixArchive
from firnflow.queries import inputs
from firnflow.scale.workspace import new_scratch_path
from firnflow.sources.tables import read_table


def _create_archive(spark: SparkSession, folder: str) -> FixArchive:
    archive = FixArchive(spark, new_scratch_path(spark, "archive"))
    archive.create(inputs.fixes(spark, folder))
    return archive


def apply_fix_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge upserts and deletes into the archive and return its fixes."""
    archive = _create_archive(spark, folder)
    archive.apply_revisions(read_table(spark, folder, "fix_revisions"))
    return archive.fixes().drop("origin", "campaign")


def refresh_velocities(spark: SparkSession, folder: str) -> DataFrame:
    """Apply revisions and return the stored velocity table, recomputing only the affected stakes."""
    archive = _create_archive(spark, folder)
    archive.refresh_velocities()
    archive.apply_revisions(read_table(spark, folder, "fix_revisions"))
    return archive.refresh_velocities().select(
        "stake_id", "n_segments", "last_kept_date", "vx", "vy", "touched"
    )


def promote_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new holdout fixes into the archive and return its totals per campaign."""
    archive = _create_archive(spark, folder)
    archive.promote(inputs.holdout(spark, folder))
    return archive.campaign_totals()


def season_update(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the revisions and the validated season, publish for the next one, and return the changes per stake."""
    tables = (
        read_table(spark, folder, name)
        for name in ("fixes", "fix_revisions", "holdout_fixes", "visit_notes")
    )
    return season.season_update(
        *tables,
        new_scratch_path(spark, "editions"),
        next_target_date=dt.date(2026, 12, 20)
    )
