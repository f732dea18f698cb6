"""Annual job: close a season, merge its fixes and revisions into the archive, and publish for the next season."""

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.operators.forecast import compare_forecasts
from firnflow.plans.archive import HISTORY, FixArchive
from firnflow.plans.survey import analyse, publish
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.parquet_tables import replace_table

CHANGES_TABLE = "stake_changes"


def season_update(
    fixes: DataFrame,
    revisions: DataFrame,
    holdout: DataFrame,
    notes: DataFrame | None,
    output: str,
    next_target_date: dt.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish two snapshots, each in a folder named after its target date, and return the changes per stake.

    The current season's snapshot is validated against the holdout. The next season's is built from the archive, where
    the holdout fixes are part of the history, so it has no validation. It includes the changes table, and the archive
    and rejected revisions are stored alongside it. The job is idempotent after both interrupted and completed runs.
    """
    if next_target_date <= settings.target_date:
        raise ValueError("The next target date must be later than the current one")
    current_analysis = analyse(fixes, notes, holdout, settings)
    publish(current_analysis, f"{output}/{settings.target_date}", settings)

    folder = f"{output}/{next_target_date}"
    next_settings = replace(settings, target_date=next_target_date)
    archive = FixArchive(fixes.sparkSession, folder, settings)
    with archive.founding():
        archive.create(fixes)
        # Holdout fixes are deduplicated against the unrevised history, so promote them only once.
        if archive.is_as_created():
            archive.promote(holdout)
        archive.apply_revisions(revisions)

    sort_key = F.struct((F.col("origin") != HISTORY).alias("is_promoted"), "fix_id")
    next_analysis = analyse(
        archive.fixes().withColumn("fix_id", sort_key), notes, None, next_settings
    )
    changes = checkpoint_rows(
        compare_forecasts(current_analysis.stakes, next_analysis.stakes, next_settings)
    )
    write_changes = partial(replace_table, changes, name=CHANGES_TABLE)
    publish(
        next_analysis,
        folder,
        next_settings,
        more_outputs=lambda path: {CHANGES_TABLE: partial(write_changes, path)},
    )
    return changes
