"""Archive updates must be idempotent and independent of batching and order."""

import duckdb
import pytest
from pyspark.sql import functions as F

from firnflow.plans.archive import FixArchive
from firnflow.queries import archive_sql, inputs
from firnflow.sinks.keyed_table import KeyedTable
from firnflow.sources.tables import read_table
from tests.builders import Fix, Revision, day, make_fixes, make_df
from tests.compare import assert_matches_sql, assert_same_rows


def test_revisions_are_order_independent_and_idempotent(
    spark, awkward_folder, tmp_path
):
    archive = FixArchive(spark, str(tmp_path))
    archive.create(inputs.fixes(spark, awkward_folder))
    archive.refresh_velocities()
    revisions_df = read_table(spark, awkward_folder, "fix_revisions")
    archive.apply_revisions(revisions_df.filter(F.col("revision_id") >= 60))
    archive.refresh_velocities()
    archive.apply_revisions(revisions_df.filter(F.col("revision_id") < 60))
    archive.apply_revisions(revisions_df.filter(F.col("revision_id") < 30))
    archive.create(inputs.fixes(spark, awkward_folder))

    assert_matches_sql(
        archive.fixes().drop("origin", "campaign"),
        archive_sql.APPLY_FIX_REVISIONS,
        awkward_folder,
    )
    columns = ["stake_id", "n_segments", "last_kept_date", "vx", "vy"]
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({archive_sql.REFRESH_VELOCITIES})"
    )
    for _ in range(2):
        assert_matches_sql(
            archive.refresh_velocities().select(columns), expected_sql, awkward_folder
        )


@pytest.fixture
def small_archive(spark, tmp_path):
    archive = FixArchive(spark, str(tmp_path))
    archive.create(
        make_df(
            spark,
            "fixes",
            make_fixes(
                {"a": [(0, 900), (10, 1), (20, 2)], "b": [(0, 0)], "c": [(0, 0)]}
            ),
        )
    )
    return archive


def test_recomputes_only_affected_stakes_and_quarantines_invalid_revisions(
    spark, small_archive
):
    small_archive.refresh_velocities()
    revisions = [
        Revision(1, 1, "upsert", "a", day(0), 0.0, 0.0, None, "fix.xlsx"),
        Revision(2, 4, "upsert", "d", day(0), 0.0, 0.0, None, "fix.xlsx"),
        Revision(3, 5, "upsert", "c"),
        *[Revision(4, 5, "DELETE")] * 2,
    ]
    small_archive.apply_revisions(make_df(spark, "fix_revisions", revisions))
    velocities_df = small_archive.refresh_velocities().select(
        "stake_id", "vx", "touched"
    )
    assert_same_rows(
        velocities_df, [("a", 0.1, True), ("c", None, False), ("d", None, True)]
    )
    quarantined_df = small_archive.quarantined_revisions().select(
        "revision_id", "reason"
    )
    assert_same_rows(quarantined_df, [(3, "incomplete_upsert"), (4, "unknown_kind")])


def test_retry_completes_merge_interrupted_after_writing_logs(
    spark, small_archive, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    revisions_df = make_df(spark, "fix_revisions", [Revision(1, 4, "delete")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", raise_interrupted)
        small_archive.apply_revisions(revisions_df)
    assert small_archive.refresh_velocities().count() == 3

    small_archive.apply_revisions(revisions_df)
    assert_same_rows(
        small_archive.refresh_velocities().select("stake_id"), [("a",), ("c",)]
    )
    stored_fixes = duckdb.read_parquet(
        [f"{folder}/*/*.parquet" for folder in small_archive.folders()]
    )
    assert_same_rows(stored_fixes.select("fix_id"), [(1,), (2,), (3,), (5,)])


def test_promote_is_idempotent_and_never_overwrites_fixes(spark, small_archive):
    season_fixes = [
        Fix(1, "a", day(10), 1.0, -0.0),
        Fix(3, "a", day(30), 3.0, z=7.0),
        Fix(2, "a", day(30), 3.0),
    ]
    for _ in range(2):
        small_archive.promote(make_df(spark, "holdout_fixes", season_fixes))

    next_season_df = make_df(spark, "holdout_fixes", [Fix(2, "a", day(400), 40.0)])
    with pytest.raises(ValueError, match="origin"):
        small_archive.promote(next_season_df)
    small_archive.promote(next_season_df, origin="next")

    promoted_df = (
        small_archive.fixes()
        .filter("origin != 'history'")
        .select("origin", "fix_id", "fix_date", "z")
    )
    assert_same_rows(
        promoted_df, [("holdout", 2, day(30), None), ("next", 2, day(400), None)]
    )
    assert_same_rows(small_archive.campaign_totals(), [("2024-2025", 5, 2, 3)])


def test_initial_load_with_changes_is_written_once_after_interruption(spark, tmp_path):
    history = make_fixes({"a": [(0, 0), (10, 1)], "b": [(0, 0)]})
    season_fixes = [Fix(1, "a", day(10), 1.0), Fix(2, "a", day(30), 3.0)]
    revisions = [
        Revision(1, 2, "delete"),
        Revision(2, 3, "upsert", "c", day(1), 5.0, 0.0, None, "fix.xlsx"),
    ]
    archive = FixArchive(spark, str(tmp_path))

    def populate_archive():
        archive.create(make_df(spark, "fixes", history * 2))
        archive.promote(make_df(spark, "holdout_fixes", season_fixes))
        archive.apply_revisions(make_df(spark, "fix_revisions", revisions))

    with pytest.raises(InterruptedError), archive.founding():
        populate_archive()
        raise InterruptedError
    with archive.founding():
        populate_archive()

    expected = [
        ("history", 1, "a", False),
        ("history", 3, "c", True),
        ("holdout", 2, "a", False),
    ]
    assert_same_rows(
        archive.fixes().select("origin", "fix_id", "stake_id", "revised"), expected
    )
    assert (
        len(list(tmp_path.glob("archive/edition=*"))) == 1
        and not archive.is_as_created()
    )
