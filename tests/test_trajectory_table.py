"""Bucketed fixes must give the same results as unbucketed fixes, without shuffling the non-skewed stakes."""

import json

import pytest

from firnflow import Settings
from firnflow.cli import main
from firnflow.operators import motion, raw_order, trajectories
from firnflow.operators.cleaning import Cleaning
from firnflow.queries import inputs, publishing_sql, tracks_sql
from firnflow.sinks.trajectory_table import open_trajectories, store_trajectories
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_new_session_cleans_bucketed_fixes_without_shuffle(
    spark, awkward_folder, tmp_path, capsys
):
    folder = str(tmp_path / "crew's fixes")
    existing_tables = spark.catalog.listTables()
    store_trajectories(inputs.fixes(spark, awkward_folder), folder)
    (table,) = (
        table for table in spark.catalog.listTables() if table not in existing_tables
    )
    spark.sql(f"DROP TABLE {table.name}")

    bucketed_fixes = open_trajectories(spark, folder)
    cleaning = Cleaning(bucketed_fixes)
    raw_trajectories_df = raw_order.raw_trajectories(bucketed_fixes)
    for df in (
        cleaning.tracks(),
        cleaning.verdicts(),
        cleaning.dossiers(),
        raw_trajectories_df,
    ):
        plan = get_query_plan(df, capsys)
        assert "Bucketed: true" in plan and "Exchange" not in plan
    assert "SelectedBucketsCount: 1 out of" in get_query_plan(
        cleaning.tracks().filter("stake_id = 'EH10'"), capsys
    )
    assert_matches_sql(raw_trajectories_df, tracks_sql.RAW_TRAJECTORIES, awkward_folder)
    issues_df = trajectories.trajectory_issues(cleaning.verdicts())
    assert_matches_sql(issues_df, publishing_sql.TRAJECTORY_ISSUES, awkward_folder)


def test_skewed_stake_is_stored_separately_without_changing_results(
    spark, sample_folder, tmp_path
):
    bucketed_fixes = store_trajectories(
        inputs.fixes(spark, sample_folder), str(tmp_path), Settings(crowded_rows=100)
    )
    assert bucketed_fixes.crowded.select("stake_id").distinct().collect() == [
        ("EH500",)
    ]
    assert_matches_sql(
        motion.stake_summary(Cleaning(bucketed_fixes).histories()),
        tracks_sql.STAKE_SUMMARY,
        sample_folder,
    )


def test_archive_command_accepts_bucketed_fixes(
    spark, awkward_folder, tmp_path, capsys
):
    fixes_path, notes_path, holdout_path = (
        f"{awkward_folder}/{name}.parquet"
        for name in ("fixes", "visit_notes", "holdout_fixes")
    )
    bucketed_dir = str(tmp_path / "stored")
    output_dir = str(tmp_path / "results")
    with pytest.raises(FileNotFoundError):
        open_trajectories(spark, bucketed_dir)
    main(["bucket", "--fixes", fixes_path, "--output", bucketed_dir])
    capsys.readouterr()
    main(
        [
            "archive",
            "--fixes",
            bucketed_dir,
            "--notes",
            notes_path,
            "--holdout",
            holdout_path,
            "--output",
            output_dir,
        ]
    )
    with connect_duckdb(awkward_folder) as connection:
        assert_same_rows(
            [json.loads(capsys.readouterr().out).values()],
            connection.sql(publishing_sql.ARCHIVE_RUN),
        )
