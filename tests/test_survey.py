"""End-to-end tests for the survey job, including the CLI and recovery from interrupted runs."""

import datetime as dt
import json
import re
from dataclasses import replace

import pytest

from firnflow import DEFAULTS, Settings
from firnflow.cli import main
from firnflow.operators import coverage, trajectories
from firnflow.operators.cleaning import Cleaning
from firnflow.plans import survey
from firnflow.queries import inputs
from firnflow.queries.catalog import QUERIES
from firnflow.sinks import csv_tables
from firnflow.sinks.editions import get_current_snapshot
from firnflow.sinks.map_layers import read_geometries, read_layer
from tests.builders import (
    NOON,
    sheet,
    make_survey_workbook,
    make_workbook,
    write_tables,
)
from tests.compare import assert_same_rows

# EH01 has four fixes on 11 January. Deduplication keeps the one from the earliest survey, first sheet and first row.
WORKBOOK_FILES = {
    "raw/z_stakes2324a.xlsx": make_survey_workbook(
        hurd=[
            ("EH01", "01/01/24", 0, 0, 10),
            ("EH01", "11/01/24", 10, 0, 9),
            ("EH02", "01/01/24", 5, 5, 10),
        ],
        johnsons=[
            ("EH01", "11/01/24", 11, 0, 9),
            ("EJ01", "01/01/24", 0, 0),
            ("EJ01", "02/01/24", 900, 0),
        ],
    ),
    "raw/a.xlsx": make_survey_workbook([("EH01", "11/01/24", 12, 0, 9)]),
    "raw/stakes2425b.xlsx": make_survey_workbook(
        hurd=[("EH01", "11/01/24", 13, 0, 9), ("EH01", "31/01/24", 30, 0, 8)],
        johnsons=[("EH02", None, None, None, None, "ESTACA PERDIDA")],
    ),
    "raw/broken.xlsx": b"made-up damage",
    "validation/stakes2526a.xlsx": make_survey_workbook(
        [("EH01", "10/02/24", 43, 4, 7)]
    ),
}


@pytest.fixture(scope="module")
def field(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("field")
    for path, content in WORKBOOK_FILES.items():
        (input_dir / path).parent.mkdir(exist_ok=True)
        (input_dir / path).write_bytes(content)
    return input_dir


def test_survey_cli_publishes_outputs_and_reruns_without_validation(
    spark, field, tmp_path, capsys, caplog
):
    output_dir = str(tmp_path / "outputs")
    command = ["survey", "--raw", str(field / "raw"), "--output", output_dir]
    main(
        [
            *command,
            "--validation",
            str(field / "validation"),
            "--target-date",
            "2024-03-01",
        ]
    )
    expected_report = {
        "n_stakes": 3,
        "recent_campaigns": ["2023-2024", "2024-2025"],
        "n_recent_stakes": 1,
        "n_single_point": 1,
        "n_outlier_stakes": 1,
        "n_segments": 2,
        "n_predicted": 1,
        "n_validated": 1,
        "rmse_dist_m": 5.0,
    }
    assert json.loads(capsys.readouterr().out) == expected_report
    snapshot = get_current_snapshot(spark, output_dir)
    assert_same_rows(
        csv_tables.DISPLACEMENTS.read(spark, snapshot).select("dt_days", "dx"),
        [(10, 10.0), (20, 20.0)],
    )
    assert_same_rows(
        csv_tables.PREDICTIONS.read(spark, snapshot).select(
            "stake_id", "x_pred", "prediction_status_detail"
        ),
        [
            ("EH01", 60.0, ""),
            ("EH02", None, "lost"),
            ("EJ01", None, "not anymore monitored"),
        ],
    )
    assert_same_rows(
        csv_tables.VALIDATION_SUMMARY.read(spark, snapshot),
        [(1, 3.0, 4.0, 5.0, 5.0, 5.0)],
    )
    assert (
        read_layer(spark, snapshot, "validation").first().wkt
        == "LINESTRING (40.0 0.0, 43.0 4.0)"
    )

    main([*command, "--validation", str(tmp_path), "--target-date", "2025-01-01"])
    assert json.loads(capsys.readouterr().out) == expected_report | {
        "n_validated": 0,
        "rmse_dist_m": None,
    }
    assert "without validation" in caplog.text
    snapshot = get_current_snapshot(spark, output_dir)
    outputs = {
        (row.kind, row.output_name): row
        for row in survey.describe_published_outputs(spark, snapshot).collect()
    }
    assert len(outputs) == 11
    assert {name for (_, name), row in outputs.items() if not row.n_rows} == {
        "validation",
        "validation_summary",
        "validation_details",
    }
    assert {row.target_date for row in outputs.values()} == {None, dt.date(2025, 1, 1)}


def test_readers_see_consistent_snapshot_and_restart_matches_fresh_run(
    spark, awkward_folder, tmp_path, capsys
):
    tables = [
        read(spark, awkward_folder)
        for read in (inputs.fixes, inputs.notes, inputs.holdout)
    ]
    reused_dir = str(tmp_path / "reused")
    fresh_dir = str(tmp_path / "fresh")
    new_settings = replace(DEFAULTS, target_date=dt.date(2030, 1, 1), max_speed=1.0)

    def interrupt(name):
        raise InterruptedError(name)

    survey.archive_run(*tables, reused_dir)
    first_snapshot = get_current_snapshot(spark, reused_dir)
    files = {file: file.read_bytes() for file in tmp_path.rglob("part-*")}
    with pytest.raises(InterruptedError):
        survey.archive_run(
            *tables, reused_dir, new_settings, validate=False, on_published=interrupt
        )

    observed_snapshots = []
    report = survey.archive_run(
        *tables,
        reused_dir,
        new_settings,
        False,
        lambda name: observed_snapshots.append(get_current_snapshot(spark, reused_dir)),
    )
    assert set(observed_snapshots) == {first_snapshot} and all(
        file.read_bytes() == content for file, content in files.items()
    )
    assert_same_rows(
        report, survey.archive_run(*tables, fresh_dir, new_settings, validate=False)
    )
    for read in (read_geometries, *(table.read for table in csv_tables.CSV_TABLES)):
        assert_same_rows(
            *(
                read(spark, get_current_snapshot(spark, output_dir))
                for output_dir in (reused_dir, fresh_dir)
            )
        )

    main(["editions", "--output", reused_dir])
    listing = json.loads(capsys.readouterr().out)
    assert (listing["current"], listing["earlier"]) == (
        get_current_snapshot(spark, reused_dir),
        [first_snapshot],
    )
    assert len(listing["unfinished"]) == 1 and len(listing["layers"]) == 3


def test_missing_column_fails_before_writing_output(
    spark, awkward_folder, tmp_path, capsys
):
    fixes_path = f"{awkward_folder}/fixes.parquet"
    with pytest.raises(SystemExit):
        main(
            [
                "archive",
                "--fixes",
                fixes_path,
                "--notes",
                fixes_path,
                "--output",
                str(tmp_path / "outputs"),
            ]
        )
    assert "gps_comment" in capsys.readouterr().err
    assert not (tmp_path / "outputs").exists()


def test_empty_input_reports_zero_counts(spark, empty_folder):
    assert QUERIES["survey_run"](spark, empty_folder).first() == (
        0,
        [],
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    )


@pytest.fixture(scope="module")
def packed(tmp_path_factory):
    files = WORKBOOK_FILES | {
        "raw/_other sheets.xlsx": make_workbook({"Hoja1": sheet()}),
        "raw/notes.txt": b"",
    }
    rows = [(path, NOON, content) for path, content in files.items()]
    return write_tables(tmp_path_factory.mktemp("packed"), workbooks=rows)


def test_rerun_with_new_settings_leaves_no_stale_outputs(spark, packed):
    target_date = dt.date(2026, 12, 20)
    assert_same_rows(
        QUERIES["survey_rerun"](spark, packed),
        [
            ("table", "displacements_list", 2, None),
            ("table", "trajectory_issues", 5, None),
            ("table", "stake_historic", 3, None),
            ("table", "campaign_summary", 6, None),
            ("table", "predictions", 3, target_date),
            ("table", "validation_summary", 0, None),
            ("table", "validation_details", 0, None),
            ("layer", "historic", 1, None),
            ("layer", "predictions", 1, target_date),
            ("layer", "unpredicted_points", 2, target_date),
            ("layer", "validation", 0, None),
        ],
    )


def test_input_without_usable_raw_workbooks_preserves_existing_outputs(spark, packed):
    assert_same_rows(
        QUERIES["delivery_gate"](spark, packed),
        [
            ("whole", "raw", 3, 1, 1, 0, "some_unusable", True, 3),
            ("whole", "validation", 1, 0, 0, 0, "ok", True, 3),
            ("broken", "raw", 0, 1, 1, 0, "none_usable", False, 3),
            ("broken", "validation", 0, 0, 0, 0, "empty", False, 3),
        ],
    )


def test_rejection_reasons_are_reported_until_next_successful_run(
    spark, field, tmp_path, capsys, caplog
):
    (tmp_path / "a.xlsx").write_bytes(make_workbook({"Stakes Hurd": sheet()}))
    output_dir = str(tmp_path / "outputs")
    with pytest.raises(SystemExit, match="1"):
        main(["survey", "--raw", str(tmp_path), "--output", output_dir])
    assert (
        "1 missing_sheet" in capsys.readouterr().err
        and "No workbook in folder raw is usable" in caplog.text
    )
    assert get_current_snapshot(spark, output_dir) is None
    (rejected,) = survey.refused_workbooks(spark, output_dir).collect()
    assert rejected == ("raw/a.xlsx", "missing_sheet", ["Stakes Johnsons"], None)

    main(["survey", "--raw", str(field / "raw"), "--output", output_dir])
    assert survey.refused_workbooks(spark, output_dir).isEmpty()


@pytest.mark.parametrize(
    ("settings", "n_scans"), [(DEFAULTS, 2), (Settings(crowded_stakes=()), 1)]
)
def test_run_cleans_fixes_once_and_scans_them_at_most_twice(
    spark, awkward_folder, tmp_path, monkeypatch, capsys, settings, n_scans
):
    fixes = inputs.fixes(spark, awkward_folder)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    def explain_and_stage(df, *args, stage=survey.staged_and_measured, **metrics):
        df.explain("formatted")
        return stage(df, *args, **metrics)

    monkeypatch.setattr(survey, "staged_and_measured", explain_and_stage)
    survey.archive_run(
        fixes.mapInArrow(count_rows, fixes.schema), None, None, str(tmp_path), settings
    )
    assert n_rows_read.value == n_scans * fixes.count()
    assert len(re.findall(r"aggregate\(sequence\(", capsys.readouterr().out)) == 1


@pytest.mark.parametrize(
    "settings",
    [DEFAULTS, Settings(crowded_rows=12), Settings(crowded_stakes=("EHalone", ""))],
)
def test_single_pass_issues_and_counts_match_separate_analyses(
    spark, awkward_folder, settings
):
    fixes = inputs.fixes(spark, awkward_folder)
    analysis = survey.analyse(fixes, None, None, settings)
    assert_same_rows(
        analysis.issues, trajectories.trajectory_issues(Cleaning(fixes).verdicts())
    )
    assert_same_rows(
        *map(
            coverage.campaign_summary,
            (analysis.counts, coverage.count_fixes_by_campaign(fixes)),
        )
    )
