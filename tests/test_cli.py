"""Tests for the smaller CLI commands. End-to-end runs are covered in ``test_survey``."""

import json

import pyarrow.parquet as pq
import pytest

from firnflow.cli import main
from firnflow.queries.catalog import QUERIES
from tests.builders import (
    Fix,
    Revision,
    make_arrow_table,
    collect_by_key,
    day,
    make_fixes,
    sheet,
    make_workbook,
    write_tables,
)


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(
        tmp_path,
        fixes=make_fixes({"a": [(0, 0), (10, 1), (20, 2)], "b": [(0, 0)]}),
        holdout_fixes=[Fix(1, "a", day(30), 3), Fix(2, "a", day(40), 4)],
        fix_revisions=[Revision(1, 4, "delete")],
    )


def test_queries_can_be_listed_and_run_by_name(spark, data, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "stake_velocity", "--data", data, "--output", f"{data}/result"])
    assert collect_by_key(spark.read.parquet(f"{data}/result"))["a"].vx == 0.1


def test_update_creates_archive_applies_revisions_and_promotes_holdout(data, capsys):
    change_args = [
        "--revisions",
        f"{data}/fix_revisions.parquet",
        "--promote",
        f"{data}/holdout_fixes.parquet",
    ]
    main(
        [
            "update",
            "--output",
            f"{data}/archive",
            "--fixes",
            f"{data}/fixes.parquet",
            *change_args,
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"fixes": 5, "velocities": 1}


def test_stream_scores_files_in_landing_directory(spark, data, tmp_path):
    (tmp_path / "holdout_fixes").mkdir()
    pq.write_table(
        make_arrow_table("holdout_fixes", [Fix(1, "a", day(30), 23)]),
        tmp_path / "holdout_fixes" / "1.parquet",
    )
    command = [
        "stream",
        "forecast_errors",
        "--landing",
        data,
        "--output",
        f"{data}/job",
    ]
    with pytest.raises(SystemExit, match="--history"):
        main(command)
    main([*command, "--history", f"{data}/fixes.parquet"])
    assert spark.read.parquet(f"{data}/job/forecast_errors").select(
        "err_dist_m", "is_alert"
    ).collect() == [(20, True)]


@pytest.mark.parametrize("command", ["ingest", "watch"])
def test_workbook_ingestion_uses_settings_file(spark, tmp_path, command):
    raw_dir = tmp_path / "raw"
    settings_path = tmp_path / "settings.json"
    output_dir = tmp_path / "tables"
    raw_dir.mkdir()
    (raw_dir / "poles2021a.xlsx").write_bytes(
        make_workbook({"North": sheet(("N1", "1-1-2021", 1, 2, 3))})
    )
    settings_path.write_text(
        json.dumps(
            {
                "sheets": ["North"],
                "file_keyword": "poles",
                "glacier_prefixes": {"N": "north"},
            }
        )
    )
    main(
        [
            command,
            "--raw",
            str(raw_dir),
            "--settings",
            str(settings_path),
            "--output",
            str(output_dir),
        ]
    )
    measurements_df = spark.read.parquet(str(output_dir / "measurements"))
    assert measurements_df.select("glacier", "campaign").collect() == [
        ("north", "2020-2021")
    ]
