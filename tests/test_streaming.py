"""Tests that streaming results match batch results despite out-of-order data and crashes before commit."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firnflow.plans.ingest import load_decoded
from firnflow.queries import inputs, streams_sql
from firnflow.sources.folders import WorkbookFolders
from firnflow.sources.tables import read_table
from firnflow.streaming import alerts, ingest, monitors, tracks
from firnflow.streaming.inputs import replay_table, read_table_stream
from tests import brute_force
from tests.builders import Fix, make_arrow_table, day, make_survey_workbook
from tests.compare import assert_matches_sql, assert_same_rows


def crash_in_batch(job, crash_batch_id):
    """Run the job and fail after the given batch is written but before it commits, forcing a replay on restart."""

    def handle_then_crash(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        if batch_id == crash_batch_id:
            raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, handle_batch=handle_then_crash).catch_up()


@pytest.mark.parametrize(
    ("create", "streamed", "sql"),
    [
        pytest.param(
            monitors.campaign_progress,
            ["sheet_rows"],
            streams_sql.STREAM_CAMPAIGN_PROGRESS,
            id="progress",
        ),
        pytest.param(
            monitors.last_positions,
            ["fixes"],
            streams_sql.STREAM_LAST_POSITIONS,
            id="positions",
        ),
        pytest.param(
            monitors.arrival_lag, ["fixes"], streams_sql.STREAM_ARRIVAL_LAG, id="lag"
        ),
        pytest.param(
            monitors.field_sessions,
            ["fixes"],
            streams_sql.STREAM_FIELD_SESSIONS,
            id="sessions",
        ),
        pytest.param(
            tracks.clean_trajectories,
            ["fixes"],
            streams_sql.STREAM_CLEAN_TRAJECTORIES,
            id="tracks",
        ),
        pytest.param(
            alerts.refound_stakes,
            ["visit_notes", "fixes"],
            streams_sql.STREAM_REFOUND_STAKES,
            id="refound",
        ),
        pytest.param(
            alerts.forecast_errors,
            ["holdout_fixes"],
            streams_sql.STREAM_FORECAST_ERRORS,
            id="errors",
        ),
    ],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_folder, tmp_path, create, streamed, sql
):
    sources = [
        replay_table(
            read_table(spark, awkward_folder, name), str(tmp_path / name), name
        )
        for name in streamed
    ]
    static_inputs = (
        [inputs.fixes(spark, awkward_folder)]
        if create is alerts.forecast_errors
        else []
    )
    crash_in_batch(create(*sources, *static_inputs, str(tmp_path / "job")), 1)
    resumed_job = create(*sources, *static_inputs, str(tmp_path / "job"))
    assert_matches_sql(resumed_job.catch_up(), sql, awkward_folder)
    assert resumed_job.table.version() >= 2


def test_late_fixes_retract_and_restore_accepted_fixes(spark, tmp_path):
    batches = [
        [
            Fix(10, "a", day(10), 900),
            Fix(11, "a", day(20), 2),
            Fix(12, "a", day(30), 901),
            Fix(13, "b", day(0), 0),
        ],
        [Fix(14, "a", day(0), 0.0)],
        [Fix(9, "a", day(20), 3.0), Fix(14, "a", day(0), 0.0)],
        [Fix(1, "a", day(0), 899.0)],
    ]
    landing_dir, all_fixes = tmp_path / "landing", []
    landing_dir.mkdir()
    job = tracks.clean_trajectories(
        read_table_stream(spark, str(landing_dir), "fixes"), str(tmp_path / "job")
    )
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table("fixes", batch), landing_dir / f"{batch_id}.parquet"
        )
        all_fixes += batch
        expected = [
            (fix.fix_id,)
            for track in brute_force.tracks(all_fixes).values()
            for fix in track
        ]
        assert_same_rows(job.catch_up().select("fix_id"), expected)


def test_workbooks_are_ingested_exactly_once_despite_old_mtime_or_replay(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    validation_dir = tmp_path / "validation"
    job_dir = str(tmp_path / "job")
    (raw_dir / "old").mkdir(parents=True)
    validation_dir.mkdir()
    rows = [
        ("EH01", "03/01/24", 1, 2, 3),
        ("EH02", "sin fecha", 1, 2, 3),
        ("EH03", "4-1-2024", 1, 2),
    ]
    content = make_survey_workbook(rows)
    for path in (
        raw_dir / "stakes2324a [1].xlsx",
        raw_dir / "old" / "a.xlsx",
        raw_dir / "a.xlsx.bak",
        validation_dir / "b.xlsx",
    ):
        path.write_bytes(content)
    (raw_dir / "form.xlsx").write_bytes(make_survey_workbook())
    (raw_dir / "cut.xlsx").write_bytes(content[:99])

    folders = WorkbookFolders(str(raw_dir), str(validation_dir))
    crash_in_batch(ingest.build_workbook_ingest_job(spark, folders, job_dir), 0)
    (raw_dir / "found in a drawer.xlsx").write_bytes(content)
    os.utime(raw_dir / "found in a drawer.xlsx", (86_400, 86_400))

    loaded_paths = [
        "raw/stakes2324a [1].xlsx",
        "raw/found in a drawer.xlsx",
        "validation/b.xlsx",
    ]
    assert_same_rows(
        ingest.build_workbook_ingest_job(spark, folders, job_dir)
        .catch_up()
        .drop("digest"),
        [
            *((path, "ok", 2, 1) for path in loaded_paths),
            ("raw/form.xlsx", "ok", 0, 0),
            ("raw/cut.xlsx", "unreadable", 0, 0),
        ],
    )
    output_tables = ingest.get_ingested_tables(spark, job_dir)
    for name, expected in load_decoded(folders.decode(spark)).tables._asdict().items():
        assert_same_rows(output_tables[name].read(), expected)
