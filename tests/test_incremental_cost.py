"""A small incremental batch must scan only a small fraction of the stored data, regardless of table size."""

import pytest
from pyspark.sql import functions as F

from firnflow import Settings
from firnflow.plans.archive import FixArchive
from firnflow.streaming import alerts, tracks
from firnflow.streaming.inputs import read_table_stream
from tests.builders import Fix, Note, Revision, day, make_df
from tests.compare import assert_same_rows

N_FIXES = 300_000
MANY_BUCKETS = Settings(table_buckets=32)
NEW_FIX = Fix(-1, "EH77", day(25), 0.5)


@pytest.fixture(scope="module")
def history(spark):
    return spark.range(N_FIXES).selectExpr(
        "id AS fix_id",
        "concat('EH', id % 100000) AS stake_id",
        "DATE '2024-12-01' + int(id / 100000) * 10 AS fix_date",
        *(f"rand({seed}) AS {axis}" for seed, axis in enumerate("xyz")),
        "'stakes2425b.xlsx' AS source_file",
        "timestamp_micros(1743500000000000 + xxhash64(id) % 1000000000000) AS received_at",
    )


@pytest.fixture
def share_read(spark, tmp_path):
    """Yield a function that measures the bytes an action reads as a fraction of the Parquet bytes in tmp_path."""

    def get_bytes_read():
        return sum(
            counter.getBytesRead()
            for counter in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure(action):
        stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        bytes_before = get_bytes_read()
        action()
        return (get_bytes_read() - bytes_before) / stored_bytes

    # Disable vectored reads, which bypass the Hadoop FileSystem counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield measure
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


@pytest.mark.parametrize("create", [tracks.clean_trajectories, tracks.track_revisions])
def test_recleaning_one_stake_writes_incrementally_without_original_input(
    spark, history, tmp_path, create
):
    landing = tmp_path / "landing"
    folder = tmp_path / "job"

    def get_stored_bytes():
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    history.filter("fix_id % 100000 < 3000").write.parquet(str(landing))
    job = create(
        read_table_stream(spark, str(landing), "fixes"),
        str(folder),
        Settings(table_buckets=12),
    )
    job.catch_up()
    bytes_before = get_stored_bytes()
    make_df(spark, "fixes", [NEW_FIX._replace(fix_date=day(-9))]).write.mode(
        "overwrite"
    ).parquet(str(landing))
    job.catch_up()
    assert 0 < get_stored_bytes() / bytes_before - 1 < 0.2
    if create is tracks.track_revisions:
        accepted_fixes = tracks.get_revision_tables(spark, str(folder))[
            tracks.KEPT_FIXES
        ].read(after=0)
    else:
        accepted_fixes = job.table.read().filter("stake_id = 'EH77'")
    assert_same_rows(
        accepted_fixes.select("fix_id"), [(-1,), (77,), (100_077,), (200_077,)]
    )


def test_scoring_one_fix_avoids_full_scan(spark, history, tmp_path, share_read):
    batch_df = make_df(spark, "fixes", [NEW_FIX])
    job = alerts.forecast_errors(batch_df, history, str(tmp_path), MANY_BUCKETS)
    assert 0 < share_read(lambda: job.handle_batch(job.stream, 0)) < 0.2
    assert_same_rows(job.table.read().select("fix_id", "delta_t_days"), [(-1, 5)])


def test_matching_one_lost_report_avoids_full_scan(
    spark, history, tmp_path, share_read
):
    notes = make_df(
        spark,
        "visit_notes",
        [Note(1, "EH77", None, "ESTACA PERDIDA", "stakes2425a.xlsx")],
    )
    job = alerts.refound_stakes(notes, history, str(tmp_path))
    job.handle_batch(job.stream.filter(F.isnull("note_id")), 0)
    assert (
        0
        < share_read(
            lambda: job.handle_batch(job.stream.filter(F.isnotnull("note_id")), 1)
        )
        < 0.2
    )
    assert_same_rows(job.table.read().select("fix_id"), [(77,), (100_077,), (200_077,)])


def test_refreshing_one_velocity_avoids_full_scan(spark, history, tmp_path, share_read):
    archive = FixArchive(spark, str(tmp_path), MANY_BUCKETS)
    archive.create(history)
    archive.refresh_velocities()
    archive.apply_revisions(
        make_df(spark, "fix_revisions", [Revision(1, 100_077, "delete")])
    )
    assert 0 < share_read(archive.refresh_velocities) < 0.2
    assert_same_rows(
        archive.refresh_velocities().filter("touched").select("stake_id", "n_segments"),
        [("EH77", 1)],
    )
