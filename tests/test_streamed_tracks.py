"""Tests that streamed tracks, issues and segments match a full recomputation after every micro-batch."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firnflow.settings import Settings
from firnflow.streaming import histories, tracks
from firnflow.streaming.inputs import read_table_stream
from firnflow.streaming.job import StreamJob
from tests import brute_force
from tests.builders import Fix, make_arrow_table, day
from tests.compare import assert_same_rows, collect_rows
from tests.traffic import measure_shuffle_bytes
from tests.test_streaming import crash_in_batch

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Columns to compare for each result table. The second column is the row's event date.
COMPARED_COLUMNS = {
    tracks.KEPT_FIXES: ["stake_id", "fix_date", "fix_id", "x"],
    tracks.ISSUES: ["stake_id", "date", "issue_type"],
    tracks.SEGMENTS: ["stake_id", "date_end", "date_start", "dx", "dz"],
}


def reference_results(fixes):
    clean_tracks = brute_force.tracks(fixes).values()
    fix_counts = Counter(fix.stake_id for fix in fixes)
    issues = [
        (fix, status)
        for fix, status, _ in brute_force.verdicts(fixes)
        if status != "KEPT"
    ]
    issues += [
        (fix, "ONLY_ONE_POINT") for fix in fixes if fix_counts[fix.stake_id] == 1
    ]
    segments = [segment for track in clean_tracks for segment in pairwise(track)]
    return {
        tracks.KEPT_FIXES: [
            (fix.stake_id, fix.fix_date, fix.fix_id, fix.x)
            for track in clean_tracks
            for fix in track
        ],
        tracks.ISSUES: [(fix.stake_id, fix.fix_date, issue) for fix, issue in issues],
        tracks.SEGMENTS: [
            (b.stake_id, b.fix_date, a.fix_date, b.x - a.x, b.z - a.z)
            for a, b in segments
        ],
    }


@pytest.fixture
def deliveries(monkeypatch):
    """Return batches of late and duplicate fixes. One stake gradually exceeds the state limit; another has a burst."""
    monkeypatch.setattr(histories, "MAX_REMEMBERED_FIXES", 15)
    monkeypatch.setattr(histories, "BURST_ROWS", 20)
    rng = random.Random(0)

    def make_batch(n_burst_rows, first_day):
        stake_ids = [
            *(f"EH{rng.randrange(25)}" for _ in range(30)),
            *["grows"] * 9,
            *["bursts"] * n_burst_rows,
        ]
        readings = (
            (day(rng.randrange(first_day, 30)), rng.uniform(0, 40), 0.0, rng.random())
            for _ in stake_ids
        )
        fixes = [
            Fix(rng.getrandbits(60), stake_id, *reading)
            for stake_id, reading in zip(stake_ids, readings)
        ]
        return fixes + fixes[::13]

    return [make_batch(2, 10), make_batch(60, 5), make_batch(3, 18)]


def write_landing_batch(tmp_path, batch_id, fixes):
    (tmp_path / "landing").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("fixes", fixes), tmp_path / "landing" / f"{batch_id}.parquet"
    )
    return str(tmp_path / "landing")


def test_current_tables_match_reference_after_each_batch_and_crash_recovery(
    spark, tmp_path, deliveries
):
    job_dir, all_fixes = str(tmp_path / "job"), []
    for batch_id, batch in enumerate(deliveries):
        job = tracks.clean_trajectories(
            read_table_stream(
                spark, write_landing_batch(tmp_path, batch_id, batch), "fixes"
            ),
            job_dir,
        )
        if batch_id == 1:
            crash_in_batch(job, batch_id)
        job.catch_up()
        all_fixes += batch
        for name, table in tracks.get_current_tables(spark, job_dir).items():
            assert_same_rows(
                table.read().select(COMPARED_COLUMNS[name]),
                reference_results(all_fixes)[name],
            )


def test_applying_revisions_in_order_matches_reference(spark, tmp_path, deliveries):
    job_dir = str(tmp_path / "job")
    all_fixes = []
    replayed = dict.fromkeys(COMPARED_COLUMNS, ())
    tables = tracks.get_revision_tables(spark, job_dir)
    for batch_id, batch in enumerate(deliveries):
        tracks.track_revisions(
            read_table_stream(
                spark, write_landing_batch(tmp_path, batch_id, batch), "fixes"
            ),
            job_dir,
        ).catch_up()
        all_fixes += batch
        restated_since = dict(
            collect_rows(tables[tracks.RESTATED_STAKES].read(after=batch_id - 1))
        )
        assert restated_since.keys() == {fix.stake_id for fix in batch}
        for name, columns in COMPARED_COLUMNS.items():
            unchanged = [
                row
                for row in replayed[name]
                if row[0] not in restated_since or row[1] < restated_since[row[0]]
            ]
            replayed[name] = unchanged + collect_rows(
                tables[name].read(after=batch_id - 1).select(columns)
            )
            assert_same_rows(replayed[name], reference_results(all_fixes)[name])
    assert min(restated_since["grows"], restated_since["bursts"]) >= day(18)

    for name, columns in COMPARED_COLUMNS.items():
        assert_same_rows(
            tracks.read_result_as_of(spark, job_dir, name).select(columns),
            reference_results(all_fixes)[name],
        )
        as_of_df = tracks.read_result_as_of(
            spark, job_dir, name, as_of=1, settings=Settings(crowded_rows=5)
        )
        assert_same_rows(
            as_of_df.select(columns),
            reference_results(deliveries[0] + deliveries[1])[name],
        )


def test_only_revisions_from_committed_batches_are_visible(spark, tmp_path):
    tables = tracks.get_revision_tables(spark, str(tmp_path))

    def append(name, batch_id, *rows):
        tables[name].append(
            spark.createDataFrame(list(rows), list(tables[name].schema)), batch_id
        )

    def read_current_issues():
        return tracks.read_result_as_of(spark, str(tmp_path), tracks.ISSUES)

    early, late, revised = (("EH1", "OUTLIER", day(offset), "") for offset in (1, 5, 6))
    assert read_current_issues().isEmpty()
    append(tracks.ISSUES, 0, early, early, late)
    append(tracks.RESTATED_STAKES, 0, ("EH1", day(0)))
    append(tracks.ISSUES, 1, revised)
    assert_same_rows(read_current_issues(), [early, early, late])
    append(tracks.RESTATED_STAKES, 1, ("EH1", day(5)))
    assert_same_rows(read_current_issues(), [early, early, revised])


def test_hot_stake_is_spread_across_partitions(spark, tmp_path):
    spark.range(0, 12_000, numPartitions=8).selectExpr(
        "id AS fix_id",
        "if(id % 3 = 0, 'hot', string(id % 100)) AS stake_id",
        "DATE '2025-01-01' AS fix_date",
    ).write.parquet(str(tmp_path / "landing"))
    partition_counts = []

    def record_partition_counts(batch_df, batch_id):
        partition_counts.extend(
            collect_rows(batch_df.groupBy("is_crowded", F.spark_partition_id()).count())
        )

    stream = histories.accumulate_histories(
        read_table_stream(spark, str(tmp_path / "landing"), "fixes")
    )
    StreamJob(
        stream,
        str(tmp_path),
        tracks.get_revision_tables(spark, str(tmp_path))[tracks.RESTATED_STAKES],
        record_partition_counts,
    ).catch_up()
    hot_counts = [n_rows for is_hot, _, n_rows in partition_counts if is_hot]
    assert (
        sum(hot_counts) == 4_000
        and max(hot_counts) <= 2_100
        and sum(n_rows for *_, n_rows in partition_counts) == 12_000
    )


def test_stakes_share_state_rows_and_grouping_is_stable_across_restarts(
    spark, tmp_path
):
    job_dir = str(tmp_path / "job")
    fixes = [Fix(2**60 + n, f"EH{n}", day(5), 1.0, z=None) for n in range(1_000)]
    stream = read_table_stream(spark, write_landing_batch(tmp_path, 0, fixes), "fixes")
    tracks.track_revisions(
        stream, job_dir, results=[tracks.SEGMENTS], expected_fixes=1_000
    ).catch_up()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    try:
        assert (
            spark.read.format("statestore").load(f"{job_dir}/checkpoint").count() <= 256
        )
    finally:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")

    write_landing_batch(tmp_path, 1, [Fix(1, "EH7", day(0), 0.0, z=3.0)])
    tracks.track_revisions(
        stream, job_dir, results=[tracks.SEGMENTS], expected_fixes=10**9
    ).catch_up()
    tables = tracks.get_revision_tables(spark, job_dir)
    assert_same_rows(tables[tracks.RESTATED_STAKES].read(after=0), [("EH7", day(0))])
    assert_same_rows(
        tables[tracks.SEGMENTS].read().select("stake_id", "dx", "dz"),
        [("EH7", 1.0, None)],
    )


def test_hot_stake_does_not_cause_other_stakes_to_be_cleaned_twice(spark, tmp_path):
    def measure_batch_shuffle(n_hot_rows):
        batch_df = spark.range(20_000).selectExpr(
            f"if(id < {n_hot_rows}, 'hot', string(id % 500)) AS stake_id",
            f"id < {n_hot_rows} AS is_crowded",
            "id AS fix_id",
            *(f"rand({seed}) AS {axis}" for seed, axis in enumerate("xyz")),
            "DATE '2025-01-01' + int(id / 1000) AS fix_date",
        )
        job = tracks.track_revisions(
            batch_df, str(tmp_path / str(n_hot_rows)), results=[tracks.ISSUES]
        )
        return measure_shuffle_bytes(spark, lambda: job.handle_batch(batch_df, 0))

    assert measure_batch_shuffle(n_hot_rows=10) < 1.3 * measure_batch_shuffle(
        n_hot_rows=0
    )


def test_reading_current_segments_does_not_shuffle_them(spark, tmp_path):
    tables = tracks.get_revision_tables(spark, str(tmp_path))
    expr_by_type = {"string": F.col("id") % 200, "date": F.lit(day(1))}
    columns = enumerate(tables[tracks.SEGMENTS].schema.items())
    segments = spark.range(20_000).select(
        *(
            expr_by_type.get(dtype, F.rand(n)).alias(name)
            for n, (name, dtype) in columns
        )
    )
    for batch_id in range(2):
        tables[tracks.SEGMENTS].append(segments, batch_id)
        tables[tracks.RESTATED_STAKES].append(
            segments.select("stake_id", F.lit(day(0)).alias("since")).distinct(),
            batch_id,
        )

    def read_segments():
        assert (
            len(
                tracks.read_result_as_of(
                    spark, str(tmp_path), tracks.SEGMENTS
                ).toArrow()
            )
            == 20_000
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert measure_shuffle_bytes(spark, read_segments) < 20_000 * 8
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
