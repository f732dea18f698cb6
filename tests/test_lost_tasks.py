"""Jobs must produce the same results when tasks fail midway and are retried, as happens on executor loss."""

import hashlib

from pyspark import TaskContext

from firnflow import Settings
from firnflow.operators import raw_order
from firnflow.operators.cleaning import Cleaning
from firnflow.scale.workspace import checkpoint_with_count
from firnflow.sinks.append_table import AppendTable
from firnflow.sources.folders import unpack_workbooks
from tests.builders import NOON, make_df
from tests.compare import assert_same_rows
from tests.networks import generate_skewed_network


def fail_first_attempt(df):
    """Return the same rows from tasks that fail on their first attempt after emitting partial output."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("made-up loss of an executor")
            yield batch

    return df.repartition(3).checkpoint().mapInArrow(inject_failure, df.schema)


def test_skewed_stake_ordering_and_cleaning_are_stable_on_retry(spark):
    fixes = make_df(spark, "fixes", generate_skewed_network(seed=4, days=3))
    skew_settings = Settings(crowded_rows=50)
    flaky_fixes = fail_first_attempt(fixes)
    assert_same_rows(
        raw_order.raw_trajectories(flaky_fixes, skew_settings),
        raw_order.raw_trajectories(fixes),
    )
    assert_same_rows(
        Cleaning(flaky_fixes, skew_settings).verdicts(), Cleaning(fixes).verdicts()
    )


def test_rows_are_counted_and_written_exactly_once(spark, tmp_path):
    df = spark.range(1000)
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    table.append(fail_first_attempt(df), 0)
    assert_same_rows(table.read(), df)
    assert checkpoint_with_count(fail_first_attempt(df))[1] == 1000


def test_workbooks_are_unpacked_intact_without_duplicates(spark, tmp_path):
    files = {f"raw/{i}.xlsx": bytes([i]) * 1000 for i in range(60)}
    workbooks = make_df(
        spark, "workbooks", [(path, NOON, content) for path, content in files.items()]
    )
    actual = (
        unpack_workbooks(fail_first_attempt(workbooks), str(tmp_path))
        .fingerprints(spark)
        .select("file_path", "digest")
    )
    assert_same_rows(
        actual,
        [
            (path, hashlib.sha256(content).hexdigest())
            for path, content in files.items()
        ],
    )
