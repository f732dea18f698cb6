"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from firnflow.operators.cleaning import Cleaning
from firnflow.operators.forecast import forecast_as_of
from firnflow.queries import inputs
from firnflow.queries.catalog import QUERIES
from firnflow.scale import workspace


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and lowering the skew threshold to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 0)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(name):
        QUERIES[name](spark, sample_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def uses_skew_join(df, capsys):
    df.collect()
    df.explain()
    return "skew=true" in capsys.readouterr().out


def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, capsys):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(55_000))
    )
    key_counts = workspace.prepare_lookup(df.groupBy("key").count())
    assert uses_skew_join(df.join(key_counts, "key"), capsys)


def test_forecast_requests_for_same_stake_and_date_use_skew_join(
    spark, sample_folder, capsys
):
    requests = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS request_id",
        "if(id < 55000, 'EH500', string(id)) AS stake_id",
        "if(id < 55000, NULL, DATE '2020-01-01') AS as_of_date",
        "DATE '2026-01-01' AS target_date",
    )
    day_states = Cleaning(inputs.fixes(spark, sample_folder)).day_states(requests)
    assert uses_skew_join(forecast_as_of(requests, day_states), capsys)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("clean_trajectories", 1),
        ("displacement_segments", 1),
        ("stake_summary", 1),
        ("speed_changes", 1),
        ("yearly_positions", 1),
        ("regression_velocity", 1),
        ("robust_velocity", 1),
        ("height_jumps", 1),
        ("position_forecast", 2),
        ("historic_layer", 2),
        ("validation_details", 2),
    ],
)
def test_each_table_is_shuffled_once_and_each_stake_cleaned_once(plan_of, name, tables):
    plan = plan_of(name)
    assert plan.count("hashpartitioning(") == tables
    assert plan.count("aggregate(sequence(") == 1
    assert not re.search("Cartesian|NestedLoop|Broadcast|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("file_campaigns", {"source_file"}),
        ("campaign_gaps", {"stake_id", "source_file"}),
        ("parse_survey_dates", {"date_cell"}),
        ("stake_summary", {"fix_id", "stake_id", "fix_date", "x", "y", "z"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    read_schemas = " ".join(re.findall("ReadSchema: struct<(.*)>", plan_of(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
