"""Tests for CSV sink formatting, sort order and lossless round trips."""

import csv
import random

from firnflow.sinks import csv_tables
from tests.builders import day
from tests.compare import assert_same_rows
from tests.networks import EDGE_CASE_IDS

SEGMENT_SCHEMA = (
    "stake_id string, glacier string, date_start date, date_end date, "
    "dt_days double, dx double, dy double, dz double, daily_segment_speed double"
)


def test_csv_output_has_fixed_decimals_and_empty_nulls(spark, tmp_path):
    segment = (
        "EH1",
        None,
        day(0),
        day(376),
        376.0,
        0.000004,
        -12345678.123455,
        None,
        0.000625,
    )
    csv_tables.DISPLACEMENTS.write(
        spark.createDataFrame([segment], SEGMENT_SCHEMA), str(tmp_path)
    )
    (part_file,) = (tmp_path / "displacements_list").glob("*.csv")
    assert part_file.read_text().splitlines() == [
        "stake_id,glacier,date_start,date_end,dt_days,dx,dy,dz,daily_segment_speed",
        "EH1,,2024-12-01,2025-12-12,376,0.00000,-12345678.12346,,0.00062",
    ]


def test_csv_output_is_globally_sorted_across_part_files(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "md5(string(id % 70000)) AS stake_id",
        "string(id) AS campaign",
        "id AS n_measurements",
        "'' AS status",
    )
    csv_tables.CAMPAIGN_SUMMARY.write(df, str(tmp_path))
    part_files = sorted((tmp_path / "campaign_summary").glob("*.csv"))
    keys = [
        row[:2]
        for part_file in part_files
        for row in list(csv.reader(part_file.read_text().splitlines()))[1:]
    ]
    assert len(part_files) > 1 and len(keys) == 200_000 and keys == sorted(keys)


def test_arbitrary_stake_ids_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(0)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "'",
        "a",
        "\0",
        "\x85",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    ids = {
        *EDGE_CASE_IDS,
        "x" * 50_000,
        *("".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(3000)),
    }
    segments = [
        (stake_id, None, day(0), day(1), 1.0, 0.5, 0.5, None, 0.5) for stake_id in ids
    ]
    csv_tables.DISPLACEMENTS.write(
        spark.createDataFrame(segments, SEGMENT_SCHEMA), str(tmp_path)
    )
    assert_same_rows(
        csv_tables.DISPLACEMENTS.read(spark, str(tmp_path)).select("stake_id"),
        [(stake_id,) for stake_id in ids],
    )
