"""Tests for WKB geometry, waypoint export and the season update against hand-computed results."""

import datetime as dt
import json
import struct

import pytest
from pyspark.sql import functions as F

from firnflow.cli import main
from firnflow.functions.projection import utm_to_lat_lon
from firnflow.plans.archive import FixArchive
from firnflow.queries.catalog import QUERIES
from firnflow.sinks import csv_tables
from firnflow.sinks.editions import get_current_snapshot
from tests.builders import Fix, Revision, day, make_fixes, write_tables
from tests.compare import assert_same_rows

EAST, NORTH = 200_000.0, 1_300_000.0
TARGET = dt.date(2025, 12, 20)
NEXT_TARGET = dt.date(2026, 12, 20)


def test_layers_are_stored_as_wkb_by_default(spark, tmp_path):
    fixes = make_fixes(
        {"a": [(0, -1), (10, -1), (20, 19, 0.0)], "b": [(0, 1e-300, -0.1)]}
    )
    folder = write_tables(
        tmp_path, fixes=fixes, holdout_fixes=[Fix(1, "a", day(30), 29)]
    )

    def make_expected_line(*xs):
        wkb = struct.pack(">bII", 0, 2, len(xs)) + b"".join(
            struct.pack(">2d", x, 0) for x in xs
        )
        return wkb.hex().upper(), len(wkb), float(min(xs)), 0.0, float(max(xs)), 0.0

    expected_point = (
        struct.pack(">bI2d", 0, 1, 1e-300, -0.1).hex().upper(),
        21,
        1e-300,
        -0.1,
        1e-300,
        -0.1,
    )
    features = [
        ("historic", "a", *make_expected_line(-1, -1, 19)),
        ("predictions", "a", *make_expected_line(19, 383)),
        ("validation", "a", *make_expected_line(29, 29)),
        ("unpredicted_points", "b", *expected_point),
    ]
    assert_same_rows(
        QUERIES["binary_geometry"](spark, folder),
        [(*feature, "EPSG:32720") for feature in features],
    )


@pytest.mark.parametrize(
    ("x", "y", "crs", "degrees"),
    [
        (EAST, NORTH, "EPSG:32720", (-78.070800236, -76.105592149)),
        (500_000.0, 10_000_000.0, "EPSG:32720", (0, -63)),
        (500_000.0, 0.9996 * 4_984_944.378, "EPSG:32631", (45, 3)),
        (-0.001, NORTH, "EPSG:32720", None),
        (EAST, 999_999.999, "EPSG:32720", None),
        (1e308, -1e308, "EPSG:32720", None),
    ],
)
def test_converts_utm_to_lat_lon(spark, x, y, crs, degrees):
    (converted,) = (
        spark.range(1).select(utm_to_lat_lon(F.lit(x), F.lit(y), crs)).first()
    )
    assert (
        converted is None
        if degrees is None
        else tuple(converted) == pytest.approx(degrees, abs=1e-9)
    )


def test_publishes_waypoints_as_geojson_and_quarantines_unconverted(
    spark, tmp_path, capsys
):
    special_char_id = 'EH"1\n'
    track = [(days, EAST - 384 + days, NORTH) for days in (0, 10, 20)]
    stakes = {special_char_id: track, "b": [(3, EAST, NORTH)], "c": [(0, 5, 5)]}
    folder = write_tables(tmp_path, fixes=make_fixes(stakes))
    output = tmp_path / "output"
    coords = EAST, NORTH, -78.070800236, -76.105592149
    assert_same_rows(
        QUERIES["export_waypoints"](spark, folder),
        [
            (special_char_id, "forecast", TARGET, *coords),
            ("b", "last_seen", day(3), *coords),
            ("c", "last_seen", day(0), 5.0, 5.0, None, None),
        ],
    )

    for _ in range(2):
        main(
            ["waypoints", "--fixes", f"{folder}/fixes.parquet", "--output", str(output)]
        )
    lines = [
        line
        for part in (output / "waypoints").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    first, second = sorted(map(json.loads, lines), key=lambda feature: feature["id"])
    assert second["id"] == "b" and first == {
        "type": "Feature",
        "id": special_char_id,
        "geometry": {
            "type": "Point",
            "coordinates": pytest.approx([coords[3], coords[2]]),
        },
        "properties": {
            "stake_id": special_char_id,
            "kind": "forecast",
            "date": "2025-12-20",
        },
    }
    assert_same_rows(
        spark.read.parquet(str(output / "unconverted_waypoints")).select("stake_id"),
        [("c",)],
    )


def test_season_update_is_idempotent(spark, tmp_path, capsys):
    fixes = make_fixes(
        {
            "steady": [(0, 0), (10, 10), (20, 20)],
            "young": [(0, 0), (10, 0)],
            "gone": [(0, 0)],
        }
    )
    season_fixes = [
        Fix(1, "steady", day(20), 25),
        Fix(2, "steady", day(40), 80),
        Fix(3, "young", day(20), 0),
        Fix(4, "new", day(20), 0),
        Fix(5, "gone", day(0), 0),
    ]
    revisions = [Revision(1, 6, "delete"), Revision(2, 2, "unheard of")]
    folder = write_tables(
        tmp_path, fixes=fixes, holdout_fixes=season_fixes, fix_revisions=revisions
    )
    expected_changes = [
        (
            "steady",
            "predicted",
            "predicted",
            "same_status",
            2.0,
            0.0,
            2.0 * 749,
            0.0,
            749.0,
        ),
        (
            "young",
            "single measurement",
            "predicted",
            "status_changed",
            0.0,
            0.0,
            0.0,
            0.0,
            None,
        ),
        ("new", None, "single measurement", "added", *[None] * 5),
        ("gone", "single measurement", None, "removed", *[None] * 5),
    ]
    tables = {
        "--fixes": "fixes",
        "--revisions": "fix_revisions",
        "--holdout": "holdout_fixes",
    }
    input_args = [
        arg
        for option, name in tables.items()
        for arg in (option, f"{folder}/{name}.parquet")
    ]
    old_dir = f"{folder}/{TARGET}"
    new_dir = f"{folder}/{NEXT_TARGET}"
    for _ in range(2):
        main(
            [
                "season",
                *input_args,
                "--output",
                folder,
                "--next-target-date",
                str(NEXT_TARGET),
            ]
        )
        assert json.loads(capsys.readouterr().out) == {
            row[3]: 1 for row in expected_changes
        }
        assert_same_rows(
            spark.read.parquet(f"{get_current_snapshot(spark, new_dir)}/stake_changes"),
            expected_changes,
        )

    assert (
        csv_tables.PREDICTIONS.read(spark, get_current_snapshot(spark, old_dir))
        .filter("x_pred = 384")
        .count()
        == 1
    )
    assert csv_tables.VALIDATION_DETAILS.read(
        spark, get_current_snapshot(spark, new_dir)
    ).isEmpty()
    assert_same_rows(
        FixArchive(spark, new_dir).quarantined_revisions().select("revision_id"), [(2,)]
    )


@pytest.mark.parametrize(
    "name", ["binary_geometry", "export_waypoints", "season_update"]
)
def test_empty_tables_return_empty_results(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).isEmpty()
