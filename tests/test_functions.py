"""Tests for column expressions against hand-picked values and Python equivalents. Malformed cells are synthetic."""

import datetime as dt
import random
import struct
import sys

import numpy as np
from pyspark.sql import functions as F

from firnflow import Settings
from firnflow.functions import dates, geometry, labels, numeric, text


def assert_maps(spark, column_fn, expected, kind="string"):
    df = spark.createDataFrame(
        [(value,) for value in expected], f"value {kind}"
    ).coalesce(1)
    assert (
        dict(
            zip(
                expected,
                (row[0] for row in df.select(column_fn(F.col("value"))).collect()),
            )
        )
        == expected
    )


def test_dates_are_parsed_day_first(spark):
    january_third = dict.fromkeys(
        ["03/01/24", "03-01-2024", "3-1-2024", "\xa003/01-2024\n"], "2024-01-03"
    )
    invalid = [
        "3-1-24",
        "31-02-2024",
        "03.01.2024",
        "2024-01-03",
        "03-01-2024 00:00",
        "",
        None,
        "today",
        "45294",
    ]
    expected = {
        **january_third,
        **dict.fromkeys(
            [
                *invalid,
                "01-01-0000",
                "29-02-1900",
                "1-13-2024",
                "\u0663-1-2024",
                "003-1-2024",
            ]
        ),
        "01-01-49": "2049-01-01",
        "01-01-50": "1950-01-01",
        "1-1-0001": "0001-01-01",
        "10-10-1582": "1582-10-10",
        "31-12-9999": "9999-12-31",
    }
    assert_maps(
        spark,
        lambda col: dates.parse_date(dates.normalize_date(col)).cast("string"),
        expected,
    )


def test_century_pivot_is_configurable(spark):
    expected = {"01-01-29": "01-01-2029", "01/01/30": "01-01-1930", " 1/1/30": "1-1-30"}
    assert_maps(
        spark, lambda col: dates.normalize_date(col, Settings(year_pivot=30)), expected
    )


def test_seasons_begin_in_september(spark):
    assert_maps(
        spark,
        dates.season_year,
        {dt.date(2024, 8, 31): 2023, dt.date(2024, 9, 1): 2024},
        "date",
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        dt.datetime(2024, 1, 1, 0, 30),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected = {ts.replace(tzinfo=dt.timezone.utc): ts.date() for ts in timestamps}
    assert_maps(spark, dates.utc_date, expected, "timestamp")


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        "1,5",
        "12 m",
        "NaN",
        "Infinity",
        "1e999",
        "-",
        ".",
        "1e",
        "1_0",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "",
    ]
    java_literals = ["7d", "7f", "0x1p3"]
    expected = {"+1.5": 1.5, "-.5": -0.5, "5.": 5.0, "1.2E+3": 1200.0, "\t7\xa0": 7.0}
    expected |= dict.fromkeys([*invalid, *java_literals, None])
    assert_maps(
        spark, lambda col: text.parse_number(text.trim_whitespace(col)), expected
    )


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_contains_ignore_case_matches_literal_substring(spark):
    expected = {
        "x" * 20_000 + "\nA.b\\E (c)": True,
        "a.B\\e (C)": True,
        "axb\\E (c)": False,
        None: False,
    }
    assert_maps(
        spark,
        lambda comment: text.contains_ignore_case(comment, "a.b\\E (c)"),
        expected,
    )


def test_parses_campaign_phase_and_order_from_file_name(spark):
    expected = {
        "stakes2223.xlsx": ("2022-2023", None, 20220),
        "Stakes2324A.xlsx": ("2023-2024", "a", 20231),
        "v2_stakes2324b.xlsx": ("2023-2024", "b", 20232),
        "stakes2324final.xlsx": ("2023-2024", "f", 20230),
        "stakes12 stakes0999B stakes2324a": ("2009-2099", "b", 20092),
        "stakes23245a": ("2023-2024", None, 20230),
        "stakes2324\xe1": ("2023-2024", None, 20230),
        **dict.fromkeys(
            ["survey.xlsx", "stakes_2324a", "sta\N{KELVIN SIGN}es2324a"],
            (None, None, None),
        ),
    }
    assert_maps(spark, lambda name: F.struct(*labels.file_labels(name)), expected)


def test_glacier_is_derived_from_case_sensitive_prefix(spark):
    assert_maps(
        spark,
        labels.glacier_of,
        {"EH01": "hurd", "EJ": "johnson", "eh01": None, " EH01": None, "": None},
    )


def test_rounding_matches_numpy_on_ties(spark):
    values = [
        (random.Random(seed).randrange(-(10**9), 10**9) + 0.5) / 1000
        for seed in range(2000)
    ]
    assert_maps(
        spark,
        lambda value: numeric.round_to(value, 3),
        dict(zip(values, np.round(values, 3))),
        "double",
    )


def test_fixed_point_has_no_exponent_and_no_negative_zero(spark):
    expected = {
        1e-5: "0.00001",
        -1e-9: "0.00000",
        12345678.9: "12345678.90000",
        None: None,
        1e40: f"1{'0' * 40}.00000",
    }
    assert_maps(
        spark, lambda value: numeric.format_fixed_point(value, 5), expected, "double"
    )


def test_speed_formatting_matches_python(spark):
    values = [
        5.125,
        5.375,
        1207.5,
        *(random.Random(seed).randrange(10**9) * 5 / 1000 for seed in range(2000)),
    ]
    expected = {value: f"{value:.2f}" for value in values}
    assert_maps(
        spark,
        lambda value: numeric.format_nearest_decimal(value, 2),
        expected,
        "double",
    )


def test_wkt_and_wkb_round_trip_losslessly(spark):
    rng = random.Random(0)
    line = [
        (rng.uniform(-1, 1) * 10.0**power, rng.uniform(0, 4e6))
        for power in range(-20, 20)
    ]
    wkt = geometry.line_wkt(F.col("line"))
    df = spark.createDataFrame([(line,)], "line array<struct<x: double, y: double>>")
    assert df.select(geometry.wkt_type(wkt), geometry.wkt_vertices(wkt)).first() == (
        "LINESTRING",
        line,
    )
    wkb = geometry.line_wkb(F.col("line"))
    encoded, decoded = df.select(wkb, geometry.wkb_vertices(wkb)).first()
    assert decoded == line
    assert struct.unpack(">bII", encoded[:9]) == (0, 2, len(line))
    assert list(struct.iter_unpack(">2d", encoded[9:])) == line
