"""Tests for prediction statuses, forecasts and validation metrics against hand-computed values."""

import pytest

from firnflow import Settings
from firnflow.operators import forecast, layers, validation
from firnflow.operators.cleaning import Cleaning
from tests.builders import Note, collect_by_key, day, make_fixes, make_df
from tests.compare import assert_same_rows

SETTINGS = Settings(target_date=day(60))
STEADY_TRACK = [(0, 0), (10, 10), (30, 50)]


def with_source_file(points, name):
    return [(date, x, 0, None, name) for date, x in points]


HISTORY = {
    "steady": STEADY_TRACK,
    "last fix wrong": [(0, 0), (10, 1), (20, 2), (30, 900)],
    "lost": STEADY_TRACK,
    "lost and absent": with_source_file(STEADY_TRACK[:1], "stakes2425a"),
    "lost, found and lost": STEADY_TRACK,
    "absent": with_source_file(STEADY_TRACK, "stakes2425a"),
    "two fixes": STEADY_TRACK[:2],
    "no order": with_source_file(STEADY_TRACK, "campo"),
    "order from an older fix": with_source_file(STEADY_TRACK[:2], "stakes2425a")
    + with_source_file(STEADY_TRACK[2:], "campo"),
    "past the target": [(0, 0), (50, 5), (100, 10)],
}
LOST_REPORTS = [
    ("lost", "stakes2425b"),
    ("lost and absent", "stakes2425b"),
    ("lost, found and lost", "stakes2324a"),
    ("lost, found and lost", "stakes2425b"),
    ("no order", "stakes2425b"),
    ("steady", "campo"),
]
HOLDOUT = {
    "steady": [(60, 97, 4), (60, 0, 0), (70, 0, 0)],
    "lost": [(60, 101)],
    "absent": [(30, 50), (60, 100)],
    "two fixes": [(60, 60)],
    "stranger": [(60, 0)],
}


@pytest.fixture(scope="module")
def histories(spark):
    return (
        Cleaning(make_df(spark, "fixes", make_fixes(HISTORY))).histories().checkpoint()
    )


@pytest.fixture(scope="module")
def stakes(spark, histories):
    notes = [
        Note(n, stake, None, "Estaca perdida", file)
        for n, (stake, file) in enumerate(LOST_REPORTS)
    ]
    return forecast.with_status(
        histories, make_df(spark, "visit_notes", notes)
    ).checkpoint()


@pytest.fixture(scope="module")
def holdout(spark):
    return make_df(spark, "holdout_fixes", make_fixes(HOLDOUT))


def test_status_rules_determine_which_stakes_are_forecast(stakes):
    columns = (
        "stake_id",
        "prediction_status",
        "prediction_status_detail",
        "delta_t_days",
        "vx_est",
        "x_pred",
    )
    assert_same_rows(
        forecast.position_forecast(stakes, SETTINGS).select(*columns),
        [
            ("steady", "predicted", "", 30, 50 / 30, 100.0),
            ("last fix wrong", "predicted", "", 30, 0.1, 903.0),
            ("lost", "unpredicted", "lost", 30, 50 / 30, None),
            ("lost and absent", "unpredicted", "lost", 60, None, None),
            ("lost, found and lost", "predicted", "", 30, 50 / 30, 100.0),
            ("absent", "unpredicted", "not anymore monitored", 30, 50 / 30, None),
            ("two fixes", "unpredicted", "single measurement", 50, None, None),
            ("no order", "predicted", "", 30, 50 / 30, 100.0),
            (
                "order from an older fix",
                "unpredicted",
                "not anymore monitored",
                30,
                50 / 30,
                None,
            ),
            ("past the target", "predicted", "", -40, 0.1, 6.0),
        ],
    )


def test_no_stake_is_marked_lost_without_visit_notes(histories):
    statuses = collect_by_key(
        forecast.prediction_status(forecast.with_status(histories))
    )
    assert statuses["lost"].prediction_status == "predicted"
    assert (
        statuses["lost and absent"].prediction_status_detail == "not anymore monitored"
    )


def test_min_segments_setting_allows_single_segment_forecast(spark):
    cleaning = Cleaning(
        make_df(spark, "fixes", make_fixes(HISTORY)), Settings(min_segments=1)
    )
    forecasts = forecast.position_forecast(
        forecast.with_status(cleaning.histories()), SETTINGS
    )
    assert collect_by_key(forecasts)["two fixes"].x_pred == 60


def test_reports_forecasts_based_on_rejected_fixes(stakes):
    warnings = forecast.forecasts_from_rejected_fixes(stakes, SETTINGS)
    assert_same_rows(warnings, [("last fix wrong", 7, 6, 6.0, 0.0, 897.0)])


def test_errors_are_predicted_minus_first_observed(histories, holdout):
    details = validation.validation_details(
        validation.build_holdout_pairs(histories, holdout)
    )
    expected = [("steady", 3.0, -4.0, 5.0), ("lost", -1.0, 0.0, 1.0)]
    assert_same_rows(
        details.select("stake_id", "err_x_m", "err_y_m", "err_dist_m"), expected
    )


def test_every_unscored_stake_has_exclusion_reason(histories, holdout):
    outcomes = {
        stake: row.outcome
        for stake, row in collect_by_key(
            validation.holdout_exclusions(histories, holdout)
        ).items()
    }
    exclusions = {
        "absent": "not_later",
        "two fixes": "no_velocity",
        "stranger": "no_history",
    }
    assert (
        outcomes
        == dict.fromkeys(HISTORY, "not_observed")
        | dict.fromkeys(HOLDOUT, "validated")
        | exclusions
    )


def test_summary_interpolates_median_for_even_row_count(spark):
    details = spark.createDataFrame(
        [(-e, 0.0, e) for e in (1.0, 2.0, 3.0, 10.0)],
        ["err_x_m", "err_y_m", "err_dist_m"],
    )
    assert_same_rows(
        validation.validation_summary(details), [(4, 4.0, 0.0, 4.0, 28.5**0.5, 2.5)]
    )


def test_map_layers_match_source_tables(stakes, holdout):
    forecasts = forecast.position_forecast(stakes, SETTINGS)
    historic = collect_by_key(layers.historic_layer(stakes))
    lines = collect_by_key(layers.prediction_layer(forecasts))
    points = collect_by_key(layers.unpredicted_layer(forecasts))
    error_lines = collect_by_key(
        layers.validation_layer(
            validation.validation_details(
                validation.build_holdout_pairs(stakes, holdout)
            )
        )
    )

    assert (
        sorted([*lines, *points]) == sorted(HISTORY) and historic.keys() == lines.keys()
    )
    track = historic["last fix wrong"]
    assert (
        track.cleaned_points,
        track.n_points,
        track.cleaned_last_date,
        track.last_date,
    ) == (3, 4, day(20), day(30))
    assert track.vertices == [(0, 0), (1, 0), (2, 0)]
    assert (track.wkt, track.crs) == (
        "LINESTRING (0.0 0.0, 1.0 0.0, 2.0 0.0)",
        "EPSG:32720",
    )
    assert (lines["steady"].wkt, lines["steady"].pred_dist_m) == (
        "LINESTRING (50.0 0.0, 100.0 0.0)",
        50,
    )
    assert points["lost"].wkt == "POINT (50.0 0.0)"
    assert error_lines["steady"].wkt == "LINESTRING (100.0 0.0, 97.0 4.0)"
