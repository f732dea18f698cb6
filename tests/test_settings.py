"""Tests for parsing and validating settings from configuration files."""

import datetime as dt

import pytest

from firnflow import Settings


def test_json_values_are_converted_to_dates_and_tuples():
    values = {
        "target_date": "2030-01-02",
        "sheets": ["North"],
        "glacier_prefixes": {"N": "north"},
    }
    expected = Settings(
        target_date=dt.date(2030, 1, 2),
        sheets=("North",),
        glacier_prefixes=(("N", "north"),),
    )
    assert Settings.from_mapping(values) == expected


@pytest.mark.parametrize(
    "values",
    [{"max_sped": 1}, {"max_speed": 0}, {"headers": ["Id"]}, {"header_row": 9}],
)
def test_invalid_setting_raises_error_naming_the_key(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings.from_mapping(values)
