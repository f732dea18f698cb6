"""Test cleaning against hand-computed cases and a brute-force reference, for both skewed and non-skewed stakes."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from firnflow import Settings
from firnflow.operators import (
    crowded_stakes,
    motion,
    quality,
    raw_order,
    sensitivity,
    trajectories,
)
from firnflow.operators.cleaning import Cleaning
from firnflow.scale import crowding
from firnflow.schemas import MissingColumnError
from tests import brute_force
from tests.builders import Fix, collect_by_key, day, make_fixes, make_df
from tests.compare import assert_same_rows
from tests.networks import generate_skewed_network

CASES = {
    "steady": [(0, 0), (10, 10), (30, 50)],
    "spike": [(0, 0), (10, 900), (20, 2), (30, 3)],
    "two spikes": [(0, 0), (10, 900), (20, 901), (30, 3)],
    "at the limit": [(0, 0), (10, 50)],
    "bad first fix": [(0, 900), (10, 1), (20, 2), (200, 20)],
    "second try": [(0, 0), (10, 900), (10, 1)],
    "far duplicate": [(0, 0), (0, 1000), (10, 1)],
    "there and back": [(0, 0), (10, 1), (20, 0)],
    "missing height": [(0, 0, 0, 10), (10, 10, 0, None), (30, 50, 0, 7)],
    "one fix": [(0, 0)],
    "only duplicates": [(0, 0), (0, 0)],
}
FIX_AND_COPIES_STRATEGY = st.tuples(
    st.sampled_from("ab"), st.integers(0, 6), st.integers(-20, 20), st.integers(1, 2)
)
LOW_SKEW_THRESHOLD_SETTINGS = Settings(crowded_rows=50)


@pytest.fixture(scope="module")
def cases(spark):
    return Cleaning(make_df(spark, "fixes", make_fixes(CASES)))


@pytest.fixture(scope="module")
def crowd():
    return generate_skewed_network(seed=2)


@pytest.fixture(scope="module")
def gathered(spark, crowd):
    return Cleaning(make_df(spark, "fixes", crowd))


@pytest.fixture(scope="module")
def spread_out(gathered):
    cleaning = Cleaning(gathered.fixes, LOW_SKEW_THRESHOLD_SETTINGS)
    assert gathered.crowded is None and cleaning.ordinary.count() == 4
    return cleaning


def assert_verdicts(cleaning, fixes):
    expected = [
        (fix.fix_id, verdict, speed)
        for fix, verdict, speed in brute_force.verdicts(fixes)
    ]
    assert_same_rows(cleaning.verdicts().select("fix_id", "verdict", "speed"), expected)


def test_trajectory_issues_match_hand_computed_cases(cases):
    assert_same_rows(
        trajectories.trajectory_issues(cases.verdicts()),
        [
            ("spike", "OUTLIER", day(10), "90.00 m/day"),
            ("two spikes", "OUTLIER", day(10), "90.00 m/day"),
            ("two spikes", "OUTLIER", day(20), "45.05 m/day"),
            ("bad first fix", "OUTLIER", day(10), "89.90 m/day"),
            ("bad first fix", "OUTLIER", day(20), "44.90 m/day"),
            ("second try", "OUTLIER", day(10), "90.00 m/day"),
            ("far duplicate", "DUPLICATE_DATE", day(0), "zero time difference"),
            ("only duplicates", "DUPLICATE_DATE", day(0), "zero time difference"),
            ("one fix", "ONLY_ONE_POINT", day(0), "single measurement"),
        ],
    )


def test_stake_summaries_match_hand_computed_cases(cases):
    summary = {
        stake: tuple(row)[2:]
        for stake, row in collect_by_key(
            motion.stake_summary(cases.histories())
        ).items()
    }
    assert summary["steady"] == (
        3,
        2,
        day(0),
        day(30),
        30,
        50,
        0,
        0,
        608.33,
        50 / 30,
        0,
        False,
    )
    assert summary["missing height"] == summary["steady"]
    assert summary["at the limit"] == (
        2,
        1,
        day(0),
        day(10),
        10,
        50,
        0,
        0,
        1825,
        None,
        None,
        False,
    )
    assert summary["far duplicate"] == (
        3,
        1,
        day(0),
        day(10),
        10,
        1,
        0,
        0,
        36.5,
        None,
        None,
        True,
    )
    assert summary["there and back"] == (
        3,
        2,
        day(0),
        day(20),
        20,
        0,
        0,
        0,
        None,
        0,
        0,
        False,
    )
    assert summary["one fix"] == (1, 0, day(0), *[None] * 8, False)
    assert summary["only duplicates"] == (2, 0, day(0), day(0), *[None] * 7, False)


def test_error_message_lists_missing_columns(cases):
    with pytest.raises(MissingColumnError, match="fix_date, z"):
        Cleaning(cases.fixes.drop("z", "fix_date"))


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(FIX_AND_COPIES_STRATEGY, max_size=40))
def test_verdicts_match_brute_force_on_random_small_tables(spark, rows):
    fixes = [
        Fix(n, stake, day(day_index), x)
        for n, (stake, day_index, x, copies) in enumerate(rows)
        for _ in range(copies)
    ]
    assert_verdicts(Cleaning(make_df(spark, "fixes", fixes[::-1])), fixes)


def test_cleaning_is_idempotent(gathered):
    cleaned_df = trajectories.clean_trajectories(gathered.tracks())
    assert_same_rows(
        trajectories.clean_trajectories(Cleaning(cleaned_df).tracks()), cleaned_df
    )


def test_verdicts_match_brute_force_without_skew_handling(gathered, crowd):
    assert_verdicts(gathered, crowd)


def test_verdicts_match_brute_force_with_skew_handling(spread_out, crowd):
    assert_verdicts(spread_out, crowd)


def test_skewed_stake_cleaning_is_exact_with_minimum_candidate_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(crowded_stakes, "FIRST_SHORTLIST", 1)
    monkeypatch.setattr(crowded_stakes, "LATER_SHORTLIST", 1)
    monkeypatch.setattr(crowded_stakes, "DRAFT_ROWS", 1)
    fixes = generate_skewed_network(seed=3, days=6)
    speed_limits = (5.0, 60.0)
    expected = [
        (v, fix.fix_id)
        for v in speed_limits
        for track in brute_force.tracks(fixes, v).values()
        for fix in track
    ]
    valid_df = crowded_stakes.get_kept_fixes(
        make_df(spark, "fixes", fixes), speed_limits
    )
    assert_same_rows(valid_df.select("max_speed", "fix_id"), expected)


def test_noisy_stake_spanning_hundreds_of_days_is_cleaned_in_few_passes(
    spark, monkeypatch
):
    rng, draft_calls = random.Random(7), []
    fixes = [
        Fix(
            n,
            "scattered",
            day(n // 300),
            rng.uniform(-900, 900),
            rng.uniform(-900, 900),
        )
        for n in range(120_000)
    ]
    original_draft_days = crowded_stakes._draft_days
    monkeypatch.setattr(
        crowded_stakes,
        "_draft_days",
        lambda candidates: draft_calls.append(candidates)
        or original_draft_days(candidates),
    )
    valid_df = crowded_stakes.get_kept_fixes(
        make_df(spark, "fixes", fixes).checkpoint(), [5.0]
    )
    assert_same_rows(
        valid_df.select("fix_id"),
        [(fix.fix_id,) for fix in brute_force.tracks(fixes)["scattered"]],
    )
    assert len(draft_calls) <= 2


def test_verdicts_are_unchanged_when_skewed_stakes_exceed_max_listed_keys(
    cases, monkeypatch
):
    monkeypatch.setattr(crowding, "MAX_LISTED_KEYS", 1)
    cleaning = Cleaning(cases.fixes, Settings(crowded_rows=3))
    assert set(collect_by_key(cleaning.crowded)) == {
        "spike",
        "two spikes",
        "bad first fix",
    }
    assert_same_rows(cleaning.verdicts(), cases.verdicts())


@pytest.mark.parametrize(
    "analysis",
    [
        pytest.param(lambda c: c.tracks(), id="tracks"),
        pytest.param(
            lambda c: c.histories().selectExpr(
                "* EXCEPT (surveys)", "sort_array(surveys)"
            ),
            id="histories",
        ),
        pytest.param(lambda c: c.verdicts(), id="verdicts"),
        pytest.param(lambda c: c.day_states(c.fixes), id="day states"),
        pytest.param(
            lambda c: quality.file_quality(c.verdicts(["z", "source_file"])),
            id="file quality",
        ),
        pytest.param(
            lambda c: raw_order.raw_trajectories(c.fixes, c.settings), id="raw order"
        ),
        pytest.param(
            lambda c: quality.same_day_spread(c.fixes, c.settings), id="same-day spread"
        ),
        pytest.param(sensitivity.suspect_first_fixes, id="suspect first fixes"),
        pytest.param(
            lambda c: sensitivity.speed_limit_sweep(
                c, c.fixes.withColumn("fix_date", c.fixes.fix_date + 99), (1, 5)
            ),
            id="speed limits",
        ),
    ],
)
def test_skew_handling_does_not_change_results(gathered, spread_out, analysis):
    assert_same_rows(analysis(spread_out), analysis(gathered))


def test_long_track_verdicts_match_brute_force_across_fold_block_boundaries(spark):
    rng = random.Random(7)
    stakes = {
        f"n{size}": [(n, rng.uniform(0, 15)) for n in range(size)]
        for size in (31, 32, 33, 64, 65, 20_000)
    }
    stakes["rejected for blocks"] = [(n // 2, 1e6 * (3 < n < 130)) for n in range(160)]
    assert_verdicts(
        Cleaning(make_df(spark, "fixes", make_fixes(stakes))), make_fixes(stakes)
    )
