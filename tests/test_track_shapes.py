"""Compare per-track and graph operators with brute-force results on edge cases missing from the sample tables."""

import itertools
import random
import statistics

import pytest

from firnflow.operators import flow_field, ice_flow, monitoring, motion, spatial
from firnflow.operators.cleaning import Cleaning
from firnflow.operators.robust_slopes import robust_velocity
from firnflow.operators.simplify import simplify_tracks
from firnflow.queries import ice, ice_sql, quality, quality_sql
from firnflow.settings import Settings
from tests import brute_force
from tests.builders import Note, collect_by_key, make_fixes, make_df, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.networks import generate_edge_case_network


def make_tracks(spark, fixes):
    return Cleaning(make_df(spark, "fixes", fixes)).tracks()


@pytest.fixture(scope="module")
def fixes():
    rng = random.Random(5)
    shapes = {
        "long": [(n, rng.gauss(n / 50, 0.4), rng.gauss(0, 0.4)) for n in range(400)],
        "few slopes": [(n, n // 2, 0) for n in range(90)],
        "still": [(n, 3, 4) for n in range(40)],
        "closed loop": [(0, 0, 0), (1, 2, 0), (2, 2, 2), (3, 0, 2), (4, 0, 0)],
        "overshoot": [(0, 0, 0), (1, 4, 0), (2, 1, 0)],
        "equal corners": [(0, 0, 0), (1, 1, 0.75), (2, 1.5, 0.75), (3, 4, 0)],
        "on the tolerance": [(0, 0, 0), (1, 1, 0.5), (2, 2, 0)],
    }
    return generate_edge_case_network(seed=6)["fixes"] + make_fixes(shapes)


def test_simplified_tracks_match_recursive_douglas_peucker(spark, fixes):
    expected = [
        (stake_id, vertex, fix.fix_id, float(fix.x), float(fix.y))
        for stake_id, track in brute_force.tracks(fixes).items()
        for vertex, fix in enumerate(brute_force.douglas_peucker(track, 0.5), 1)
    ]
    assert_same_rows(simplify_tracks(make_tracks(spark, fixes)), expected)


@pytest.mark.parametrize("max_slopes", [5, 1_000, 10**6])
def test_median_slopes_are_exact_for_any_memory_limit(spark, fixes, max_slopes):
    expected = []
    for stake_id, track in brute_force.tracks(fixes).items():
        deltas = [
            (b.x - a.x, b.y - a.y, (b.fix_date - a.fix_date).days)
            for a, b in itertools.combinations(track, 2)
        ]
        if len(track) >= 3:
            medians = (
                statistics.median(delta[axis] / delta[2] for delta in deltas)
                for axis in (0, 1)
            )
            expected.append((stake_id, len(deltas), *medians))
    assert_same_rows(robust_velocity(make_tracks(spark, fixes), max_slopes), expected)


def test_regression_preserves_small_residuals_for_fast_track_with_large_coordinates(
    spark,
):
    residuals = [0.01, -0.01, -0.01, 0.01]
    linear_fixes = make_fixes(
        {
            "EH1": [
                (1500 * n, 3_000_000 + 7000 * n, 600_000 + dy)
                for n, dy in enumerate(residuals)
            ]
        }
    )
    assert_same_rows(
        motion.regression_velocity(make_tracks(spark, linear_fixes)),
        [("EH1", 4, 7000 / 1500, 0.0, 0.01)],
    )


def test_replacement_chains_resolve_long_paths_and_detect_cycles(spark):
    predecessors = {f"S{n + 1}": f"S{n}" for n in range(600)} | {
        "A": "B",
        "B": "C",
        "C": "A",
        "tail": "A",
        "self": "self",
    }
    notes = [
        Note(n, stake, None, f"estaca nueva, sustituye a {old}")
        for n, (stake, old) in enumerate(predecessors.items())
    ]
    chains = collect_by_key(
        monitoring.replacement_chains(make_df(spark, "visit_notes", notes))
    )
    for stake, old in predecessors.items():
        expected = (
            ("S0", int(stake[1:]), False)
            if stake.startswith("S")
            else (None, None, True)
        )
        assert chains[stake] == (stake, old, *expected)


def test_replacement_chains_handle_high_fan_in_to_one_stake_or_cycle(spark):
    predecessors = {"hub": "old", "old": "first", "A": "B", "B": "A"} | {
        f"S{n}": "hub" if n % 2 else "A" for n in range(80)
    }
    notes = [
        Note(n, stake, None, f"estaca nueva, sustituye a {old}")
        for n, (stake, old) in enumerate(predecessors.items())
    ]
    chains_df = monitoring.replacement_chains(
        make_df(spark, "visit_notes", notes), Settings(crowded_rows=10)
    )
    depths = {"first": 1, "old": 2, "hub": 3}
    expected = {
        old: ("first", depths[old], False) if old in depths else (None, None, True)
        for old in predecessors.values()
    }
    assert_same_rows(
        chains_df, [(stake, old, *expected[old]) for stake, old in predecessors.items()]
    )


def test_long_chain_at_exact_distance_threshold_forms_one_network(spark):
    chain = {f"E{n:03}": [(0, 150 * (n - 200))] for n in range(400)} | {
        "apart": [(0, 150 * 200 + 0.001)]
    }
    expected = [
        (stake, "E000", 400) if stake != "apart" else (stake, stake, 1)
        for stake in chain
    ]
    assert_same_rows(
        spatial.stake_networks(make_tracks(spark, make_fixes(chain))), expected
    )


def test_flowlines_cross_multiple_patches_and_may_oscillate_between_cells(spark):
    cells = [(n, 0, 1.0, 0.0) for n in range(-10, 70)] + [
        (0, 9, 2.0, 0.0),
        (3, 9, -2.0, 0.0),
    ]
    grid_df = spark.createDataFrame(
        cells, "cell_x long, cell_y long, vx double, vy double"
    )
    vx_by_cell = {cell[:2]: cell[2] for cell in cells}
    expected = []
    for cell_x, cell_y in vx_by_cell:
        x, years = cell_x * 250 + 125.0, 0
        while years < 50 and (x // 250, cell_y) in vx_by_cell:
            x = x + 365 * vx_by_cell[x // 250, cell_y]
            years = years + 1
        expected.append(
            (
                cell_x,
                cell_y,
                years,
                x,
                cell_y * 250 + 125.0,
                (x // 250, cell_y) not in vx_by_cell,
            )
        )
    assert_same_rows(flow_field.trace_flowlines(grid_df), expected)


def test_clipping_retains_identical_speeds_and_boundary_value(spark):
    speeds = {f"EH{n}": 0.1 for n in range(30)} | {
        f"EJ{n}": 0.7 if n else 0.1 for n in range(10)
    }
    fixes = make_fixes(
        {stake: [(0, 0), (1, 0), (3, speed)] for stake, speed in speeds.items()}
    )
    clipped_df = ice_flow.clipped_glacier_speed(make_tracks(spark, fixes)).select(
        "glacier", "n_remaining", "n_rounds"
    )
    assert_same_rows(clipped_df, [("hurd", 30, 0), ("johnson", 10, 0)])


@pytest.fixture(scope="module")
def huddled_folder(tmp_path_factory):
    """A spatially skewed dataset: most stakes are within a few metres of one point, and many are exactly on it."""
    rng, stakes = random.Random(7), {}
    for index in range(1500):
        stddev = rng.choice([0, 0.5, 0.5, 0.5, 300])
        x = rng.gauss(42, stddev)
        y = rng.gauss(42, stddev)
        track = [(0, x - rng.random(), y), (10, x, y), (20, x, y)][
            -rng.choice([1, 3, 3, 3, 3]) :
        ]
        stakes[f"EH{index}"] = track + [(21, rng.gauss(42, 1), 42)] * (stddev > 1)
    return write_tables(tmp_path_factory.mktemp("huddled"), fixes=make_fixes(stakes))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            ice.neighbour_velocity, ice_sql.NEIGHBOUR_VELOCITY, id="neighbours"
        ),
        pytest.param(ice.strain_rates, ice_sql.STRAIN_RATES, id="strain"),
        pytest.param(ice.stake_networks, ice_sql.STAKE_NETWORKS, id="networks"),
        pytest.param(
            quality.mislabelled_fixes, quality_sql.MISLABELLED_FIXES, id="mislabelled"
        ),
    ],
)
def test_spatial_queries_are_exact_for_densely_clustered_stakes(
    spark, huddled_folder, query, sql
):
    assert_matches_sql(query(spark, huddled_folder), sql, huddled_folder)
