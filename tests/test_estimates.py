"""Evaluate sketches, sampling and models on simulated ice flow with known ground truth, and on holdout data."""

import bisect
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from firnflow.models import (
    convergence,
    forecasting,
    regimes,
    risk,
    seasons,
    smoothing,
    surface,
    survey_offsets,
)
from firnflow.operators import forecast, resurvey, sketches
from firnflow.operators.cleaning import Cleaning
from firnflow.queries import estimates
from firnflow.queries.catalog import QUERIES
from tests import brute_force
from tests.builders import Fix, collect_by_key, day, make_fixes, make_df, write_tables
from tests.compare import assert_same_rows, collect_rows
from tests.networks import velocity_at, generate_flow_network

FILE_OFFSETS = {
    "stakes1920a_s3.xlsx": (1.5, -0.8),
    "stakes2425b_s5.xlsx": (-0.7, 0.0),
    "stakes1617a_s7.xlsx": (0.0, 2.0),
}


@pytest.fixture(scope="module")
def network():
    return generate_flow_network(seed=8, n_stakes=1500)


@pytest.fixture(scope="module")
def stakes(spark, network):
    return forecast.with_status(
        Cleaning(make_df(spark, "fixes", network[0])).histories()
    ).checkpoint()


@pytest.fixture(scope="module")
def holdout(spark, network):
    return make_df(spark, "holdout_fixes", network[1])


def compute_position_errors(pdf, true_positions, x_col, y_col):
    true_xy = np.array([true_positions[fix_id] for fix_id in pdf["fix_id"]])
    return np.hypot(pdf[x_col] - true_xy[:, 0], pdf[y_col] - true_xy[:, 1])


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(estimates, name)])
def test_edge_case_and_empty_tables_give_finite_results(
    spark, awkward_folder, empty_folder, name
):
    result_df = QUERIES[name](spark, awkward_folder)
    empty_df = QUERIES[name](spark, empty_folder)
    rows = collect_rows(result_df)
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_approx_quantiles_have_small_rank_error(spark):
    errors_df = (
        spark.range(0, 200_000, numPartitions=16)
        .select(F.exp(F.randn(1) * 3).alias("err_dist_m"))
        .checkpoint()
    )
    values = sorted(value for (value,) in collect_rows(errors_df))
    n, *quantiles = sketches.approx_error_quantiles(errors_df).first()
    assert n == len(values)
    assert [
        bisect.bisect(values, quantile) / n for quantile in quantiles
    ] == pytest.approx([0.5, 0.9, 0.99], abs=0.001)


def test_stake_counts_and_overlaps_are_accurate_beyond_sketch_capacity(spark):
    ids_by_campaign = {
        "2021": range(0, 150_000),
        "2122": range(100_000, 300_000),
        "2223": range(299_998, 300_003),
    }
    fixes_df = spark.range(0).select(
        F.lit("").alias("stake_id"), F.lit("").alias("source_file")
    )
    for code, ids in ids_by_campaign.items():
        fixes_df = fixes_df.union(
            spark.range(ids.start, ids.stop).select(
                F.col("id").cast("string"), F.lit(f"stakes{code}")
            )
        )
    sketches_df = sketches.campaign_sketches(fixes_df.union(fixes_df)).checkpoint()
    exact_sets = {
        f"20{code[:2]}-20{code[2:]}": set(ids) for code, ids in ids_by_campaign.items()
    }

    assert sketches_df.agg(F.max(F.length("stakes"))).first()[0] < 300_000
    counts = sorted(sketches.approx_stake_counts(sketches_df).collect())
    for row, stake_ids, cumulative_ids in zip(
        counts,
        exact_sets.values(),
        itertools.accumulate(exact_sets.values(), set.union),
        strict=True,
    ):
        assert row[1:] == (
            2 * len(stake_ids),
            pytest.approx(len(stake_ids), rel=0.03),
            pytest.approx(len(cumulative_ids), rel=0.03),
        )
    overlaps = sorted(sketches.approx_campaign_overlap(sketches_df).collect())
    for row, (a, b) in zip(
        overlaps, itertools.combinations(exact_sets, 2), strict=True
    ):
        assert row == (
            a,
            b,
            pytest.approx(
                len(exact_sets[a] & exact_sets[b]),
                abs=0.02 * len(exact_sets[a] | exact_sets[b]),
            ),
        )


def test_resurvey_sample_is_stratified_and_deterministic(stakes):
    sample = collect_rows(resurvey.resurvey_sample(stakes))
    stratum_sizes = Counter(row[1:3] for row in sample)
    sampled_counts = Counter(row[1:3] for row in sample if row[3])
    assert len(stratum_sizes) > 1 and all(
        sampled_counts[stratum] >= 1 and abs(sampled_counts[stratum] - n / 10) < 1
        for stratum, n in stratum_sizes.items()
    )
    assert_same_rows(resurvey.resurvey_sample(stakes.repartition(3)), sample)
    assert sorted(collect_rows(resurvey.resurvey_sample(stakes, seed=1))) != sorted(
        sample
    )


def test_fit_recovers_seasonal_cycle(stakes):
    mean, cosine, sine = seasons.fit_seasonal_cycle(stakes)
    assert (mean, math.hypot(cosine, sine)) == pytest.approx((1.0, 0.25), abs=0.02)


def test_learned_forecast_beats_linear_baseline_on_sample_holdout(spark, data_root):
    result = estimates.learned_forecast(spark, str(data_root / "sf0.01")).toPandas()
    assert result["err_dist_m"].median() < 0.6 * result["baseline_err_m"].median()
    assert result["err_dist_m"].quantile(0.9) < result["baseline_err_m"].quantile(0.9)


def test_search_radius_has_90_percent_coverage_on_sample_holdout(spark, data_root):
    result = estimates.search_radius(spark, str(data_root / "sf0.01")).toPandas()
    assert 0.85 < result["covered"].mean() < 0.95
    assert 0 < result["radius_m"].min() and result["radius_m"].median() < result[
        "err_dist_m"
    ].quantile(0.9)


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (forecasting.learned_forecast, ["x_pred", "y_pred"]),
        (forecasting.search_radius, ["radius_m"]),
        (risk.loss_risk, ["risk"]),
    ],
)
def test_predictions_are_independent_of_holdout_positions_and_partitioning(
    stakes, holdout, model, columns
):
    perturbed_df = holdout.withColumns({"x": holdout.y, "y": holdout.x + 500})
    results = (model(stakes, holdout), model(stakes.repartition(5), perturbed_df))
    expected, actual = (
        sorted(collect_rows(result_df.select("stake_id", *columns)))
        for result_df in results
    )
    assert expected == actual


def test_loss_risk_ranks_missing_stakes_higher_and_matches_loss_rate(stakes, holdout):
    result = risk.loss_risk(stakes, holdout).toPandas()
    missing_risks, present_risks = (
        result["risk"][result["went_missing"] == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert np.mean(missing_risks[:, None] > present_risks) > 0.7
    assert result["risk"].mean() == pytest.approx(
        result["went_missing"].mean(), abs=0.02
    )


@pytest.mark.parametrize("spacing", [1.0, 0.001])
def test_regimes_recover_six_directions_even_if_close_together(spark, spacing):
    headings = {
        f"{group}-{n}": spacing * (group + n / 400)
        for group in range(6)
        for n in range(20)
    }
    paths = {
        stake: [(d, d * math.cos(a), d * math.sin(a)) for d in range(3)]
        for stake, a in headings.items()
    }
    fixes = make_fixes(paths)
    tracks_df = Cleaning(make_df(spark, "fixes", fixes)).tracks()
    result = regimes.flow_regimes(tracks_df).collect()
    assignments = {(row.stake_id[0], row.regime) for row in result}
    assert len(assignments) == 6 and {regime for _, regime in assignments} == set(
        range(6)
    )
    assert_same_rows(regimes.flow_regimes(tracks_df.repartition(7)), result)


def test_smoothing_is_robust_to_outliers_and_uncertainty_covers_errors(stakes, network):
    result = smoothing.smooth_trajectories(stakes.where(F.size("track") > 4)).toPandas()
    raw_errors = compute_position_errors(result, network[2], "x", "y")
    smoothed_errors = compute_position_errors(
        result, network[2], "x_smooth", "y_smooth"
    )
    assert np.median(smoothed_errors[raw_errors > 10]) < 0.5 and np.median(
        smoothed_errors
    ) <= np.median(raw_errors)
    assert 0.9 < np.mean(smoothed_errors < 2.5 * result["position_sd_m"])

    true_vx = [
        velocity_at(x, y)[0] for x, y in zip(result["x_smooth"], result["y_smooth"])
    ]
    assert np.median(abs(result["vx"] / true_vx - 1)) < 0.25


def test_file_offsets_are_detected_and_corrected(spark):
    fixes, _, true_positions = generate_flow_network(seed=9, shifts=FILE_OFFSETS)
    adjustment = survey_offsets.adjust_surveys(
        Cleaning(make_df(spark, "fixes", fixes)).verdicts(["source_file"])
    )
    for row in adjustment.files.collect():
        assert (row.offset_x_m, row.offset_y_m) == pytest.approx(
            FILE_OFFSETS.get(row.source_file, (0, 0)), abs=0.12
        )
    adjusted = adjustment.fixes.toPandas()
    shifted = adjusted[adjusted["source_file"].isin(FILE_OFFSETS)]
    assert (
        len(adjusted) == len(fixes)
        and np.median(
            compute_position_errors(shifted, true_positions, "x_adjusted", "y_adjusted")
        )
        < 0.1
    )


def test_velocity_surface_approximates_true_field_between_stakes(stakes):
    nodes = surface.velocity_surface(
        stakes.where(F.col("stake_id").endswith("0"))
    ).toPandas()
    assert not nodes.duplicated(["x", "y"]).any()
    assert set(zip(nodes["x"], nodes["y"])) >= set(
        itertools.product(range(-1500, 1501, 100), repeat=2)
    )
    true_velocities = np.array(
        [velocity_at(x, y) for x, y in zip(nodes["x"], nodes["y"])]
    )
    errors = np.hypot(
        nodes["vx"] - true_velocities[:, 0], nodes["vy"] - true_velocities[:, 1]
    )
    is_near = nodes["nearest_stake_m"] < 50
    is_far = nodes["nearest_stake_m"] > 200
    assert np.median(errors) < 0.15 * np.median(
        np.linalg.norm(true_velocities - true_velocities.mean(axis=0), axis=1)
    )
    assert np.mean(errors < 3 * nodes["velocity_sd"]) > 0.9
    assert (
        nodes["velocity_sd"][is_near].median() < nodes["velocity_sd"][is_far].median()
    )


def make_grid_tracks(spark, spacing_m, extra_points=()):
    grid_indices = itertools.product(range(3), repeat=2)
    points = [
        (spacing_m * i, spacing_m * j, 0.1 + 0.01 * i) for i, j in grid_indices
    ] + list(extra_points)
    paths = {
        str(point): [
            (days, point[0] + point[2] * days, point[1]) for days in (-20, -10, 0)
        ]
        for point in points
    }
    return Cleaning(make_df(spark, "fixes", make_fixes(paths))).tracks()


def test_velocity_surface_covers_all_nodes_between_stakes_1km_apart(spark):
    nodes = surface.velocity_surface(make_grid_tracks(spark, 1000)).toPandas()
    inner_nodes = nodes[nodes["x"].between(0, 2000) & nodes["y"].between(0, 2000)]
    assert len(inner_nodes) == 441 and np.allclose(
        inner_nodes["vx"], 0.1 + inner_nodes["x"] / 100_000, atol=0.005
    )
    assert (
        inner_nodes.groupby(inner_nodes["nearest_stake_m"] // 200)["velocity_sd"]
        .median()
        .is_monotonic_increasing
    )


def test_wide_gaps_are_filled_from_coarser_grids_and_outliers_are_reported(
    spark, caplog
):
    dense_points = [(100 * n, 0, 3.0 if n == 2 else 0.1) for n in range(1, 6)]
    nodes = surface.velocity_surface(
        make_grid_tracks(spark, 40_000, [*dense_points, (1e200, 0, 0)])
    ).toPandas()
    for x, y in itertools.product(range(0, 80_001, 5_000), repeat=2):
        assert (np.hypot(nodes["x"] - x, nodes["y"] - y) < nodes["step_m"]).any()
    assert nodes["vx"].between(0.09, 0.13).all() and len(nodes) < 10_000
    assert (
        nodes.set_index(["x", "y"])["n_set_aside"][200, 0] == 1
        and "1 stakes lie too far out" in caplog.text
    )


def test_file_offsets_ignore_duplicates_partitioning_and_single_outlier(spark):
    fixes = generate_flow_network(seed=9, n_stakes=100, shifts=FILE_OFFSETS)[0]
    outlier = fixes[5]._replace(fix_id=-1, x=fixes[5].x + 50, source_file="lone.xlsx")
    unique_df = make_df(spark, "fixes", [*fixes, outlier])
    duplicated_df = make_df(
        spark, "fixes", [*fixes, *[outlier] * 3, *fixes[::3] * 2]
    ).repartition(7)
    expected, actual = (
        survey_offsets.adjust_surveys(Cleaning(df).verdicts(["source_file"]))
        for df in (unique_df, duplicated_df)
    )
    assert sorted(collect_rows(expected.files)) == sorted(collect_rows(actual.files))
    assert collect_by_key(actual.files, "source_file")["lone.xlsx"] == (
        "lone.xlsx",
        1,
        1,
        None,
        None,
        None,
    )
    assert_same_rows(
        actual.fixes.where("fix_id = -1").select("x_adjusted"), [(outlier.x,)] * 3
    )


def test_loss_risk_distinguishes_fast_from_very_fast_stakes(spark):
    surveys = [(365 * year, f"stakes{24 + year}{25 + year}b.xlsx") for year in range(5)]
    paths = {
        f"{speed}-{n}": [
            (days, speed * days / 365, 0, 100, source_file)
            for days, source_file in surveys[:n_surveys]
        ]
        for speed, lifetimes in (
            (60, [3] * 4 + [4] * 4 + [5] * 92),
            (600, [3] * 50 + [4] * 25 + [5] * 25),
        )
        for n, n_surveys in enumerate(lifetimes)
    }
    stakes_df = forecast.with_status(
        Cleaning(make_df(spark, "fixes", make_fixes(paths))).histories()
    )
    risks = collect_by_key(
        risk.loss_risk(
            stakes_df, make_df(spark, "holdout_fixes", [Fix(1, "60-99", day(0), 0)])
        )
    )
    assert risks["600-99"].risk > 3 * risks["60-99"].risk


def test_fits_log_non_convergence_at_iteration_limit(
    spark, stakes, holdout, monkeypatch, caplog
):
    iteration_limits = [
        (seasons, "MAX_REWEIGHTINGS"),
        (convergence, "MAX_REWEIGHTINGS"),
    ]
    for module, limit_name in [
        *iteration_limits,
        (risk, "MAX_NEWTON_STEPS"),
        (regimes, "MAX_ITERATIONS"),
    ]:
        monkeypatch.setattr(module, limit_name, 1)
    assert not smoothing.smooth_trajectories(stakes).where("NOT is_settled").isEmpty()
    risk.loss_risk(stakes, holdout)
    regimes.flow_regimes(stakes)
    shifted_df = make_df(
        spark,
        "fixes",
        generate_flow_network(seed=9, n_stakes=100, shifts=FILE_OFFSETS)[0],
    )
    survey_offsets.adjust_surveys(
        Cleaning(shifted_df).verdicts(["source_file"]), max_turns=1
    )
    for fit_name in (
        "seasonal cycle",
        "loss risk",
        "flow regimes",
        "survey files",
        "stakes",
    ):
        assert f"{fit_name} did not settle" in caplog.text


def test_speed_quantiles_have_small_rank_error_for_every_year(spark, network, tmp_path):
    speeds_by_year = defaultdict(list)
    for start, end in (
        segment
        for track in brute_force.tracks(network[0]).values()
        for segment in itertools.pairwise(track)
    ):
        speeds_by_year[end.fix_date.year].append(
            math.dist(start[3:5], end[3:5]) / (end.fix_date - start.fix_date).days
        )
    result = collect_by_key(
        estimates.approx_speed_quantiles(
            spark, write_tables(tmp_path, fixes=network[0])
        ),
        "year",
    )
    assert {year: row.n_segments for year, row in result.items()} == {
        year: len(speeds) for year, speeds in speeds_by_year.items()
    }
    for year, speeds in speeds_by_year.items():
        ranks = [
            np.mean(np.array(speeds) <= result[year][name])
            for name in ("p10", "p50", "p95")
        ]
        assert ranks == pytest.approx([0.1, 0.5, 0.95], abs=0.01)


def test_regimes_explain_most_variance_in_sample_data(spark, data_root):
    result = estimates.flow_regimes(spark, str(data_root / "sf0.01")).toPandas()
    features = result[list(regimes.FEATURES)]
    centroids = features.groupby(result["regime"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=-1)
    assert (
        list(centroids.index) == list(range(6))
        and np.mean(squared_distances.argmin(axis=1) == result["regime"]) >= 0.95
    )
    assert (
        squared_distances[np.arange(len(squared_distances)), result["regime"]].mean()
        <= 0.45 * features.var(ddof=0).sum()
    )


def test_loss_risk_ranks_missing_stakes_higher_and_matches_loss_rate_on_sample_data(
    spark, data_root
):
    result = estimates.loss_risk(spark, str(data_root / "sf0.1")).toPandas()
    missing_risks, present_risks = (
        result["risk"][result["went_missing"] == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (1 + np.mean(np.sign(missing_risks[:, None] - present_risks))) / 2 >= 0.56
    assert result["risk"].mean() == pytest.approx(
        result["went_missing"].mean(), abs=0.06
    )
