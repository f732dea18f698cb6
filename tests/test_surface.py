"""Tests that kriging a velocity map patch finds the maximum-likelihood fit without an exhaustive grid search."""

import itertools
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from firnflow.models import surface


def reference_kriging(positions, velocities, nodes):
    def kernel(points, length_scale):
        scaled_distance = (
            np.sqrt(3)
            * np.linalg.norm(points[:, None] - positions, axis=2)
            / length_scale
        )
        return (1 + scaled_distance) * np.exp(-scaled_distance)

    mean, fits = velocities.mean(axis=0), []
    residuals = velocities - mean
    prior_variance = (np.linalg.norm(mean) / 2 + 1e-4) ** 2
    for length_scale, noise in itertools.product((3, 8, 20), np.geomspace(1e-4, 3, 12)):
        cov = kernel(positions, length_scale) + noise * np.eye(len(positions))
        cross_cov = kernel(nodes, length_scale)
        signal_variance = (
            (residuals * np.linalg.solve(cov, residuals)).sum() / 2 + prior_variance
        ) / len(positions)
        weights = np.linalg.solve(cov, cross_cov.T).T
        cost = len(positions) * np.log(signal_variance) + np.linalg.slogdet(cov)[1]
        fits.append(
            (
                cost,
                mean + weights @ residuals,
                signal_variance * (1 - (weights * cross_cov).sum(axis=1) + noise),
            )
        )
    return min(fits, key=lambda fit: fit[0])[1:]


@pytest.mark.parametrize("n_spots", [1, 20, 90])
@pytest.mark.parametrize(
    ("waviness", "noise"), [(0, 0), (0.05, 0.001), (0.5, 0.01), (0.2, 0.3)]
)
def test_patch_fit_matches_grid_search_with_fewer_factorisations(
    n_spots, waviness, noise
):
    rng = np.random.default_rng(n_spots)
    positions = rng.uniform(-16, 16, (n_spots, 2))
    nodes = rng.uniform(-8, 8, (9, 2))
    velocities = (
        0.25
        + 0.1 * np.sin(waviness * positions)
        + rng.normal(0, noise, positions.shape)
    )
    with (
        patch("numpy.linalg.eigh", wraps=np.linalg.eigh) as eigh,
        patch("numpy.linalg.cholesky", wraps=np.linalg.cholesky) as cholesky,
    ):
        result = surface._predict(positions, velocities, nodes)
    for actual, expected in zip(
        result, reference_kriging(positions, velocities, nodes)
    ):
        assert actual == pytest.approx(expected, rel=1e-7)
    assert cholesky.call_count <= 24 and (n_spots < 90 or not eigh.called)


@pytest.mark.parametrize(
    ("finer_up_to", "map_up_to", "left_over"),
    [(8, 99, []), (4, 99, [6, 7]), (8, 25, [7])],
)
def test_coarse_patch_is_fitted_only_for_nodes_not_covered_by_finer_grid(
    finer_up_to, map_up_to, left_over
):
    base_row = {
        "scale": 4,
        "patch_x": 0,
        "patch_y": 0,
        "cell_x": 0,
        "cell_y": 0,
        "vx": 0.1,
        "vy": 0.0,
        "speed": 0.1,
    }
    finer_points = [
        (x - 0.25, y, True) for x in range(-8, finer_up_to + 1) for y in range(-8, 9)
    ]
    rows = [
        {**base_row, "x": x, "y": y, "is_finer": is_finer}
        for x, y, is_finer in [(0.5, 0.5, False), *finer_points]
    ]
    with patch.object(surface, "_predict", wraps=surface._predict) as predict:
        nodes = surface._krige_patch(
            pa.Table.from_pylist(rows), {"x": -99, "y": -99}, {"x": map_up_to, "y": 99}
        )
    assert sorted(
        {node["node_x"] for node in nodes.to_pylist()}
    ) == left_over and predict.called == bool(left_over)
