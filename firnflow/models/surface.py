"""Interpolate a continuous velocity map with uncertainty by kriging in overlapping patches.

Stakes are first aggregated to one median per grid cell, which bounds the number of observations in a patch
regardless of stake density. Each patch fits a small Gaussian process with its own length scale and noise level.
Every node belongs to up to four patches, whose predictions are blended to avoid discontinuities at the boundaries.

Areas far from any stake are filled from progressively coarser grids built the same way. The map therefore has
no gaps, and its size scales with the number of stakes rather than the area they span. Coarse patches contain the
most observations and are the most expensive to fit, so a patch is skipped if the next finer grid covers all its nodes.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.numeric import grid_cell, planar_length
from firnflow.functions.tracks import last_point, median_rate
from firnflow.scale.crowding import repartition_for_compute
from firnflow.scale.medians import aggregate_with_medians
from firnflow.scale.workspace import checkpoint_rows, checkpoint_with_metrics
from firnflow.settings import DEFAULTS, Settings

logger = logging.getLogger(__name__)

# In grid steps: the spacing of patch centres, and the maximum distance from a stake before a coarser grid is used.
_PATCH_STEPS = 8
_REACH_STEPS = 8
_MARGIN_STEPS = 3
_COARSENING = 4
_FINER_REACH_STEPS = _REACH_STEPS / _COARSENING * (1 - 1e-9)
_EXACT_STEPS = 2.0**50

# Hyperparameter grid for each patch: length scales in grid steps, and noise-to-signal variance ratios.
_LENGTHS = (3.0, 8.0, 20.0)
_NOISE_SHARES = np.geomspace(1e-4, 3.0, 12)
# Up to this many observations, an exhaustive grid search is faster than pruning with lower bounds.
_FEW_SPOTS = 64
_ROWS_SOLVED_TOGETHER = 32

_OUTLIER_SPREADS = 6.0
_MIN_SD_M_PER_DAY = 1e-4
_PRIOR_SHARE_OF_SPEED = 0.5

_ENDS = {"low": F.min, "high": F.max}
_ANSWERS = (
    "node_x long, node_y long, weight double, vx double, vy double, variance double, "
    "gap double, n_set_aside long, scale long"
)


def velocity_surface(
    tracks: DataFrame, settings: Settings = DEFAULTS, step_m: float = 100.0
) -> DataFrame:
    """Estimate velocity in m/day on a grid covering the bounding box of all stakes that have a velocity.

    Node spacing is ``step_m`` within eight steps of a stake, four times that within eight of those larger steps,
    and so on; the ``step_m`` column gives each node's spacing. ``velocity_sd`` is the per-axis predictive standard
    deviation for a new stake at the node. ``nearest_stake_m`` is the distance to the nearest observation, and
    ``n_set_aside`` counts the observations within one step that were excluded as local outliers.
    """
    observations, low, high = _aggregate_grid_observations(tracks, settings, step_m)
    radius = F.when(F.col("is_finer"), _FINER_REACH_STEPS).otherwise(_REACH_STEPS)
    for axis in "xy":
        first, last = (
            grid_cell(F.col(axis) + offset, _PATCH_STEPS)
            for offset in (-radius, radius)
        )
        observations = observations.withColumn(
            f"patch_{axis}", F.explode(F.sequence(first, last + 1))
        )

    def krige(patch: pa.Table) -> pa.Table:
        return _krige_patch(patch, low, high)

    patch_keys = ["scale", "patch_x", "patch_y"]
    predictions = (
        repartition_for_compute(observations, patch_keys)
        .groupBy(patch_keys)
        .applyInArrow(krige, _ANSWERS)
    )
    predictions = predictions.withColumns(
        {axis: F.col(f"node_{axis}") * F.col("scale") for axis in "xy"}
    )
    for axis in "xy":
        margin = F.greatest("scale", F.lit(_MARGIN_STEPS))
        predictions = predictions.filter(
            (F.col(axis) + margin > low[axis]) & (F.col(axis) - margin < high[axis])
        )

    def blend(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    vx = F.col("vx")
    vy = F.col("vy")
    step = F.col("scale") * step_m
    between_patch_variance = (
        F.greatest(
            blend(vx * vx + vy * vy) - blend(vx) ** 2 - blend(vy) ** 2, F.lit(0.0)
        )
        / 2
    )
    estimate = F.struct(
        step.alias("step_m"),
        blend(vx).alias("vx"),
        blend(vy).alias("vy"),
        (planar_length(blend(vx), blend(vy)) * settings.days_per_year).alias(
            "speed_m_per_year"
        ),
        F.sqrt(blend(F.col("variance")) + between_patch_variance).alias("velocity_sd"),
        (F.min("gap") * step).alias("nearest_stake_m"),
        F.max("n_set_aside").alias("n_set_aside"),
    )
    nodes = (
        predictions.repartition("x", "y")
        .groupBy("x", "y", "scale")
        .agg(estimate.alias("estimate"))
    )
    finest_estimates = nodes.groupBy("x", "y").agg(F.min("estimate").alias("estimate"))
    return finest_estimates.select(
        *((F.col(axis) * step_m).alias(axis) for axis in "xy"), "estimate.*"
    )


def _aggregate_grid_observations(
    tracks: DataFrame, settings: Settings, step_m: float
) -> tuple[DataFrame, dict, dict]:
    """Return each grid's cell medians, in that grid's steps, and the map bounds, in steps of the finest grid.

    ``scale`` is the ratio of a grid's step to the finest step. The coarsest grid covers the whole map. Rows flagged
    ``is_finer`` only mark the locations of the next finer grid's observations.
    """
    track = F.col("track")
    median_columns = {name: name for name in ("x", "y", "vx", "vy", "speed")}
    stakes = tracks.filter(F.isnotnull("vx")).select(
        *((last_point(track)[axis] / step_m).alias(axis) for axis in "xy"),
        *(median_rate(track, axis).alias(f"v{axis}") for axis in "xy"),
    )
    stakes = stakes.withColumn("speed", planar_length("vx", "vy"))
    is_mappable = F.greatest(F.abs("x"), F.abs("y")) < _EXACT_STEPS
    bounds = {
        f"{name}_{a}": agg_fn(F.when(is_mappable, F.col(a)))
        for name, agg_fn in _ENDS.items()
        for a in "xy"
    }
    stakes, metrics = checkpoint_with_metrics(
        stakes, n_unmappable=F.count_if(~is_mappable), **bounds
    )
    if metrics.get("n_unmappable"):
        logger.warning(
            "%d stakes lie too far out for grid nodes to be told apart",
            metrics["n_unmappable"],
        )
    low, high = (
        {axis: metrics.get(f"{name}_{axis}") or 0.0 for axis in "xy"} for name in _ENDS
    )
    scales = [1]
    while scales[-1] * (_REACH_STEPS - 2) < np.hypot(
        high["x"] - low["x"], high["y"] - low["y"]
    ):
        scales.append(scales[-1] * _COARSENING)

    def compute_cell_medians(df: DataFrame, grid_scales: list[int]) -> DataFrame:
        df = df.select(
            *median_columns,
            F.explode(F.lit(grid_scales).cast("array<long>")).alias("scale"),
        )
        df = df.withColumns({axis: F.col(axis) / F.col("scale") for axis in "xy"})
        df = df.withColumns({f"cell_{axis}": F.floor(axis) for axis in "xy"})
        return aggregate_with_medians(
            df,
            ["scale", "cell_x", "cell_y"],
            median_columns,
            max_gathered=settings.crowded_rows,
        )

    finest_cells = checkpoint_rows(
        compute_cell_medians(stakes.filter(is_mappable), scales[:1])
    )
    all_cells = finest_cells.union(
        checkpoint_rows(compute_cell_medians(finest_cells, scales[1:]))
    )
    finer_locations = all_cells.filter(F.col("scale") < scales[-1]).select(
        (F.col("scale") * _COARSENING).alias("scale"),
        *((F.col(axis) / _COARSENING).alias(axis) for axis in "xy"),
        F.lit(True).alias("is_finer"),
    )
    return (
        all_cells.withColumn("is_finer", F.lit(False)).unionByName(
            finer_locations, allowMissingColumns=True
        ),
        low,
        high,
    )


def _krige_patch(patch: pa.Table, low: dict, high: dict) -> pa.Table:
    patch = patch.sort_by([("cell_x", "ascending"), ("cell_y", "ascending")])
    centre = (
        np.array([patch[f"patch_{axis}"][0].as_py() for axis in "xy"]) * _PATCH_STEPS
    )
    locations = np.column_stack([patch[axis].to_numpy() for axis in "xy"]) - centre
    is_finer = patch["is_finer"].to_numpy()
    scale = patch["scale"][0].as_py()
    patch, locations, finer_locations = (
        patch.filter(~is_finer),
        locations[~is_finer],
        locations[is_finer],
    )
    velocities = np.column_stack([patch[f"v{axis}"].to_numpy() for axis in "xy"])

    nodes = np.indices((2 * _PATCH_STEPS - 1,) * 2).reshape(2, -1).T - (
        _PATCH_STEPS - 1
    )
    nearest_distances = _pairwise_distances(nodes, locations).min(axis=1)
    map_coords = (nodes + centre) * float(scale)
    is_in_bounds = (
        (map_coords >= [low["x"], low["y"]]) & (map_coords <= [high["x"], high["y"]])
    ).all(axis=1)
    has_finer_coverage = is_in_bounds & (
        _pairwise_distances(nodes, finer_locations) < _FINER_REACH_STEPS
    ).any(axis=1)
    needs_prediction = (nearest_distances <= _REACH_STEPS) & ~has_finer_coverage
    if not needs_prediction.any():
        return pa.table({})

    nodes = nodes[needs_prediction]
    nearest_distances = nearest_distances[needs_prediction]
    is_inlier = _is_local_inlier(locations, velocities)
    means, variances = _predict(locations[is_inlier], velocities[is_inlier], nodes)
    # Opposing flows cancel out in a large cell, but a single stake would still measure one, so add their variance.
    within_cell_variance = patch["speed"].to_numpy() ** 2 - (velocities**2).sum(axis=1)
    variances += np.maximum(within_cell_variance[is_inlier], 0).mean() / 2
    return pa.table(
        {
            "node_x": nodes[:, 0] + centre[0],
            "node_y": nodes[:, 1] + centre[1],
            "weight": np.prod(1 - np.abs(nodes) / _PATCH_STEPS, axis=1),
            "vx": means[:, 0],
            "vy": means[:, 1],
            "variance": variances,
            "gap": nearest_distances,
            "n_set_aside": (_pairwise_distances(nodes, locations[~is_inlier]) <= 1).sum(
                axis=1
            ),
            "scale": np.full(len(nodes), scale),
        }
    )


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dx, dy = a[:, :1] - b[:, 0], a[:, 1:] - b[:, 1]
    dx *= dx
    dy *= dy
    dx += dy
    return np.sqrt(dx, out=dx)


def _matern_kernel(distances: np.ndarray, length_scale: float) -> np.ndarray:
    """Evaluate the Matern 3/2 kernel."""
    scaled = distances * (-np.sqrt(3) / length_scale)
    decay = np.exp(scaled)
    decay *= np.subtract(1, scaled, out=scaled)
    return decay


def _is_local_inlier(spots: np.ndarray, velocities: np.ndarray) -> np.ndarray:
    """Return False for velocities far from the median of the five nearest observations, e.g. due to a mistyped fix."""
    distances = _pairwise_distances(spots, spots)
    neighbour_indices = []
    for _ in range(min(5, len(spots))):
        neighbour_indices.append(distances.argmin(axis=1))
        distances[np.arange(len(spots)), neighbour_indices[-1]] = np.inf
    local_medians = np.median(velocities[np.column_stack(neighbour_indices)], axis=1)
    residuals = np.linalg.norm(velocities - local_medians, axis=1)
    return residuals <= _OUTLIER_SPREADS * np.median(
        residuals
    ) + _PRIOR_SHARE_OF_SPEED * np.linalg.norm(local_medians, axis=1)


def _predict(
    spots: np.ndarray, velocities: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Predict the mean and variance at each node using the maximum-likelihood length scale and noise ratio."""
    mean = velocities.mean(axis=0)
    # A pseudo-observation deviating by half the speed prevents overconfidence in patches with few stakes.
    prior = (_PRIOR_SHARE_OF_SPEED * np.linalg.norm(mean) + _MIN_SD_M_PER_DAY) ** 2
    distances = _pairwise_distances(spots, spots)
    deviations = velocities - mean
    kernels = [_matern_kernel(distances, length_scale) for length_scale in _LENGTHS]
    costs = (
        _compute_exact_costs if len(spots) <= _FEW_SPOTS else _compute_bounded_costs
    )(kernels, deviations, prior)
    length_idx, noise_idx = np.unravel_index(costs.argmin(), costs.shape)

    cross_covariance = _matern_kernel(
        _pairwise_distances(spots, nodes), _LENGTHS[length_idx]
    )
    factor = np.linalg.cholesky(
        kernels[length_idx] + _NOISE_SHARES[noise_idx] * np.eye(len(spots))
    )
    whitened, cross_covariance = np.hsplit(
        _solve_lower_triangular(factor, np.hstack([deviations, cross_covariance])), [2]
    )
    signal_variance = ((whitened**2).sum() / 2 + prior) / len(spots)
    unexplained_fraction = np.maximum(1 - (cross_covariance**2).sum(axis=0), 0)
    return mean + cross_covariance.T @ whitened, signal_variance * (
        unexplained_fraction + _NOISE_SHARES[noise_idx]
    )


def _solve_lower_triangular(factor: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve in place by blocked forward substitution, since NumPy has no triangular solver."""
    for start in range(0, len(factor), _ROWS_SOLVED_TOGETHER):
        rows = slice(start, start + _ROWS_SOLVED_TOGETHER)
        rhs[rows] = np.linalg.inv(factor[rows, rows]) @ (
            rhs[rows] - factor[rows, :start] @ rhs[:start]
        )
    return rhs


def _compute_exact_costs(
    kernels: list[np.ndarray], deviations: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the cost of every length scale and noise ratio. A lower cost means a higher likelihood.

    With C the kernel matrix plus noise, the cost is the n-th root of det(C) times the sum of the prior and the
    *misfit*, the squared Mahalanobis norm of the deviations under C, averaged over both axes.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(np.stack(kernels))
    noisy_eigenvalues = eigenvalues[:, None] + _NOISE_SHARES[:, None]
    misfits = (
        ((eigenvectors.mT @ deviations) ** 2).mean(axis=2)[:, None] / noisy_eigenvalues
    ).sum(axis=2)
    return np.exp(np.log(noisy_eigenvalues).mean(axis=2)) * (misfits + prior)


def _compute_bounded_costs(
    kernels: list[np.ndarray], deviations: np.ndarray, prior: float
) -> np.ndarray:
    """Bound the costs of ``_compute_exact_costs`` without an eigendecomposition.

    The minimum is exact; most other entries are only lower bounds.
    """
    n_obs = len(deviations)
    last_idx = len(_NOISE_SHARES) - 1
    # Bordering the kernel with the deviations puts the whitened deviations in the last rows of the Cholesky factor.
    corner = (1 + 2 * (deviations**2).sum() / _NOISE_SHARES[0]) * np.eye(2)
    bordered = [
        np.block([[kernel, deviations], [deviations.T, corner]]) for kernel in kernels
    ]
    det_roots, misfits, costs = np.zeros((3, len(kernels), last_idx + 1))

    length_idx, noise_idx = 0, 0
    while not det_roots[length_idx, noise_idx]:
        for candidate_idx in (
            [noise_idx] if det_roots[length_idx].any() else [0, last_idx // 2, last_idx]
        ):
            np.fill_diagonal(
                bordered[length_idx][:n_obs], 1 + _NOISE_SHARES[candidate_idx]
            )
            factor = np.linalg.cholesky(bordered[length_idx].T)
            det_roots[length_idx, candidate_idx] = np.exp(
                2 * np.log(factor.diagonal()[:n_obs]).sum() / n_obs
            )
            misfits[length_idx, candidate_idx] = (factor[n_obs:, :n_obs] ** 2).sum() / 2
        costs[length_idx] = _compute_cost_lower_bounds(
            det_roots[length_idx], misfits[length_idx], prior
        )
        length_idx, noise_idx = np.unravel_index(costs.argmin(), costs.shape)
    return costs


def _compute_cost_lower_bounds(
    det_roots: np.ndarray, misfits: np.ndarray, prior: float
) -> np.ndarray:
    """Compute lower bounds on the costs for one length scale from the noise ratios evaluated so far.

    The first and last ratios must already be evaluated. The determinant root and the inverse misfit are both concave
    in the noise ratio, so linear interpolation bounds the former from below and extrapolation the latter from above.
    """
    is_evaluated = det_roots > 0
    noise_ratios = _NOISE_SHARES[is_evaluated]
    inverse_misfits = 1 / np.maximum(misfits[is_evaluated], 1e-100)
    offsets = _NOISE_SHARES[:, None] - noise_ratios[:-1]
    extrapolated = inverse_misfits[:-1] + offsets * (
        np.diff(inverse_misfits) / np.diff(noise_ratios)
    )
    extrapolated[(offsets > 0) & (_NOISE_SHARES[:, None] < noise_ratios[1:])] = np.inf
    misfits = np.divide(
        1, extrapolated.min(axis=1), out=misfits.copy(), where=~is_evaluated
    )
    return np.interp(_NOISE_SHARES, noise_ratios, det_roots[is_evaluated]) * (
        misfits + prior
    )
