"""K-means clustering of stakes by speed and direction.

Spark counts stakes on a fine feature grid whose size is bounded by the speed limit. Centroids are fitted
to that weighted grid with several random restarts, and Spark then assigns each stake to its nearest centroid.
The data is therefore read twice regardless of the iteration count, and the result is independent of partitioning.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.numeric import planar_length
from firnflow.models.convergence import iterations
from firnflow.operators.motion import get_measured_velocities
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

FEATURES = ("log_speed", "east", "north")
MAX_ITERATIONS = 200

_FIRST_GRID_STEP = 0.05
_FINEST_GRID_STEP = 1e-9
_CELLS_PER_REGIME = 50
_STARTS = 8


def flow_regimes(
    tracks: DataFrame, settings: Settings = DEFAULTS, n_regimes: int = 6, seed: int = 0
) -> DataFrame:
    """Return each moving stake's features and ``regime``, numbered from 0 in order of increasing speed."""
    velocity_norm = planar_length("vx", "vy")
    stakes = checkpoint_rows(
        get_measured_velocities(tracks, settings)
        .filter(F.col("speed_m_per_year") > 0)
        .select(
            "stake_id",
            F.log1p("speed_m_per_year").alias("log_speed"),
            (F.col("vx") / velocity_norm).alias("east"),
            (F.col("vy") / velocity_norm).alias("north"),
        )
    )
    cells, weights = _build_feature_grid(stakes, n_regimes * _CELLS_PER_REGIME)
    if not len(cells):
        return stakes.withColumn("regime", F.lit(0))

    rng = np.random.default_rng(seed)
    fits = [
        _fit_k_means(cells, weights, min(n_regimes, len(cells)), rng)
        for _ in range(_STARTS)
    ]
    centroids = sorted(min(fits, key=lambda fit: fit[0])[1].tolist())
    sq_distances = F.array(
        *(
            sum(
                F.pow(F.col(name) - coord, 2.0)
                for name, coord in zip(FEATURES, centroid)
            )
            for centroid in centroids
        )
    )
    return stakes.withColumn(
        "regime",
        (F.array_position(sq_distances, F.array_min(sq_distances)) - 1).cast("int"),
    )


def _build_feature_grid(
    stakes: DataFrame, min_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occupied grid cells and their counts, refining the grid while too few cells are occupied."""
    step = _FIRST_GRID_STEP
    while True:
        counts = stakes.groupBy(
            *(F.rint(F.col(name) / step).alias(name) for name in FEATURES)
        ).count()
        table = counts.toArrow().sort_by([(name, "ascending") for name in FEATURES])
        weights = table["count"].to_numpy()
        if len(weights) >= min(min_cells, weights.sum()) or step < _FINEST_GRID_STEP:
            return (
                np.column_stack([table[name].to_numpy() for name in FEATURES]) * step,
                weights,
            )
        step /= 4


def _fit_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation, and return the cost and centroids."""

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, feature] - centroids[:, feature, None]) ** 2
            for feature in range(cells.shape[1])
        )

    centroids, sampling_weights = np.empty((0, cells.shape[1])), weights.astype(float)
    while len(centroids) < k:
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * compute_sq_distances(centroids).min(axis=0)

    for _ in iterations("A k-means fit of the flow regimes", MAX_ITERATIONS):
        membership = (
            compute_sq_distances(centroids).argmin(axis=0) == np.arange(k)[:, None]
        ) * weights
        if not membership.any(axis=1).all():
            return np.inf, centroids
        prev_centroids, centroids = centroids, membership @ cells / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return float(weights @ compute_sq_distances(centroids).min(axis=0)), centroids
