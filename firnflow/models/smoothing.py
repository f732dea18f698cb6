"""Kalman smoothing of the cleaned tracks.

Each stake's velocity is modelled as a random walk on top of a seasonal cycle fitted to all stakes, and each fix
is a noisy position measurement. The noise model is heavy-tailed, so outliers that pass the maximum speed check
are downweighted instead of distorting the track. Spark groups the fixes into tracks, and each task smooths a
batch of tracks with vectorized NumPy operations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.track_batches import (
    group_tracks_by_length,
    flatten_tracks,
    estimate_initial_motion,
    track_arrays,
)
from firnflow.models.convergence import fit_tracks_irls
from firnflow.models.seasons import RADIANS_PER_DAY, fit_seasonal_cycle
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

_ESTIMATE_COLUMNS = ("x_smooth", "y_smooth", "vx", "vy", "position_sd_m", "velocity_sd")
_VELOCITY_INDICES = [
    _ESTIMATE_COLUMNS.index(name) for name in ("vx", "vy", "velocity_sd")
]
_MAX_SEASONAL_AMPLITUDE = 0.9
_MIN_DRIFT_M_PER_YEAR = 0.05
_TAIL_DEGREES_OF_FREEDOM = 4.0


def smooth_trajectories(
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    fix_sd_m: float = 0.05,
    yearly_drift: float = 0.15,
) -> DataFrame:
    """Return the smoothed position, velocity (m/day) and their per-axis standard deviations for each kept fix.

    Velocity is null for a stake with a single fix. ``is_settled`` is false for a track whose weights did not
    converge within the iteration limit.

    Args:
        fix_sd_m: Per-axis standard deviation of the measurement noise, excluding outliers.
        yearly_drift: Typical annual change in a stake's velocity, as a fraction of its speed.
    """
    tracks = checkpoint_rows(tracks.select("stake_id", "track"))
    seasonal_cycle = fit_seasonal_cycle(tracks, settings)
    max_speed = settings.max_speed * settings.days_per_year

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: double' for name in _ESTIMATE_COLUMNS)}, is_settled: boolean>>"
    )
    def smooth_batch(dates: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
        offsets, days, x, y = flatten_tracks(dates, xs, ys)
        days, seasonal_factor = _apply_seasonal_time_warp(days, seasonal_cycle)
        estimates = np.full((len(days), len(_ESTIMATE_COLUMNS)), np.nan)
        estimates[:, 0], estimates[:, 1], estimates[:, 4] = x, y, fix_sd_m
        is_converged = np.ones(len(days), bool)
        for _, point_indices in group_tracks_by_length(offsets):
            if point_indices.shape[1] > 1:
                years = days[point_indices] / settings.days_per_year
                positions = estimates[point_indices, :2]
                estimates[point_indices], track_converged = _smooth_robustly(
                    years, positions, fix_sd_m, yearly_drift, max_speed
                )
                is_converged[point_indices] = track_converged[:, None]
        estimates[:, _VELOCITY_INDICES] *= (
            seasonal_factor[:, None] / settings.days_per_year
        )
        columns = [pa.array(column, from_pandas=True) for column in estimates.T]
        fields = pa.StructArray.from_arrays(
            [*columns, is_converged], [*_ESTIMATE_COLUMNS, "is_settled"]
        )
        return pa.ListArray.from_arrays(offsets, fields)

    return (
        tracks.withColumn("estimate", smooth_batch(*track_arrays(F.col("track"))))
        .select("stake_id", F.inline(F.arrays_zip("track", "estimate")))
        .select(
            "stake_id",
            "track.fix_id",
            "track.fix_date",
            "track.x",
            "track.y",
            "estimate.*",
        )
    )


def _apply_seasonal_time_warp(
    days: np.ndarray, seasonal_cycle: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rescale time to remove seasonal speed variation. Return the warped days and the seasonal speed factor."""
    cosine, sine = seasonal_cycle[1:] / max(
        seasonal_cycle[0],
        np.hypot(*seasonal_cycle[1:]) / _MAX_SEASONAL_AMPLITUDE,
        np.finfo(float).eps,
    )
    angle = RADIANS_PER_DAY * days
    offset_days = (cosine * np.sin(angle) - sine * np.cos(angle)) / RADIANS_PER_DAY
    return days + offset_days, 1 + cosine * np.cos(angle) + sine * np.sin(angle)


def _smooth_robustly(
    years: np.ndarray,
    positions: np.ndarray,
    fix_sd_m: float,
    yearly_drift: float,
    max_speed: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Smooth equal-length tracks, inflating the variance of fixes with large residuals.

    Returns the estimates, with velocities in m/year, and a convergence flag for each track.
    """
    origin = positions[:, :1]
    displacements = positions - origin
    speed, initial_residuals = estimate_initial_motion(years, displacements)
    drift_variance = (_MIN_DRIFT_M_PER_YEAR + yearly_drift * speed) ** 2
    states, covariances = np.empty((2, *years.shape, 2, 2))

    def refit(indices: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        variances = (
            _TAIL_DEGREES_OF_FREEDOM * fix_sd_m**2 + residuals**2
        ) / _TAIL_DEGREES_OF_FREEDOM
        states[indices], covariances[indices] = _run_kalman_smoother(
            years[indices],
            displacements[indices],
            variances,
            drift_variance[indices],
            max_speed,
        )
        return np.linalg.norm(
            displacements[indices] - states[indices][:, :, 0], axis=-1
        )

    is_converged = fit_tracks_irls(refit, initial_residuals)
    std_devs = np.sqrt(np.abs(np.diagonal(covariances, axis1=-2, axis2=-1)))
    return (
        np.concatenate([states[:, :, 0] + origin, states[:, :, 1], std_devs], axis=-1),
        is_converged,
    )


def _run_kalman_smoother(
    years: np.ndarray,
    positions: np.ndarray,
    variances: np.ndarray,
    drift_variance: np.ndarray,
    max_speed: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward Kalman filter and a backward Rauch-Tung-Striebel pass, sharing covariances across both axes.

    Returns states shaped (track, fix, position or velocity, axis), and their 2 by 2 covariances.
    """
    n_tracks, n_fixes = years.shape
    dt = np.diff(years, axis=1, prepend=years[:, :1])[..., None, None]
    transitions = np.eye(2) + dt * np.array([[0, 1], [0, 0]])
    powers = np.array([[3, 2], [2, 1]])
    process_noise = drift_variance[:, None, None, None] * dt**powers / powers

    states, covariances, predicted_covariances = (
        np.empty((n_tracks, n_fixes, 2, 2)) for _ in range(3)
    )
    state = np.zeros((n_tracks, 2, 2))
    covariance = np.eye(2) * max_speed**2
    for i in range(n_fixes):
        transition = transitions[:, i]
        state = transition @ state
        covariance = transition @ covariance @ transition.mT + process_noise[:, i]
        predicted_covariances[:, i] = covariance
        gain = covariance[:, :, :1] / (
            covariance[:, :1, :1] + variances[:, i, None, None]
        )
        state = states[:, i] = state + gain * (positions[:, i, None] - state[:, :1])
        covariance = covariances[:, i] = covariance - gain * covariance[:, :1]

    gains = np.linalg.solve(
        predicted_covariances[:, 1:], transitions[:, 1:] @ covariances[:, :-1]
    ).mT
    for i in reversed(range(n_fixes - 1)):
        gain = gains[:, i]
        states[:, i] += gain @ (states[:, i + 1] - transitions[:, i + 1] @ states[:, i])
        covariances[:, i] += (
            gain @ (covariances[:, i + 1] - predicted_covariances[:, i + 1]) @ gain.mT
        )
    return states, covariances
