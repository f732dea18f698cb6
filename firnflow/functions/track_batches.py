"""NumPy batch helpers for the few per-track computations that Spark's array functions cannot express."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column


def track_arrays(track: Column) -> tuple[Column, Column, Column]:
    """Split a track into date, x and y arrays to pass to a vectorised UDF."""
    return track["fix_date"], track["x"], track["y"]


def flatten_tracks(*columns: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return a batch's track boundary offsets, then each column's flattened values. Dates become epoch days."""
    offsets = columns[0].offsets.to_numpy()
    values = (
        column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        for column in columns
    )
    return offsets - offsets[0], *values


def group_tracks_by_length(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each track length, yield the track indices and a matrix of their point indices with one row per track."""
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        track_indices = np.flatnonzero(lengths == length)
        yield track_indices, offsets[track_indices, None] + np.arange(length)


def estimate_initial_motion(
    years: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute outlier-resistant motion estimates for equal-length tracks, used to initialise robust fits.

    Args:
        years: Times with shape (track, fix), with at least two fixes.
        positions: Coordinates with shape (track, fix, axis).

    Returns:
        Each track's speed in metres per year, and each fix's distance from the position predicted by its neighbours.
    """
    velocity = np.median(
        np.diff(positions, axis=1) / np.diff(years, axis=1)[..., None],
        axis=1,
        keepdims=True,
    )
    detrended = positions - velocity * years[..., None]
    windows = np.lib.stride_tricks.sliding_window_view(
        detrended, min(5, years.shape[1]), axis=1
    )
    window_indices = np.clip(np.arange(years.shape[1]) - 2, 0, windows.shape[1] - 1)
    residuals = detrended - np.median(windows, axis=-1)[:, window_indices]
    return np.linalg.norm(velocity[:, 0], axis=-1), np.linalg.norm(residuals, axis=-1)
