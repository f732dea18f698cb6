"""Theil-Sen velocity estimates, which are robust to outliers that pass the speed check.

Pairs of fixes are never materialized as rows. Spark aggregates the tracks, and each task computes the medians
for a batch of tracks in NumPy, holding at most ``MAX_SLOPES`` slopes in memory at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.track_batches import (
    group_tracks_by_length,
    flatten_tracks,
    track_arrays,
)

MAX_SLOPES = 2_000_000


def robust_velocity(tracks: DataFrame, max_slopes: int = MAX_SLOPES) -> DataFrame:
    """Compute the median pairwise slope, in metres per day, for each stake with at least three kept fixes."""

    @F.arrow_udf("struct<vx: double, vy: double>")
    def median_slopes(dates: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
        offsets, days, *axes = flatten_tracks(dates, xs, ys)
        return pa.StructArray.from_arrays(
            [_compute_median_slopes(offsets, days, axis, max_slopes) for axis in axes],
            ["vx", "vy"],
        )

    n_fixes = F.size("track").cast("long")
    return (
        tracks.filter(n_fixes >= 3)
        .withColumn("slopes", median_slopes(*track_arrays(F.col("track"))))
        .select(
            "stake_id",
            F.shiftright(n_fixes * (n_fixes - 1), 1).alias("n_pairs"),
            "slopes.*",
        )
    )


def _compute_median_slopes(
    offsets: np.ndarray, days: np.ndarray, values: np.ndarray, max_slopes: int
) -> np.ndarray:
    medians = np.full(len(offsets) - 1, np.nan)
    for track_indices, point_indices in group_tracks_by_length(offsets):
        track_length = point_indices.shape[1]
        n_pairs = track_length * (track_length - 1) // 2
        if n_pairs > max_slopes:
            median_ranks = {(n_pairs - 1) // 2, n_pairs // 2}
            for track_index, indices in zip(track_indices, point_indices):
                medians[track_index] = np.mean(
                    [
                        _select_slope_by_rank(
                            rank, days[indices], values[indices], max_slopes
                        )
                        for rank in median_ranks
                    ]
                )
        elif n_pairs:
            earlier, later = np.triu_indices(track_length, 1)
            batch_size = max_slopes // n_pairs
            for i in range(0, len(track_indices), batch_size):
                starts = point_indices[i : i + batch_size, earlier]
                ends = point_indices[i : i + batch_size, later]
                slopes = (values[ends] - values[starts]) / (days[ends] - days[starts])
                medians[track_indices[i : i + batch_size]] = np.median(slopes, axis=1)
    return medians


def _select_slope_by_rank(
    rank: int, days: np.ndarray, values: np.ndarray, max_slopes: int
) -> float:
    """Select the exact slope at a zero-based ``rank`` for a track whose pairwise slopes do not fit in memory.

    Each iteration samples two pivots near the target rank and counts the slopes on either side of them to narrow
    the open interval from ``low`` to ``high``, until the remaining candidates fit in memory.
    """
    low, high = -np.inf, np.inf
    n_candidates = len(days) * (len(days) - 1) // 2

    def iter_candidates() -> Iterator[np.ndarray]:
        for lag in range(1, len(days)):
            slopes = (values[lag:] - values[:-lag]) / (days[lag:] - days[:-lag])
            yield slopes[(slopes > low) & (slopes < high)]

    while n_candidates > max_slopes:
        sample = np.sort(
            np.concatenate(
                [
                    slopes[:: n_candidates // max_slopes + 1].copy()
                    for slopes in iter_candidates()
                ]
            )
        )
        pivot_indices = np.clip(
            (rank / n_candidates + np.array([-0.01, 0.01])) * len(sample),
            0,
            len(sample) - 1,
        )
        low_pivot, high_pivot = sample[pivot_indices.astype(int)]
        counts = sum(
            np.array(
                [
                    np.count_nonzero(mask)
                    for mask in (
                        s < low_pivot,
                        s <= low_pivot,
                        s < high_pivot,
                        s <= high_pivot,
                    )
                ]
            )
            for s in iter_candidates()
        )
        rank_bounds = [0, *np.maximum.accumulate(counts), n_candidates]
        bucket = int(np.searchsorted(rank_bounds, rank, side="right")) - 1
        if bucket in (1, 3):
            return low_pivot if bucket == 1 else high_pivot
        low, high = {
            0: (low, low_pivot),
            2: (low_pivot, high_pivot),
            4: (high_pivot, high),
        }[bucket]
        rank, n_candidates = (
            rank - rank_bounds[bucket],
            rank_bounds[bucket + 1] - rank_bounds[bucket],
        )
    return np.partition(np.concatenate(list(iter_candidates())), rank)[rank]
