"""Simplify tracks for map display with the Douglas-Peucker algorithm."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.track_batches import flatten_tracks


def simplify_tracks(tracks: DataFrame, tolerance_m: float = 0.5) -> DataFrame:
    """Return the kept fixes needed to draw each track within the tolerance, numbered from 1."""

    @F.arrow_udf("array<boolean>")
    def is_retained(xs: pa.Array, ys: pa.Array) -> pa.Array:
        offsets, x, y = flatten_tracks(xs, ys)
        return pa.ListArray.from_arrays(
            offsets, _douglas_peucker_mask(offsets, x, y, tolerance_m)
        )

    vertices = F.filter("track", lambda _, index: F.col("retained")[index])
    return (
        tracks.withColumn("retained", is_retained("track.x", "track.y"))
        .select("stake_id", F.posexplode(vertices).alias("position", "point"))
        .select(
            "stake_id",
            (F.col("position") + 1).cast("long").alias("vertex"),
            "point.fix_id",
            "point.x",
            "point.y",
        )
    )


def _douglas_peucker_mask(
    offsets: np.ndarray, x: np.ndarray, y: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the retained points in a batch of tracks. Each pass is vectorised over all pending spans."""
    retained = np.zeros(len(x), dtype=bool)
    starts, ends = offsets[:-1], offsets[1:] - 1
    retained[starts] = retained[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        span_offsets = np.cumsum(sizes) - sizes
        span_idx = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = (
            np.arange(len(span_idx)) - span_offsets[span_idx] + starts[span_idx] + 1
        )

        distances = _distance_to_segment(
            x, y, interior_idx, starts[span_idx], ends[span_idx]
        )
        max_distances = np.maximum.reduceat(distances, span_offsets)
        farthest_idx = np.minimum.reduceat(
            np.where(distances == max_distances[span_idx], interior_idx, len(x)),
            span_offsets,
        )

        needs_split = max_distances > tolerance_m
        split_idx = farthest_idx[needs_split]
        retained[split_idx] = True
        starts = np.concatenate([starts[needs_split], split_idx])
        ends = np.concatenate([split_idx, ends[needs_split]])
    return retained


def _distance_to_segment(
    x: np.ndarray,
    y: np.ndarray,
    point_idx: np.ndarray,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> np.ndarray:
    """Return the distance from each point to its line segment, which may have zero length."""
    chord_x = x[end_idx] - x[start_idx]
    chord_y = y[end_idx] - y[start_idx]
    point_x = x[point_idx] - x[start_idx]
    point_y = y[point_idx] - y[start_idx]
    squared_length = chord_x**2 + chord_y**2
    projection = np.clip(
        (point_x * chord_x + point_y * chord_y)
        / np.where(squared_length > 0, squared_length, 1),
        0,
        1,
    )
    return np.sqrt(
        (point_x - projection * chord_x) ** 2 + (point_y - projection * chord_y) ** 2
    )
