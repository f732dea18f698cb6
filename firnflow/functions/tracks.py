"""Expressions over one stake's fixes, stored as an array of points in survey order.

A *point* is a struct of ``fix_date``, ``fix_id``, ``x``, ``y`` and any extra fields, so points sort in
survey order. A *track* is the array of valid points after cleaning. It has at most one point per date, so
its length is bounded by the date range, regardless of the stake's row count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnflow.functions.numeric import distance, median_of_sorted

POINT_FIELDS = ("fix_date", "fix_id", "x", "y")

_BLOCK_SIZE = 32


def point(*extra_fields: str) -> Column:
    """Build a point struct from the current row."""
    return F.struct(*POINT_FIELDS, *extra_fields)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_median(values: Column) -> Column:
    """Return the exact median of an array without nulls, or null if it is empty."""
    return bind(F.sort_array(values), median_of_sorted)


def days_between_points(start: Column, end: Column) -> Column:
    """Return the number of days from one point to another."""
    return F.datediff(end["fix_date"], start["fix_date"])


def speed_between(start: Column, end: Column) -> Column:
    """Return the horizontal speed from a point to a later one in metres per day, or null if they share a date."""
    return F.try_divide(distance(start, end), days_between_points(start, end))


def is_within_max_speed(
    anchor: Column, candidate: Column, max_speed: Column | float
) -> Column:
    """Check the speed from ``anchor``, the last valid point, to ``candidate``. Returns null if they share a date."""
    return speed_between(anchor, candidate) <= max_speed


def get_valid_indices(points: Column, max_speed: Column | float) -> Column:
    """Return the indices of the valid points. Uses a fold because each check depends on the previous results.

    Spark copies the accumulator at every step, so it is a single long rather than an array: the anchor index in the
    high bits and a validity bitmask for the current 32-point block in the low bits. Only finished blocks are appended.
    """
    last_index = F.size(points) - 1

    def get_anchor_index(acc: Column) -> Column:
        return F.shiftright(acc, _BLOCK_SIZE)

    def validate_point(acc: Column, index: Column) -> Column:
        valid_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), index % _BLOCK_SIZE
        )
        next_acc = (
            F.shiftleft(index.cast("long"), _BLOCK_SIZE)
            + acc % 2**_BLOCK_SIZE
            + valid_bit
        )
        return F.when(
            is_within_max_speed(
                points[get_anchor_index(acc)], points[index], max_speed
            ),
            next_acc,
        ).otherwise(acc)

    def validate_block(blocks: Column, start_index: Column) -> Column:
        indices = F.sequence(
            start_index, F.least(start_index + _BLOCK_SIZE - 1, last_index)
        )
        return F.array_append(
            blocks,
            F.reduce(
                indices,
                F.shiftleft(get_anchor_index(last_point(blocks)), _BLOCK_SIZE),
                validate_point,
            ),
        )

    def unpack_indices(blocks: Column) -> Column:
        def is_valid(index: Column) -> Column:
            return (index == 0) | (
                F.getbit(blocks[F.floor(index / _BLOCK_SIZE) + 1], index % _BLOCK_SIZE)
                == 1
            )

        return F.filter(F.sequence(F.lit(0), last_index), is_valid)

    return F.aggregate(
        F.sequence(F.lit(0), last_index, F.lit(_BLOCK_SIZE)),
        F.array(F.lit(0).cast("long")),
        validate_block,
        unpack_indices,
    )


def clean_track(points: Column, max_speed: Column | float) -> Column:
    """Filter a non-empty sorted array to its first point and each point within ``max_speed`` of the last valid one."""
    return bind(
        points,
        lambda bound: F.transform(
            get_valid_indices(bound, max_speed), lambda index: bound[index]
        ),
    )


def get_rejected_points(points: Column, valid_indices: Column) -> Column:
    """Return the date of each point that is not in ``valid_indices``, and its ``speed`` from its anchor."""

    def build_rejection(index: Column, n_rejected_before: Column) -> Column:
        anchor = points[valid_indices[index - n_rejected_before - 1]]
        rejected = points[index]
        return F.struct(
            rejected["fix_date"].alias("fix_date"),
            speed_between(anchor, rejected).alias("speed"),
        )

    return F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(points) - 1), valid_indices),
        build_rejection,
    )


def group_by_anchor(points: Column, max_speed: Column | float) -> Column:
    """Split a non-empty sorted array into structs of an ``anchor`` and the ``points`` validated against it.

    Every point belongs to exactly one group. The first has a null anchor because no valid point precedes it.
    """

    def build_groups(valid_indices: Column) -> Column:
        return F.zip_with(
            F.array_prepend(valid_indices, -1),
            F.array_append(valid_indices, F.size(points) - 1),
            lambda anchor_index, end_index: F.struct(
                F.get(points, anchor_index).alias("anchor"),
                F.slice(points, anchor_index + 2, end_index - anchor_index).alias(
                    "points"
                ),
            ),
        )

    return bind(get_valid_indices(points, max_speed), build_groups)


def consecutive_pairs(points: Column) -> Column:
    """Return each pair of adjacent points in a non-empty array as a struct of ``start`` and ``end``."""
    n_pairs = F.size(points) - 1
    return F.arrays_zip(
        F.slice(points, 1, n_pairs).alias("start"),
        F.slice(points, 2, n_pairs).alias("end"),
    )


def last_point(points: Column) -> Column:
    """Return the last point of a non-empty array."""
    return F.element_at(points, -1)


def axis_rate(start: Column, end: Column, axis: str) -> Column:
    """Return the change in one coordinate per day between two points, or null if they share a date."""
    return F.try_divide(end[axis] - start[axis], days_between_points(start, end))


def velocity(track: Column, axis: str, min_segments: int) -> Column:
    """Return total displacement over total time in metres per day, or null if the track has too few segments."""
    return F.when(
        F.size(track) > min_segments, axis_rate(track[0], last_point(track), axis)
    )


def median_rate(track: Column, axis: str) -> Column:
    """Return a velocity along one axis that is robust to an outlying first or last fix, or null for a single fix.

    Takes the median over two-segment spans, which cover both summer and winter at two surveys a year.
    """
    span_rates = F.transform(
        F.slice(track, 3, F.size(track)),
        lambda end, index: axis_rate(track[index], end, axis),
    )
    return F.coalesce(
        array_median(span_rates), axis_rate(track[0], last_point(track), axis)
    )
