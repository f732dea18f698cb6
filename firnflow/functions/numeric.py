"""Expressions for distances, rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double of at least this magnitude is an integer, so rounding is a no-op.
_WHOLE_NUMBERS_FROM = 2.0**52
_LONG_UPPER_BOUND = 2.0**63


def planar_length(dx: Column | str, dy: Column | str) -> Column:
    """Return the length of a horizontal vector. Avoids ``hypot``, whose result differs in the last bit."""
    return F.sqrt(F.pow(dx, 2.0) + F.pow(dy, 2.0))


def distance(start: Column, end: Column) -> Column:
    """Return the horizontal distance between two structs with fields ``x`` and ``y``."""
    return planar_length(end["x"] - start["x"], end["y"] - start["y"])


def grid_cell(coordinate: Column, cell_size: float) -> Column:
    """Return the grid cell index along one axis using floor division, or null if it would overflow a long."""
    return F.when(
        F.abs(coordinate / cell_size) < _LONG_UPPER_BOUND,
        F.floor(coordinate / cell_size),
    )


def search_cell(coordinate: Column, cell_size: float) -> Column:
    """Return a non-null ``grid_cell`` for finding candidate neighbours before an exact distance check.

    Points beyond 2^52 cells, far outside any realistic extent, are clamped to the outermost cell.
    """
    return F.floor(
        F.greatest(
            F.least(coordinate / cell_size, F.lit(_WHOLE_NUMBERS_FROM)),
            F.lit(-_WHOLE_NUMBERS_FROM),
        )
    )


def round_to_bin_centre(value: Column, width: float, growth_rate: float) -> Column:
    """Round to bins that are ``width`` wide near zero and each widen by the fraction ``growth_rate`` far from it.

    No value is clipped, and the number of bins grows only logarithmically with the range.
    """
    return F.sinh(
        F.rint(F.asinh(value * (growth_rate / width)) / growth_rate) * growth_rate
    ) * (width / growth_rate)


def root_mean_square(value: Column | str) -> Column:
    """Aggregate a column to its root mean square."""
    return F.sqrt(F.avg(F.pow(value, 2.0)))


def round_to(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, and scale back. Never returns ``-0.0``."""
    scale = 10.0**decimals
    return F.when(
        F.abs(value) < _WHOLE_NUMBERS_FROM, F.rint(value * scale) / scale + 0.0
    ).otherwise(value)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format the result of ``round_to`` with exactly ``decimals`` decimal places and no exponent."""
    decimal_string = (
        round_to(value, decimals).cast(f"decimal(38, {decimals})").cast("string")
    )
    return F.when(F.abs(value) < _WHOLE_NUMBERS_FROM, decimal_string).when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", value)
    )


def format_nearest_decimal(value: Column, decimals: int) -> Column:
    """Format the value as the nearest decimal number, without scaling error. Exact ties round to even."""
    return F.replace(F.format_number(value, decimals), F.lit(","))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two for an even length, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) / 2
        + F.get(values, F.shiftright(size, 1)) / 2
    )


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three non-null values."""
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
