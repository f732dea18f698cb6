"""Hilbert curve indexing, used to cluster spatially close records in storage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnflow.functions.tracks import bind

# With this level count and finest cell size, the grid covers all eastings and northings of a UTM zone.
LEVELS = 20
CELL_SIZE_M = 16.0


def hilbert_index(
    x: Column, y: Column, cell_size: float = CELL_SIZE_M, levels: int = LEVELS
) -> Column:
    """Return the Hilbert index of a point's cell in a grid of ``2 ** levels`` cells per side, starting at the origin.

    The grid is fixed, so outliers cannot compress other points into a few cells. They are clamped to its edge.
    """
    transitions = F.lit([_step(*divmod(key, 4)) for key in range(16)])

    def to_cell(value: Column) -> Column:
        return F.floor(
            F.least(F.greatest(value / cell_size, F.lit(0.0)), F.lit(2.0**levels - 1))
        )

    def encode_cell(cell: Column) -> Column:
        def encode_level(acc: Column, level: Column) -> Column:
            key = (
                acc % 4 * 4
                + F.getbit(cell["x"], level) * 2
                + F.getbit(cell["y"], level)
            )
            return F.shiftright(acc, 2) * 16 + transitions[key]

        levels_desc = F.lit(list(range(levels))[::-1])
        return F.shiftright(
            F.aggregate(levels_desc, F.lit(0).cast("long"), encode_level), 2
        )

    return bind(F.struct(to_cell(x).alias("x"), to_cell(y).alias("y")), encode_cell)


def _step(orientation: int, quadrant: int) -> int:
    """Pack a state transition: two bits for the quadrant's index, then two for its orientation (transpose, rotate)."""
    (is_transposed, is_rotated), (x_bit, y_bit) = divmod(orientation, 2), divmod(
        quadrant, 2
    )
    x_bit, y_bit = (y_bit, x_bit) if is_transposed else (x_bit, y_bit)
    index = (3 * (x_bit ^ is_rotated)) ^ y_bit ^ is_rotated
    return (
        4 * index
        + 2 * (is_transposed ^ (index in (0, 3)))
        + (is_rotated ^ (index == 3))
    )
