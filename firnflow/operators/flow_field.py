"""Compute the ice velocity field on a regular grid and trace flowlines through it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.numeric import grid_cell, planar_length
from firnflow.functions.tracks import bind
from firnflow.operators.motion import get_measured_velocities
from firnflow.scale.crowding import repartition_for_compute
from firnflow.scale.medians import aggregate_with_medians
from firnflow.scale.workspace import checkpoint_rows, checkpoint_with_count
from firnflow.settings import DEFAULTS, Settings

CELL_M = 250.0

_TILE_BITS = 3
_TILE_CELLS = 1 << _TILE_BITS
_MARGIN_CELLS = 4
_TILE = ["tile_x", "tile_y"]

# Far larger than the number of cells a particle can cross in one step, so cell keys near a tile never collide.
_CELL_KEY_STRIDE = 2**30


def velocity_grid(
    tracks: DataFrame, settings: Settings = DEFAULTS, cell_m: float = CELL_M
) -> DataFrame:
    """Compute the median stake velocity in each grid cell, separately for x and y.

    Stakes whose cell index overflows a long are reported under a null index.
    """
    cell_cols = [grid_cell(F.col(axis), cell_m).alias(f"cell_{axis}") for axis in "xy"]
    return aggregate_with_medians(
        get_measured_velocities(tracks, settings).select(*cell_cols, "vx", "vy"),
        ["cell_x", "cell_y"],
        {"vx": "vx", "vy": "vy"},
        F.count("*").alias("n_stakes"),
        max_gathered=settings.crowded_rows,
    ).withColumn("speed_m_per_year", settings.days_per_year * planar_length("vx", "vy"))


def trace_flowlines(
    grid: DataFrame,
    settings: Settings = DEFAULTS,
    cell_m: float = CELL_M,
    years: int = 50,
) -> DataFrame:
    """Advect a particle from each cell's centre in yearly steps until it leaves the grid or ``years`` have elapsed.

    Each particle is joined to the patch of cells around its tile and advanced as far as possible within that
    patch. Only particles that cross the patch's margin need another iteration, so few joins are needed.
    """
    grid = checkpoint_rows(grid.select("cell_x", "cell_y", "vx", "vy").dropna())
    state = F.col("state")
    tile_cols = {
        f"tile_{axis}": F.shiftright(grid_cell(state[axis], cell_m), _TILE_BITS)
        for axis in "xy"
    }
    in_patch = [
        F.col(f"tile_{axis}").between(*_get_tile_range(grid_cell(state[axis], cell_m)))
        for axis in "xy"
    ]

    centre = [((F.col(f"cell_{axis}") + 0.5) * cell_m).alias(axis) for axis in "xy"]
    active = grid.select(
        "cell_x", "cell_y", F.struct(*centre, F.lit(0).alias("n_years")).alias("state")
    )
    finished_dfs, n_active = [], 1
    while n_active:
        particles, n_active = checkpoint_with_count(
            repartition_for_compute(active.withColumns(tile_cols), _TILE)
            .join(_build_tile_patches(grid).hint("merge"), _TILE, "left")
            .withColumn(
                "state", _advect_particle(state, years, settings.days_per_year, cell_m)
            )
            .select(
                "cell_x",
                "cell_y",
                "state",
                _lookup_velocity(state, cell_m).isNull().alias("left_grid"),
                F.coalesce(in_patch[0] & in_patch[1], F.lit(True)).alias("is_settled"),
            ),
            ~F.col("is_settled"),
        )
        finished_dfs.append(particles.filter("is_settled"))
        active = particles.filter(~F.col("is_settled"))
    return reduce(DataFrame.union, finished_dfs).select(
        "cell_x",
        "cell_y",
        "state.n_years",
        state["x"].alias("x_end"),
        state["y"].alias("y_end"),
        "left_grid",
    )


def _get_tile_range(cell: Column) -> tuple[Column, Column]:
    """Return the first and last tile along one axis whose patch includes the cell."""
    return F.shiftright(cell - _MARGIN_CELLS, _TILE_BITS), F.shiftright(
        cell + _MARGIN_CELLS, _TILE_BITS
    )


def _cell_key(cell_x: Column, cell_y: Column) -> Column:
    """Return a cell's key in the ``patch`` map, relative to the row's tile."""
    return (cell_y - F.col("tile_y") * _TILE_CELLS) * _CELL_KEY_STRIDE + (
        cell_x - F.col("tile_x") * _TILE_CELLS
    )


def _build_tile_patches(grid: DataFrame) -> DataFrame:
    """Build each tile's ``patch``: a map from cell key to velocity, covering the tile and a margin around it."""
    for axis in "xy":
        grid = grid.withColumn(
            f"tile_{axis}",
            F.explode(F.sequence(*_get_tile_range(F.col(f"cell_{axis}")))),
        )
    entry = F.struct(_cell_key(F.col("cell_x"), F.col("cell_y")), F.struct("vx", "vy"))
    return grid.groupBy(_TILE).agg(
        F.map_from_entries(F.collect_list(entry)).alias("patch")
    )


def _lookup_velocity(state: Column, cell_m: float) -> Column:
    return F.try_element_at(
        "patch", _cell_key(grid_cell(state["x"], cell_m), grid_cell(state["y"], cell_m))
    )


def _advect_particle(
    initial_state: Column, years: int, days_per_year: float, cell_m: float
) -> Column:
    """Return a particle's state after advancing it as far as the row's patch and the remaining years allow."""

    def advance_one_year(state: Column, velocity: Column) -> Column:
        next_position = [
            (state[axis] + days_per_year * velocity[f"v{axis}"]).alias(axis)
            for axis in "xy"
        ]
        can_move = velocity.isNotNull() & (state["n_years"] < years)
        return F.when(
            can_move, F.struct(*next_position, (state["n_years"] + 1).alias("n_years"))
        ).otherwise(state)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(years)),
        initial_state,
        lambda state, _: bind(
            _lookup_velocity(state, cell_m),
            lambda velocity: advance_one_year(state, velocity),
        ),
    )
