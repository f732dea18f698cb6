"""Spatial analyses of neighbouring stakes. Each stake is located at its last kept position."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.numeric import search_cell
from firnflow.operators.motion import get_measured_velocities, stake_velocity
from firnflow.scale.components import label_components
from firnflow.scale.neighbours import (
    CELL_KEYS,
    assign_cells,
    find_pairs_in_cells,
    find_pairs_within_radius,
    explode_probe_cells,
)
from firnflow.scale.workspace import prepare_lookup, checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

# Cell size as a fraction of the link distance. Just under 1 / sqrt(2), so any two points in a cell are linked.
_LINKED_CELL_SIDE = 0.7


def _nest_as_struct(struct_name: str, stakes: DataFrame) -> DataFrame:
    return stakes.select(F.struct(*stakes.columns).alias(struct_name))


def neighbour_velocity(
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    max_neighbours: int = 5,
    radius_m: float = 500.0,
) -> DataFrame:
    """Estimate missing velocities from the nearest measured stakes by inverse distance weighting (1 / d^2).

    Distances are clamped to at least one metre for weighting. Ties in distance are broken by stake id.
    """
    stakes = checkpoint_rows(
        stake_velocity(tracks, settings).select("stake_id", "x", "y", "vx", "vy")
    )
    unmeasured = stakes.filter(F.isnull("vx")).drop("vx", "vy")
    pairs = find_pairs_within_radius(
        _nest_as_struct("query", unmeasured),
        _nest_as_struct("target", stakes.filter(F.isnotnull("vx"))),
        radius_m,
        nearest=max_neighbours,
    ).select(
        "query.stake_id",
        "distance",
        F.col("target.stake_id").alias("neighbour"),
        "target.vx",
        "target.vy",
    )

    rank = F.row_number().over(
        Window.partitionBy("stake_id").orderBy("distance", "neighbour")
    )
    weight = 1 / F.pow(F.greatest("distance", F.lit(1.0)), 2.0)
    estimates = (
        pairs.withColumn("rank", rank)
        .filter(F.col("rank") <= max_neighbours)
        .groupBy("stake_id")
        .agg(
            F.max("rank").alias("n_neighbours"),
            F.min_by("neighbour", "rank").alias("nearest_stake_id"),
            F.min("distance").alias("nearest_distance_m"),
            *(
                (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
                for name in ("vx", "vy")
            ),
        )
    )
    return (
        unmeasured.select("stake_id")
        .join(estimates, "stake_id", "left")
        .fillna({"n_neighbours": 0})
    )


def strain_rates(
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    min_distance_m: float = 20.0,
    max_distance_m: float = 150.0,
) -> DataFrame:
    """Compute the annual strain rate for each pair of nearby stakes with a velocity. Negative means compression."""
    stakes = checkpoint_rows(
        get_measured_velocities(tracks, settings).select(
            "stake_id", "x", "y", "vx", "vy"
        )
    )
    a, b = F.col("query"), F.col("target")
    dot_product = (b["vx"] - a["vx"]) * (b["x"] - a["x"]) + (b["vy"] - a["vy"]) * (
        b["y"] - a["y"]
    )
    return (
        find_pairs_within_radius(
            _nest_as_struct("query", stakes),
            _nest_as_struct("target", stakes),
            max_distance_m,
            min_distance=min_distance_m,
        )
        .filter(a["stake_id"] < b["stake_id"])
        .select(
            a["stake_id"].alias("stake_a"),
            b["stake_id"].alias("stake_b"),
            F.col("distance").alias("distance_m"),
            F.try_divide(
                settings.days_per_year * dot_product, F.pow("distance", 2.0)
            ).alias("strain_per_year"),
        )
    )


def stake_networks(tracks: DataFrame, link_distance_m: float = 150.0) -> DataFrame:
    """Find connected components of stakes linked within ``link_distance_m``, labelled by their smallest stake id.

    Grid cells are small enough that stakes in the same cell are always linked. The graph therefore uses
    cells as vertices, and a single pair of nearby stakes is enough to add an edge between two cells.
    """
    cell_size = link_distance_m * _LINKED_CELL_SIDE
    stakes = checkpoint_rows(stake_velocity(tracks).select("stake_id", "x", "y"))

    def get_cell_columns(struct_name: str, prefix: str) -> list[Column]:
        return [
            search_cell(F.col(struct_name)[axis], cell_size).alias(f"{prefix}_{axis}")
            for axis in "xy"
        ]

    positions = stakes.select("x", "y")
    probes = explode_probe_cells(
        _nest_as_struct("query", positions), link_distance_m, cell_size
    ).filter(F.struct(*CELL_KEYS) > F.struct(*get_cell_columns("query", "cell")))
    pairs = find_pairs_in_cells(
        probes,
        assign_cells(_nest_as_struct("target", positions), cell_size),
        CELL_KEYS,
        (0.0, link_distance_m),
        nearest=1,
    )
    edges = pairs.select(
        *get_cell_columns("query", "from"), *get_cell_columns("target", "to")
    )

    stake_cells = assign_cells(_nest_as_struct("target", stakes), cell_size).select(
        "target.stake_id", *CELL_KEYS
    )
    members = checkpoint_rows(label_components(stake_cells, edges))
    networks = prepare_lookup(
        members.groupBy(CELL_KEYS).agg(
            F.min("stake_id").alias("network_id"), F.count("*").alias("n_stakes")
        )
    )
    return members.join(networks, CELL_KEYS).select(
        "stake_id", "network_id", "n_stakes"
    )
