"""Exact grid-based distance joins that stay efficient on dense clusters of points.

A query point is compared only with targets in the cells that intersect its search radius. Cells with too many
targets are recursively subdivided into bounding boxes, and boxes that cannot contain a match are pruned.
The cost therefore scales with the output size rather than quadratically with cluster size.

Queries and targets are struct columns named ``query`` and ``target``. Each has fields ``x`` and ``y``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.numeric import distance, planar_length, search_cell
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    checkpoint_with_count,
    prepare_lookup_with_count,
)

CELL_CAPACITY = 512
CELL_KEYS = ["cell_x", "cell_y"]

_SPLITS_PER_AXIS = 4

# Subdivision costs extra passes, so it starts only when a cell exceeds its capacity. It then continues to this size.
_BOX_CAPACITY = 32

# Pads the search radius so that rounding errors cannot exclude a cell on its boundary.
_EDGE_TOLERANCE_M = 1e-6


def assign_cells(targets: DataFrame, cell_size: float) -> DataFrame:
    """Add the grid cell coordinates of each target."""
    return targets.withColumns(
        {f"cell_{axis}": search_cell(F.col("target")[axis], cell_size) for axis in "xy"}
    )


def explode_probe_cells(
    queries: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Explode each query into one row per cell that may contain a target within the radius."""
    padded_radius = radius + _EDGE_TOLERANCE_M
    for axis in "xy":
        centre = F.col("query")[axis]
        cell_range = F.sequence(
            search_cell(centre - padded_radius, cell_size),
            search_cell(centre + padded_radius, cell_size),
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(cell_range))
    return queries


def find_pairs_within_radius(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    *,
    same: Sequence[str] = (),
    min_distance: float = 0.0,
    nearest: int | None = None,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return ``query``, ``target`` and ``distance`` for pairs between ``min_distance`` and ``radius`` apart.

    Args:
        queries: Rows with a ``query`` column.
        targets: Rows with a ``target`` column. Both inputs are read more than once, so checkpoint expensive ones.
        same: Additional equi-join keys that must match between a query and its targets.
        nearest: If set to k, only each query's k nearest targets are guaranteed to be returned, with ties
            broken by the smaller ``target``. The caller does the final ranking.
        capacity: Maximum number of targets in a cell before it is subdivided.
    """
    cell_size = 2 * radius
    probes = explode_probe_cells(queries, radius, cell_size)
    cell_keys = [*same, *CELL_KEYS]
    return find_pairs_in_cells(
        probes,
        assign_cells(targets, cell_size),
        cell_keys,
        (min_distance, radius),
        nearest,
        capacity,
    )


def find_pairs_in_cells(
    probes: DataFrame,
    targets: DataFrame,
    cell_keys: list[str],
    distance_range: tuple[float, float],
    nearest: int | None = None,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find pairs like ``find_pairs_within_radius``, with cells already assigned. ``nearest`` applies per cell."""

    def join_pairs(
        probe_subset: DataFrame, target_subset: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return (
            probe_subset.select(*join_keys, "query")
            .join(target_subset.select(*join_keys, "target"), join_keys)
            .select(
                "query",
                "target",
                distance(F.col("query"), F.col("target")).alias("distance"),
            )
            .filter(F.col("distance").between(*distance_range))
        )

    dense_cells, n_pending = prepare_lookup_with_count(
        _compute_bounding_boxes(targets, cell_keys).filter(F.col("box.n") > capacity)
    )
    if n_pending == 0:
        return join_pairs(probes, targets, cell_keys)

    results = [
        join_pairs(
            probes.join(dense_cells, cell_keys, "left_anti"),
            targets.join(dense_cells, cell_keys, "left_anti"),
            cell_keys,
        )
    ]
    probes = probes.join(dense_cells, cell_keys, "left_semi").withColumn(
        "path", F.lit("")
    )
    targets = targets.join(dense_cells, cell_keys).withColumn("path", F.lit(""))
    if nearest is not None:
        location_window = Window.partitionBy(
            *cell_keys, "target.x", "target.y"
        ).orderBy("target")
        targets = targets.withColumn(
            "rank", F.row_number().over(location_window)
        ).filter(F.col("rank") <= nearest)

    box = F.col("box")
    has_extent = (box["min_x"] < box["max_x"]) | (box["min_y"] < box["max_y"])
    needs_split = has_extent & (box["n"] > min(capacity, _BOX_CAPACITY))
    while n_pending:
        targets = checkpoint_rows(
            targets.select(
                *cell_keys, F.col("path").alias("parent"), _child_path(), "target"
            )
        )
        boxes = prepare_lookup(
            _compute_bounding_boxes(targets, [*cell_keys, "parent", "path"])
        )
        probes = probes.select(*cell_keys, F.col("path").alias("parent"), "query").join(
            boxes, [*cell_keys, "parent"]
        )
        probes, n_pending = checkpoint_with_count(
            _prune_boxes(probes, cell_keys, distance_range, nearest), needs_split
        )
        targets = targets.join(boxes, [*cell_keys, "parent", "path"])
        results.append(
            join_pairs(
                probes.filter(~needs_split),
                targets.filter(~needs_split),
                [*cell_keys, "path"],
            )
        )
        probes = probes.filter(needs_split)
        targets = targets.filter(needs_split)
    return reduce(DataFrame.unionByName, results)


def _compute_bounding_boxes(targets: DataFrame, keys: list[str]) -> DataFrame:
    """Compute a ``box`` struct with the target count and bounding box of each group."""
    bounds = [
        agg_func(f"target.{axis}").alias(f"{agg_func.__name__}_{axis}")
        for axis in "xy"
        for agg_func in (F.min, F.max)
    ]
    return targets.groupBy(keys).agg(
        F.struct(F.count("*").alias("n"), *bounds).alias("box")
    )


def _child_path() -> Column:
    """Return the path of the child box containing a target. Opposite edges always map to different children."""
    digits = []
    for axis in "xy":
        low = F.col(f"box.min_{axis}")
        high = F.col(f"box.max_{axis}")
        fraction = F.coalesce(
            F.try_divide(F.col(f"target.{axis}") - low, high - low), F.lit(0.0)
        )
        digits.append(
            F.least(
                F.floor(fraction * _SPLITS_PER_AXIS), F.lit(_SPLITS_PER_AXIS - 1)
            ).cast("string")
        )
    return F.concat("path", *digits).alias("path")


def _prune_boxes(
    probes: DataFrame,
    cell_keys: list[str],
    distance_range: tuple[float, float],
    nearest: int | None,
) -> DataFrame:
    """Drop boxes that are outside the distance range or too far away to contain a query's ``nearest`` targets."""
    lower_gaps = [F.col(f"box.min_{axis}") - F.col(f"query.{axis}") for axis in "xy"]
    upper_gaps = [F.col(f"query.{axis}") - F.col(f"box.max_{axis}") for axis in "xy"]
    min_box_dist = planar_length(
        *(
            F.greatest(low, high, F.lit(0.0))
            for low, high in zip(lower_gaps, upper_gaps)
        )
    )
    max_box_dist = planar_length(
        *(F.least(low, high) for low, high in zip(lower_gaps, upper_gaps))
    )
    probes = probes.filter(
        (max_box_dist >= distance_range[0]) & (min_box_dist <= distance_range[1])
    )
    if nearest is None:
        return probes
    query_window = Window.partitionBy("query", *cell_keys)
    return (
        probes.withColumn(
            "n_within", F.sum("box.n").over(query_window.orderBy(max_box_dist))
        )
        .withColumn(
            "bound",
            F.min(F.when(F.col("n_within") >= nearest, max_box_dist)).over(
                query_window
            ),
        )
        .filter(min_box_dist <= F.coalesce("bound", min_box_dist))
        .drop("n_within", "bound")
    )
