"""Connected components of a graph whose nodes are grid cells and whose edges link nearby cells.

Edges within a map tile are contracted by a single task, which handles at most one tile of cells. Only edges
that cross tile boundaries carry over to the next iteration, which uses larger tiles. The iteration count is
therefore logarithmic in the map's width instead of depending on path length.

A large tile may still contain too many edges for one task. In that case random-mate contraction, which needs
only aggregations and joins, first shrinks the graph until the remaining edges fit.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    checkpoint_with_metrics,
)

FIRST_TILE_CELLS = 128
TILE_GROWTH = 16
MAX_TILE_LINKS = 1_000_000

_ENDS = ("from", "to")


def label_components(
    cells: DataFrame,
    links: DataFrame,
    tile_cells: int = FIRST_TILE_CELLS,
    max_tile_links: int = MAX_TILE_LINKS,
) -> DataFrame:
    """Replace ``cell_x`` and ``cell_y`` with the root cell of their connected component.

    Args:
        cells: Rows with ``cell_x``, ``cell_y`` and any other columns.
        links: Edges between the cells ``from_x``, ``from_y`` and ``to_x``, ``to_y``.
        tile_cells: Tile width, in cells, for the first iteration.
        max_tile_links: Maximum number of edges per task. Does not affect the resulting components.
    """
    for iteration in itertools.count():
        is_within_tile = _tile_key("from", tile_cells) == _tile_key("to", tile_cells)
        is_not_self_loop = (F.col("from_x") != F.col("to_x")) | (
            F.col("from_y") != F.col("to_y")
        )
        links = links.filter(is_not_self_loop).distinct()
        links, counts = checkpoint_with_metrics(
            links,
            inner=F.count_if(is_within_tile),
            crossing=F.count_if(~is_within_tile),
        )
        by_tile = (
            links.filter(is_within_tile)
            .withColumn("tile", _tile_key("from", tile_cells))
            .groupBy("tile")
        )
        if (
            counts["inner"] > max_tile_links
            and not by_tile.count().filter(F.col("count") > max_tile_links).isEmpty()
        ):
            roots = prepare_lookup(_contract_by_random_mate(links, iteration))
            cells = checkpoint_rows(_relabel(cells, "cell", roots))
            links = _relabel(_relabel(links, "from", roots), "to", roots)
            continue
        if counts["inner"]:
            roots = prepare_lookup(
                by_tile.applyInArrow(
                    _merge_tile, "node_x long, node_y long, root_x long, root_y long"
                )
            )
            cells = _relabel(cells, "cell", roots)
            links = _relabel(
                _relabel(links.filter(~is_within_tile), "from", roots), "to", roots
            )
        if not counts["crossing"]:
            return cells
        tile_cells *= TILE_GROWTH


def _tile_key(endpoint: str, tile_cells: int) -> Column:
    """Return an endpoint's tile. The offset shifts tile boundaries between iterations and keeps them off the origin."""
    return F.struct(
        *(
            F.floor(F.col(f"{endpoint}_{axis}") / float(tile_cells) + 3 / 7).alias(axis)
            for axis in "xy"
        )
    )


def _relabel(rows: DataFrame, prefix: str, roots: DataFrame) -> DataFrame:
    join_keys = [f"{prefix}_x", f"{prefix}_y"]
    return (
        rows.join(roots.toDF(*join_keys, "root_x", "root_y"), join_keys, "left")
        .withColumns(
            {key: F.coalesce(f"root_{axis}", key) for key, axis in zip(join_keys, "xy")}
        )
        .drop("root_x", "root_y")
    )


def _contract_by_random_mate(links: DataFrame, seed: int) -> DataFrame:
    """Pick roots pseudo-randomly and map each non-root cell to its smallest neighbouring root, if any.

    On average this merges at least a quarter of the linked cells.
    """
    src, dst = (
        F.struct(*(F.col(f"{endpoint}_{axis}").alias(axis) for axis in "xy"))
        for endpoint in _ENDS
    )
    neighbours = (
        links.select(src, dst).union(links.select(dst, src)).toDF("node", "root")
    )
    node_is_root, neighbour_is_root = (
        F.xxhash64(F.lit(seed), endpoint) < 0 for endpoint in ("node", "root")
    )
    merges = (
        neighbours.filter(~node_is_root & neighbour_is_root)
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    return merges.select("node.*", "root.*").toDF(
        "node_x", "node_y", "root_x", "root_y"
    )


def _merge_tile(links: pa.Table) -> pa.Table:
    """Map each linked cell in a tile to the smallest cell in its connected component."""
    endpoints = np.vstack(
        [
            np.column_stack([links[f"{endpoint}_{axis}"].to_numpy() for axis in "xy"])
            for endpoint in _ENDS
        ]
    )
    nodes, node_ids = np.unique(endpoints, axis=0, return_inverse=True)
    src, dst = node_ids.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {
            "node_x": nodes[:, 0],
            "node_y": nodes[:, 1],
            "root_x": nodes[root, 0],
            "root_y": nodes[root, 1],
        }
    )
