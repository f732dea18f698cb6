"""Connected components of any graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    prepare_lookup_with_count,
)


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots themselves are omitted.

    ``raw_edges`` has two columns of the same orderable type. Edge direction, duplicates and edges with a null endpoint
    are ignored. A path of n nodes takes about log n iterations. Neighbors are only aggregated and joined, never
    collected into an adjacency list, so a high-degree node may hold any share of the edges.
    """
    edges = _normalize_edges(
        raw_edges.toDF("one", "other"), F.col("one"), F.col("other")
    )
    while True:
        non_star_nodes, n_non_star = prepare_lookup_with_count(
            _find_non_star_nodes(edges)
        )
        if not n_non_star:
            return edges.toDF("node", "root")
        # Large-star: reconnect each node's larger neighbors to its smallest neighbor.
        large_star = edges.join(non_star_nodes, "low", "left").select(
            "high", F.coalesce("smallest", "low").alias("low")
        )
        # Small-star: connect each node and all its smaller neighbors to the smallest of them.
        neighbor_bounds = large_star.groupBy("high").agg(
            F.min("low").alias("smallest"), F.max("low").alias("largest")
        )
        neighbor_bounds = prepare_lookup(
            neighbor_bounds.filter(F.col("smallest") < F.col("largest")).drop("largest")
        )
        dst = F.when(F.col("smallest") < F.col("low"), F.col("smallest")).otherwise(
            F.col("high")
        )
        edges = _normalize_edges(
            large_star.join(neighbor_bounds, "high", "left"), F.col("low"), dst
        )


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    valid_edges = edges.filter(src != dst)
    return checkpoint_rows(
        valid_edges.select(F.greatest(src, dst), F.least(src, dst))
        .toDF("high", "low")
        .distinct()
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the center nor a leaf of a star, each with its smallest neighbor."""
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("low", "neighbour")
    nodes = symmetric_edges.groupBy("low").agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )
    return nodes.filter(
        (F.col("smallest") < F.col("low")) & (F.col("degree") > 1)
    ).drop("degree")
