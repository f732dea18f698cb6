"""Tests that the skew-handling utilities exactly match naive reference implementations."""

import random
import statistics
from collections import namedtuple
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firnflow.scale import components, crowding, workspace
from firnflow.scale.components import label_components
from firnflow.scale.medians import aggregate_with_medians
from firnflow.scale.neighbours import find_pairs_within_radius
from tests import brute_force
from tests.compare import assert_same_rows

Spot = namedtuple("Spot", "id x y")


@pytest.mark.parametrize("max_gathered", [3, 500, 10**6])
def test_medians_are_exact_for_any_per_task_value_limit(spark, max_gathered):
    rng = random.Random(0)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(30_000)],
        "odd": [rng.lognormvariate(0, 9) for _ in range(9_999)],
        "narrow": [634702.966 + rng.random() * 1e-6 for _ in range(4_000)],
        "all equal": [7.0] * 2_000,
        "two values": [1.0, 2.0] * 1_000,
        "tie below the middle": [0.0] * 1_000 + [rng.random() for _ in range(1_000)],
        "tie above the middle": [1.0] * 1_000 + [rng.random() for _ in range(1_001)],
        "mostly null": [None] * 2_000 + [3.0, 5.0],
        "all null": [None] * 600,
        "small": [4.0, 1.0, 2.0, 8.0],
        "single": [-1.0],
    }
    df = spark.createDataFrame(
        [(name, v) for name in groups for v in groups[name]], "name string, v double"
    )
    result = aggregate_with_medians(
        df.withColumn("w", -df.v),
        ["name"],
        {"m": "v", "n": "w"},
        F.count("*"),
        max_gathered=max_gathered,
    )
    expected = []
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                name,
                len(values),
                *(
                    sign * statistics.median(non_null) if non_null else None
                    for sign in (1, -1)
                ),
            )
        )
    assert_same_rows(result, expected)


def generate_clustered_points(rng, first_id):
    clusters = [(0, 0, 0.5), (60, 10, 0.01), (-35, -80, 0), (0, 0, 120)]
    coordinates = [
        (rng.gauss(x, stddev), rng.gauss(y, stddev))
        for x, y, stddev in clusters
        for _ in range(120)
    ]
    return [
        Spot(first_id + offset, *xy)
        for offset, xy in enumerate([*coordinates, (65.0, -80.0)])
    ]


def make_points_df(spark, name, points):
    schema = f"{name} struct<id: long, x: double, y: double>"
    return spark.createDataFrame([(point,) for point in points], schema).checkpoint()


@pytest.mark.parametrize("capacity", [20, 10_000])
def test_distance_join_finds_exactly_the_pairs_in_range(spark, capacity):
    queries = generate_clustered_points(random.Random(1), 0)
    targets = generate_clustered_points(random.Random(2), 1000)
    pairs = find_pairs_within_radius(
        make_points_df(spark, "query", queries),
        make_points_df(spark, "target", targets),
        100,
        min_distance=20,
        capacity=capacity,
    )
    expected = [
        (a.id, b.id)
        for a in queries
        for b in targets
        if 20 <= brute_force.planar_distance(a, b) <= 100
    ]
    assert_same_rows(pairs.select(F.col("query.id").alias("a"), "target.id"), expected)


def test_knn_join_finds_nearest_neighbours_without_cross_joining_clusters(spark):
    queries = generate_clustered_points(random.Random(1), 0)
    targets = generate_clustered_points(random.Random(2), 1000)
    pairs = find_pairs_within_radius(
        make_points_df(spark, "query", queries),
        make_points_df(spark, "target", targets),
        100,
        nearest=3,
        capacity=8,
    ).collect()
    n_in_range = 0
    for query in queries:
        in_range = sorted(
            (dist, target.id)
            for target in targets
            if (dist := brute_force.planar_distance(query, target)) <= 100
        )
        n_in_range += len(in_range)
        actual = sorted(
            (pair.distance, pair.target.id) for pair in pairs if pair[0][0] == query.id
        )
        assert [target for _, target in actual[:3]] == [
            target for _, target in in_range[:3]
        ]
    assert len(pairs) < n_in_range / 5


def test_connected_components_merge_across_any_number_of_tiles(spark):
    rng = random.Random(4)
    grid = [(x, y) for x in range(-30, 30) for y in range(-20, 20)]
    chain = [(x, 99) for x in range(-700, 700)]
    cells = [*grid, *chain, (10**9, 5)]
    cell_set = set(cells)
    edges = [
        (cell, neighbour)
        for cell in cells
        for neighbour in ((cell[0] + 1, cell[1]), (cell[0], cell[1] - 1))
        if neighbour in cell_set and (cell[1] == 99 or rng.random() < 0.48)
    ]
    labelled = label_components(
        spark.createDataFrame(
            [(*cell, *cell) for cell in cells],
            "x long, y long, cell_x long, cell_y long",
        ),
        spark.createDataFrame(
            [(*a, *b) for a, b in edges],
            "from_x long, from_y long, to_x long, to_y long",
        ),
        tile_cells=8,
    ).collect()
    expected = brute_force.connected_components(cells, edges)
    label_pairs = {
        (expected[row.x, row.y], (row.cell_x, row.cell_y)) for row in labelled
    }
    assert len(labelled) == len(cells)
    assert (
        len(label_pairs)
        == len(set(expected.values()))
        == len({label for _, label in label_pairs})
    )


def test_tile_merge_respects_per_task_edge_limit(spark, monkeypatch):
    merge_tile = components._merge_tile

    def merge_with_limit_check(edges):
        assert len(edges) <= 40
        return merge_tile(edges)

    monkeypatch.setattr(components, "_merge_tile", merge_with_limit_check)
    cells = [(x, y) for x in range(50) for y in (0, 5)]
    edges = [(x - 1, y, x, y) for x, y in cells if x]
    labelled = label_components(
        spark.createDataFrame(
            [(y, x, y) for x, y in cells], "road long, cell_x long, cell_y long"
        ),
        spark.createDataFrame(edges, "from_x long, from_y long, to_x long, to_y long"),
        max_tile_links=40,
    )
    assert_same_rows(
        labelled.groupBy("road", "cell_x", "cell_y").count().drop("cell_x"),
        [(0, 0, 50), (5, 5, 50)],
    )


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    df = spark.range(10)
    for _ in range(12):
        df = workspace.checkpoint_rows(df.join(df, "id"))
        assert workspace.estimate_size_bytes(df) <= workspace.MAX_ESTIMATED_BYTES
    assert_same_rows(df, spark.range(10))


def test_repeated_rows_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(crowding, "COPIES_PER_CHUNK", 4)
    counts = [("a", 1), ("b", 4), ("c", 9)]
    repeated = crowding.repeat_rows(
        spark.createDataFrame(counts, "name string, n long"), "n"
    )
    assert_same_rows(
        repeated, [(name, copy_index) for name, n in counts for copy_index in range(n)]
    )


@pytest.mark.parametrize(
    ("text_length", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, capsys, text_length, join
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 50_000)
    df = spark.range(100).withColumn(
        "texts", F.array(F.struct(F.lit("x" * text_length)))
    )
    lookup, n_rows = workspace.prepare_lookup_with_count(df)
    spark.range(10**9).join(lookup, "id").explain()
    assert n_rows == 100 and join in capsys.readouterr().out


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)


def test_skew_aware_join_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(0, 3_000, numPartitions=6).selectExpr(
        "if(id % 3 = 2, id, -(id % 3)) AS key", "id"
    )
    lookup = (
        spark.range(0, 3_000, 2)
        .selectExpr("id AS key", "10 * id AS value")
        .hint("merge")
    )
    joined = (
        crowding.skew_aware_left_join(df, lookup, "key", max_rows=100)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    key_by_id = {n: n if n % 3 == 2 else -(n % 3) for n in range(3_000)}
    assert_same_rows(
        [row[:3] for row in joined],
        [(key, n, None if key % 2 else 10 * key) for n, key in key_by_id.items()],
    )
    assert len({row.task for row in joined if row.key == 0}) == 6
