"""Each layer file must be valid standalone GeoParquet, and bounding box filters must prune most row groups."""

import json
import struct
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firnflow import Settings
from firnflow.functions import wkb
from firnflow.functions.hilbert import hilbert_index
from firnflow.functions.projection import utm_definition
from firnflow.sinks import geoparquet
from firnflow.sinks.editions import get_current_snapshot
from firnflow.sinks.geoparquet import BoundingBox
from firnflow.sinks.map_layers import (
    read_layer_catalog,
    build_layer_writers,
    publish_layers,
    read_geometries,
    read_layer,
)
from tests.compare import assert_same_rows

VERTICES_SCHEMA = "vertices array<struct<x: double, y: double>>"
VERTEX_LIST_TYPE = pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))
VERTEX_STRATEGY = st.tuples(st.floats(allow_nan=False), st.floats(allow_nan=False))


@given(st.lists(st.none() | st.lists(VERTEX_STRATEGY, max_size=5)), st.integers(0, 2))
def test_vectorized_wkb_encoding_matches_struct_pack(lines, offset):
    def pack_wkb(header, vertices):
        return header + b"".join(struct.pack(">2d", *vertex) for vertex in vertices)

    points = [line[:1] for line in lines if line]
    line_wkbs = [
        None if line is None else pack_wkb(struct.pack(">bII", 0, 2, len(line)), line)
        for line in lines
    ]
    for geometry_type, vertex_lists, expected in (
        (wkb.LINE, lines, line_wkbs),
        (
            wkb.POINT,
            points,
            [pack_wkb(struct.pack(">bI", 0, 1), point) for point in points],
        ),
    ):
        vertices = pa.array(vertex_lists, VERTEX_LIST_TYPE)[offset:]
        assert wkb.encode(vertices, geometry_type).to_pylist() == expected[offset:]
        assert (
            wkb.decode(wkb.encode(vertices, geometry_type)).to_pylist()
            == vertices.to_pylist()
        )


def test_hilbert_curve_visits_each_cell_once_via_adjacent_cells(spark):
    cells = spark.range(1_024).selectExpr("id % 32 AS x", "id DIV 32 AS y")
    path = sorted(
        cells.select(hilbert_index(F.col("x"), F.col("y"), 1.0, 5), "x", "y").collect()
    )
    assert [index for index, *_ in path] == list(range(1_024))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in pairwise(path))
    assert spark.range(1).select(
        hilbert_index(F.lit(1e308), F.lit(-1e308), 1.0, 5)
    ).first() == (1_023,)


@pytest.mark.parametrize(
    ("crs", "name", "meridian", "northing"),
    [(32720, "20S", -63, 1e7), (32601, "1N", -177, 0)],
)
def test_utm_definition_is_complete(crs, name, meridian, northing):
    definition = utm_definition(f"EPSG:{crs}")
    assert definition["name"] == f"WGS 84 / UTM zone {name}" and definition["id"] == {
        "authority": "EPSG",
        "code": crs,
    }
    assert [param["value"] for param in definition["conversion"]["parameters"]] == [
        0,
        meridian,
        0.9996,
        5e5,
        northing,
    ]
    assert definition["base_crs"]["datum"]["ellipsoid"]["semi_major_axis"] == 6_378_137
    assert [axis["direction"] for axis in definition["coordinate_system"]["axis"]] == [
        "east",
        "north",
    ]


def test_each_file_has_geo_metadata_and_bbox_filter_prunes_row_groups(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(geoparquet, "FEATURES_PER_GROUP", 200)
    monkeypatch.setattr(geoparquet, "BATCHES_PER_FILE", 1)
    start_points = spark.range(40_000).selectExpr(
        "string(id) AS stake_id",
        "if(id = 0, -1e12, 6e5 + 5e4 * rand(1)) AS x",
        "3e6 + 5e4 * rand(2) AS y",
    )
    lines = start_points.selectExpr(
        "*", "array(struct(x, y), struct(x + 9 AS x, y - 4 AS y)) AS vertices"
    )
    snapshot = publish_layers(spark, {"predictions": lines}, str(tmp_path))

    bbox = BoundingBox(610_000, 3_020_000, 613_000, 3_023_000)
    files = sorted(tmp_path.rglob("*.parquet"))
    overlaps = []
    for file in map(pq.ParquetFile, files):
        geo, data = (
            json.loads(file.schema_arrow.metadata[b"geo"]),
            file.read().to_pydict(),
        )
        endpoints = [
            struct.unpack(">4d", geometry[9:]) for geometry in data["geometry"]
        ]
        assert data["bbox"] == [
            BoundingBox(x, y_end, x_end, y)._asdict()
            for x, y, x_end, y_end in endpoints
        ]
        xs, ys = (
            [value for line in endpoints for value in line[axis::2]]
            for axis in range(2)
        )
        assert (geo["version"], geo["primary_column"]) == ("1.1.0", "geometry")
        assert geo["columns"]["geometry"] == {
            "encoding": "WKB",
            "geometry_types": ["LineString"],
            "crs": utm_definition("EPSG:32720"),
            "bbox": [min(xs), min(ys), max(xs), max(ys)],
            "covering": {
                "bbox": {
                    edge: ["bbox", edge] for edge in ("xmin", "ymin", "xmax", "ymax")
                }
            },
        }
        for group in map(file.metadata.row_group, range(file.num_row_groups)):
            west, south, east, north = (
                group.column(group.num_columns - offset).statistics
                for offset in (4, 3, 2, 1)
            )
            overlaps_x = west.min <= bbox.xmax and east.max >= bbox.xmin
            overlaps.append(
                overlaps_x and south.min <= bbox.ymax and north.max >= bbox.ymin
            )
    assert len(files) >= 4 and len(overlaps) >= 200 and 0 < sum(overlaps) <= 8

    actual = read_layer(spark, snapshot, "predictions", bbox)
    expected = start_points.filter(
        "x BETWEEN 609991 AND 613000 AND y BETWEEN 3020000 AND 3023004"
    )
    assert_same_rows(actual.select(start_points.columns), expected)
    actual.explain("formatted")
    assert "LessThanOrEqual(bbox.xmin,613000.0)" in capsys.readouterr().out
    extent = start_points.selectExpr(
        "min(x)", "min(y - 4)", "max(x + 9)", "max(y)"
    ).first()
    (catalog_entry,) = read_layer_catalog(spark, snapshot).collect()
    assert catalog_entry == (
        "predictions",
        "WKB",
        "LineString",
        "EPSG:32720",
        40_000,
        *extent,
    )


def test_wkt_is_derived_from_vertices_after_sort(spark, tmp_path):
    features = spark.createDataFrame(
        [("a", [(0.5, 1.0), (2.0, 3.0)])], f"stake_id string, {VERTICES_SCHEMA}"
    )
    lines = features.selectExpr(
        "stake_id", "string(raise_error(stake_id)) AS wkt", "'c' AS crs", "vertices"
    )
    points = lines.selectExpr(
        "stake_id", "wkt", "crs", "slice(vertices, 1, 1) AS vertices"
    )
    layers = {"historic": lines, "unpredicted_points": points}
    for write in build_layer_writers(
        layers, str(tmp_path), Settings(), wkt_from_vertices=True
    ).values():
        write()
    actual = [read_layer(spark, str(tmp_path), name).first()[:3] for name in layers]
    assert actual == [
        ("a", "LINESTRING (0.5 1.0, 2.0 3.0)", "c"),
        ("a", "POINT (0.5 1.0)", "c"),
    ]


def test_layers_preserve_schema_and_are_omitted_when_empty(spark, tmp_path, caplog):
    schema = f"stake_id string, {{}}, wkt string, crs string, {VERTICES_SCHEMA}"
    output = str(tmp_path / "out [1]")
    vertices = [(0.0, 0.0), (1.0, 1.0)]
    lines = spark.createDataFrame(
        [("a", 3, "LINESTRING (0 0, 1 1)", "c", vertices)], schema.format("n int")
    )
    points = spark.createDataFrame(
        [("b", None, "POINT (0 0)", "c", vertices[:1])], schema.format("x double")
    )
    line_wkb = struct.pack(">bII4d", 0, 2, 2, 0, 0, 1, 1)
    point_wkb = struct.pack(">bI2d", 0, 1, 0, 0)

    custom_crs_settings = Settings(
        crs="LOCAL:7", crs_definition='{"id": {"authority": "LOCAL", "code": "7"}}'
    )
    first = publish_layers(
        spark,
        {"historic": lines, "unpredicted_points": points},
        output,
        custom_crs_settings,
    )
    assert read_layer(spark, first, "historic").first() == (
        *lines.first()[:4],
        line_wkb,
        (0, 0, 1, 1),
    )
    assert read_layer(spark, first, "unpredicted_points").columns == [
        *points.columns[:4],
        "geometry",
        "bbox",
    ]
    assert_same_rows(read_layer_catalog(spark, first).select("crs"), [("LOCAL:7",)] * 2)

    publish_layers(
        spark,
        {"historic": lines.limit(0), "unpredicted_points": points},
        output,
        Settings(crs="LOCAL:7"),
    )
    second = get_current_snapshot(spark, output)
    assert (
        read_layer(spark, second, "historic") is None
        and "declare no reference system" in caplog.text
    )
    assert_same_rows(
        read_geometries(spark, second),
        [("b", "POINT (0 0)", "c", point_wkb, "unpredicted_points")],
    )
    assert read_layer_catalog(spark, second).collect() == [
        ("unpredicted_points", "WKB", "Point", None, 1, 0, 0, 0, 0)
    ]
