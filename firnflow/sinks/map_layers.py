"""Map layers stored as one GeoParquet dataset, with a partition for each non-empty layer."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.functions.geometry import line_wkt, point_wkt
from firnflow.functions.projection import utm_definition
from firnflow.functions.wkb import LINE, POINT
from firnflow.scale.concurrent import run_concurrently
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.editions import SnapshotStore
from firnflow.sinks.geoparquet import BoundingBox, read_file_metadata, write_features
from firnflow.sinks.parquet_tables import read_partitions
from firnflow.sources.filesystem import exists, find, literal_glob

logger = logging.getLogger(__name__)

DATASET = "map_layers"
LAYER_GEOMETRY_TYPES = {
    "historic": LINE,
    "predictions": LINE,
    "unpredicted_points": POINT,
    "validation": LINE,
}

_GEOMETRY_SCHEMA = {
    "stake_id": "string",
    "wkt": "string",
    "crs": "string",
    "geometry": "binary",
    "layer": "string",
}


def build_layer_writers(
    layers: Mapping[str, DataFrame],
    edition: str,
    settings: Settings,
    wkt_from_vertices: bool = False,
) -> dict[str, Callable[[], None]]:
    """Return one callable per layer that writes it to an unpublished snapshot. Each layer needs a ``vertices`` column.

    With ``wkt_from_vertices``, the ``wkt`` column is computed after the features are sorted, which keeps it out of the
    shuffle. Otherwise it is written as provided.
    """
    crs = (
        json.loads(settings.crs_definition)
        if settings.crs_definition
        else utm_definition(settings.crs)
    )
    if crs is None:
        logger.warning(
            "The layers declare no reference system: set crs_definition for %s",
            settings.crs,
        )

    def write_layer(name: str) -> None:
        vertices = F.col("vertices")
        kind = LAYER_GEOMETRY_TYPES[name]
        derived_cols = (
            {"wkt": point_wkt(vertices[0]) if kind == POINT else line_wkt(vertices)}
            if wkt_from_vertices
            else None
        )
        write_features(
            layers[name],
            f"{edition}/{_layer_path(name)}",
            kind,
            crs,
            ["stake_id"],
            derived=derived_cols,
        )

    return {_layer_path(name): partial(write_layer, name) for name in layers}


def publish_layers(
    spark: SparkSession,
    layers: Mapping[str, DataFrame],
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> str:
    """Publish a snapshot with only these layers and return its path. It fully supersedes the previous snapshot."""
    with SnapshotStore(spark, output_dir).drafting() as snapshot:
        run_concurrently(spark, build_layer_writers(layers, snapshot, settings))
    return snapshot


def read_layer(
    spark: SparkSession, edition: str, name: str, bbox: BoundingBox | None = None
) -> DataFrame | None:
    """Read a layer, or only the features whose bounding box intersects ``bbox``. Return None if the layer is empty."""
    path = f"{edition}/{_layer_path(name)}"
    if not exists(spark, path):
        return None
    features = spark.read.parquet(literal_glob(path))
    return features if bbox is None else features.filter(bbox.meets_feature())


def read_geometries(spark: SparkSession, edition: str) -> DataFrame:
    """Read ``stake_id``, ``wkt``, ``crs``, the WKB ``geometry`` and ``layer`` for all stored features."""
    return read_partitions(
        spark,
        f"{edition}/{DATASET}",
        find(spark, edition, _layer_path("*")),
        _GEOMETRY_SCHEMA,
    )


def read_layer_catalog(spark: SparkSession, edition: str) -> DataFrame:
    """Aggregate file metadata by layer: encoding, geometry type, CRS, feature count and bounding box.

    A layer whose files have inconsistent metadata produces multiple rows.
    """
    metadata_df = read_file_metadata(spark, edition, f"{_layer_path('*')}/*.parquet")
    layer = F.regexp_extract("file", _layer_path("([^/]*)"), 1).alias("layer")
    return metadata_df.groupBy(layer, "encoding", "geometry_type", "crs").agg(
        F.sum("n_features").alias("n_features"),
        *(F.min(f"{axis}min").alias(f"{axis}_min") for axis in "xy"),
        *(F.max(f"{axis}max").alias(f"{axis}_max") for axis in "xy"),
    )


def _layer_path(name: str) -> str:
    return f"{DATASET}/layer={name}"
