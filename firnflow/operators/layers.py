"""Map layers: unrounded results with a WKT geometry and the name of its coordinate reference system (CRS).

With ``with_vertices``, a layer also includes the ``vertices`` column used to build the stored WKB geometry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions import geometry
from firnflow.functions.numeric import distance
from firnflow.functions.tracks import last_point
from firnflow.operators.forecast import is_predicted
from firnflow.operators.motion import summary_columns
from firnflow.settings import DEFAULTS, Settings


def _make_vertex(suffix: str = "") -> Column:
    return geometry.vertex(F.col(f"x{suffix}"), F.col(f"y{suffix}"))


def _build_line_features(
    df: DataFrame, vertices: Column, settings: Settings, with_vertices: bool
) -> DataFrame:
    lines = df.withColumns(
        {"wkt": geometry.line_wkt(vertices), "crs": F.lit(settings.crs)}
    )
    return lines.withColumn("vertices", vertices) if with_vertices else lines


def historic_layer(stakes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a line from the cleaned track of each predicted ``with_status`` row, with its summary and vertices."""
    track = F.col("track")
    lines = stakes.filter(is_predicted()).select(
        "stake_id",
        F.size(track).cast("long").alias("cleaned_points"),
        track[0]["fix_date"].alias("cleaned_first_date"),
        last_point(track)["fix_date"].alias("cleaned_last_date"),
        *summary_columns(settings),
        F.arrays_zip(track["x"].alias("x"), track["y"].alias("y")).alias("vertices"),
    )
    return _build_line_features(lines, F.col("vertices"), settings, with_vertices=True)


def prediction_layer(
    forecasts: DataFrame, settings: Settings = DEFAULTS, with_vertices: bool = False
) -> DataFrame:
    """Build a line from each predicted stake's last position to its forecast position."""
    lines = forecasts.filter(is_predicted()).withColumn(
        "pred_dist_m", distance(_make_vertex(), _make_vertex("_pred"))
    )
    return _build_line_features(
        lines, F.array(_make_vertex(), _make_vertex("_pred")), settings, with_vertices
    )


def unpredicted_layer(
    forecasts: DataFrame, settings: Settings = DEFAULTS, with_vertices: bool = False
) -> DataFrame:
    """Build a point at the last position of each stake without a forecast."""
    unpredicted = forecasts.filter(~is_predicted())
    points = unpredicted.withColumns(
        {"wkt": geometry.point_wkt(_make_vertex()), "crs": F.lit(settings.crs)}
    )
    return (
        points.withColumn("vertices", F.array(_make_vertex()))
        if with_vertices
        else points
    )


def validation_layer(
    details: DataFrame, settings: Settings = DEFAULTS, with_vertices: bool = False
) -> DataFrame:
    """Build a line from each scored forecast position to the observed position."""
    return _build_line_features(
        details,
        F.array(_make_vertex("_pred"), _make_vertex("_obs")),
        settings,
        with_vertices,
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Extract the geometry type, vertex count and endpoints from each stored feature's WKT."""
    vertices = F.col("vertices")
    endpoints = {"first": vertices[0], "last": last_point(vertices)}
    return features.withColumn("vertices", geometry.wkt_vertices(F.col("wkt"))).select(
        "layer",
        "stake_id",
        geometry.wkt_type(F.col("wkt")).alias("geometry_type"),
        F.size(vertices).cast("long").alias("n_vertices"),
        *(
            endpoint[axis].alias(f"{axis}_{name}")
            for name, endpoint in endpoints.items()
            for axis in "xy"
        ),
        "crs",
    )


def describe_binary_geometries(features: DataFrame) -> DataFrame:
    """Return the hex-encoded WKB, byte length and bounding box of each stored feature's ``geometry``."""
    vertices = F.col("vertices")
    return features.withColumn(
        "vertices", geometry.wkb_vertices(F.col("geometry"))
    ).select(
        "layer",
        "stake_id",
        F.hex("geometry").alias("wkb_hex"),
        F.octet_length("geometry").cast("long").alias("n_bytes"),
        *(F.array_min(vertices[axis]).alias(f"{axis}_min") for axis in "xy"),
        *(F.array_max(vertices[axis]).alias(f"{axis}_max") for axis in "xy"),
        "crs",
    )
