"""Lossless conversion of 2D geometries to and from well-known text (WKT) and well-known binary (WKB)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnflow.functions import wkb


def vertex(x: Column, y: Column) -> Column:
    """Build a struct with fields ``x`` and ``y``."""
    return F.struct(x.alias("x"), y.alias("y"))


def _format_coordinates(point: Column) -> Column:
    return F.concat(point["x"].cast("string"), F.lit(" "), point["y"].cast("string"))


def point_wkt(point: Column) -> Column:
    """Format a vertex as a WKT POINT."""
    return F.concat(F.lit("POINT ("), _format_coordinates(point), F.lit(")"))


def line_wkt(vertices: Column) -> Column:
    """Format an array of vertices as a WKT LINESTRING."""
    return F.concat(
        F.lit("LINESTRING ("),
        F.array_join(F.transform(vertices, _format_coordinates), ", "),
        F.lit(")"),
    )


def wkt_type(wkt: Column) -> Column:
    """Return the geometry type, ``POINT`` or ``LINESTRING``."""
    return F.substring_index(wkt, " ", 1)


def wkt_vertices(wkt: Column) -> Column:
    """Parse the vertices of a geometry written by ``point_wkt`` or ``line_wkt``."""
    pairs = F.split(F.substring_index(F.substring_index(wkt, "(", -1), ")", 1), ", ")
    return F.transform(
        pairs,
        lambda pair: vertex(
            F.substring_index(pair, " ", 1).cast("double"),
            F.substring_index(pair, " ", -1).cast("double"),
        ),
    )


def point_wkb(point: Column) -> Column:
    """Encode a vertex as a WKB Point."""
    return F.arrow_udf(lambda batch: wkb.encode(batch, wkb.POINT), "binary")(
        F.array(point)
    )


def line_wkb(vertices: Column) -> Column:
    """Encode an array of vertices as a WKB LineString."""
    return F.arrow_udf(lambda batch: wkb.encode(batch, wkb.LINE), "binary")(vertices)


def wkb_vertices(binary: Column) -> Column:
    """Decode the vertices of a geometry written by ``point_wkb`` or ``line_wkb``."""
    return F.arrow_udf(
        lambda batch: wkb.decode(batch), "array<struct<x: double, y: double>>"
    )(binary)
