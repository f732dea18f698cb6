"""WGS 84 UTM zone definitions and inverse projection using the Krueger series, accurate to well under a millimetre."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnflow.functions.tracks import bind

# WGS 84 ellipsoid parameters, and the scale factor and false origin of the UTM grid.
_EQUATORIAL_RADIUS_M = 6_378_137.0
_INVERSE_FLATTENING = 298.257223563
_FLATTENING = 1 / _INVERSE_FLATTENING
_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0
_SOUTHERN_FALSE_NORTHING_M = 10_000_000.0
_MAX_FROM_EQUATOR_M = 9_000_000.0
_UTM_ZONE = re.compile(r"EPSG:32([67])(0[1-9]|[1-5][0-9]|60)")

# Series expansions in the third flattening for the rectifying radius, the mapping from the grid to the conformal
# sphere, and the conversion from conformal to geodetic latitude.
_N = _FLATTENING / (2 - _FLATTENING)
_RADIUS_M = _EQUATORIAL_RADIUS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_TO_SPHERE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_TO_LATITUDE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def utm_to_lat_lon(x: Column, y: Column, crs: str) -> Column:
    """Convert UTM coordinates to a struct of ``latitude`` and ``longitude`` in degrees, with south and west negative.

    Returns null for a point over 500 km from the central meridian, in the other hemisphere, or over 9,000 km from
    the equator. Raises ``ValueError`` unless ``crs`` is a WGS 84 UTM zone, such as ``EPSG:32720``.
    """
    zone_match = _UTM_ZONE.fullmatch(crs)
    if not zone_match:
        raise ValueError(f"{crs} is not a UTM zone of WGS 84")
    is_southern = zone_match[1] == "7"
    central_meridian = 6 * int(zone_match[2]) - 183
    north_m = y - _SOUTHERN_FALSE_NORTHING_M * is_southern
    north = north_m / (_SCALE * _RADIUS_M)
    east = (x - _FALSE_EASTING_M) / (_SCALE * _RADIUS_M)
    terms = [
        (coeff, 2 * order * north, 2 * order * east)
        for order, coeff in enumerate(_TO_SPHERE_COEFFS, 1)
    ]
    sphere_point = F.struct(
        (
            north
            - sum(
                coeff * F.sin(north_arg) * F.cosh(east_arg)
                for coeff, north_arg, east_arg in terms
            )
        ).alias("north"),
        (
            east
            - sum(
                coeff * F.cos(north_arg) * F.sinh(east_arg)
                for coeff, north_arg, east_arg in terms
            )
        ).alias("east"),
    )

    def to_lat_lon(point: Column) -> Column:
        conformal = F.asin(F.sin(point["north"]) / F.cosh(point["east"]))
        latitude = conformal + sum(
            coeff * F.sin(2 * n * conformal)
            for n, coeff in enumerate(_TO_LATITUDE_COEFFS, 1)
        )
        longitude = central_meridian + F.degrees(
            F.atan2(F.sinh(point["east"]), F.cos(point["north"]))
        )
        longitude -= 360 * F.rint(longitude / 360)
        return F.struct(
            F.degrees(latitude).alias("latitude"), longitude.alias("longitude")
        )

    equator_distance_m = -north_m if is_southern else north_m
    is_in_bounds = x.between(0, 2 * _FALSE_EASTING_M) & equator_distance_m.between(
        0, _MAX_FROM_EQUATOR_M
    )
    return F.when(is_in_bounds, bind(sphere_point, to_lat_lon))


def utm_definition(crs: str) -> dict | None:
    """Return the full PROJJSON definition of a WGS 84 UTM zone, or None for any other CRS.

    Component names and codes follow the EPSG registry.
    """
    zone_match = _UTM_ZONE.fullmatch(crs)
    if not zone_match:
        return None
    is_southern = zone_match[1] == "7"
    zone_number = int(zone_match[2])
    name = f"UTM zone {zone_number}{'S' if is_southern else 'N'}"

    def build_entry(label: str, epsg_code: int, **properties: object) -> dict:
        return {
            "name": label,
            **properties,
            "id": {"authority": "EPSG", "code": epsg_code},
        }

    def build_coord_system(
        subtype: str, unit: str, *axes: tuple[str, str, str]
    ) -> dict:
        fields = ("name", "abbreviation", "direction")
        return {
            "subtype": subtype,
            "axis": [dict(zip(fields, axis), unit=unit) for axis in axes],
        }

    ellipsoid = {
        "name": "WGS 84",
        "semi_major_axis": _EQUATORIAL_RADIUS_M,
        "inverse_flattening": _INVERSE_FLATTENING,
    }
    datum = {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": ellipsoid,
    }
    geodetic_axes = ("Geodetic latitude", "Lat", "north"), (
        "Geodetic longitude",
        "Lon",
        "east",
    )
    parameters = [
        build_entry("Latitude of natural origin", 8801, value=0, unit="degree"),
        build_entry(
            "Longitude of natural origin",
            8802,
            value=6 * zone_number - 183,
            unit="degree",
        ),
        build_entry("Scale factor at natural origin", 8805, value=_SCALE, unit="unity"),
        build_entry("False easting", 8806, value=_FALSE_EASTING_M, unit="metre"),
        build_entry(
            "False northing",
            8807,
            value=_SOUTHERN_FALSE_NORTHING_M * is_southern,
            unit="metre",
        ),
    ]
    return build_entry(
        f"WGS 84 / {name}",
        int(crs.removeprefix("EPSG:")),
        type="ProjectedCRS",
        base_crs=build_entry(
            "WGS 84",
            4326,
            datum=datum,
            coordinate_system=build_coord_system(
                "ellipsoidal", "degree", *geodetic_axes
            ),
        ),
        conversion={
            "name": name,
            "method": build_entry("Transverse Mercator", 9807),
            "parameters": parameters,
        },
        coordinate_system=build_coord_system(
            "Cartesian", "metre", ("Easting", "E", "east"), ("Northing", "N", "north")
        ),
    )
