"""Conversion between UTM zone 33 coordinates in metres and longitude/latitude.

Uses Krüger's series to the fourth order, as given in Karney, "Transverse Mercator with an accuracy of a few
nanometers" (Journal of Geodesy, 2011). A single zone is used for the whole country; the error stays well below a
millimetre even 1,500 km from the central meridian.
"""

import math

from snowline.functions import let
from snowline.functions.geometry import LON_LAT, UTM33, geometry, map_vertices, point

# GRS80 ellipsoid and UTM zone 33 parameters.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257222101
CENTRAL_MERIDIAN = 15
SCALE = 0.9996
FALSE_EASTING_M = 500000

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = f"{math.sqrt(FLATTENING * (2 - FLATTENING))!r}D"
_RADIUS = f"{SCALE * SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)!r}D"

# One row per harmonic, with the coefficients of n, n², n³ and n⁴, where n is the third flattening.
_SPHERE_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_PLANE_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_LATITUDE = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


def _harmonic_series(table: tuple[tuple[float, ...], ...], term_template: str) -> str:
    """Build the weighted sum of `term_template` over the harmonics, substituting 2, 4, 6 and 8 for `{k}`."""
    coefficients = (
        sum(factor * _N**power for power, factor in enumerate(row, 1)) for row in table
    )
    return " + ".join(
        f"{c!r}D * {term_template.format(k=2 * j)}"
        for j, c in enumerate(coefficients, 1)
    )


def _apply_series_correction(table: tuple[tuple[float, ...], ...], p: str) -> str:
    """Convert a point, in radians, between ellipsoidal and spherical transverse Mercator coordinates."""
    return point(
        f"{p}.x + {_harmonic_series(table, f'cos({{k}} * {p}.y) * sinh({{k}} * {p}.x)')}",
        f"{p}.y + {_harmonic_series(table, f'sin({{k}} * {p}.y) * cosh({{k}} * {p}.x)')}",
    )


def point_to_utm(lon: str, lat: str) -> str:
    """Project longitude and latitude to a UTM zone 33 `struct<x, y>` in metres."""
    sin_lat = f"sin(radians({lat}))"
    delta_lon = f"radians({lon} - {CENTRAL_MERIDIAN})"
    tan_conformal = (
        f"sinh(atanh({sin_lat}) - {_ECCENTRICITY} * atanh({_ECCENTRICITY} * {sin_lat}))"
    )
    sphere = let(
        "t",
        tan_conformal,
        point(f"atanh(sin({delta_lon}) / hypot(1, t))", f"atan2(t, cos({delta_lon}))"),
    )
    plane = let("sphere", sphere, _apply_series_correction(_SPHERE_TO_PLANE, "sphere"))
    return let(
        "plane",
        plane,
        point(f"{FALSE_EASTING_M} + {_RADIUS} * plane.x", f"{_RADIUS} * plane.y"),
    )


def point_to_lon_lat(x: str, y: str) -> str:
    """Convert UTM zone 33 coordinates to a `struct<x, y>` of longitude and latitude."""
    plane = point(f"({x} - {FALSE_EASTING_M}) / {_RADIUS}", f"{y} / {_RADIUS}")
    sphere = let("plane", plane, _apply_series_correction(_PLANE_TO_SPHERE, "plane"))
    lon = f"{CENTRAL_MERIDIAN} + degrees(atan2(sinh(sphere.x), cos(sphere.y)))"
    conformal_lat = "asin(sin(sphere.y) / cosh(sphere.x))"
    lat = let(
        "chi",
        conformal_lat,
        f"degrees(chi + {_harmonic_series(_CONFORMAL_TO_LATITUDE, 'sin({k} * chi)')})",
    )
    return let("sphere", sphere, point(lon, lat))


def geometry_to_utm(geom: str) -> str:
    """Reproject a valid geometry to EPSG:25833, transforming each vertex if needed."""
    reprojected = map_vertices(f"{geom}.polygons", point_to_utm("v.x", "v.y"))
    return geometry(
        f"if({geom}.srid = {LON_LAT}, {reprojected}, {geom}.polygons)", UTM33
    )


def geometry_to_lon_lat(geom: str) -> str:
    """Reproject a valid geometry to EPSG:4326, transforming each vertex if needed."""
    reprojected = map_vertices(f"{geom}.polygons", point_to_lon_lat("v.x", "v.y"))
    return geometry(
        f"if({geom}.srid = {LON_LAT}, {geom}.polygons, {reprojected})", LON_LAT
    )
