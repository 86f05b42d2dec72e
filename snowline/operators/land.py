"""Operations on the land layer (land_id, geom): land masking and geometry measurements."""

from pyspark.sql import DataFrame

from snowline.functions import exprs
from snowline.functions.geometry import (
    UTM33,
    is_usable,
    geometry_measures,
    quantize_geometry,
)
from snowline.functions.projection import geometry_to_lon_lat
from snowline.operators.spatial import RegionIndex
from snowline.runtime import broadcast_if_small, materialize

_IS_GRID_COMPATIBLE = f"geom.srid <=> {UTM33} AND {is_usable('geom')}"


def get_usable_land(land: DataFrame) -> DataFrame:
    """Return the rows whose geometry is usable and already in the grid's CRS."""
    return land.filter(_IS_GRID_COMPATIBLE)


def get_rejected_land(land: DataFrame) -> DataFrame:
    """Return the rows with unusable geometry or the wrong CRS, with a rejection `reason`."""
    reason = f"if({is_usable('geom')}, 'wrong_crs', 'bad_geometry') AS reason"
    return land.filter(f"NOT ({_IS_GRID_COMPATIBLE})").selectExpr("*", reason)


class LandMask:
    """Classifies points as land or sea in any table with `x` and `y`. Points on the shoreline count as land."""

    def __init__(self, land: DataFrame):
        self._regions = RegionIndex(get_usable_land(land))

    def covers(self, points: DataFrame) -> DataFrame:
        """Return each distinct row of `points` once per `land_id` that covers it."""
        return self._regions.covering(points).distinct()

    def dry_points(self, points: DataFrame) -> DataFrame:
        """Filter distinct `points` to those on land. Every row is tested, so deduplicate long tables first."""
        return self._regions.covered(points)

    def dry_rows(self, df: DataFrame) -> DataFrame:
        """Filter a long table to the rows on land, keeping duplicates. Each distinct point is tested once."""
        return df.join(
            broadcast_if_small(self.dry_points(df.select("x", "y").distinct())),
            ["x", "y"],
            "semi",
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Return each distinct point with an `on_land` flag and the count and minimum id of land rows covering it."""
        points = materialize(df.select("x", "y").distinct())
        return (
            self.covers(points)
            .unionByName(points, allowMissingColumns=True)
            .groupBy("x", "y")
            .agg(
                *exprs(
                    "count(land_id) > 0 AS on_land",
                    "count(land_id) AS land_count",
                    "min(land_id) AS land_id",
                )
            )
        )


def measure_land(land: DataFrame) -> DataFrame:
    """Compute the area, perimeter and centroid of each usable land geometry."""
    columns = f"inline(array({geometry_measures('geom')})) AS (area_m2, outline_m, centroid_x, centroid_y)"
    return get_usable_land(land).selectExpr("land_id", columns)


def reproject_land_to_lon_lat(land: DataFrame) -> DataFrame:
    """Reproject usable geometries to longitude and latitude at export precision, keeping all vertices in order."""
    return land.filter(is_usable("geom")).selectExpr(
        "land_id", f"{quantize_geometry(geometry_to_lon_lat('geom'))} AS geom"
    )


def explode_vertices(land: DataFrame) -> DataFrame:
    """Return one row per vertex, with its 1-based polygon, ring and vertex numbers."""
    return (
        land.selectExpr("land_id", "posexplode(geom.polygons) AS (p, rings)")
        .selectExpr("land_id", "p", "posexplode(rings) AS (r, ring)")
        .selectExpr("land_id", "p", "r", "posexplode(ring) AS (v, vertex)")
        .selectExpr(
            "land_id",
            "p + 1 AS polygon_number",
            "r + 1 AS ring_number",
            "v + 1 AS vertex_number",
            "vertex.*",
        )
    )
