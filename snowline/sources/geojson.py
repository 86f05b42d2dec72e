"""Parse GeoJSON feature collections."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snowline.functions.geometry import LON_LAT, geometry, map_vertices, point
from snowline.functions.text import parse_json_document, parse_json_value
from snowline.sources.files import read_texts
from snowline.sources.schemas import to_ddl, require_no_violations

SITE_PROPERTIES = {"zone_code": "string", "name": "string", "population": "int"}

# Features stay JSON strings until they are exploded into rows, and coordinates until their nesting depth is known.
_COLLECTION = "struct<crs: string, features: array<string>>"


def parse_collections(files: DataFrame) -> DataFrame:
    """Parse each file (path, body) into its `srid` and `features`. `features` is null for a malformed file."""
    crs_name = (
        f"{parse_json_value('crs', 'properties struct<name: string>')}.properties.name"
    )
    srid = rf"""CASE WHEN crs IS NULL OR endswith({crs_name}, 'CRS84') THEN {LON_LAT}
                     ELSE try_cast(regexp_extract({crs_name}, r'EPSG::(\d+)', 1) AS INT) END"""
    parsed = files.selectExpr(
        "path", f"inline(array({parse_json_document('body', _COLLECTION)}))"
    )
    return parsed.selectExpr("path", f"{srid} AS srid", "features")


def get_malformed_collections(collections: DataFrame) -> DataFrame:
    return collections.filter("features IS NULL").selectExpr(
        "path", "'not_a_feature_collection' AS reason"
    )


def features(
    collections: DataFrame, property_types: Mapping[str, str] = SITE_PROPERTIES
) -> DataFrame:
    """Return one row per feature with `geometry_type`, `geom` and properties cast to the SQL `property_types`.

    A property that cannot be cast is null. A point becomes a single ring of one vertex, and Z coordinates are
    dropped. Types other than Point, Polygon and MultiPolygon leave both geometry columns null.
    """

    def parse_coordinates(depth: int) -> str:
        return parse_json_value(
            "geometry.coordinates", "array<" * depth + "double" + ">" * depth
        )

    def cast_property(name: str, sql_type: str) -> str:
        text = (
            f"properties.{name}"
            if sql_type == "string"
            else rf"regexp_replace(properties.{name}, r'\.0+\z', '')"
        )
        return f"try_cast({text} AS {sql_type}) AS {name}"

    properties_schema = to_ddl(dict.fromkeys(property_types, "string"))
    feature_schema = f"id string, properties struct<{properties_schema}>, geometry struct<type string, coordinates string>"
    positions = f"""CASE geometry.type WHEN 'Point' THEN array(array(array({parse_coordinates(1)})))
                                       WHEN 'Polygon' THEN array({parse_coordinates(3)}) ELSE {parse_coordinates(4)} END"""
    geom = geometry(map_vertices(positions, point("get(v, 0)", "get(v, 1)")), "srid")
    is_supported = "geometry.type IN ('Point', 'Polygon', 'MultiPolygon')"
    return (
        collections.selectExpr(
            "path", "srid", "posexplode(features) AS (offset, feature)"
        )
        .selectExpr(
            "path",
            "srid",
            "offset",
            f"inline(array({parse_json_value('feature', feature_schema)}))",
        )
        .selectExpr(
            "path",
            "offset + 1 AS position",
            "srid",
            "id",
            *(
                cast_property(name, sql_type)
                for name, sql_type in property_types.items()
            ),
            f"if({is_supported}, geometry.type, NULL) AS geometry_type",
            f"if({is_supported}, {geom}, NULL) AS geom",
        )
    )


def read_land_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of GeoJSON files as land rows, hashing each feature's file path and position into its id."""
    collections = parse_collections(read_texts(spark, folder))
    require_no_violations(
        get_malformed_collections(collections),
        "{path} is not a GeoJSON feature collection",
    )
    return features(collections).selectExpr(
        "xxhash64(path, position) AS land_id", "geom"
    )
