"""Build GeoJSON layers and write them as directories of standalone FeatureCollection files."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline import storage
from snowline.functions import let
from snowline.functions.geometry import (
    COORDINATE_DECIMALS,
    LON_LAT,
    UTM33,
    close_ring,
    map_rings,
    point,
)
from snowline.functions.numbers import round_half_even
from snowline.functions.projection import geometry_to_lon_lat, point_to_lon_lat
from snowline.runtime import materialize

PAGE_BYTES = 8 * 2**20

_CRS_NAMES = {
    UTM33: f"urn:ogc:def:crs:EPSG::{UTM33}",
    LON_LAT: "urn:ogc:def:crs:OGC:1.3:CRS84",
}


class Layer(NamedTuple):
    """Features serialized as JSON in the `feature` column, and the SRID of their coordinates."""

    features: DataFrame
    srid: int


def _position(vertex: str) -> str:
    return f"array({round_half_even(f'{vertex}.x', COORDINATE_DECIMALS)}, {round_half_even(f'{vertex}.y', COORDINATE_DECIMALS)})"


def _build_layer(
    df: DataFrame,
    feature_id: str,
    properties: Sequence[str],
    geometry_type: str,
    coordinates: str,
    srid: int,
) -> Layer:
    geometry_expr = let(
        "c",
        coordinates,
        f"if(c[0] IS NULL, NULL, named_struct('type', '{geometry_type}', 'coordinates', c))",
    )
    feature = f"""named_struct('type', 'Feature', 'id', {feature_id},
                               'properties', struct({', '.join(properties)}), 'geometry', {geometry_expr})"""
    return Layer(
        df.selectExpr(
            f"to_json({feature}, map('ignoreNullFields', 'false')) AS feature"
        ),
        srid,
    )


def build_point_layer(
    df: DataFrame, feature_id: str, properties: Sequence[str], srid: int = UTM33
) -> Layer:
    """Convert rows with `x` and `y` in metres to Point features in `srid`. A null `x` produces a null geometry."""
    point_expr = point_to_lon_lat("x", "y") if srid == LON_LAT else point("x", "y")
    return _build_layer(
        df,
        feature_id,
        properties,
        "Point",
        let("place", point_expr, _position("place")),
        srid,
    )


def build_polygon_layer(
    df: DataFrame, feature_id: str, properties: Sequence[str], srid: int = UTM33
) -> Layer:
    """Convert rows with a valid `geom` in metres to MultiPolygon features in `srid`."""
    geom = geometry_to_lon_lat("geom") if srid == LON_LAT else "geom"
    coordinates = map_rings(
        f"{geom}.polygons", f"transform({close_ring('ring')}, v -> {_position('v')})"
    )
    return _build_layer(df, feature_id, properties, "MultiPolygon", coordinates, srid)


def write_layer(layer: Layer, path: str, page_bytes: int = PAGE_BYTES) -> None:
    """Overwrite a layer, hash-partitioning its features into files of about `page_bytes`. A small layer is one file."""
    storage.check_safe_to_overwrite(layer.features.sparkSession, path)
    features = materialize(layer.features)
    page_count = features.selectExpr(
        f"coalesce(sum(octet_length(feature)), 0) div {page_bytes:d} + 1"
    ).first()[0]
    page_keys = (
        [F.expr(f"pmod(xxhash64(feature), {page_count})")] if page_count > 1 else []
    )
    crs = json.dumps({"type": "name", "properties": {"name": _CRS_NAMES[layer.srid]}})
    header = f'{{"type": "FeatureCollection", "crs": {crs}, "features": ['
    features_json = F.concat_ws(",", F.sort_array(F.collect_list("feature")))
    collections = features.groupBy(*page_keys).agg(
        F.concat(F.lit(header), features_json, F.lit("]}")).alias("text")
    )
    collections.select("text").write.option("maxRecordsPerFile", 1).mode(
        "overwrite"
    ).text(path)
    storage.rename_part_files(features.sparkSession, path, ".txt", ".geojson")
