"""Jobs that load, validate and transform vector layers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from snowline.functions import sql_string_list
from snowline.functions.geometry import (
    UTM33,
    bounds_columns,
    count_columns,
    geometry_measures,
)
from snowline.operators import land as land_layer
from snowline.operators import simplify
from snowline.operators.population import DEMOGRAPHICS
from snowline.operators.repair import make_valid
from snowline.operators.zones import (
    clean_zones,
    check_crs_compatibility,
    get_rejected_zones,
)
from snowline.runtime import materialize
from snowline.sinks.geojson import build_polygon_layer
from snowline.sinks.outputs import Outputs
from snowline.sinks.tables import write_table
from snowline.sources import geojson, gml, gml_discovery
from snowline.sources.gml import GmlNames
from snowline.sources.inputs import read_documents, read_input
from snowline.sources.schemas import require_no_violations


def read_gml_pages(input_dir: str, outputs: Outputs, names: GmlNames) -> DataFrame:
    """Parse the GML files once, and report those that are malformed or contain none of the named layers."""
    pages = materialize(
        gml.parse_pages(read_documents(outputs.spark, input_dir, "layer_files"), names)
    )
    outputs.reject("gml_pages", gml.get_malformed_pages(pages))
    outputs.reject("unused_gml_pages", gml.get_pages_without_layers(pages))
    return pages


def stage_cells(pages: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite the staging table of population cells."""
    return outputs.table("staged_cells", gml.extract_population_cells(pages))


def stage_boundaries(pages: DataFrame, outputs: Outputs) -> tuple[DataFrame, DataFrame]:
    """Overwrite the zone and county staging tables, and reject features with invalid geometry."""
    features = materialize(gml.extract_boundaries(pages))
    outputs.reject(
        "boundary_features", features.filter("NOT is_sound").drop("is_sound")
    )
    valid_features = features.filter("is_sound").drop("is_sound")
    return (
        outputs.table("staged_zones", valid_features.filter("layer = 'zone'")),
        outputs.table("staged_counties", valid_features.filter("layer = 'county'")),
    )


def load_population_gml(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: GmlNames = GmlNames(),
) -> DataFrame:
    """Load the population grid from GML pages into a table. Returns its cells, with bounds in place of geometry."""
    with Outputs(spark, output_dir) as outputs:
        cells = stage_cells(read_gml_pages(input_dir, outputs, names), outputs)
    return cells.selectExpr(
        "path",
        "position",
        "cell_id",
        *DEMOGRAPHICS,
        "geom.srid",
        *bounds_columns("geom"),
    )


def load_boundary_gml(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: GmlNames = GmlNames(),
) -> DataFrame:
    """Load zones and counties from GML pages into two tables. Returns both, with counts in place of geometry."""
    with Outputs(spark, output_dir) as outputs:
        zones, counties = stage_boundaries(
            read_gml_pages(input_dir, outputs, names), outputs
        )
    return zones.union(counties).selectExpr(
        "* EXCEPT (geom)", "geom.srid", *count_columns("geom")
    )


def infer_gml_layers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    layers: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Infer the schema of the GML `layers` (all by default), load each as a typed table, and return the fields.

    `renames` maps source field names to output column names.
    """
    pages = materialize(
        gml_discovery.parse_generic_pages(
            read_documents(spark, input_dir, "layer_files")
        )
    )
    features = gml_discovery.explode_page_features(pages).filter(
        f"layer IN ({sql_string_list(*layers)})" if layers else "true"
    )
    fields = materialize(gml_discovery.infer_field_types(features))
    with Outputs(spark, output_dir) as outputs:
        outputs.reject(
            "gml_pages",
            pages.filter("features IS NULL").selectExpr(
                "path", "'not_well_formed' AS reason"
            ),
        )
        unused_pages = (
            pages.filter("features IS NOT NULL")
            .select("path")
            .subtract(features.select("path"))
        )
        outputs.reject(
            "unused_gml_pages",
            unused_pages.selectExpr("path", "'no_named_layer' AS reason"),
        )
        for (layer,) in features.select("layer").distinct().toLocalIterator():
            columns = fields.filter(f"layer = {sql_string_list(layer)}").collect()
            table = gml_discovery.build_typed_layer(
                features, layer, columns, renames or {}
            )
            write_table(table, outputs.path(f"gml_layers/{quote(layer)}.parquet"))
    return fields


def read_collections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse the GeoJSON files among the input's layer files."""
    files = read_documents(spark, input_dir, "layer_files")
    return geojson.parse_collections(files.filter("endswith(path, '.geojson')"))


def load_geojson_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load GeoJSON collections into one table. Returns its features, with size and bounds in place of geometry."""
    collections = materialize(read_collections(spark, input_dir))
    with Outputs(spark, output_dir) as outputs:
        outputs.reject("geojson_files", geojson.get_malformed_collections(collections))
        features = outputs.table("site_features", geojson.features(collections))
    summary = features.selectExpr(
        "* EXCEPT (id, geom)", *count_columns("geom"), *bounds_columns("geom")
    )
    return summary.drop("polygon_count", "ring_count")


def load_zones(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the zones with padded codes, preferred names and cleaned UTM geometry. Returns every feature's status."""
    zones = read_input(spark, input_dir, "zones")
    rejected = get_rejected_zones(zones)
    with Outputs(spark, output_dir) as outputs:
        outputs.reject("zones", rejected)
        cleaned = outputs.table("clean_zones", clean_zones(zones))
    accepted = cleaned.selectExpr(
        "feature_id", "zone_code", "zone_name", "'ok' AS status", *count_columns("geom")
    )
    return accepted.unionByName(rejected.drop("geom"), allowMissingColumns=True)


def repair_zone_polygons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "zones",
) -> DataFrame:
    """Write the zones as topologically valid multipolygons. Returns them with their repair status, counts and area.

    Features that are unusable or collapse to zero area are rejected.
    """
    zones = read_input(spark, input_dir, table)
    repaired = make_valid(clean_zones(zones).drop("names"), "feature_id")
    with Outputs(spark, output_dir) as outputs:
        outputs.reject(table, get_rejected_zones(zones))
        outputs.reject(
            f"collapsed_{table}", repaired.filter("repair = 'collapsed'").drop("geom")
        )
        outputs.table(f"valid_{table}", repaired.filter("repair != 'collapsed'"))
    area_expr = (
        f"if(size(geom.polygons) > 0, {geometry_measures('geom')}.area, 0) AS area_m2"
    )
    return repaired.selectExpr(
        "* EXCEPT (geom)", *count_columns("geom"), area_expr, "geom"
    )


def repair_draft_zones(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair hand-drawn zone boundaries with self-intersecting, overlapping or incorrectly nested rings."""
    return repair_zone_polygons(spark, input_dir, output_dir, table="draft_zones")


def layer_crs_check(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count each layer's features by CRS. With `strict`, fail if any CRS differs from the grid's."""
    table_srids = (
        read_input(spark, input_dir, name).selectExpr(f"'{name}' AS layer", "geom.srid")
        for name in ("pop_cells", "zones", "land")
    )
    file_srids = geojson.features(read_collections(spark, input_dir)).selectExpr(
        "path AS layer", "srid"
    )
    crs_report = check_crs_compatibility(
        reduce(DataFrame.union, table_srids, file_srids)
    )
    if strict:
        require_no_violations(
            crs_report.filter("verdict != 'ok'").orderBy("layer"),
            f"Layer {{layer}} is not in EPSG:{UTM33}",
        )
    return crs_report


def land_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the area, perimeter and centroid of each land geometry."""
    return land_layer.measure_land(read_input(spark, input_dir, "land"))


def reproject_land(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the land layer reprojected to longitude and latitude. Returns its vertices."""
    land = read_input(spark, input_dir, "land")
    with Outputs(spark, output_dir) as outputs:
        outputs.reject(
            "land", land_layer.get_rejected_land(land).filter("reason = 'bad_geometry'")
        )
        reprojected = outputs.table(
            "land_4326", land_layer.reproject_land_to_lon_lat(land)
        )
    return land_layer.explode_vertices(reprojected).withColumnsRenamed(
        {"x": "lon", "y": "lat"}
    )


def simplify_land_outlines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tolerance_m: float = simplify.TOLERANCE_M,
) -> DataFrame:
    """Publish a simplified coastline as GeoJSON for web maps. Returns the vertices retained in each ring."""
    land = land_layer.get_usable_land(read_input(spark, input_dir, "land"))
    rings = materialize(simplify.simplify_rings(land, "land_id", tolerance_m))
    with Outputs(spark, output_dir) as outputs:
        shapes = simplify.assemble_shapes(rings, "land_id")
        outputs.geojson(
            "land_outlines", build_polygon_layer(shapes, "land_id", ["land_id"])
        )
    return rings.drop("ring")
