"""Jobs that compute each zone's population distribution and publish its most populated locations."""

from pyspark.sql import DataFrame, SparkSession

from snowline.functions import paths
from snowline.functions.geometry import COORDINATE_DECIMALS, LON_LAT, bounds_columns
from snowline.functions.numbers import round_half_even
from snowline.functions.projection import point_to_lon_lat
from snowline.operators import population, settlements
from snowline.operators.zones import clean_zones, get_rejected_zones
from snowline.plans.layers import read_gml_pages, stage_boundaries, stage_cells
from snowline.runtime import materialize
from snowline.sinks.geojson import build_point_layer, build_polygon_layer
from snowline.sinks.merge import StoredTable
from snowline.sinks.outputs import Outputs
from snowline.sources import geojson, gml
from snowline.sources.files import read_texts
from snowline.sources.gml import GmlNames
from snowline.sources.inputs import read_input

RANKED_CELLS = "ranked_cells"
RANKED_LAYER = "geo/zone_cells_utm33"
TOP_POINT_COUNT = 10

_LAYER_FOLDER = "geo"
_CELL_BUCKETS = 8


def _read_cells_and_zones(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, input_dir, "pop_cells"), read_input(
        spark, input_dir, "zones"
    )


def read_ranked_cells(
    spark: SparkSession, input_dir: str, top: int | None = None
) -> DataFrame:
    """Read and rank the input cells for use within another job."""
    return population.rank_cells(*_read_cells_and_zones(spark, input_dir), top)


def read_exclusive_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the cells that intersect exactly one zone, for jobs that do not need them ranked."""
    return population.get_exclusive_cells(*_read_cells_and_zones(spark, input_dir))


def _publish_ranking(cells: DataFrame, zones: DataFrame, outputs: Outputs) -> DataFrame:
    outputs.reject("cells", population.get_rejected_cells(cells))
    outputs.reject("zones", get_rejected_zones(zones))
    ranked_cells = outputs.table(RANKED_CELLS, population.rank_cells(cells, zones))
    outputs.table("top_cells", ranked_cells.filter("rank = 1"))
    return ranked_cells


def _publish_sample_points(ranked_cells: DataFrame, outputs: Outputs) -> DataFrame:
    centres = outputs.table(
        "sample_points", population.build_centre_points(ranked_cells)
    )
    return outputs.table(
        "sample_points", population.build_offset_points(centres), mode="append"
    )


def _publish_layers(
    ranked_cells: DataFrame, zones: DataFrame, samples: DataFrame, outputs: Outputs
) -> None:
    cell_properties = ["population", "cell_id", "zone_code", "zone_name"]
    sample_properties = ["zone_code", "zone_name", "point_type", "distance", "bearing"]
    sample_id_expr = "concat(zone_code, ':', point_type)"
    top_cells = ranked_cells.filter("rank = 1")
    top_points = population.with_centroids(
        ranked_cells.filter(f"rank <= {TOP_POINT_COUNT}")
    )
    layers = {
        "top_cells_utm33": build_polygon_layer(top_cells, "cell_id", cell_properties),
        "top_cells_4326": build_polygon_layer(
            top_cells, "cell_id", cell_properties, LON_LAT
        ),
        "zone_cells_utm33": build_polygon_layer(
            ranked_cells, "cell_id", [*cell_properties, "rank"]
        ),
        "top_points_4326": build_point_layer(
            top_points, "cell_id", [*cell_properties, "rank"], LON_LAT
        ),
        "zones_utm33": build_polygon_layer(
            clean_zones(zones), "feature_id", ["zone_code", "names"]
        ),
        "sample_points_utm33": build_point_layer(
            samples, sample_id_expr, sample_properties
        ),
        "sample_points_4326": build_point_layer(
            samples, sample_id_expr, sample_properties, LON_LAT
        ),
    }
    for name, layer in layers.items():
        outputs.geojson(f"{_LAYER_FOLDER}/{name}", layer)


def cell_zone_overlay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Spatially join each population cell to every zone it intersects."""
    pairs = population.overlay(*_read_cells_and_zones(spark, input_dir))
    return Outputs(spark, output_dir).table("cell_zone_overlay", pairs).drop("geom")


def rank_zone_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank cells that intersect exactly one zone by population, and write the ranking and each zone's top cell."""
    with Outputs(spark, output_dir) as outputs:
        return _publish_ranking(*_read_cells_and_zones(spark, input_dir), outputs).drop(
            "geom"
        )


def cell_assignment_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report why each cell is ranked in a zone or excluded."""
    return population.explain_assignments(*_read_cells_and_zones(spark, input_dir))


def zone_sample_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate 13 sample points per zone: the centroid of its top cell and 12 offset points around it."""
    return _publish_sample_points(
        read_ranked_cells(spark, input_dir, top=1), Outputs(spark, output_dir)
    )


def top_cell_points(
    spark: SparkSession, input_dir: str, *, count: int = TOP_POINT_COUNT
) -> DataFrame:
    """Return the centroids of each zone's most populated cells in longitude and latitude."""
    centroids = population.with_centroids(
        read_ranked_cells(spark, input_dir, top=count)
    )
    return centroids.selectExpr(
        "*", f"{point_to_lon_lat('x', 'y')} AS place"
    ).selectExpr(
        "zone_code",
        "rank",
        "zone_name",
        "cell_id",
        "population",
        f"{round_half_even('place.x', COORDINATE_DECIMALS)} AS lon",
        f"{round_half_even('place.y', COORDINATE_DECIMALS)} AS lat",
    )


def zone_demographics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each zone's population and how representative its top cell is."""
    return population.compute_demographics(read_exclusive_cells(spark, input_dir))


def settlement_clusters(
    spark: SparkSession,
    input_dir: str,
    *,
    min_population: int = settlements.MIN_POPULATION,
) -> DataFrame:
    """Cluster adjacent cells that meet the population threshold into settlements, ignoring zone boundaries."""
    return settlements.cluster_settlements(
        read_input(spark, input_dir, "pop_cells"), min_population
    )


def export_geo_layers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish cells, sample points and zones as seven GeoJSON layers, then read back and return their features."""
    cells, zones = _read_cells_and_zones(spark, input_dir)
    ranked_cells = materialize(population.rank_cells(cells, zones))
    with Outputs(spark, output_dir) as outputs:
        _publish_layers(
            ranked_cells, zones, population.sample_points(ranked_cells), outputs
        )
    collections = geojson.parse_collections(
        read_texts(spark, outputs.path(_LAYER_FOLDER))
    )
    return geojson.features(
        collections, {"zone_code": "string", "point_type": "string"}
    ).selectExpr(
        f"{paths.file_name(paths.folder('path'))} AS layer",
        "zone_code",
        "coalesce(point_type, id) AS feature",
        *bounds_columns("geom"),
    )


def rank_cells_from_gml(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: GmlNames = GmlNames(),
) -> DataFrame:
    """Run the population pipeline from GML pages to staged tables, ranked cells, sample points and GeoJSON layers.

    Each step completes before the next begins, so the job stops at the first failure.
    """
    with Outputs(spark, output_dir) as outputs:
        pages = read_gml_pages(input_dir, outputs, names)
        cells = stage_cells(pages, outputs).filter("cell_id IS NOT NULL")
        features, _ = stage_boundaries(pages, outputs)
        outputs.wait()

        zones = features.selectExpr(
            "concat(path, '#', position) AS feature_id", "number AS zone_number", "*"
        )
        ranked_cells = _publish_ranking(cells, zones, outputs)
        outputs.wait()

        _publish_layers(
            ranked_cells, zones, _publish_sample_points(ranked_cells, outputs), outputs
        )
    return ranked_cells.select(
        "cell_id", "zone_code", "zone_name", "rank", "population"
    )


def population_edition_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: GmlNames = GmlNames(),
) -> DataFrame:
    """Upsert a GML edition of the population grid into the cell table, seeded from `pop_cells` on the first run."""
    bucket_expr = f"int(pmod(xxhash64(cell_id), {_CELL_BUCKETS})) AS bucket"
    initial_cells = population.deduplicate_cells(
        read_input(spark, input_dir, "pop_cells")
    ).selectExpr("*", bucket_expr)
    with Outputs(spark, output_dir) as outputs:
        incoming_cells = materialize(
            gml.extract_population_cells(read_gml_pages(input_dir, outputs, names))
        )
        outputs.reject("cells_without_id", incoming_cells.filter("cell_id IS NULL"))
        table = StoredTable(
            spark, outputs.path("current_cells.parquet"), initial_cells.schema, "bucket"
        )
        table.create_if_absent(initial_cells)

        edition = population.deduplicate_cells(
            incoming_cells.filter("cell_id IS NOT NULL")
        )
        merged = materialize(population.upsert_edition(table.read(), edition))
        changes = merged.filter("is_delivered").selectExpr(
            *edition.columns, bucket_expr
        )
        table.upsert(changes, ["cell_id"])
    return merged.select("cell_id", "old_population", "population", "action")
