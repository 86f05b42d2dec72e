"""Jobs that build zone-level and national climate time series and statistics."""

from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import NEW_NORMAL, OLD_NORMAL
from snowline.operators import archive, cubes, population, timelines
from snowline.operators.metrics import yearly_metrics
from snowline.operators.readings import get_latest_readings
from snowline.plans.archive import read_annual
from snowline.plans.layers import read_collections, read_gml_pages
from snowline.plans.maps import read_land_changes
from snowline.plans.population import read_exclusive_cells, read_ranked_cells
from snowline.runtime import broadcast_if_small, materialize
from snowline.sinks.outputs import Outputs
from snowline.sources import gml
from snowline.sources.cell_layer import cell_layer_from_collections, read_cell_layer
from snowline.sources.cube_files import SlabFilter
from snowline.sources.cubes import open_cubes
from snowline.sources.gml import GmlNames
from snowline.sources.inputs import read_documents, read_input
from snowline.sources.series import series_lines

ZONE_OUTPUT = "municipalities"

_SERIES_COLUMNS = ["type", "year", "value"]


def read_zone_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the zone time series for use within another job."""
    return timelines.zone_series(
        read_input(spark, input_dir, "grid_annual"), read_ranked_cells(spark, input_dir)
    )


def _read_cells(spark: SparkSession, input_dir: str, layer: str | None) -> DataFrame:
    """Read cells from `layer` if given, otherwise rank the input cells. The layer must use the grid's CRS."""
    return (
        read_cell_layer(spark, layer).checked().cells
        if layer
        else read_ranked_cells(spark, input_dir)
    )


def _build_zone_series(
    input_dir: str, outputs: Outputs, layer: str | None
) -> DataFrame:
    annual = read_annual(input_dir, outputs)
    cells = _read_cells(outputs.spark, input_dir, layer)
    return (
        timelines.zone_series if "rank" in cells.columns else timelines.layer_series
    )(annual, cells)


def publish_zone_series(series: DataFrame, outputs: Outputs) -> DataFrame:
    """Write one sorted CSV file per zone and return the materialized series."""
    series = materialize(series)
    zone_key = ["zone_code"]
    outputs.csv(
        ZONE_OUTPUT,
        series,
        by=zone_key,
        order=["type", "year"],
        together=zone_key,
        columns=_SERIES_COLUMNS,
    )
    return series


def publish_national_series(series: DataFrame, outputs: Outputs) -> DataFrame:
    """Average the zone series, write the result as CSV and return it."""
    national_series = materialize(timelines.compute_national_series(series))
    outputs.csv(
        "national_averages",
        national_series,
        order=["type", "year"],
        columns=_SERIES_COLUMNS,
    )
    return national_series


def zone_timeseries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    layer: str | None = None,
) -> DataFrame:
    """Build each zone's yearly series from its most populated cell with data, and write one CSV output per zone.

    `layer` is an optional path to pre-ranked cells, stored as GeoJSON or a table.
    """
    with Outputs(spark, output_dir) as outputs:
        return publish_zone_series(
            _build_zone_series(input_dir, outputs, layer), outputs
        )


def national_averages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    layer: str | None = None,
) -> DataFrame:
    """Compute the national yearly series as the unweighted mean of the zone series."""
    with Outputs(spark, output_dir) as outputs:
        return publish_national_series(
            _build_zone_series(input_dir, outputs, layer), outputs
        )


def timeseries_from_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    layer: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the zone series from an existing layer of cells or sites, defaulting to the input GeoJSON files.

    Files that do not use the grid's CRS are reported and skipped, or raise an error if `strict` is set.
    """
    cell_layer = (
        read_cell_layer(spark, layer)
        if layer
        else cell_layer_from_collections(read_collections(spark, input_dir))
    )
    cells, rejected_files, skipped_features = (
        cell_layer.checked() if strict else cell_layer
    )
    with Outputs(spark, output_dir) as outputs:
        outputs.reject("layer_files", rejected_files)
        outputs.reject("layer_features", skipped_features)
        return publish_zone_series(
            timelines.layer_series(read_annual(input_dir, outputs), cells), outputs
        )


def county_timelines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: GmlNames = GmlNames(),
) -> DataFrame:
    """Compute each county's yearly series as the unweighted mean of its zones.

    A zone is assigned to the county that contains the centroid of its most populated cell.
    """
    ranked_cells = materialize(read_ranked_cells(spark, input_dir))
    with Outputs(spark, output_dir) as outputs:
        counties = gml.extract_boundaries(
            read_gml_pages(input_dir, outputs, names)
        ).filter("is_sound AND layer = 'county'")
        county_lookup = broadcast_if_small(
            timelines.assign_zones_to_counties(
                population.build_centre_points(ranked_cells), materialize(counties)
            )
        )
        outputs.reject(
            "zones_without_county",
            county_lookup.filter("county_number IS NULL").select("zone_code"),
        )
        series = timelines.zone_series(
            read_annual(input_dir, outputs), ranked_cells
        ).join(county_lookup, "zone_code")
    return timelines.compute_national_series(
        series.filter("county_number IS NOT NULL"), "county_number"
    )


def publication_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Diff the current zone series against the last published files, reporting additions, removals and changes."""
    published = series_lines(read_documents(spark, input_dir, "series_files"))
    return timelines.diff_series(read_zone_series(spark, input_dir), published)


def population_weighted_averages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the population-weighted national yearly series alongside the unweighted mean."""
    ranked_cells = read_ranked_cells(spark, input_dir)
    series = timelines.zone_series(
        read_input(spark, input_dir, "grid_annual"), ranked_cells
    )
    return timelines.compute_weighted_national_series(
        series, population.sum_population_by_zone(ranked_cells)
    )


def zone_fallback_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report where a zone's series falls back to a lower-ranked cell or switches between cells."""
    return timelines.summarise_fallbacks(read_zone_series(spark, input_dir))


def zone_timeseries_from_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the zone series directly from daily readings, so totals also fall back when a cell has no data."""
    metrics = yearly_metrics(
        read_input(spark, input_dir, "grid_daily"), empty_totals_as_zero=False
    )
    return timelines.zone_series(
        materialize(metrics), read_ranked_cells(spark, input_dir)
    ).drop("zone_name")


def zone_area_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average each zone's yearly metrics over all of its land points rather than a single cell."""
    return timelines.compute_area_means(
        *(
            read_input(spark, input_dir, name)
            for name in ("grid_annual", "zones", "land")
        )
    )


def cell_point_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each ranked cell to the grid points it covers, keeping unmatched cells."""
    return timelines.get_cell_grid_points(
        read_input(spark, input_dir, "grid_annual"), read_ranked_cells(spark, input_dir)
    )


def christmas_eve_snow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: int = 12,
    day: int = 24,
    layer: str | None = None,
    cube_input: str = "grid_slabs",
) -> DataFrame:
    """Extract each zone's snow depth on a given calendar day of every year from the raw snow cubes.

    `layer` is an optional path to precomputed cells, stored as GeoJSON or a table. Population and rank are
    published if the layer includes them.
    """
    source = open_cubes(spark, input_dir, cube_input)
    day_filter = SlabFilter(["snow_depth"], calendar_day=(month, day))
    with Outputs(spark, output_dir) as outputs:
        outputs.reject(
            "snow_files", cubes.unusable_snow_files(source.steps(cubes.IS_SNOW_FILE))
        )
        depths = cubes.values_of_own_year(
            source.slabs(cubes.IS_DATED_SNOW_FILE, day_filter)
        )
        snapshot = materialize(
            timelines.build_zone_snapshots(depths, _read_cells(spark, input_dir, layer))
        )
        outputs.csv(f"snow_on_{month:02d}_{day:02d}", snapshot)
    return snapshot


def white_christmas_odds(
    spark: SparkSession, input_dir: str, *, month: int = 12, day: int = 24
) -> DataFrame:
    """Compute each zone's probability of snow cover on a given calendar day for both climate normal periods."""
    years = (
        year
        for year in (*OLD_NORMAL.years, *NEW_NORMAL.years)
        if day <= monthrange(year, month)[1]
    )
    date_literals = ", ".join(f"DATE '{year}-{month:d}-{day:d}'" for year in years)
    readings = read_input(spark, input_dir, "grid_daily").filter(
        f"time IN ({date_literals or 'NULL'})"
    )
    return timelines.compute_snow_probability(
        get_latest_readings(readings), read_ranked_cells(spark, input_dir)
    )


def population_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each zone's population living in areas where the ski season has shortened substantially."""
    return timelines.compute_ski_loss_exposure(
        read_land_changes(spark, input_dir), read_exclusive_cells(spark, input_dir)
    )


def sample_point_climate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the temperature normal nearest to each sample point, to show how representative a zone's centre is."""
    samples = population.sample_points(
        materialize(read_ranked_cells(spark, input_dir, top=1))
    )
    normals = archive.point_normals(
        read_input(spark, input_dir, "grid_annual"), ["temperature"]
    )
    return timelines.find_nearest_normals(
        samples, normals.withColumnRenamed("temperature", "normal")
    )
