"""Join the climate grid to zones to build time series for each zone's populated areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowline.climate import NEW_NORMAL, OLD_NORMAL, SNOW_DAY_CM, Period
from snowline.functions import exprs
from snowline.functions.geometry import is_usable
from snowline.functions.labels import period_labels
from snowline.functions.numbers import is_finite, nan_to_null, round_half_even
from snowline.functions.projection import geometry_to_utm
from snowline.operators.change import SKI_DAY_LOSS_THRESHOLD, select_ski_day_changes
from snowline.operators.groups import first_per_group
from snowline.operators.land import LandMask
from snowline.operators.spatial import RegionIndex, ShapeIndex, join_within_distance
from snowline.operators.zone_cells import BY_RANK, ZoneCells
from snowline.operators.zones import get_usable_zones
from snowline.runtime import broadcast_if_small, materialize

SAMPLE_RADIUS_M = 3000

_PUBLISHED_VALUE = f"{round_half_even('value')} AS value"


def zone_series(annual: DataFrame, ranked: DataFrame) -> DataFrame:
    """Build each zone's yearly series for every metric, selecting the cell independently per metric and year."""
    best_matches = _select_best_cell_per_year(
        annual, ZoneCells(ranked, ["zone_name", "cell_id", "rank"])
    )
    return best_matches.selectExpr(
        "zone_code", "zone_name", "type", "year", _PUBLISHED_VALUE, "cell_id", "rank"
    )


def layer_series(annual: DataFrame, layer: DataFrame) -> DataFrame:
    """Build zone series from any layer, prioritising features by rank and population if present, then source order."""
    sort_exprs = {
        "rank": BY_RANK,
        "population": ["population IS NULL", "-bigint(population)"],
    }
    columns = [
        name for name in (*sort_exprs, "path", "position") if name in layer.columns
    ]
    order = [expr for name in columns for expr in sort_exprs.get(name, [name])]
    best_matches = _select_best_cell_per_year(annual, ZoneCells(layer, columns, order))
    return best_matches.selectExpr(
        "zone_code", "type", "year", _PUBLISHED_VALUE, "path", "position"
    )


def _select_best_cell_per_year(annual: DataFrame, cells: ZoneCells) -> DataFrame:
    grid_values = annual.selectExpr(
        "type", "year", "x", "y", f"{nan_to_null('value')} AS value"
    )
    return cells.best(cells.match_long_table(grid_values), ["type", "year"])


def diff_series(series: DataFrame, published_lines: DataFrame) -> DataFrame:
    """Compare new series with the last published line per key, and label each key on either side with its `change`."""
    join_keys = ["zone_code", "type", "year"]
    last_value = "max(struct(path, line_number, value)).value"
    old = published_lines.groupBy(*join_keys).agg(
        *exprs(f"{round_half_even(last_value)} AS old_value", "true AS is_old")
    )
    change_expr = """CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'removed'
                     WHEN old_value <=> new_value THEN 'same' ELSE 'changed' END AS change"""
    new = series.selectExpr(*join_keys, "value AS new_value", "true AS is_new")
    return old.join(new, join_keys, "full").selectExpr(
        *join_keys, "old_value", "new_value", change_expr
    )


def assign_zones_to_counties(centres: DataFrame, counties: DataFrame) -> DataFrame:
    """Assign each zone the lowest `county_number` among the boundaries covering its centre, or null if none do."""
    usable_counties = counties.filter(f"number IS NOT NULL AND {is_usable('geom')}")
    county_index = RegionIndex(
        usable_counties.selectExpr(
            "path", "position", "number", f"{geometry_to_utm('geom')} AS geom"
        )
    )
    points = centres.select("zone_code", "x", "y")
    matches = county_index.covering(points).unionByName(
        points, allowMissingColumns=True
    )
    return matches.groupBy("zone_code").agg(*exprs("min(number) AS county_number"))


def build_zone_snapshots(values: DataFrame, layer: DataFrame) -> DataFrame:
    """Select each zone's value on one day per year from (year, x, y, value), with population and rank if present."""
    optional_columns = [
        name for name in ("population", "rank") if name in layer.columns
    ]
    cells = ZoneCells(layer, ["zone_name", *optional_columns])
    best_matches = cells.best(cells.match(values), ["year"])
    return best_matches.selectExpr(
        "year", "zone_code", "zone_name", _PUBLISHED_VALUE, *optional_columns
    )


def compute_national_series(series: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the unweighted mean across zones per metric and year, optionally grouped by `group_columns`."""
    return series.groupBy(*group_columns, "type", "year").agg(
        *exprs("avg(value) AS value", "count(value) AS zone_count")
    )


def compute_weighted_national_series(
    series: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute the population-weighted and unweighted means across zones per metric and year."""
    return (
        series.filter("value IS NOT NULL")
        .join(populations, "zone_code")
        .groupBy("type", "year")
        .agg(
            *exprs(
                "count(*) AS zone_count",
                "sum(population) AS population",
                "try_divide(sum(value * population), sum(population)) AS weighted_value",
                "avg(value) AS plain_value",
            )
        )
    )


def summarise_fallbacks(series: DataFrame) -> DataFrame:
    """Count each series' fallbacks to lower-ranked cells, year-to-year cell switches and zero values."""
    return (
        series.filter("value IS NOT NULL")
        .selectExpr(
            "*",
            "lag(cell_id) OVER (PARTITION BY zone_code, type ORDER BY year) AS previous_cell",
        )
        .groupBy("zone_code", "type")
        .agg(
            *exprs(
                "count(*) AS year_count",
                "count_if(rank > 1) AS fallback_years",
                "max(rank) AS worst_rank",
                "count(DISTINCT cell_id) AS cell_count",
                "count_if(cell_id != previous_cell) AS switch_count",
                "count_if(value = 0) AS zero_years",
            )
        )
    )


def compute_snow_probability(
    readings: DataFrame,
    ranked: DataFrame,
    periods: Sequence[Period] = (OLD_NORMAL, NEW_NORMAL),
) -> DataFrame:
    """Compute the share of years with snow cover per zone and period, from readings for one calendar day."""
    cells = ZoneCells(ranked, ["rank"])
    depths = readings.selectExpr(
        "year(time) AS year", "x", "y", "snow_depth AS value"
    ).filter("value IS NOT NULL")
    is_snow_day = f"value > {SNOW_DAY_CM}"
    return (
        cells.best(cells.match(depths), ["year"])
        .selectExpr("*", f"explode({period_labels('year', periods)}) AS period")
        .groupBy("zone_code", "period")
        .agg(
            *exprs(
                "count(*) AS year_count",
                f"count_if({is_snow_day}) AS white_years",
                f"count_if({is_snow_day}) / count(*) AS white_share",
                "avg(value) AS mean_depth",
                f"max(year) FILTER (WHERE {is_snow_day}) AS last_white_year",
            )
        )
    )


def get_cell_grid_points(grid: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return each cell's grid points, numbered from the south-west. A cell with no points gets one row, numbered 0."""
    matches = ShapeIndex(ranked.select("cell_id", "geom")).covering(
        grid.select("x", "y").distinct()
    )
    numbered_points = matches.selectExpr(
        "*", "row_number() OVER (PARTITION BY cell_id ORDER BY y, x) AS number"
    )
    return ranked.join(numbered_points, "cell_id", "left").selectExpr(
        "cell_id", "coalesce(number, 0) AS point_number", "zone_code", "rank", "x", "y"
    )


def compute_area_means(
    annual: DataFrame, zones: DataFrame, land: DataFrame
) -> DataFrame:
    """Compute the count, mean, min and max over each zone's land points per metric and year."""
    land_points = LandMask(land).dry_points(annual.select("x", "y").distinct())
    zone_points = RegionIndex(
        get_usable_zones(zones).select("feature_id", "zone_code", "geom")
    ).covering(land_points)
    return (
        annual.filter(is_finite("value"))
        .join(broadcast_if_small(zone_points.drop("feature_id").distinct()), ["x", "y"])
        .groupBy("zone_code", "type", "year")
        .agg(
            *exprs(
                "count(*) AS value_count",
                "avg(value) AS mean_value",
                "min(value) AS min_value",
                "max(value) AS max_value",
            )
        )
    )


def compute_ski_loss_exposure(
    changes: DataFrame, cells: DataFrame, min_days_lost: float = SKI_DAY_LOSS_THRESHOLD
) -> DataFrame:
    """Sum each zone's population in cells with a known ski-day change, and in those losing at least `min_days_lost`."""
    cells = materialize(cells.select("cell_id", "zone_code", "population", "geom"))
    matches = ShapeIndex(cells.select("cell_id", "geom")).covering(
        select_ski_day_changes(changes)
    )
    known_population = "sum(if(diff_abs IS NULL, 0, population))"
    return (
        cells.join(
            first_per_group(matches, ["cell_id"], ["y", "x"], ["diff_abs"]),
            "cell_id",
            "left",
        )
        .groupBy("zone_code")
        .agg(
            *exprs(
                "sum(population) AS population",
                f"{known_population} AS known_population",
                f"sum(if(diff_abs <= {-min_days_lost!r}D, population, 0)) AS exposed_population",
                f"try_divide(sum(diff_abs * population), {known_population}) AS mean_change",
            )
        )
    )


def find_nearest_normals(
    samples: DataFrame, normals: DataFrame, radius_m: float = SAMPLE_RADIUS_M
) -> DataFrame:
    """Find the nearest of `normals` (x, y, normal) per sample point, and its difference from the zone centroid's.

    Distances are rounded to millimetres so that floating-point error in a centroid cannot break a tie.
    """
    sample_keys = ["zone_code", "point_type"]
    candidates = (
        join_within_distance(
            samples.select(*sample_keys, "x", "y"), normals, radius_m + 0.001
        )
        .selectExpr(
            *sample_keys,
            "near.x AS grid_x",
            "near.y AS grid_y",
            f"{round_half_even('gap_m', 3)} AS distance_m",
            "near.normal",
        )
        .filter(f"distance_m <= {radius_m!r}D")
    )
    nearest = first_per_group(
        candidates,
        sample_keys,
        ["distance_m", "grid_y"],
        ["grid_x", "grid_y", "distance_m", "normal"],
    )
    centroid_normal = (
        "max(if(point_type = 'centroid', normal, NULL)) OVER (PARTITION BY zone_code)"
    )
    return (
        samples.select(*sample_keys)
        .join(nearest, sample_keys, "left")
        .selectExpr("*", f"normal - {centroid_normal} AS diff_from_centre")
    )
