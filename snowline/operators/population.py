"""Operations on population cells: zone assignment, ranking within zones, and sample points for each zone."""

from pyspark.sql import DataFrame

from snowline.functions import exprs
from snowline.functions.geometry import is_usable, geometry_measures
from snowline.functions.numbers import is_finite
from snowline.functions.projection import geometry_to_utm
from snowline.operators.groups import number_rows, top_per_group
from snowline.operators.spatial import RegionIndex
from snowline.operators.zones import get_usable_zones
from snowline.runtime import get_task_count

DEMOGRAPHICS = ["population", "average_age", "population_male", "population_female"]

# Sample points lie at these distances from a zone's centre, at bearings measured anticlockwise from east.
SAMPLE_DISTANCES_M = (5000, 10000, 20000)
SAMPLE_BEARINGS = {0: "right", 90: "top", 180: "left", 270: "bottom"}

_RANK_ORDER = ["-bigint(population)", "cell_id"]
_IS_USABLE_CELL = f"population IS NOT NULL AND {is_usable('geom')}"


def get_usable_cells(cells: DataFrame) -> DataFrame:
    """Return the rows with a non-null population and usable geometry, projected to UTM (metres)."""
    return cells.filter(_IS_USABLE_CELL).selectExpr(
        "* EXCEPT (geom)", f"{geometry_to_utm('geom')} AS geom"
    )


def get_rejected_cells(cells: DataFrame) -> DataFrame:
    """Return the rows with a null population or unusable geometry, with a rejection `reason`."""
    reason = "if(population IS NULL, 'no_population', 'bad_geometry') AS reason"
    return cells.filter(f"NOT ({_IS_USABLE_CELL})").selectExpr("*", reason)


def _count_cell_zone_pairs(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Return distinct intersecting pairs of a cell row and a zone feature.

    Duplicate cell rows are tested once and counted in `copies`.
    """
    distinct_cells = cells.groupBy("cell_id", *DEMOGRAPHICS, "geom").agg(
        *exprs("count(*) AS copies")
    )
    # Repartition by output columns so that deduplicating the pairs needs no further shuffle.
    repartitioned = distinct_cells.repartition(
        get_task_count(cells.sparkSession), "cell_id", "population"
    )
    return RegionIndex(get_usable_zones(zones).drop("names")).meeting(
        get_usable_cells(repartitioned)
    )


def overlay(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per intersecting cell row and zone feature, with the cell's geometry."""
    pairs = _count_cell_zone_pairs(cells, zones)
    # Restore duplicates in chunks, so a heavily duplicated row is not expanded in one huge array or a single task.
    return (
        pairs.selectExpr("*", "explode(sequence(copies, 1, -100000)) AS remaining")
        .repartition("cell_id", "remaining")
        .selectExpr("*", "explode(sequence(1, least(remaining, 100000))) AS copy")
        .select(
            "cell_id", "feature_id", "zone_code", "zone_name", *DEMOGRAPHICS, "geom"
        )
    )


def get_exclusive_cells(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the cells that occur in exactly one pair of the overlay.

    A cell that touches a neighbouring zone is excluded from both zones. A cell that crosses the outer border is kept.
    """
    fields = ", ".join(["zone_code", "zone_name", *DEMOGRAPHICS, "geom"])
    return (
        _count_cell_zone_pairs(cells, zones)
        .groupBy("cell_id")
        .agg(
            *exprs("sum(copies) AS pair_count", f"any_value(struct({fields})) AS only")
        )
        .filter("pair_count = 1")
        .selectExpr("cell_id", "only.*")
    )


def rank_cells(
    cells: DataFrame, zones: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Rank each zone's exclusive cells by descending population, then by id, optionally keeping only the `top_n`."""
    exclusive_cells = get_exclusive_cells(cells, zones)
    if top_n is None:
        ranked_cells = number_rows(exclusive_cells, "zone_code", _RANK_ORDER, "rank")
    else:
        ranked_cells = top_per_group(
            exclusive_cells, ["zone_code"], _RANK_ORDER, top_n, "rank"
        )
    return ranked_cells.selectExpr(
        "cell_id", "zone_code", "zone_name", "rank", *DEMOGRAPHICS, "geom"
    )


def explain_assignments(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each cell id with the zones it intersects and a `status` explaining why it is ranked or excluded."""
    cell_stats = cells.groupBy("cell_id").agg(
        *exprs(
            "count(*) AS row_count",
            "max(population) AS population",
            f"max({_IS_USABLE_CELL}) AS is_placeable",
        )
    )
    zone_matches = (
        _count_cell_zone_pairs(cells, zones)
        .groupBy("cell_id")
        .agg(
            *exprs(
                "sum(copies) AS pairs", "sort_array(collect_set(zone_code)) AS codes"
            )
        )
    )
    status = """CASE WHEN population IS NULL THEN 'no_population' WHEN NOT is_placeable THEN 'bad_geometry'
                     WHEN pairs IS NULL THEN 'outside' WHEN pairs = 1 THEN 'ranked'
                     WHEN size(codes) > 1 THEN 'border' ELSE 'repeated' END"""
    return cell_stats.join(zone_matches, "cell_id", "left").selectExpr(
        "cell_id",
        "row_count",
        "population",
        "coalesce(pairs, 0) AS pair_count",
        "coalesce(codes, array()) AS zone_codes",
        f"{status} AS status",
    )


def with_centroids(cells: DataFrame) -> DataFrame:
    """Replace `geom` with its centroid coordinates, `x` and `y`."""
    return cells.selectExpr(
        "* EXCEPT (geom)", f"inline(array({geometry_measures('geom')}))"
    ).drop("area", "length")


def build_centre_points(ranked_cells: DataFrame) -> DataFrame:
    """Build each zone's centre sample point from the centroid of its most populated cell."""
    return with_centroids(ranked_cells.filter("rank = 1")).selectExpr(
        "zone_code",
        "zone_name",
        "'centroid' AS point_type",
        "int(NULL) AS distance",
        "int(NULL) AS bearing",
        "cell_id",
        "population",
        "x",
        "y",
    )


def build_offset_points(centres: DataFrame) -> DataFrame:
    """Build a sample point at every configured distance and bearing from each centre."""
    offsets = ", ".join(
        f"('{distance // 1000}km:{direction}', {distance}, {bearing})"
        for distance in SAMPLE_DISTANCES_M
        for bearing, direction in SAMPLE_BEARINGS.items()
    )
    return centres.selectExpr(
        "zone_code",
        "zone_name",
        f"inline(array({offsets})) AS (point_type, distance, bearing)",
        "bigint(NULL) AS cell_id",
        "int(NULL) AS population",
        "x",
        "y",
    ).selectExpr(
        "* EXCEPT (x, y)",
        "x + distance * round(cos(radians(bearing)), 12) AS x",
        "y + distance * round(sin(radians(bearing)), 12) AS y",
    )


def sample_points(ranked_cells: DataFrame) -> DataFrame:
    """Return each zone's centre point and the offset points around it."""
    centres = build_centre_points(ranked_cells)
    return centres.union(build_offset_points(centres))


def sum_population_by_zone(cells: DataFrame) -> DataFrame:
    return cells.groupBy("zone_code").agg(*exprs("sum(population) AS population"))


def compute_demographics(exclusive_cells: DataFrame) -> DataFrame:
    """Compute each zone's demographics, its top cell's population share, and the cells needed to reach half its total.

    The running total is computed over a histogram of cell populations, which stays small regardless of cell count.
    """
    valid_age_filter = f"FILTER (WHERE {is_finite('average_age')})"
    running_window = "OVER (PARTITION BY zone_code ORDER BY size DESC)"
    # In the histogram bin where the running total reaches half, count only the cells needed to reach it.
    reaches_half = "total > 0 AND 2 * (people_so_far - cells * size) < total AND total <= 2 * people_so_far"
    cells_needed = "cells_so_far - (2 * people_so_far - total) div (2 * size)"
    return (
        exclusive_cells.groupBy(*exprs("zone_code", "bigint(population) AS size"))
        .agg(
            *exprs(
                "count(*) AS cells",
                "sum(population_male) AS men",
                "sum(population_female) AS women",
                f"sum(average_age * population) {valid_age_filter} AS years",
                f"sum(population) {valid_age_filter} AS people_with_age",
            )
        )
        .selectExpr(
            "*",
            f"sum(cells) {running_window} AS cells_so_far",
            f"sum(cells * size) {running_window} AS people_so_far",
            "sum(cells * size) OVER (PARTITION BY zone_code) AS total",
        )
        .groupBy("zone_code")
        .agg(
            *exprs(
                "sum(cells) AS cell_count",
                "max(total) AS population",
                "coalesce(sum(men), 0) AS population_male",
                "coalesce(sum(women), 0) AS population_female",
                "try_divide(sum(years), sum(people_with_age)) AS average_age",
                "max(if(total > 0, size / total, NULL)) AS top_cell_share",
                f"int(min(if({reaches_half}, {cells_needed}, NULL))) AS cells_for_half",
            )
        )
    )


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Keep the most populated row per cell id, taking the geometry from the most populated usable one if any."""
    demographics = f"max(struct({', '.join(DEMOGRAPHICS)})) AS best"
    geom = (
        f"max(struct({is_usable('geom')} AS is_usable, population, geom)).geom AS geom"
    )
    return (
        cells.groupBy("cell_id")
        .agg(*exprs(demographics, geom))
        .selectExpr("cell_id", "best.*", "geom")
    )


def upsert_edition(stored_cells: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert an edition into the stored cells and record the outcome in `action`. Both must have one row per id.

    Stored demographics are kept if the incoming population is null, and stored geometry is kept if the incoming
    geometry is unusable.
    """
    keep_stored = "new.population IS NULL AND old.cell_id IS NOT NULL"
    demographics = (
        f"if({keep_stored}, old.{name}, new.{name}) AS {name}" for name in DEMOGRAPHICS
    )
    action = """CASE WHEN old.cell_id IS NULL THEN 'inserted'
                     WHEN coalesce(new.population, old.population) <=> old.population THEN 'kept' ELSE 'updated' END"""
    return (
        stored_cells.alias("old")
        .join(edition.alias("new"), "cell_id", "full")
        .selectExpr(
            "cell_id",
            *demographics,
            f"if({is_usable('new.geom')}, new.geom, coalesce(old.geom, new.geom)) AS geom",
            "old.population AS old_population",
            "new.cell_id IS NOT NULL AS is_delivered",
            f"{action} AS action",
        )
    )
