"""Jobs that build grid maps: the land mask, change between periods, and derived outputs for web maps."""

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import (
    BASELINE_DECADE,
    GRID_SPACING_M,
    LATEST_DECADE,
    METRICS,
    NEW_NORMAL,
    OLD_NORMAL,
    Period,
)
from snowline.functions.geometry import LON_LAT
from snowline.operators import archive, change
from snowline.operators.archive import POINT_SERIES
from snowline.operators.gap_fill import fill_gaps
from snowline.operators.land import LandMask, get_rejected_land
from snowline.plans.archive import read_annual
from snowline.runtime import materialize
from snowline.sinks.geojson import build_point_layer
from snowline.sinks.outputs import Outputs
from snowline.sources.inputs import read_input


def _compute_point_changes(
    annual: DataFrame, baseline: Period, latest: Period
) -> DataFrame:
    return change.compute_period_change(annual, POINT_SERIES, baseline, latest).select(
        *POINT_SERIES, "diff_abs", "diff_rel"
    )


def _compute_land_changes(
    annual: DataFrame, land: DataFrame, baseline: Period, latest: Period
) -> DataFrame:
    return LandMask(land).dry_points(
        _compute_point_changes(archive.filter_dated_files(annual), baseline, latest)
    )


def _report_rejected_input(
    annual: DataFrame, land: DataFrame, outputs: Outputs
) -> None:
    outputs.reject("annual_files", archive.find_undated_files(annual))
    outputs.reject("land", get_rejected_land(land))


def _read_annual_and_land(
    input_dir: str, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    return read_annual(input_dir, outputs), read_input(outputs.spark, input_dir, "land")


def read_land_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the change map for use within another job."""
    annual, land = (
        read_input(spark, input_dir, name) for name in ("grid_annual", "land")
    )
    return _compute_land_changes(annual, land, BASELINE_DECADE, LATEST_DECADE)


def publish_map(
    annual: DataFrame,
    land: DataFrame,
    outputs: Outputs,
    name: str,
    baseline: Period,
    latest: Period,
) -> DataFrame:
    """Write the change map between two periods as the CSV output `name`, report rejected input, and return the map."""
    _report_rejected_input(annual, land, outputs)
    changes = materialize(_compute_land_changes(annual, land, baseline, latest))
    outputs.csv(name, changes)
    return changes


def change_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    baseline: Period = BASELINE_DECADE,
    latest: Period = LATEST_DECADE,
) -> DataFrame:
    """Compute the absolute and relative change between two periods for each metric and land point."""
    with Outputs(spark, output_dir) as outputs:
        return publish_map(
            *_read_annual_and_land(input_dir, outputs),
            outputs,
            "change_map",
            baseline,
            latest,
        )


def normals_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the change map between the two 30-year climate normals."""
    with Outputs(spark, output_dir) as outputs:
        return publish_map(
            *_read_annual_and_land(input_dir, outputs),
            outputs,
            "normals_map",
            OLD_NORMAL,
            NEW_NORMAL,
        )


def change_map_endpoints(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    baseline: Period = BASELINE_DECADE,
    latest: Period = LATEST_DECADE,
) -> DataFrame:
    """Build the change map using only the files for each period's first and last year.

    Each point appears once per land geometry that covers it. With only four years of data the result is noisy,
    so this variant is intended for validating maps that were produced the same way.
    """
    with Outputs(spark, output_dir) as outputs:
        annual, land = _read_annual_and_land(input_dir, outputs)
        _report_rejected_input(annual, land, outputs)
        endpoints = archive.filter_by_file_years(annual, [*baseline, *latest])
        changes = materialize(
            LandMask(land).covers(_compute_point_changes(endpoints, baseline, latest))
        )
        outputs.csv("change_map_endpoints", changes.drop("land_id"))
    return changes.select(*POINT_SERIES, "land_id", "diff_abs", "diff_rel")


def change_map_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the change map as a GeoJSON point layer in longitude and latitude, with one property per metric."""
    points = materialize(
        change.pivot_change_by_point(read_land_changes(spark, input_dir))
    )
    with Outputs(spark, output_dir) as outputs:
        outputs.geojson(
            "change_points",
            build_point_layer(points, "concat_ws(':', x, y)", METRICS, LON_LAT),
        )
    return points


def change_map_tiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the change map into square tiles and write it as CSV, partitioned by metric and zoom level."""
    tiles = materialize(
        change.aggregate_change_by_tile(read_land_changes(spark, input_dir))
    )
    with Outputs(spark, output_dir) as outputs:
        outputs.csv("change_tiles", tiles, by=["type", "tile_size"])
    return tiles


def approx_change_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate decile breaks for the colour scale of each metric's change map."""
    return change.compute_decile_breaks(read_land_changes(spark, input_dir))


def snow_loss_regions(
    spark: SparkSession,
    input_dir: str,
    *,
    lost_days: float = change.SKI_DAY_LOSS_THRESHOLD,
) -> DataFrame:
    """Find connected land regions that have lost at least `lost_days` ski days per year."""
    return change.find_loss_regions(read_land_changes(spark, input_dir), lost_days)


def land_mask(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every grid point as land or sea, and write the mask."""
    with Outputs(spark, output_dir) as outputs:
        annual, land = _read_annual_and_land(input_dir, outputs)
        outputs.reject("land", get_rejected_land(land))
        return outputs.table("land_mask", LandMask(land).classify(annual))


def fill_masked_points(
    spark: SparkSession, input_dir: str, *, metric: str = "temperature"
) -> DataFrame:
    """Build the map of a metric's climate normal, filling masked coastal and sea points from their neighbours."""
    return fill_gaps(
        archive.normal_map(read_input(spark, input_dir, "grid_annual"), metric),
        GRID_SPACING_M,
    )
