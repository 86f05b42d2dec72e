"""Jobs that analyse trends in grid point and zone time series."""

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import BASELINE_DECADE, LATEST_DECADE, Period
from snowline.operators import change, trends
from snowline.operators.archive import POINT_SERIES, yearly_means
from snowline.operators.land import LandMask
from snowline.operators.zones import get_zone_names
from snowline.runtime import materialize
from snowline.sinks.outputs import Outputs
from snowline.sources.inputs import read_documents, read_input
from snowline.sources.series import get_rejected_series_lines, series_lines

ZONE_SERIES = ["zone_code", "type"]


def _read_zone_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return series_lines(read_documents(spark, input_dir, "series_files"))


def _read_yearly_zone_values(spark: SparkSession, input_dir: str) -> DataFrame:
    return yearly_means(_read_zone_lines(spark, input_dir), ZONE_SERIES)


def _read_yearly_point_values(spark: SparkSession, input_dir: str) -> DataFrame:
    return yearly_means(read_input(spark, input_dir, "grid_annual"), POINT_SERIES)


def load_series_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the per-zone CSV files into one table and quarantine malformed lines."""
    files = read_documents(spark, input_dir, "series_files")
    with Outputs(spark, output_dir) as outputs:
        outputs.reject("series_lines", get_rejected_series_lines(files))
        return outputs.table("zone_series", series_lines(files))


def publish_change_table(
    files: DataFrame,
    outputs: Outputs,
    baseline: Period = BASELINE_DECADE,
    latest: Period = LATEST_DECADE,
) -> DataFrame:
    """Write and return the change table for the per-zone files (path, body), quarantining malformed lines."""
    outputs.reject("series_lines", get_rejected_series_lines(files))
    changes = change.compute_period_change(
        series_lines(files), ZONE_SERIES, baseline, latest
    )
    change_table = materialize(changes.drop("baseline_count", "latest_count"))
    outputs.csv("change_table", change_table)
    return change_table


def zone_change_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    baseline: Period = BASELINE_DECADE,
    latest: Period = LATEST_DECADE,
) -> DataFrame:
    """Compute period means and their change for each zone and metric from the per-zone CSV files."""
    with Outputs(spark, output_dir) as outputs:
        return publish_change_table(
            read_documents(spark, input_dir, "series_files"), outputs, baseline, latest
        )


def zone_change_rankings(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the zones with the highest and lowest change in each metric, including zone names."""
    rankings = change.get_extreme_zones(
        change.compute_period_change(_read_zone_lines(spark, input_dir), ZONE_SERIES),
        count,
    )
    return rankings.join(
        get_zone_names(read_input(spark, input_dir, "zones")), "zone_code", "left"
    ).select(
        "type",
        "direction",
        "position",
        "zone_code",
        "zone_name",
        "baseline",
        "latest",
        "diff_abs",
    )


def zone_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute and rank each zone's yearly anomalies relative to its own climate normal."""
    return trends.compute_anomalies(
        _read_yearly_zone_values(spark, input_dir), ZONE_SERIES
    )


def zone_robust_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit each zone's trends with the Theil-Sen estimator, which is robust to outlier years."""
    return trends.fit_theil_sen_trends(
        _read_yearly_zone_values(spark, input_dir), ZONE_SERIES
    )


def point_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear trend over all years for each grid point and metric."""
    return trends.fit_linear_trends(
        _read_yearly_point_values(spark, input_dir), POINT_SERIES
    )


def rolling_decade_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the trailing 10-year mean with the baseline for each grid point and year."""
    return trends.compute_rolling_decade_means(
        _read_yearly_point_values(spark, input_dir), POINT_SERIES
    )


def record_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the land points that set a record high or low for each metric and year."""
    land_annual = LandMask(read_input(spark, input_dir, "land")).dry_rows(
        read_input(spark, input_dir, "grid_annual")
    )
    return trends.count_record_highs(
        yearly_means(land_annual, POINT_SERIES), POINT_SERIES
    )
