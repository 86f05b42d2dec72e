"""Jobs that process the daily readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import ARCHIVE_YEARS, NEW_NORMAL, Period
from snowline.operators import readings, snow
from snowline.operators.land import LandMask
from snowline.operators.readings import get_latest_readings
from snowline.runtime import disable_arrow_byte_limit
from snowline.sinks.merge import StoredTable
from snowline.sinks.outputs import Outputs
from snowline.sources.inputs import read_input

RUNNING_YEAR_START = datetime(ARCHIVE_YEARS.last + 1, 1, 1)


def daily_revision_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = RUNNING_YEAR_START,
) -> DataFrame:
    """Upsert readings received at or after `since` into the current readings table, keeping the latest per key.

    The first run initialises the table from readings received before `since`.
    """

    def deduplicate_readings(df: DataFrame) -> DataFrame:
        return get_latest_readings(df, gathered=True).selectExpr(
            "*", "year(time) AS year"
        )

    daily = read_input(spark, input_dir, "grid_daily")
    is_new = f"received_at >= TIMESTAMP_NTZ '{since.isoformat()}'"
    history = deduplicate_readings(daily.filter(f"NOT {is_new}"))
    table = StoredTable(
        spark,
        Outputs(spark, output_dir).path("current_readings.parquet"),
        history.schema,
        "year",
    )
    with disable_arrow_byte_limit(spark):
        table.create_if_absent(history, gathered=True)
        table.upsert(
            deduplicate_readings(daily.filter(is_new)),
            readings.READING_KEY,
            resolve=deduplicate_readings,
        )
    return table.read().drop("year")


def daily_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the completeness of each year's readings. Points with no data would yield false zeros in yearly totals."""
    return readings.compute_coverage(read_input(spark, input_dir, "grid_daily"))


def monthly_normals(
    spark: SparkSession, input_dir: str, *, period: Period = NEW_NORMAL
) -> DataFrame:
    """Compute temperature, precipitation and snow normals per point and calendar month from the latest readings."""
    return readings.compute_monthly_means(
        get_latest_readings(read_input(spark, input_dir, "grid_daily")), period
    )


def daily_land_anomalies(
    spark: SparkSession, input_dir: str, *, normal: Period = NEW_NORMAL
) -> DataFrame:
    """Compute the daily temperature anomaly over land, relative to each point's monthly normal."""
    land_readings = LandMask(read_input(spark, input_dir, "land")).dry_rows(
        read_input(spark, input_dir, "grid_daily")
    )
    return readings.compute_temperature_anomalies(
        get_latest_readings(land_readings), normal
    )


def approx_daily_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles of the daily values per variable and year."""
    return readings.estimate_yearly_quantiles(
        read_input(spark, input_dir, "grid_daily")
    )


def approx_snow_extent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct points with snow, and with skiable snow, per month, year and decade."""
    return snow.estimate_snow_extent(read_input(spark, input_dir, "grid_daily"))


def snow_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each point's winters: first and last snow, peak depth, snow days and ski days."""
    return snow.summarise_winters(
        get_latest_readings(read_input(spark, input_dir, "grid_daily"))
    )


def ski_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every run of consecutive days with skiable snow at each point."""
    return snow.find_skiable_spells(
        get_latest_readings(read_input(spark, input_dir, "grid_daily"))
    )
