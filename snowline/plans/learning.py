"""Jobs that train a model, save it under `models` in the output directory, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import LATEST_DECADE, SNOW_DAY_CM
from snowline.functions.numbers import is_finite
from snowline.models.regions import NORMALS, RegionModel
from snowline.models.ski_days import SkiDaysModel
from snowline.models.snow_cover import SnowCoverModel
from snowline.operators.archive import metric_means, point_normals
from snowline.operators.readings import get_latest_readings
from snowline.runtime import (
    new_temp_path,
    materialize,
    disable_arrow_byte_limit,
    write_and_reread,
)
from snowline.sinks.outputs import Outputs
from snowline.sources.inputs import read_input


def climate_regions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    region_count: int = 6,
) -> DataFrame:
    """Cluster grid points into regions by their climate normals, numbered from coldest to warmest."""
    normals = materialize(
        point_normals(read_input(spark, input_dir, "grid_annual"), NORMALS)
    )
    model = RegionModel.fit(normals, region_count)
    model.save(spark, Outputs(spark, output_dir).path("models/climate_regions"))
    return model.assign(normals)


def ski_days_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    held_out_from: int = LATEST_DECADE.first,
    warming: float = 2,
) -> DataFrame:
    """Train a ski-day model on the earlier years, and predict the held-out years with and without `warming`."""
    # A snow depth confirms that snow was measured, so zero ski days is a true zero rather than missing data.
    metrics = ["temperature", "precipitation", "ski_days", "snow_depth"]
    dataset = metric_means(
        read_input(spark, input_dir, "grid_annual"), ["x", "y", "year"], metrics
    )
    model = SkiDaysModel.fit(dataset.filter(f"year < {held_out_from:d}"))
    model.save(spark, Outputs(spark, output_dir).path("models/ski_days"))
    predictions = model.predict(
        dataset.filter(f"year >= {held_out_from:d}"), "predicted"
    )
    return model.predict(predictions, "predicted_warmer", warming).drop(
        "temperature", "precipitation", "snow_depth"
    )


def snow_day_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    held_out_from: int = LATEST_DECADE.first,
) -> DataFrame:
    """Train a snow cover classifier on the earlier years, and score every held-out reading, labelled or not."""
    readings = (
        get_latest_readings(read_input(spark, input_dir, "grid_daily"), gathered=True)
        .filter(f"received_at IS NOT NULL AND {is_finite('tg')} AND {is_finite('rr')}")
        .selectExpr(
            "time", "x", "y", "tg", f"snow_depth > {SNOW_DAY_CM} AS is_snow_day"
        )
    )
    is_held_out = f"time >= DATE '{held_out_from:04d}-01-01'"
    with disable_arrow_byte_limit(spark):
        readings = write_and_reread(readings, new_temp_path(spark))
        model = SnowCoverModel.fit(
            readings.filter(f"NOT {is_held_out} AND is_snow_day IS NOT NULL")
        )
    model.save(spark, Outputs(spark, output_dir).path("models/snow_cover"))
    return model.predict(readings.filter(is_held_out)).drop("tg")
