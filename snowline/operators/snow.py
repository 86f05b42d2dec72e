"""Temporal and spatial snow aggregations: winter summaries, skiable spells, extent and daily cover."""

from pyspark.sql import DataFrame

from snowline.climate import SKI_DAY_CM, SNOW_DAY_CM
from snowline.functions import exprs
from snowline.functions.numbers import nan_to_null
from snowline.functions.times import decade, winter
from snowline.operators.groups import aggregate_structs
from snowline.operators.readings import READING_KEY

_IS_SNOWY = f"snow_depth > {SNOW_DAY_CM}"
_IS_SKIABLE = f"snow_depth > {SKI_DAY_CM}"


def summarise_winters(readings: DataFrame) -> DataFrame:
    """Return snow and ski day counts, first and last snow dates, and peak depth per point and winter.

    Ties for the peak depth resolve to the earliest date.
    """
    peak = "max(struct(snow_depth AS depth, -unix_date(time) AS earliness))"
    return aggregate_structs(
        readings.filter("snow_depth IS NOT NULL").selectExpr(
            "*", f"{winter('time')} AS winter"
        ),
        ["x", "y", "winter"],
        "count(*) AS reading_count",
        f"count_if({_IS_SNOWY}) AS snow_days",
        f"count_if({_IS_SKIABLE}) AS ski_days",
        f"min(time) FILTER (WHERE {_IS_SNOWY}) AS first_snow",
        f"max(time) FILTER (WHERE {_IS_SNOWY}) AS last_snow",
        f"{peak}.depth AS peak_depth",
        f"date_from_unix_date(-{peak}.earliness) AS peak_date",
    )


def find_skiable_spells(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive skiable readings per point. A non-skiable reading ends a run; a gap does not.

    `readings` has one row per date and point, so the number of dates bounds the size of each window partition.
    """
    window_spec = "OVER (PARTITION BY x, y ORDER BY time)"
    return (
        readings.filter("snow_depth IS NOT NULL")
        .selectExpr(
            "x",
            "y",
            "time",
            "snow_depth",
            f"count_if(NOT {_IS_SKIABLE}) {window_spec} AS thaws_before",
            f"lead(time) {window_spec} IS NULL AS is_last",
        )
        .filter(_IS_SKIABLE)
        .groupBy("x", "y", "thaws_before")
        .agg(
            *exprs(
                "min(time) AS start_date",
                "max(time) AS end_date",
                "count(*) AS reading_count",
                "max(snow_depth) AS peak_depth",
                "max(is_last) AS ongoing",
            )
        )
        .drop("thaws_before")
    )


def estimate_snow_extent(daily: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct points with snow and with skiable snow per month, year and decade.

    HyperLogLog sketches are built once per month, then merged for years and decades. At 14 bits the
    standard error is 0.8%.
    """
    metric_conditions = {"snow_points": _IS_SNOWY, "ski_points": _IS_SKIABLE}
    sketches = (
        f"hll_sketch_agg({name}, {precision_bits:d}) AS {name}"
        for name in metric_conditions
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in metric_conditions
    )
    periods = f"'month', month, 'year', trunc(month, 'year'), 'decade', make_date({decade('month')}, 1, 1)"
    return (
        daily.selectExpr("time", "x", "y", f"{nan_to_null('snow_depth')} AS snow_depth")
        .selectExpr(
            "trunc(time, 'month') AS month",
            *(
                f"if({condition}, xxhash64(x, y), NULL) AS {name}"
                for name, condition in metric_conditions.items()
            ),
        )
        .groupBy("month")
        .agg(*exprs("count(*) AS row_count", *sketches))
        .selectExpr("*", f"stack(3, {periods}) AS (level, period_start)")
        .groupBy("level", "period_start")
        .agg(*exprs("sum(row_count) AS row_count", *estimates))
    )


def compute_daily_cover(daily: DataFrame) -> DataFrame:
    """Aggregate snow cover per date from each point's most recently received reading, and count revised points."""
    return (
        daily.groupBy(*READING_KEY)
        .agg(
            *exprs(
                f"max_by({nan_to_null('snow_depth')}, received_at) AS snow_depth",
                "min(received_at) < max(received_at) AS is_revised",
            )
        )
        .groupBy("time")
        .agg(
            *exprs(
                "count(snow_depth) AS point_count",
                f"count_if({_IS_SNOWY}) AS snow_points",
                f"count_if({_IS_SKIABLE}) AS ski_points",
                "avg(snow_depth) AS mean_depth",
                "count_if(is_revised) AS revised_points",
            )
        )
    )
