"""Daily readings (time, x, y, tg, rr, snow_depth, received_at): deduplication, coverage, normals and quantiles."""

from pyspark.sql import DataFrame

from snowline.climate import NEW_NORMAL, SNOW_DAY_CM, VARIABLES, Period
from snowline.functions import exprs
from snowline.functions.numbers import finite_or_null, nan_to_null
from snowline.operators.long_tables import one_per_key

READING_KEY = ["time", "x", "y"]

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A reading is late if it arrives more than this many days after the end of its month.
GRACE_DAYS = 7
IS_LATE = f"date(received_at) > date_add(last_day(time), {GRACE_DAYS})"

# Monthly count and sum columns, and the expressions that derive the means of on-time deliveries from them.
MONTH_SUBTOTALS = [
    "on_time_count",
    "late_count",
    *(f"{agg}_{name}" for agg in ("sum", "count") for name in VARIABLES),
]
MONTH_MEANS = [
    f"try_divide(sum_{name}, count_{name}) AS mean_{name}" for name in VARIABLES
]

# Indices of the 64-bit words in a bitset with one bit per day of the year.
_DAY_BITSET_WORDS = range(6)


def get_latest_readings(readings: DataFrame, *, gathered: bool = False) -> DataFrame:
    """Return the entire latest record for each date and point, replacing NaN with null. This is idempotent.

    Jobs that keep all rows should set `gathered`, which partitions by date and shuffles far fewer bytes. It also
    blocks predicate pushdown and column pruning, so filter `readings` beforehand.
    """
    if gathered:
        cleaned = readings.selectExpr(
            *READING_KEY,
            *(f"{nan_to_null(name)} AS {name}" for name in VARIABLES),
            "received_at",
        )
        return one_per_key(cleaned, READING_KEY, ["received_at"], greatest=True)
    # Rows tied on `received_at` are duplicates, so each column can be selected independently in a hash aggregate.
    latest_values = (
        f"max_by({nan_to_null(name)}, received_at) AS {name}" for name in VARIABLES
    )
    return readings.groupBy(*READING_KEY).agg(
        *exprs(*latest_values, "max(received_at) AS received_at")
    )


def _unpivot_variables(value_column: str) -> str:
    """Build a SQL generator expression that unpivots the variable columns into `variable` and `value_column`."""
    stack_args = ", ".join(f"'{name}', {name}" for name in VARIABLES)
    return f"stack({len(VARIABLES)}, {stack_args}) AS (variable, {value_column})"


def compute_coverage(readings: DataFrame) -> DataFrame:
    """Count the points with a value on all, some or none of the year's observed days, per year and variable.

    Days are counted in bitsets, which removes duplicates before the shuffle and leaves one row per point and year.
    """

    def count_distinct_days(condition: str) -> str:
        return " + ".join(
            f"bit_count(bit_or(if(word = {word} AND {condition}, bit, 0L)))"
            for word in _DAY_BITSET_WORDS
        )

    with_day_bits = readings.selectExpr(
        "*",
        "year(time) AS year",
        "dayofyear(time) div 64 AS word",
        "shiftleft(1L, dayofyear(time) % 64) AS bit",
    )
    day_counts = readings.groupBy(*exprs("year(time) AS year")).agg(
        *exprs("count(DISTINCT time) AS day_count")
    )
    histogram = (
        with_day_bits.groupBy("year", "x", "y")
        .agg(
            *exprs(
                *(
                    f"{count_distinct_days(f'{nan_to_null(name)} IS NOT NULL')} AS {name}"
                    for name in VARIABLES
                )
            )
        )
        .selectExpr("year", _unpivot_variables("valid_days"))
        .groupBy("year", "variable", "valid_days")
        .agg(*exprs("count(*) AS points"))
    )
    return (
        histogram.join(day_counts, "year")
        .groupBy("year", "variable", "day_count")
        .agg(
            *exprs(
                "sum(points) AS point_count",
                "sum(if(valid_days = day_count, points, 0)) AS full_points",
                "sum(if(valid_days BETWEEN 1 AND day_count - 1, points, 0)) AS gappy_points",
                "sum(if(valid_days = 0, points, 0)) AS empty_points",
                "sum(points * valid_days) / (day_count * sum(points)) AS coverage",
            )
        )
    )


def compute_monthly_means(
    readings: DataFrame, period: Period = NEW_NORMAL
) -> DataFrame:
    """Compute each point's climate normals per calendar month, with the share of readings that had snow cover."""
    return (
        readings.filter(period.holds_date("time"))
        .groupBy(*exprs("x", "y", "month(time) AS month"))
        .agg(
            *exprs(
                "count(*) AS reading_count",
                *(f"avg({name}) AS mean_{name}" for name in VARIABLES),
                f"avg(double(snow_depth > {SNOW_DAY_CM})) AS snow_share",
            )
        )
    )


def compute_temperature_anomalies(
    readings: DataFrame, baseline_period: Period = NEW_NORMAL
) -> DataFrame:
    """Summarise temperature anomalies per date, relative to each point's normal for that calendar month.

    `readings` must have one row per date and point, so the number of dates bounds each window partition.
    """
    normal_tg = f"avg(if({baseline_period.holds('year(time)')}, tg, NULL)) OVER (PARTITION BY x, y, month(time))"
    return (
        readings.filter("tg IS NOT NULL")
        .selectExpr("time", f"tg - {nan_to_null(normal_tg)} AS anomaly")
        .filter("anomaly IS NOT NULL")
        .groupBy("time")
        .agg(
            *exprs(
                "count(*) AS point_count",
                "avg(anomaly) AS mean_anomaly",
                "min(anomaly) AS min_anomaly",
                "max(anomaly) AS max_anomaly",
                "count_if(anomaly > 0) AS warmer_points",
            )
        )
    )


def estimate_yearly_quantiles(readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate yearly quantiles of each variable's finite values, using mergeable sketches (rank error 1/accuracy)."""
    probabilities = (
        f"array({', '.join(f'{probability}D' for probability in QUANTILES.values())})"
    )
    summaries = (
        f"struct(count({finite_or_null(name)}) AS n, percentile_approx({finite_or_null(name)}, {probabilities}, {accuracy:d}) AS q) AS {name}"
        for name in VARIABLES
    )
    estimates = (
        f"summary.q[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return (
        readings.groupBy(*exprs("year(time) AS year"))
        .agg(*exprs(*summaries))
        .selectExpr("year", _unpivot_variables("summary"))
        .filter("summary.n > 0")
        .selectExpr("year", "variable", "summary.n AS value_count", *estimates)
    )


def compute_month_subtotals(deliveries: DataFrame) -> DataFrame:
    """Compute `MONTH_SUBTOTALS` from deduplicated deliveries. The subtotals are additive across batches."""
    on_time_values = {
        name: f"if(is_late, NULL, {nan_to_null(name)})" for name in VARIABLES
    }
    return (
        deliveries.selectExpr("*", f"{IS_LATE} AS is_late")
        .groupBy(*exprs("trunc(time, 'month') AS month_start"))
        .agg(
            *exprs(
                "count_if(NOT is_late) AS on_time_count",
                "count_if(is_late) AS late_count",
                *(
                    f"sum({value}) AS sum_{name}"
                    for name, value in on_time_values.items()
                ),
                *(
                    f"count({value}) AS count_{name}"
                    for name, value in on_time_values.items()
                ),
            )
        )
    )
