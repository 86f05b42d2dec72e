"""Trend analysis for yearly time series.

Every function expects one finite `value` per series and `year`, as returned by `archive.yearly_means`. The input is
already deduplicated, so a window or array over a series holds at most one row per year.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.climate import BASELINE_DECADE, LATEST_DECADE, OLD_NORMAL, Period
from snowline.functions import exprs


def _over_clause(keys: Sequence[str], order_and_frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} {order_and_frame})"


def compute_rolling_decade_means(
    series: DataFrame, keys: Sequence[str], baseline: Period = BASELINE_DECADE
) -> DataFrame:
    """Compute the trailing mean over ten calendar years and its difference from the baseline mean."""
    decade_window = _over_clause(
        keys, "ORDER BY year RANGE BETWEEN 9 PRECEDING AND CURRENT ROW"
    )
    series_window = _over_clause(
        keys, "ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return series.selectExpr(
        *keys,
        "year",
        f"int(count(*) {decade_window}) AS year_count",
        f"avg(value) {decade_window} AS decade_mean",
        f"avg(if({baseline.holds()}, value, NULL)) {series_window} AS baseline",
    ).selectExpr("*", "decade_mean - baseline AS change")


def count_record_highs(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the series that set a record high or low, and the highs that still stand, per metric and year."""
    prior_window = _over_clause(
        keys, "ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    series_window = _over_clause(
        keys, "ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        series.selectExpr(
            "*",
            f"max(value) {prior_window} AS high",
            f"min(value) {prior_window} AS low",
            f"max(value) {series_window} AS highest",
        )
        .groupBy("type", "year")
        .agg(
            *exprs(
                "count(*) AS point_count",
                "count_if(value > high) AS record_highs",
                "count_if(value < low) AS record_lows",
                "count_if(value = highest AND high IS DISTINCT FROM highest) AS standing_highs",
            )
        )
    )


def compute_anomalies(
    series: DataFrame, keys: Sequence[str], normal_period: Period = OLD_NORMAL
) -> DataFrame:
    """Compute each year's anomaly from its series' mean over `normal_period`, and rank years by descending value."""
    return series.selectExpr(
        "*",
        f"avg(if({normal_period.holds()}, value, NULL)) {_over_clause(keys)} AS normal",
    ).selectExpr(
        "*",
        "value - normal AS anomaly",
        f"rank() {_over_clause(keys, 'ORDER BY value DESC')} AS year_rank",
    )


def fit_linear_trends(
    series: DataFrame, keys: Sequence[str], fitted_year: int = LATEST_DECADE.last
) -> DataFrame:
    """Fit a least-squares trend line to each series with at least two years."""
    is_constant = "min(value) = max(value)"
    slope = f"if({is_constant}, 0, try_divide(covar_pop(value, year), var_pop(year)))"
    r_squared = (
        "try_divide(pow(covar_pop(value, year), 2), var_pop(value) * var_pop(year))"
    )
    return (
        series.groupBy(*keys)
        .agg(
            *exprs(
                "int(count(*)) AS year_count",
                f"10 * {slope} AS slope_per_decade",
                f"avg(value) + {slope} * ({fitted_year:d} - avg(year)) AS fitted_{fitted_year}",
                f"if({is_constant}, NULL, least({r_squared}, 1)) AS r_squared",
            )
        )
        .where("year_count >= 2")
    )


def fit_theil_sen_trends(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Theil-Sen slope and Kendall's tau for each series with at least two years.

    Pairwise slopes are held in one NumPy array per series and are never materialized as rows.
    """
    summarise_udf = F.pandas_udf(
        _summarise_slopes, "median double, rising long, falling long"
    )
    return (
        series.groupBy(*keys)
        .agg(*exprs("sort_array(collect_list(struct(year, value))) AS years"))
        .where("size(years) >= 2")
        .withColumn("slopes", summarise_udf("years.year", "years.value"))
        .selectExpr(
            *keys,
            "size(years) AS year_count",
            "10 * slopes.median AS slope_per_decade",
            "slopes.rising AS rising_pairs",
            "slopes.falling AS falling_pairs",
            "2 * (slopes.rising - slopes.falling) / (size(years) * (size(years) - 1L)) AS tau",
        )
    )


def _summarise_slopes(all_years: pd.Series, all_values: pd.Series) -> pd.DataFrame:
    def compute_slope_stats(
        years: np.ndarray, values: np.ndarray
    ) -> tuple[float, int, int]:
        lags = range(1, len(years))
        slopes = np.concatenate(
            [
                (values[lag:] - values[:-lag]) / (years[lag:] - years[:-lag])
                for lag in lags
            ]
        )
        return (
            np.median(slopes, overwrite_input=True),
            np.sum(slopes > 0),
            np.sum(slopes < 0),
        )

    return pd.DataFrame(
        map(compute_slope_stats, all_years, all_values),
        columns=["median", "rising", "falling"],
    )
