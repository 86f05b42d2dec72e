"""Validation, deduplication and aggregation of the annual archive (year, type, x, y, value, file_name)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowline.climate import METRICS, NEW_NORMAL, Period
from snowline.functions import exprs, evaluate_once, sql_string_list
from snowline.functions.numbers import finite_or_null, is_finite, nan_to_null
from snowline.functions.paths import extract_trailing_year
from snowline.operators.long_tables import one_per_key
from snowline.runtime import broadcast_if_small

ANNUAL_KEY = ["year", "type", "x", "y"]
POINT_SERIES = ["type", "x", "y"]

FILE_NAME_YEAR = extract_trailing_year("file_name", ".csv")

_UNKNOWN_TYPE = f"type NOT IN ({sql_string_list(*METRICS)})"

# Fast path: nearly every row's year matches its file name, and a suffix check is far cheaper than a regex.
_FILE_NAME_MATCHES_YEAR = (
    "(year BETWEEN 1000 AND 9999 AND endswith(file_name, concat(string(year), '.csv')))"
)
_HAS_FILE_NAME_YEAR = f"({_FILE_NAME_MATCHES_YEAR} OR {FILE_NAME_YEAR} IS NOT NULL)"
_YEAR_MISMATCH = f"NOT ({_FILE_NAME_MATCHES_YEAR} OR year <=> {FILE_NAME_YEAR})"


def filter_dated_files(annual_df: DataFrame) -> DataFrame:
    """Keep rows whose file name ends in a year."""
    return annual_df.filter(_HAS_FILE_NAME_YEAR)


def filter_by_file_years(annual_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep rows whose file name ends in one of `years`, regardless of the `year` column."""
    return annual_df.filter(
        " OR ".join(f"endswith(file_name, '{year:04d}.csv')" for year in years)
    )


def find_undated_files(annual_df: DataFrame) -> DataFrame:
    """Return the files excluded by `filter_dated_files`, with their row counts. Reads only `file_name`."""
    files_df = annual_df.groupBy("file_name").agg(*exprs("count(*) AS row_count"))
    undated_df = files_df.selectExpr(
        "*", f"{evaluate_once(FILE_NAME_YEAR)} AS name_year"
    ).filter("name_year IS NULL")
    return undated_df.selectExpr(*files_df.columns, "'no_year_in_name' AS reason")


def invalid_rows(annual_df: DataFrame) -> DataFrame:
    """Return rows with an unknown metric or a year that does not match the file name."""
    reason_expr = f"if({_UNKNOWN_TYPE}, 'unknown_type', 'wrong_year') AS reason"
    return annual_df.filter(f"{_UNKNOWN_TYPE} OR {_YEAR_MISMATCH}").selectExpr(
        "*", reason_expr
    )


def audit_files(annual_df: DataFrame) -> DataFrame:
    """Count each file's rows with missing values, invalid types or years, and duplicate or conflicting keys.

    Duplicates and conflicts are detected across all files.
    """
    value_expr = nan_to_null("value")
    duplicate_keys_df = (
        annual_df.groupBy(*ANNUAL_KEY)
        .agg(
            *exprs(
                "count(*) AS copies",
                f"min({value_expr}) < max({value_expr}) AS conflicts",
            )
        )
        .filter("copies > 1")
    )
    return (
        annual_df.join(broadcast_if_small(duplicate_keys_df), ANNUAL_KEY, "left")
        .groupBy("file_name", "year", "type")
        .agg(
            *exprs(
                "count(*) AS total",
                f"count({value_expr}) AS filled",
                "count(copies) AS repeated",
                "count_if(conflicts) AS conflicting",
            )
        )
        .groupBy(*exprs("file_name", f"{FILE_NAME_YEAR} AS name_year"))
        .agg(
            *exprs(
                "sum(total) AS row_count",
                "sum(total - filled) AS missing_values",
                f"sum(if({_UNKNOWN_TYPE}, total, 0)) AS unknown_types",
                f"sum(if({_YEAR_MISMATCH}, total, 0)) AS wrong_years",
                "sum(repeated) AS repeated_keys",
                "sum(conflicting) AS conflicting_keys",
            )
        )
    )


def deduplicate_by_key(annual_df: DataFrame) -> DataFrame:
    """Keep the row with the greatest file name, then the greatest value, per key. The output is clustered by year."""
    cleaned_df = annual_df.selectExpr(
        *ANNUAL_KEY, "file_name", f"{nan_to_null('value')} AS value"
    )
    return one_per_key(
        cleaned_df, ANNUAL_KEY, ["file_name", "value"], greatest=True
    ).drop("file_name")


def yearly_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the finite values per series and year, so each series' length is bounded by the number of years."""
    return (
        df.filter(is_finite("value"))
        .groupBy(*keys, "year")
        .agg(*exprs("avg(value) AS value"))
    )


def metric_means(
    annual_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Average the finite values by `keys` into one column per metric, dropping groups that lack any of `metrics`."""
    mean_exprs = (
        f"avg(if(type = {sql_string_list(metric)}, value, NULL)) AS {metric}"
        for metric in metrics
    )
    valid_df = annual_df.filter(
        f"type IN ({sql_string_list(*metrics)}) AND {is_finite('value')}"
    )
    return valid_df.groupBy(*keys).agg(*exprs(*mean_exprs)).dropna(subset=list(metrics))


def point_normals(
    annual_df: DataFrame, metrics: Sequence[str], period: Period = NEW_NORMAL
) -> DataFrame:
    """Compute climate normals for the points that have data for all `metrics` in `period`."""
    return metric_means(annual_df.filter(period.holds()), ["x", "y"], metrics)


def normal_map(
    annual_df: DataFrame, metric: str, period: Period = NEW_NORMAL
) -> DataFrame:
    """Return the climate normal of `metric` as (x, y, value) for every archive point, null where it has none."""
    value_expr = f"if(type = {sql_string_list(metric)} AND {period.holds()}, {finite_or_null('value')}, NULL)"
    return annual_df.groupBy("x", "y").agg(*exprs(f"avg({value_expr}) AS value"))
