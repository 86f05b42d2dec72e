"""Parse per-zone CSV time series. The zone code appears only in the file path."""

from pyspark.sql import DataFrame

from snowline.functions import evaluate_once
from snowline.functions.numbers import INFINITY, parse_decimal
from snowline.functions.paths import stem
from snowline.functions.text import split_lines

_IS_VALID_LINE = r"line RLIKE r'\A[^,]+,\d{4},[^,]*\z'"


def _explode_data_lines(files: DataFrame) -> DataFrame:
    # The timeline job writes each zone as part files in a `zone_code=...` partition directory.
    partition_zone_code = (
        r"nullif(regexp_extract(path, r'/zone_code=([^/]+)/part-[^/]*\z', 1), '')"
    )
    return (
        files.filter("endswith(path, '.csv')")
        .selectExpr(
            "path",
            "body",
            f"coalesce({partition_zone_code}, {stem('path')}) AS zone_code",
        )
        .selectExpr(
            "path", "zone_code", f"posexplode({split_lines('body')}) AS (offset, line)"
        )
        .filter("offset > 0 AND line != ''")
        .selectExpr("path", "offset + 1 AS line_number", "zone_code", "line")
    )


def series_lines(files: DataFrame) -> DataFrame:
    """Parse the lines of `files` (path, body) that contain a type, a four-digit year and an optional value."""
    value_expr = f"""CASE fields[2] WHEN 'inf' THEN {INFINITY} WHEN '-inf' THEN -{INFINITY}
                               ELSE {parse_decimal("fields[2]")} END"""
    return (
        _explode_data_lines(files)
        .filter(_IS_VALID_LINE)
        .selectExpr("*", evaluate_once("split(line, ',')") + " AS fields")
        .selectExpr(
            "path",
            "line_number",
            "zone_code",
            "fields[0] AS type",
            "int(fields[1]) AS year",
            f"{value_expr} AS value",
        )
    )


def get_rejected_series_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty data lines that `series_lines` rejects."""
    return _explode_data_lines(files).filter(f"NOT {_IS_VALID_LINE}")
