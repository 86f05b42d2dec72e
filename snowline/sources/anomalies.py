"""Published world anomaly series: ISO-8859-1 CSV files with a preamble and columns in any order."""

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import ARCHIVE_YEARS
from snowline.functions import evaluate_once, paths
from snowline.functions.labels import recode
from snowline.functions.numbers import parse_decimal, parse_integer
from snowline.functions.text import parse_csv_fields, split_lines
from snowline.sources.files import read_files

PREAMBLE_LINES = 6
MM_PER_INCH = 25.4

# The header of the column that holds each series' values.
VALUE_COLUMNS = {
    "temperature": "Earth's surface (land and ocean)",
    "precipitation": "Anomaly",
}

_HAS_REQUIRED_COLUMNS = "coalesce(year_at >= 0 AND value_at >= 0, false)"


def read_anomaly_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read anomaly files laid out as `<edition number>/<series>.csv`."""
    edition_expr = (
        f"try_cast({paths.file_name(paths.folder('path'))} AS BIGINT) AS edition_id"
    )
    files = read_files(spark, folder).selectExpr(
        edition_expr, f"{paths.stem('path')} AS series", "content"
    )
    return files.filter("edition_id IS NOT NULL")


def _with_layout(files: DataFrame) -> DataFrame:
    text = "decode(content, 'ISO-8859-1')"
    return (
        files.selectExpr(
            "edition_id", "series", f"{evaluate_once(split_lines(text))} AS lines"
        )
        .selectExpr(
            "*", f"{parse_csv_fields(f'get(lines, {PREAMBLE_LINES})')} AS header"
        )
        .selectExpr(
            "*",
            "int(array_position(header, 'Year')) - 1 AS year_at",
            f"int(array_position(header, {recode('series', VALUE_COLUMNS)})) - 1 AS value_at",
        )
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    return (
        _with_layout(files)
        .selectExpr(
            "*",
            f"posexplode(if({_HAS_REQUIRED_COLUMNS}, lines, NULL)) AS (offset, line)",
        )
        .filter(f"offset > {PREAMBLE_LINES} AND trim(line) != ''")
        .selectExpr("*", f"{evaluate_once(parse_csv_fields('line'))} AS fields")
        .selectExpr(
            "edition_id",
            "series",
            "offset + 1 AS line_number",
            "line",
            f"{parse_integer('get(fields, year_at)')} AS year",
            f"{parse_decimal('get(fields, value_at)')} AS value",
        )
    )


def parse_world_anomalies(
    files: DataFrame, start_year: int = ARCHIVE_YEARS.first
) -> DataFrame:
    """Parse all editions into a long-format table. Convert precipitation to millimetres; leave temperature as is."""
    value_expr = f"if(series = 'precipitation', value * {MM_PER_INCH}D, value)"
    filtered_df = _explode_data_lines(files).filter(f"year >= {start_year:d}")
    return filtered_df.selectExpr(
        "edition_id", "year", "series AS type", f"{value_expr} AS value"
    )


def get_rejected_anomalies(files: DataFrame) -> DataFrame:
    """Return the files and lines that `parse_world_anomalies` cannot parse, with the rejection reason."""
    is_known_series = f"{recode('series', VALUE_COLUMNS)} IS NOT NULL"
    rejected_files = (
        _with_layout(files)
        .filter(f"NOT {_HAS_REQUIRED_COLUMNS}")
        .selectExpr(
            "edition_id",
            "series",
            f"if({is_known_series}, 'missing_column', 'unknown_series') AS reason",
        )
    )
    rejected_lines = (
        _explode_data_lines(files)
        .filter("year IS NULL")
        .drop("year", "value")
        .selectExpr("*", "'no_year' AS reason")
    )
    return rejected_lines.unionByName(rejected_files, allowMissingColumns=True)
