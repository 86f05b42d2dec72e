"""Readers for the annual CSV archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline import storage
from snowline.functions import let
from snowline.functions.paths import decode_folder_label
from snowline.runtime import limit_listing_parallelism
from snowline.sources.schemas import TABLES, to_ddl

CSV_COLUMNS = {
    name: sql_type
    for name, sql_type in TABLES["grid_annual"].items()
    if name != "file_name"
}


def read_annual_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows from `annual_lines`."""
    return (
        annual_lines(spark, folder).filter("is_sound").drop("is_sound", "broken_line")
    )


def annual_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of annual CSV files, adding each row's source `file_name` and an `is_sound` validity flag.

    A row is invalid if it lacks a year or coordinates, or cannot be parsed, in which case `broken_line` holds its
    text. Any header other than `year,type,x,y,value` is an error. The folder holds either plain files or job output
    partitioned into `file_name=...` folders. Cube conversion output also includes a `path` column.
    """
    layouts = {"path=*": ["path", "file_name"], "file_name=*": ["file_name"]}
    partition_keys = next(
        (
            keys
            for pattern, keys in layouts.items()
            if storage.count(spark, folder, pattern)
        ),
        None,
    )
    if partition_keys:
        return read_annual_outputs(spark, folder, partition_keys).withColumn(
            "is_sound", F.lit(True)
        )
    raw_df = _scan(
        spark,
        folder,
        ["broken_line"],
        pathGlobFilter="*.csv",
        columnNameOfCorruptRecord="broken_line",
    )
    # Spark parses and validates only the columns a job uses. Reference them all so that every job sees the same rows.
    fields = f"struct(broken_line, {', '.join(CSV_COLUMNS)})"
    is_valid = let(
        "line",
        fields,
        "line.broken_line IS NULL AND line.year + line.x + line.y IS NOT NULL",
    )
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return raw_df.selectExpr(
        "*", f"{file_name} AS file_name", f"{is_valid} AS is_sound"
    ).fillna("", "type")


def read_annual_outputs(
    spark: SparkSession, folder: str, partition_keys: list[str]
) -> DataFrame:
    """Read annual CSV output partitioned by `partition_keys`."""
    # CSV and folder names cannot distinguish an empty string from null, and these string columns are never null.
    df = _scan(spark, folder, partition_keys, multiLine=True).fillna("")
    return df.withColumns(
        {key: F.expr(decode_folder_label(key)) for key in partition_keys}
    )


def _scan(
    spark: SparkSession, folder: str, extra_string_columns: list[str], **options
) -> DataFrame:
    schema = to_ddl(CSV_COLUMNS | dict.fromkeys(extra_string_columns, "string"))
    float_options = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}
    with limit_listing_parallelism(spark):
        return spark.read.csv(
            folder,
            schema,
            header=True,
            enforceSchema=False,
            escape='"',
            **float_options,
            **options,
        )
