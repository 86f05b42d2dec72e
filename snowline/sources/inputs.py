"""Find a job's inputs by name in its input folder."""

from pyspark.sql import DataFrame, SparkSession

from snowline import storage
from snowline.runtime import get_task_count
from snowline.sources.annual_csv import read_annual_csv
from snowline.sources.anomalies import read_anomaly_folder
from snowline.sources.cube_files import scan_cubes
from snowline.sources.files import (
    list_files,
    read_files,
    read_response_folder,
    read_texts,
)
from snowline.sources.geojson import read_land_folder
from snowline.sources.schemas import TABLES, InvalidInput, require_columns

# Readers for inputs supplied as a folder of raw files instead of a table.
_RAW_READERS = {
    "grid_slabs": scan_cubes,
    "netcdf_files": read_files,
    "grid_annual": read_annual_csv,
    "layer_files": read_texts,
    "series_files": read_texts,
    "landed_files": list_files,
    "anomaly_files": read_anomaly_folder,
    "land": read_land_folder,
    "projection_documents": read_response_folder,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def find_raw_folder(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the input's folder of raw files, or None if the input is a table."""
    if storage.exists(spark, table_path(folder, name)):
        return None
    if name in _RAW_READERS and storage.exists(spark, f"{folder}/{name}"):
        return f"{folder}/{name}"
    raise InvalidInput(f"{folder} holds no input named {name}")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the declared columns from `<folder>/<name>.parquet`, falling back to the raw files in `<folder>/<name>`."""
    if raw_folder := find_raw_folder(spark, folder, name):
        return select_declared_columns(_RAW_READERS[name](spark, raw_folder), name)
    return select_declared_columns(spark.read.parquet(table_path(folder, name)), name)


def select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns. Raise if one is missing: nulls would yield annual sums and counts of zero."""
    require_columns(df, TABLES[name], name)
    actual_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                column
                if actual_types[column] == sql_type
                else f"CAST({column} AS {sql_type}) AS {column}"
            )
            for column, sql_type in TABLES[name].items()
        )
    )


def read_documents(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input with one row per file, repartitioned evenly because parsing costs far more than reading."""
    return read_input(spark, folder, name).repartition(get_task_count(spark))
