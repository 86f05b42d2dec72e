"""Read folders of raw files as DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from snowline import storage
from snowline.functions.paths import stem
from snowline.functions.times import to_utc_ntz
from snowline.runtime import limit_listing_parallelism


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `path`, `modificationTime`, `length` and binary `content` of every file under `folder`."""
    with limit_listing_parallelism(spark):
        return spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path`, `size_bytes` and `modified_at` (UTC) of every file under `folder`. No content is read."""
    modified_at = f"{to_utc_ntz('modificationTime')} AS modified_at"
    return read_files(spark, folder).selectExpr(
        "path", "length AS size_bytes", modified_at
    )


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `path` and UTF-8 `body` of every file under `folder`."""
    return read_files(spark, folder).selectExpr("path", "string(content) AS body")


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read a job's CSV output with every column as a string, or return None if it has no files.

    All part files share a header, so it is read from one. Schema inference would examine every file on the driver.
    """
    if not (part_file := storage.find_part_file(spark, folder)):
        return None
    header = (
        spark.read.text(storage.escape_glob(part_file))
        .filter("_metadata.file_block_start = 0")
        .first()
        .value
    )
    schema = ", ".join(f"`{name}` string" for name in header.split(","))
    with limit_listing_parallelism(spark):
        return spark.read.csv(
            folder,
            schema,
            header=True,
            escape='"',
            multiLine=True,
            recursiveFileLookup=True,
        )


def read_response_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read projection responses saved as `<area id>/<variable>/<scenario>.json`. `fetched_at` is the file's mtime."""
    files = read_files(spark, folder).filter("endswith(path, '.json')")
    return files.selectExpr(
        "split_part(path, '/', -3) AS area_id",
        "split_part(path, '/', -2) AS variable",
        f"{stem('path')} AS scenario",
        f"{to_utc_ntz('modificationTime')} AS fetched_at",
        "string(content) AS body",
    )
