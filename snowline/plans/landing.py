"""Jobs that plan, download and route files based on landing directory listings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snowline import storage
from snowline.climate import ARCHIVE_YEARS, Period
from snowline.functions import paths
from snowline.functions.labels import recode
from snowline.operators import landing
from snowline.sinks.files import land_files
from snowline.sinks.outputs import Outputs
from snowline.sources.download import download
from snowline.sources.files import list_files
from snowline.sources.inputs import read_input


def source_manifest(
    spark: SparkSession,
    input_dir: str,
    *,
    years: Period = ARCHIVE_YEARS,
    variable: str | None = None,
) -> DataFrame:
    """List the yearly cube files expected in each landing directory."""
    return landing.get_expected_files(
        read_input(spark, input_dir, "landed_files"), years, variable
    )


def download_plan(
    spark: SparkSession,
    input_dir: str,
    *,
    years: Period = ARCHIVE_YEARS,
    variable: str | None = None,
) -> DataFrame:
    """List the yearly cube files missing from each landing directory, for "tg", "rr", "sd" or all variables."""
    return landing.get_pending_files(
        read_input(spark, input_dir, "landed_files"), years, variable
    )


def download_cubes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    years: Period = ARCHIVE_YEARS,
    variable: str | None = None,
) -> DataFrame:
    """Write planned files from mirror transfers to their landing directories under `output_dir`, and report failures.

    Incomplete transfers are never written. Files from earlier runs are left unchanged, but their size and checksum
    are reported.
    """
    planned_files = download_plan(spark, input_dir, years=years, variable=variable)
    files = landing.get_first_complete_transfers(
        planned_files, read_input(spark, input_dir, "mirror_transfers")
    )
    outcome_expr = "if(size_bytes IS NOT NULL, 'landed', if(attempt_count = 0, 'unavailable', 'failed'))"
    with Outputs(spark, output_dir) as outputs:
        result = land_files(files, outputs.folder).selectExpr(
            "folder",
            "file_name",
            f"{outcome_expr} AS outcome",
            "attempt_count",
            "size_bytes",
            "sha256",
        )
        outputs.reject(
            "downloads",
            result.filter("outcome != 'landed'").drop("size_bytes", "sha256"),
        )
    return result


def fetch_cubes(
    spark: SparkSession,
    landing_dir: str,
    url_templates: Mapping[str, str],
    *,
    years: Period = ARCHIVE_YEARS,
    variable: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Download the cubes missing from `landing_dir`, and return each attempt with its `error`, if any.

    `url_templates` maps the "weather" and "snow" families to URLs with a `{year}` placeholder.
    """
    storage.make_folder(spark, landing_dir)
    landing_dir_df = spark.sql(
        "SELECT :path AS path", {"path": f"{storage.qualify_path(spark, landing_dir)}/"}
    )
    existing_files = list_files(spark, landing_dir).selectExpr(
        f"{paths.file_name('path')} AS file_name"
    )
    missing_files = landing.get_expected_files(landing_dir_df, years, variable).join(
        existing_files, "file_name", "anti"
    )
    url_expr = (
        f"replace({recode('family', url_templates)}, '{{year}}', string(year)) AS url"
    )
    return download(
        missing_files.selectExpr(url_expr, "concat(folder, '/', file_name) AS path"),
        connections,
    )


def download_status(
    spark: SparkSession, input_dir: str, *, years: Period = ARCHIVE_YEARS
) -> DataFrame:
    """Report how much of the expected archive has been downloaded, per landing directory and variable."""
    return landing.summarise_arrivals(
        read_input(spark, input_dir, "landed_files"), years
    )


def route_landed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each landed file's path and route it to snow cube conversion, weather cube conversion or neither."""
    return landing.route_files(read_input(spark, input_dir, "landed_files"))
