"""Jobs that process published global series and responses from a climate projection service."""

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import ARCHIVE_YEARS
from snowline.functions import sql_string_list
from snowline.functions.times import to_utc_ntz
from snowline.operators import comparisons
from snowline.operators.timelines import compute_national_series
from snowline.plans.timelines import read_zone_series
from snowline.runtime import materialize
from snowline.sinks.outputs import Outputs
from snowline.sources.anomalies import get_rejected_anomalies, parse_world_anomalies
from snowline.sources.download import fetch_texts
from snowline.sources.inputs import read_documents, read_input

PROJECTION_CSV_COLUMNS = [
    "area",
    "area_code",
    "type",
    "year",
    "min",
    "max",
    "model",
    "obs",
    "scenario",
]


def _read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    return comparisons.parse_responses(
        read_documents(spark, input_dir, "projection_documents")
    )


def _read_projections(spark: SparkSession, input_dir: str) -> DataFrame:
    return comparisons.build_projection_series(
        _read_responses(spark, input_dir), read_input(spark, input_dir, "areas")
    )


def global_anomalies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: int = ARCHIVE_YEARS.first,
) -> DataFrame:
    """Combine global temperature and precipitation anomalies from all editions into one long-format table."""
    files = read_documents(spark, input_dir, "anomaly_files")
    with Outputs(spark, output_dir) as outputs:
        outputs.reject("anomalies", get_rejected_anomalies(files))
        anomalies = materialize(parse_world_anomalies(files, since))
        outputs.csv("global_anomalies", anomalies)
    return anomalies


def national_vs_global(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare national and global anomalies using the same unit and normal period."""
    world_anomalies = parse_world_anomalies(
        read_documents(spark, input_dir, "anomaly_files")
    )
    return comparisons.compare_national_to_world(
        compute_national_series(read_zone_series(spark, input_dir)), world_anomalies
    )


def area_file_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each area's output file key and whether it collides with another area's."""
    return comparisons.count_file_key_collisions(read_input(spark, input_dir, "areas"))


def projection_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each projection request is answered, unreadable, missing or unexpected."""
    return comparisons.get_request_status(
        _read_responses(spark, input_dir), read_input(spark, input_dir, "areas")
    )


def fetch_projections(
    spark: SparkSession, input_dir: str, url_template: str, *, connections: int = 4
) -> DataFrame:
    """Fetch missing or unreadable responses and return them as rows to append to `projection_documents`.

    `url_template` is the service URL, with a `{request}` placeholder for the query string.
    """
    url_expr = (
        f"replace({sql_string_list(url_template)}, '{{request}}', request) AS url"
    )
    pending = projection_requests(spark, input_dir).filter(
        "status IN ('missing', 'unreadable')"
    )
    requests = pending.selectExpr(
        *comparisons.REQUEST_KEY,
        f"{to_utc_ntz('current_timestamp()')} AS fetched_at",
        url_expr,
    )
    return fetch_texts(requests, connections).drop("url")


def scenario_projections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the projected band, model and observed values by metric, scenario and year, as one CSV output per area."""
    responses = materialize(_read_responses(spark, input_dir))
    with Outputs(spark, output_dir) as outputs:
        outputs.reject(
            "projection_documents", comparisons.get_rejected_responses(responses)
        )
        series = materialize(
            comparisons.build_projection_series(
                responses, read_input(spark, input_dir, "areas")
            )
        )
        outputs.csv(
            "projections",
            series,
            by=["file_key"],
            order=["area_id", "type", "scenario", "year"],
            together=["file_key", "area_id"],
            columns=PROJECTION_CSV_COLUMNS,
        )
    return series


def scenario_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the difference between the two emission scenarios at the middle and end of the century."""
    return comparisons.compare_scenarios(_read_projections(spark, input_dir))


def projection_band_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well the projections agree with observations to date."""
    return comparisons.compute_band_agreement(_read_projections(spark, input_dir))
