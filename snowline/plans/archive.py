"""Jobs that build, validate and maintain the yearly archive."""

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import ARCHIVE_YEARS, Period
from snowline.operators import archive
from snowline.operators.archive import ANNUAL_KEY
from snowline.operators.metrics import yearly_metrics
from snowline.runtime import (
    new_temp_path,
    materialize,
    disable_arrow_byte_limit,
    write_and_reread,
)
from snowline.sinks.merge import StoredTable
from snowline.sinks.outputs import Outputs
from snowline.sources.annual_csv import CSV_COLUMNS, annual_lines, read_annual_outputs
from snowline.sources.inputs import select_declared_columns, find_raw_folder, read_input
from snowline.sources.schemas import require_no_violations

LAST_TWO_YEARS = Period(ARCHIVE_YEARS.last - 1, ARCHIVE_YEARS.last)


def read_annual(input_dir: str, outputs: Outputs) -> DataFrame:
    """Read the yearly rows. CSV input is parsed once and persisted for reuse, and malformed lines are rejected."""
    if not (raw_dir := find_raw_folder(outputs.spark, input_dir, "grid_annual")):
        return read_input(outputs.spark, input_dir, "grid_annual")
    lines = write_and_reread(
        annual_lines(outputs.spark, raw_dir), new_temp_path(outputs.spark)
    )
    outputs.reject("annual_lines", lines.filter("NOT is_sound").drop("is_sound"))
    return select_declared_columns(lines.filter("is_sound"), "grid_annual")


def annual_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily readings into five metrics per point and year, overwriting only the input's year partitions."""
    metrics = yearly_metrics(read_input(spark, input_dir, "grid_daily"))
    return Outputs(spark, output_dir).table(
        "annual_metrics", metrics, by=["year"], mode="replace_partitions"
    )


def annual_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    years: Period = LAST_TWO_YEARS,
) -> DataFrame:
    """Recompute `years` and upsert them into the archive, which the first run initialises from the yearly files.

    Returns the full archive, with an `action` column showing whether this run inserted, updated or kept each row.
    """
    history = archive.deduplicate_by_key(read_input(spark, input_dir, "grid_annual"))
    table = StoredTable(
        spark,
        Outputs(spark, output_dir).path("annual_archive.parquet"),
        history.schema,
        "year",
    )
    with disable_arrow_byte_limit(spark):
        table.create_if_absent(history, gathered=True)

    recomputed = yearly_metrics(
        read_input(spark, input_dir, "grid_daily").filter(years.holds_date("time"))
    )
    existing_keys = table.read(years.years).selectExpr(
        *ANNUAL_KEY, "'updated' AS action"
    )
    changes = materialize(
        recomputed.join(existing_keys, ANNUAL_KEY, "left").fillna(
            {"action": "inserted"}
        )
    )
    table.upsert(changes.drop("action"), ANNUAL_KEY)

    merged = table.read()
    in_period = merged.filter(years.holds()).join(
        changes.drop("value"), ANNUAL_KEY, "left"
    )
    outside_period = merged.filter(f"NOT {years.holds()}")
    return in_period.unionByName(outside_period, allowMissingColumns=True).fillna(
        {"action": "kept"}
    )


def annual_csv_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the yearly rows as CSV partitioned by file name, then read them back and return them."""
    with Outputs(spark, output_dir) as outputs:
        outputs.csv("annual_csv", read_annual(input_dir, outputs), by=["file_name"])
    exported = read_annual_outputs(spark, outputs.path("annual_csv"), ["file_name"])
    return exported.selectExpr(
        "file_name", f"{archive.FILE_NAME_YEAR} AS name_year", *CSV_COLUMNS
    )


def annual_file_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count quality issues per yearly file and reject mislabelled rows. With `strict`, fail on undated file names."""
    with Outputs(spark, output_dir) as outputs:
        annual = read_annual(input_dir, outputs)
        if strict:
            require_no_violations(
                archive.find_undated_files(annual),
                "{file_name} has no year at the end of its name",
            )
        outputs.reject("annual_rows", archive.invalid_rows(annual))
        return archive.audit_files(annual)
