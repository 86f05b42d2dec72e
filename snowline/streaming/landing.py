"""Streaming jobs over landing directory listings."""

from pyspark.sql import DataFrame, SparkSession

from snowline.operators import landing
from snowline.operators.groups import first_per_group
from snowline.streaming.feed import Feed, StreamJob
from snowline.streaming.log import BatchLog


def stream_conversion_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed()
) -> DataFrame:
    """Append conversion tasks for each new cube file to a queue table, deduplicating repeated listings."""
    job = StreamJob(spark, "conversion_queue", output_dir)
    tasks = landing.build_conversion_tasks(job.open(input_dir, "landed_files", feed))
    job.drain(tasks.writeStream.format("parquet").option("path", job.table_path))
    return spark.read.schema(tasks.schema).parquet(job.table_path)


def stream_complete_years(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed()
) -> DataFrame:
    """Track the years for which all cubes have landed in a directory. Incomplete years remain in the state store.

    Each batch appends only the years it updated. For each folder and year, the row with the latest `batch` is returned.
    """
    job = StreamJob(spark, "ready_years", output_dir)
    years = landing.get_complete_years(job.open(input_dir, "landed_files", feed))
    log = BatchLog.like(years, job.table_path)
    job.for_each_batch(years, log.write)
    return first_per_group(
        log.read(),
        ["folder", "year"],
        ["-batch"],
        ["weather_at", "snow_at", "ready_at"],
    )
