"""File sources, checkpoints and output tables for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from snowline import storage
from snowline.sinks.merge import StoredTable
from snowline.sinks.outputs import Outputs
from snowline.sources.inputs import select_declared_columns, table_path
from snowline.sources.schemas import TABLES, to_ddl


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files from `folder`, up to `files_per_batch` per micro-batch.

    If `folder` is unset, it reads the job's input table, which may be partitioned and may gain files between runs.
    """

    folder: str | None = None
    files_per_batch: int = 1000


class StreamJob:
    """A named streaming job over one input, with its checkpoint and tables in the output directory."""

    def __init__(self, spark: SparkSession, name: str, output_dir: str | None):
        self.spark = spark
        self.name = name
        self.outputs = Outputs(spark, output_dir)
        self.table_path = table_path(self.outputs.folder, name)

    def state_path(self, name: str) -> str:
        return self.outputs.path(f"streams/{self.name}/{name}")

    def open(self, input_dir: str, table: str, source: Feed) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", source.files_per_batch
        )
        if source.folder:
            return reader.schema(to_ddl(TABLES[table])).parquet(source.folder)
        path = table_path(input_dir, table)
        # Spark's file stream source requires a directory or a glob, so use a glob for a single-file table.
        load_path = (
            f"{path[:-1]}[{path[-1]}]" if storage.is_file(self.spark, path) else path
        )
        return select_declared_columns(
            reader.schema(self.spark.read.parquet(path).schema).parquet(load_path),
            table,
        )

    def table(self, template_df: DataFrame, partition_col: str) -> StoredTable:
        """Return the job's output table, using the schema of `template_df`."""
        return StoredTable(
            self.spark, self.table_path, template_df.schema, partition_col
        )

    def drain(self, writer: DataStreamWriter) -> None:
        """Run the query until all currently available files have been processed."""
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=self.state_path("checkpoint")
        )
        query.awaitTermination()

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        self.drain(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def keep_current(
        self, aggregated: DataFrame, keys: Sequence[str], partition_col: str
    ) -> DataFrame:
        """Upsert each batch's updated rows from a streaming aggregation and return the output table."""
        table = self.table(aggregated, partition_col)
        self.for_each_batch(
            aggregated, lambda batch_df, _: table.upsert(batch_df, keys)
        )
        return table.read()
