"""Append-only tables for state that grows as large as the stream itself.

A state store would have to retain and checkpoint every key indefinitely. These logs store history as compressed
files that are never rewritten.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from snowline import storage
from snowline.functions.times import year_month
from snowline.runtime import limit_listing_parallelism
from snowline.sinks.tables import write_table


@dataclass(frozen=True)
class _ParquetLog:
    spark: SparkSession
    path: str
    schema: str

    @classmethod
    def like(cls, df: DataFrame, path: str) -> Self:
        """Create a log with the schema of `df`. Reads also return the batch ID in a `batch` column."""
        storage.make_folder(df.sparkSession, path)
        return cls(
            df.sparkSession, path, f"{df.schema.toNullable().toDDL()}, batch long"
        )


class BatchLog(_ParquetLog):
    """A Parquet log partitioned by batch ID. A replayed batch overwrites its own partition."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_table(df.hint("rebalance"), f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class DailyLog(_ParquetLog):
    """A Parquet log partitioned by the month of `time`, so that a date lookup scans only one partition.

    A replayed batch appends its rows again, so readers must deduplicate.
    """

    def write(self, df: DataFrame, batch_id: int, *, gathered: bool = False) -> None:
        """Append a batch. See `write_table` for `gathered`."""
        log_df = df.selectExpr(
            "*", f"{batch_id:d}L AS batch", f"{year_month('time')} AS month"
        )
        num_months = (
            0 if gathered else log_df.selectExpr("size(collect_set(month))").first()[0]
        )
        write_table(log_df, self.path, ["month"], "append", num_months, gathered)

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read all logged rows for the dates in `df`. Distinct dates are few enough to collect to the driver."""
        dates, months = df.selectExpr(
            "collect_set(time)", f"collect_set(string({year_month('time')}))"
        ).first()
        partition_dirs = storage.find(
            self.spark, self.path, f"month={{{','.join(months)}}}"
        )
        literals = ", ".join(f"DATE '{date}'" for date in dates)
        with limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(self.schema)
                .parquet(*partition_dirs)
                .filter(f"time IN ({literals or 'NULL'})")
            )
