"""Crash-safe upserts into a plain partitioned Parquet table."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snowline import storage
from snowline.functions import exprs
from snowline.runtime import (
    broadcast_within_limit,
    limit_listing_parallelism,
    materialize,
    row_size_expr,
)
from snowline.sinks.tables import write_table

# Deduplicates to one row per key, clustered by partition. Rows with a unique key pass through unchanged.
Resolver = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table partitioned by the integer column `partition`.

    A merge rewrites only the affected partitions. Overwriting a directory is not atomic, so the new data is first
    staged in a write-ahead journal next to the table. If the job is interrupted, the next read or merge completes
    the overwrite by replaying the journal.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Returns an empty DataFrame if the table does not exist."""
        self._recover()
        if partitions is not None:
            return self._scan(self._folders(partitions))
        return self._scan([self.path] if storage.exists(self.spark, self.path) else [])

    def create_if_absent(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Run the initial load if the table does not exist or a previous initial load was interrupted.

        See `write_table` for `gathered`.
        """
        start_marker, finish_marker = (
            f"{self._journal}/load.{stage}" for stage in ("begun", "finished")
        )
        was_interrupted = storage.exists(
            self.spark, start_marker
        ) and not storage.exists(self.spark, finish_marker)
        if was_interrupted or not storage.exists(self.spark, self.path):
            storage.touch(self.spark, start_marker)
            write_table(df, self.path, [self.partition], gathered=gathered)
            storage.touch(self.spark, finish_marker)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], resolve: Resolver | None = None
    ) -> None:
        """Upsert `changes` by `keys`, which must determine the partition.

        Incoming rows replace existing rows with the same keys, unless `resolve` is given to resolve conflicts.
        The resolver must be idempotent so that an interrupted merge is safe to retry with the same changes.
        """
        changes = materialize(changes)
        bytes_by_partition = dict(
            changes.groupBy(self.partition)
            .agg(*exprs(f"sum({row_size_expr(changes)})"))
            .collect()
        )
        if not bytes_by_partition:
            return
        self._recover()
        partition_dirs = self._folders(bytes_by_partition)
        existing = self._scan(partition_dirs)
        if gathered := resolve is not None:
            merged = resolve(existing.unionByName(changes))
        else:
            changed_keys = broadcast_within_limit(
                changes.select(*keys), sum(bytes_by_partition.values())
            )
            merged = existing.join(changed_keys, list(keys), "anti").unionByName(
                changes
            )
        if partition_dirs:
            self._replace_through_journal(merged, len(bytes_by_partition), gathered)
        else:
            self._replace(merged, len(bytes_by_partition), gathered)

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal"

    def _folders(self, partitions: Iterable[int]) -> list[str]:
        return storage.find(
            self.spark,
            self.path,
            f"{self.partition}={{{','.join(map(str, partitions))}}}",
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        with limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.selectExpr(*self.schema.names)

    def _replace(self, df: DataFrame, partition_count: int, gathered: bool) -> None:
        write_table(
            df,
            self.path,
            [self.partition],
            "replace_partitions",
            partition_count,
            gathered,
        )

    def _replace_through_journal(
        self, df: DataFrame, partition_count: int, gathered: bool
    ) -> None:
        # Staged data is deleted before the entry's _APPLIED marker, so partially deleted data is never replayed.
        with storage.work_folder(
            self.spark, self._journal
        ) as entry_dir, storage.work_folder(self.spark, entry_dir) as staging_dir:
            write_table(df, staging_dir, mode="append")
            storage.touch(self.spark, f"{staging_dir}/_READY")
            self._apply(staging_dir, partition_count, gathered)

    def _apply(
        self, staging_dir: str, partition_count: int = 0, gathered: bool = False
    ) -> None:
        marker = f"{dirname(staging_dir)}/_APPLIED"
        if not storage.exists(self.spark, marker):
            self._replace(
                self.spark.read.schema(self.schema).parquet(staging_dir),
                partition_count,
                gathered,
            )
            storage.touch(self.spark, marker)

    def _recover(self) -> None:
        for marker in storage.find(self.spark, self._journal, "*/*/_READY"):
            self._apply(dirname(marker))
