"""Manage writes to a job's output directory."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from snowline.runtime import new_temp_path
from snowline.sinks.geojson import Layer, write_layer
from snowline.sinks.tables import Mode, write_csv, write_table

_CONCURRENT_WRITES = 8


class Outputs:
    """Writes named outputs under `folder`, which defaults to a new path in the shared directory.

    Reusing a name overwrites only that output. Outputs that no later step of the block reads are written
    concurrently, so that small writes do not leave the cluster idle. Exiting the `with` block waits for all
    writes and raises the first failure.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_temp_path(spark)
        self._pool = ThreadPoolExecutor(_CONCURRENT_WRITES)
        self._pending: list[Future] = []

    def __enter__(self) -> "Outputs":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            self.wait()

    def wait(self) -> None:
        """Block until all pending writes complete."""
        while self._pending:
            self._pending.pop(0).result()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, rows: DataFrame, by: Sequence[str] = (), mode: Mode = "replace"
    ) -> DataFrame:
        """Write a Parquet table synchronously with `write_table`, then read back and return the full table."""
        path = self.path(f"{name}.parquet")
        write_table(rows, path, by, mode)
        return (
            self.spark.read.schema(rows.schema).parquet(path).selectExpr(*rows.columns)
        )

    def csv(self, name: str, rows: DataFrame, **layout: Sequence[str]) -> None:
        """Write CSV asynchronously. See `write_csv` for the `layout` options."""
        self._start(partial(write_csv, rows, self.path(name), **layout))

    def geojson(self, name: str, layer: Layer) -> None:
        self._start(partial(write_layer, layer, self.path(name)))

    def reject(self, name: str, rows: DataFrame) -> None:
        """Quarantine rejected input rows in a Parquet table under `rejected`."""
        self._start(
            partial(
                write_table,
                rows.hint("rebalance"),
                self.path(f"rejected/{name}.parquet"),
            )
        )

    def _start(self, write_fn: Callable[[], None]) -> None:
        self._pending.append(
            self._pool.submit(inheritable_thread_target(self.spark)(write_fn))
        )
