"""Spark session setup, the shared working directory, and materialization helpers that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline import storage

BROADCAST_LIMIT_BYTES = 64 * 2**20

_STATE_STORE = "spark.sql.streaming.stateStore"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the grid size, so keep it off-heap.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run dozens of stages, many of them short, so per-stage overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. None of its settings affect job results."""
    builder = SparkSession.builder.appName("snowline").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which all executors can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="snowline-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table at `path` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a temporary table in the shared directory, deleted on exit.

    Unlike a checkpoint, the table is columnar and gives Spark accurate size statistics, so estimation errors do not
    compound in a loop. Materialize any result that must outlive the context.
    """
    with storage.work_folder(spark, get_shared_folder(spark)) as temp_dir:
        yield lambda rows: write_and_reread(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def row_size_expr(rows: DataFrame) -> str:
    """Return a SQL expression estimating a row's size in a hash table, including strings but not nested data."""
    string_size_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, sql_type in rows.dtypes
        if sql_type == "string"
    )
    return " + ".join([f"{48 + 8 * len(rows.columns)}L", *string_size_exprs])


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `rows`. Spark's size estimate ignores data added by an explode or within a task."""
    return rows.hint("shuffle_merge")


def broadcast_within_limit(rows: DataFrame, measured_bytes: int) -> DataFrame:
    return (
        F.broadcast(rows)
        if measured_bytes <= BROADCAST_LIMIT_BYTES
        else force_shuffle_join(rows)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it only if its measured size is within the limit.

    Choosing to broadcast before the join starts avoids shuffling the large side. Above the limit, this falls back to
    a shuffle join, where adaptive query execution handles skewed keys. `rows` must have no array or map columns.
    """
    rows = materialize(rows)
    return broadcast_within_limit(
        rows, rows.selectExpr(f"coalesce(sum({row_size_expr(rows)}), 0)").first()[0]
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that is expensive relative to its input size."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a performance-only setting. If contexts overlap, the one that changed it restores it."""
    previous_value = spark.conf.get(key)
    if is_changed := previous_value != str(value):
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_changed:
            spark.conf.set(key, previous_value)


def disable_arrow_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only. Otherwise Spark recomputes the batch size after every row."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing at two tasks per core. Otherwise Spark starts one task per subdirectory."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return _override_conf(
        spark,
        key,
        min(int(spark.conf.get(key)), 2 * spark.sparkContext.defaultParallelism),
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in this context finishes. Otherwise Spark waits for garbage collection."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
