"""Keyed operations on long, narrow tables in which most keys have only one or a few rows.

Partial aggregation does not reduce such tables and only causes spills. Shuffling their rows individually also takes
about ten times their stored size. Rows are therefore shuffled as compressed Parquet blobs, across enough partitions
to keep each one small.

The first of the `keys` must be a date, month or year, which bounds its cardinality. Each partition holds a contiguous
range of its values, so results can be written partitioned by date without another shuffle. For best performance,
compute results within `runtime.disable_arrow_byte_limit`.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 2**20

_MIN_ROWS_PER_TASK = 2**12
_ROWS_PER_BUFFER = 2**18
_ROWS_PER_BATCH = 2**15

_TableTransform = Callable[[pa.Table], pa.Table]


def one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    greatest: bool = False,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the least or `greatest` row by the SQL expressions in `order`.

    Null sorts lowest, followed by NaN.
    """
    sort_columns = [
        expr if expr in rows.columns else f"order_{index}"
        for index, expr in enumerate(order)
    ]
    sort_exprs = (
        f"{expr} AS {name}" for expr, name in zip(order, sort_columns) if expr != name
    )

    def deduplicate(table: pa.Table) -> pa.Table:
        indices, is_first = _sort_and_mark_groups(table, keys, sort_columns, greatest)
        return table.take(indices[is_first])

    return _apply_by_key(
        rows.selectExpr("*", *sort_exprs),
        keys,
        deduplicate,
        rows.columns,
        combine=deduplicate,
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with `lookup`, which must have one row per key and may be too large to broadcast."""
    lookup_columns = [name for name in lookup.columns if name not in keys]
    valid_lookup = lookup.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    combined = rows.selectExpr("*", "true AS asks").unionByName(
        valid_lookup, allowMissingColumns=True
    )

    def join_partition(table: pa.Table) -> pa.Table:
        # Each key's lookup row sorts first. An unmatched key starts with a left row, whose lookup columns are null.
        indices, is_first = _sort_and_mark_groups(table, keys, ["asks"], greatest=False)
        first_indices = indices[is_first][np.cumsum(is_first) - 1]
        joined = pa.table(
            {
                name: table[name].take(
                    first_indices if name in lookup_columns else indices
                )
                for name in table.column_names
            }
        )
        return joined.filter(joined["asks"])

    return _apply_by_key(
        combined, keys, join_partition, [*rows.columns, *lookup_columns]
    )


def serialize_groups(table: pa.Table, column: str) -> pa.RecordBatch:
    """Return one row per value of `column`, with that group's rows serialized as Parquet in `pack`."""
    table = table.sort_by(column)
    runs = pc.run_end_encode(table[column].combine_chunks())
    run_ends = runs.run_ends.to_pylist()
    blobs = [
        _serialize_table(table[start:end])
        for start, end in zip([0, *run_ends], run_ends)
    ]
    return pa.record_batch({column: runs.values, "pack": pa.array(blobs, pa.binary())})


def unpack(pack: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(pack.as_buffer())).read(use_threads=False)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", write_statistics=False)
    return sink.getvalue().to_pybytes()


def _apply_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: _TableTransform,
    columns: Sequence[str],
    combine: _TableTransform = lambda table: table,
) -> DataFrame:
    """Partition by `keys`, apply `transform` to each partition and select `columns`.

    `combine` is an optional map-side combiner that may reduce any subset of rows before the shuffle.
    """

    def combine_and_serialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            yield serialize_groups(combine(table), "task")

    def deserialize_and_transform(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if blobs := [blob for batch in batches for blob in batch["pack"]]:
            table = pa.concat_tables(map(unpack, blobs)).combine_chunks()
            yield from transform(table).select(columns).to_batches(_ROWS_PER_BATCH)

    with_partition_ids, num_partitions = _assign_partitions(rows, keys)
    shuffled = with_partition_ids.mapInArrow(
        combine_and_serialize, "task int, pack binary"
    ).repartitionById(num_partitions, "task")
    return shuffled.mapInArrow(
        deserialize_and_transform, rows.select(*columns).schema.toNullable()
    )


def _assign_partitions(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with their key's partition id in `task`, and the number of partitions.

    Small periods share a partition, while large periods are split across several.
    """
    spark, period_column = rows.sparkSession, keys[0]
    periods = (
        rows.groupBy(F.col(period_column).alias("period"))
        .agg(F.count("*").alias("period_rows"))
        .toArrow()
    )
    periods = periods.sort_by("period")
    row_counts = periods["period_rows"].to_numpy()
    total_rows = max(int(row_counts.sum()), 1)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(math.ceil(total_rows / ROWS_PER_TASK), min_partitions)

    offsets = spark.createDataFrame(
        periods.append_column(
            "rows_before", pa.array(np.cumsum(row_counts) - row_counts)
        )
    )
    position = (
        f"coalesce(rows_before + pmod(xxhash64({', '.join(keys)}), period_rows), 0)"
    )
    # Normalise negative zero to zero in keys, matching Spark's own grouping.
    columns = (
        f"{name} + 0D AS {name}" if name in keys and dtype == "double" else name
        for name, dtype in rows.dtypes
    )
    with_offsets = rows.join(
        F.broadcast(offsets), F.expr(f"{period_column} <=> period"), "left"
    )
    return (
        with_offsets.selectExpr(
            *columns,
            f"int({position} div {math.ceil(total_rows / num_partitions)}) AS task",
        ),
        num_partitions,
    )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _ROWS_PER_BUFFER:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _sort_and_mark_groups(
    table: pa.Table, keys: Sequence[str], order: Sequence[str], greatest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by `keys` and `order`, and a mask over them marking each key's first row."""
    direction, null_placement = (
        ("descending", "at_end") if greatest else ("ascending", "at_start")
    )
    sort_keys = [
        *((key, "ascending") for key in keys),
        *((name, direction) for name in order),
    ]
    indices = pc.sort_indices(
        table, sort_keys, null_placement=null_placement
    ).to_numpy()
    is_first = np.arange(len(indices)) == 0
    for column in table.select(keys).take(indices).columns:
        current, previous = column[1:], column[:-1]
        is_equal = pc.equal(current, previous)
        if pa.types.is_floating(column.type):
            is_equal = pc.or_(is_equal, pc.and_(current.is_nan(), previous.is_nan()))
        is_first[1:] |= ~pc.coalesce(
            is_equal, pc.and_(current.is_null(), previous.is_null())
        ).to_numpy()
    return indices, is_first
