"""Scan binary cube files across the cluster into slabs: one row per variable, time step and grid row.

Tasks receive paths, not contents. A large file is divided into splits that different tasks read by seeking, and
decoders yield one small chunk at a time, so neither a task nor a batch ever holds a whole cube.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import product
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snowline.functions import sql_string_list
from snowline.functions.packing import decode_time
from snowline.runtime import get_task_count
from snowline.sources import netcdf
from snowline.sources.files import list_files
from snowline.sources.schemas import TABLES, to_ddl
from snowline.sources.time_axis import decode_times
from snowline.storage import resolve_arrow_path

IS_NETCDF = "endswith(path, '.nc')"
SPLIT_BYTES = 64 * 2**20
STEP_SCHEMA = "path string, variable string, time_offset bigint, time_units string, problem string"

_SPLITS_PER_TASK = 4
_BUFFER_BYTES = 2**16
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
}
SLAB_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[sql_type]) for name, sql_type in TABLES["grid_slabs"].items()
)


@dataclass(frozen=True)
class SlabFilter:
    """Filter slabs by variable, inclusive time range and (month, day) of every year. Matches all slabs by default."""

    variables: Sequence[str] | None = None
    start: datetime = datetime.min
    end: datetime = datetime.max
    calendar_day: tuple[int, int] | None = None

    @property
    def condition(self) -> str:
        """The filter as a SQL predicate over slabs."""
        time_expr, predicates = decode_time(), ["true"]
        if self.variables is not None:
            predicates.append(
                f"variable IN ({sql_string_list(*self.variables) or 'NULL'})"
            )
        if (self.start, self.end) != (datetime.min, datetime.max):
            predicates.append(
                f"{time_expr} BETWEEN TIMESTAMP_NTZ '{self.start}' AND TIMESTAMP_NTZ '{self.end}'"
            )
        if self.calendar_day:
            month, day = self.calendar_day
            predicates.append(
                f"month({time_expr}) = {month:d} AND day({time_expr}) = {day:d}"
            )
        return " AND ".join(predicates)

    def wants_variable(self, name: str) -> bool:
        return self.variables is None or name in self.variables

    def wanted_steps(self, times: np.ndarray) -> list[int]:
        """Return the indices of the time steps that may satisfy `condition`."""
        return [
            step
            for step, time in enumerate(times.tolist())
            if not isinstance(time, datetime) or self._has(time)
        ]

    def _has(self, time: datetime) -> bool:
        return self.start <= time <= self.end and self.calendar_day in (
            None,
            (time.month, time.day),
        )


@dataclass(frozen=True)
class FileSplit:
    """A part of a file that is read by a single task."""

    path: str
    number: int
    count: int

    def of[T](self, chunks: Sequence[T]) -> Sequence[T]:
        """Return the contiguous slice of a file's chunks assigned to this split."""
        return chunks[
            len(chunks)
            * self.number
            // self.count : len(chunks)
            * (self.number + 1)
            // self.count
        ]


# A decoder yields exactly its split of a file, as batches of SLAB_SCHEMA. It may push down the filter to read less;
# the scan applies the filter regardless.
Decoder = Callable[[BinaryIO, FileSplit, SlabFilter], Iterable[pa.RecordBatch]]


def decode_arrow(
    file: BinaryIO, share: FileSplit, _: SlabFilter
) -> Iterator[pa.RecordBatch]:
    """Read slabs from an Arrow IPC file, preserving their original path, packing and duplicates."""
    reader = pa.ipc.open_file(file)
    return map(reader.get_batch, share.of(range(reader.num_record_batches)))


def decode_netcdf(
    file: BinaryIO, share: FileSplit, selection: SlabFilter, strict: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield slabs of every NetCDF variable with time and two spatial axes. Skip an unreadable file unless `strict`.

    A split covers a few bands of the grid across all time steps, so that its task can aggregate whole years.
    """
    try:
        cubes = netcdf.open_cubes(file)
    except netcdf.DECODE_ERRORS:
        if strict:
            raise
        return
    for name, cube in cubes.items():
        if not selection.wants_variable(name):
            continue
        steps = selection.wanted_steps(decode_times(cube.time_offsets, cube.time_units))
        metadata = {
            "path": share.path,
            "variable": name,
            "time_units": cube.time_units,
        } | cube.packing()
        for band, step in share.of(list(product(cube.bands(), steps))):
            yield _grid_to_slabs(
                metadata | {"time_offset": cube.time_offsets[step]},
                *cube.read(step, band),
            )


def _grid_to_slabs(
    metadata: dict[str, object], xs: np.ndarray, ys: np.ndarray, grid: np.ndarray
) -> pa.RecordBatch:
    row_offsets = np.arange(len(ys) + 1, dtype=np.int32) * len(xs)
    columns = {name: [value] * len(ys) for name, value in metadata.items()}
    columns["xs"] = pa.ListArray.from_arrays(row_offsets, np.tile(xs, len(ys)))
    columns["raw"] = pa.ListArray.from_arrays(row_offsets, grid.ravel())
    return pa.record_batch(columns | {"y": ys}, SLAB_SCHEMA)


def decode_netcdf_steps(
    file: BinaryIO, share: FileSplit, _: SlabFilter
) -> Iterator[pa.RecordBatch]:
    """Yield STEP_SCHEMA rows: one per variable and time step, plus one with only the path and its `problem`, if any."""
    try:
        cubes, error_message = netcdf.open_cubes(file), None
    except netcdf.DECODE_ERRORS as error:
        cubes, error_message = {}, (
            str(error)
            if isinstance(error, ValueError)
            else "the NetCDF header is damaged"
        )
    steps = [
        (name, offset, cube.time_units, None)
        for name, cube in cubes.items()
        for offset in cube.time_offsets
    ]
    rows = [(share.path, *step) for step in [*steps, (None, None, None, error_message)]]
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, STEP_SCHEMA.split(","))
    )
    yield pa.record_batch(list(zip(*rows)), schema)


def scan_cubes(
    spark: SparkSession,
    folder: str,
    decoder: Decoder = decode_netcdf,
    selection: SlabFilter = SlabFilter(),
    *,
    files: str = IS_NETCDF,
    share_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the slabs matching `selection` from the files under `folder` whose `path` satisfies the `files` predicate."""
    splits = plan_file_splits(spark, folder, files, share_bytes)
    slabs = splits.mapInArrow(
        partial(decode_shares, decoder, selection), to_ddl(TABLES["grid_slabs"])
    )
    return slabs.filter(selection.condition)


def plan_file_splits(
    spark: SparkSession, folder: str, files: str, share_bytes: int | None = SPLIT_BYTES
) -> DataFrame:
    """Return one row per split of each matching file, or per whole file. Each task gets few, so retries are cheap."""
    split_count = f"size_bytes div {share_bytes:d} + 1" if share_bytes else "1"
    matched_files = (
        list_files(spark, folder)
        .filter(files)
        .selectExpr("path", f"{split_count} AS count")
    )
    num_tasks = max(
        get_task_count(spark),
        (matched_files.selectExpr("sum(count)").first()[0] or 0) // _SPLITS_PER_TASK,
    )
    return matched_files.selectExpr(
        "*", "explode(sequence(0, count - 1)) AS number"
    ).repartition(num_tasks)


def decode_shares(
    decoder: Decoder, selection: SlabFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode batches from `plan_file_splits` into batches of slabs. A split may include its file's `content` inline."""
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        try:
            with (
                io.BytesIO(row.pop("content"))
                if "content" in row
                else _open_buffered(row["path"])
            ) as file:
                yield from decoder(file, FileSplit(**row), selection)
        except netcdf.DECODE_ERRORS as error:
            raise ValueError(f"Cannot decode {row['path']}: {error!r}") from error


def _open_buffered(path: str) -> BinaryIO:
    """Open a file with buffering, so the many small header and axis reads do not each become an object store request."""
    file_system, location = resolve_arrow_path(path)
    return io.BufferedReader(file_system.open_input_file(location), _BUFFER_BYTES)
