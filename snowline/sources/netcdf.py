"""Open the data cubes in a NetCDF file for reading one row band and time step at a time.

The classic formats (CDF-1, CDF-2 and CDF-5) consist of a short header followed by plain arrays, and are read
directly by byte offset. NetCDF-4 files are HDF5 containers and need the optional `h5netcdf` package on the executors.
"""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, BinaryIO, NamedTuple

import numpy as np

from snowline.sources.time_axis import decode_times, normalize_time_axis

# Exceptions that indicate a malformed or unsupported file rather than a storage failure.
DECODE_ERRORS = (ValueError, LookupError, TypeError)

_VALUES_PER_BAND = 2**16
# CF calendars that match the Gregorian calendar for modern dates.
_GREGORIAN_CALENDARS = ("standard", "gregorian", "proleptic_gregorian")

# Big-endian dtypes keyed by the type code in the header.
_DTYPES_BY_CODE = dict(
    enumerate(
        ("i1", "S1", ">i2", ">i4", ">f4", ">f8", "u1", ">u2", ">u4", ">i8", ">u8"), 1
    )
)


@dataclass(frozen=True)
class Variable:
    """A NetCDF variable. `read(index, rows)` returns the raw packed values at one index of the first dimension.

    `rows` is a slice of the second dimension. Compressed variables are most efficiently read `chunk_rows` at a time.
    """

    dimensions: tuple[str, ...]
    shape: tuple[int, ...]
    attributes: dict[str, Any]
    read: Callable[..., np.ndarray]
    chunk_rows: int | None = None

    def values(self) -> np.ndarray:
        return np.array([self.read(index) for index in range(self.shape[0])])

    def numbers(self, *names: str) -> list[float]:
        """Return the values of the named attributes as a flat list of floats, skipping absent attributes."""
        return [
            float(value)
            for name in names
            for value in np.ravel(self.attributes.get(name, []))
        ]


@dataclass(frozen=True)
class Cube:
    """A gridded variable with its time, x and y coordinates."""

    data: Variable
    time_offsets: np.ndarray
    time_units: str
    xs: np.ndarray
    ys: np.ndarray
    missing_markers: list[float]

    def packing(self) -> dict[str, float | None]:
        """Return the slab columns needed for unpacking: scale factor, offset and fill value."""
        params = {
            name: self.data.numbers(name) for name in ("scale_factor", "add_offset")
        }
        params["fill_value"] = self.missing_markers
        return {name: values[0] if values else None for name, values in params.items()}

    def bands(self) -> list[slice]:
        """Split the grid into row slices that can each be loaded in a single read."""
        _, num_rows, num_cols = self.data.shape
        rows_per_band = self.data.chunk_rows or max(
            1, _VALUES_PER_BAND // max(num_cols, 1)
        )
        return [
            slice(start, start + rows_per_band)
            for start in range(0, num_rows, rows_per_band)
        ]

    def read(
        self, time_index: int, band: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the x coordinates, y coordinates and raw values (one row per y) for a band and time step.

        A slab supports only one fill value, so all missing-value markers are normalized to the first.
        """
        raw = self.data.read(time_index, band)
        values = raw.astype(float)
        for marker in self.missing_markers:
            values[raw == marker] = self.missing_markers[0]
        if self.data.dimensions[1].lower() == "y":
            return self.xs, self.ys[band], values
        return self.xs[band], self.ys, values.T


def open_cubes(file: BinaryIO) -> dict[str, Cube]:
    """Return the file's cubes by name. Axis names are case-insensitive, and x and y may be in either order.

    Truncated files and files with undecodable times are rejected before any data values are read.
    """
    variables = _open_variables(file)
    cubes = {}
    for name, variable in variables.items():
        axes = {dimension.lower(): dimension for dimension in variable.dimensions}
        if list(axes) in (["time", "y", "x"], ["time", "x", "y"]):
            xs, ys = (variables[axes[axis]].values().astype(float) for axis in "xy")
            markers = variable.numbers("_FillValue", "missing_value")
            cubes[name] = Cube(
                variable, *_read_time_axis(variables[axes["time"]]), xs, ys, markers
            )
    return cubes


def _read_time_axis(time: Variable) -> tuple[np.ndarray, str]:
    calendar = str(time.attributes.get("calendar", _GREGORIAN_CALENDARS[0]))
    if calendar.strip().lower() not in _GREGORIAN_CALENDARS:
        raise ValueError(f"the calendar {calendar!r} is not Gregorian")
    offsets, units = normalize_time_axis(
        time.values(), str(time.attributes.get("units", ""))
    )
    if np.isnat(decode_times(offsets, units)).any():
        raise ValueError(f"times in {units!r} cannot be read")
    return offsets, units


def _open_variables(file: BinaryIO) -> dict[str, Variable]:
    magic = file.read(4)
    if magic in (b"CDF\x01", b"CDF\x02", b"CDF\x05"):
        return _ClassicFile(file, version=magic[3]).variables()
    if magic != b"\x89HDF":
        raise ValueError("not a NetCDF file")
    try:
        import h5netcdf
    except ImportError as error:
        raise ValueError("reading NetCDF-4 needs the h5netcdf package") from error

    def to_variable(h5_var) -> Variable:
        chunk_rows = h5_var.chunks[1] if len(h5_var.chunks or ()) > 1 else None
        return Variable(
            h5_var.dimensions,
            h5_var.shape,
            dict(h5_var.attrs),
            lambda *index: h5_var[index],
            chunk_rows,
        )

    return {
        name: to_variable(h5_var)
        for name, h5_var in h5netcdf.File(file, "r").variables.items()
    }


class _VariableHeader(NamedTuple):
    """Metadata for one variable in a classic-format header. The unlimited dimension has length 0."""

    dimensions: tuple[str, ...]
    shape: tuple[int, ...]
    attributes: dict[str, Any]
    dtype: np.dtype
    start: int

    @property
    def is_interleaved(self) -> bool:
        """Whether the variable uses the unlimited dimension. Such variables are interleaved record by record."""
        return self.shape[:1] == (0,)

    @property
    def slice_bytes(self) -> int:
        return math.prod(self.shape[1:]) * self.dtype.itemsize


class _ClassicFile:
    def __init__(self, file: BinaryIO, version: int):
        self._file = file
        self._count_bytes = 8 if version == 5 else 4
        self._offset_bytes = 4 if version == 1 else 8
        position = file.tell()
        self._size = file.seek(0, io.SEEK_END)
        file.seek(position)

    def variables(self) -> dict[str, Variable]:
        record_count = self._count()
        dimensions = list(self._named_list(self._count).items())
        _file_attributes = self._named_list(self._attribute)
        headers = self._named_list(partial(self._entry, dimensions))

        sizes = [
            header.slice_bytes for header in headers.values() if header.is_interleaved
        ]
        record_bytes = sum(
            size + (-size % 4 if len(sizes) > 1 else 0) for size in sizes
        )

        def to_variable(header: _VariableHeader) -> Variable:
            stride = record_bytes if header.is_interleaved else header.slice_bytes
            shape = tuple(length or record_count for length in header.shape)
            if num_slices := math.prod(shape[:1]):
                self._require(
                    header.start + stride * (num_slices - 1) + header.slice_bytes
                )
            return Variable(
                header.dimensions,
                shape,
                header.attributes,
                partial(self._slice, header, stride),
            )

        return {name: to_variable(header) for name, header in headers.items()}

    def _slice(
        self,
        header: _VariableHeader,
        stride: int,
        index: int,
        rows: slice | None = None,
    ) -> np.ndarray:
        start = header.start + stride * index
        shape = header.shape[1:]
        if rows:
            row_range = range(shape[0])[rows]
            start = start + header.slice_bytes // shape[0] * row_range.start
            shape = (len(row_range), *shape[1:])
        self._file.seek(start)
        return np.frombuffer(
            self._bytes(math.prod(shape) * header.dtype.itemsize), header.dtype
        ).reshape(shape)

    def _require(self, min_size: int) -> None:
        if min_size > self._size:
            raise ValueError("the NetCDF file is cut off")

    def _bytes(self, size: int) -> bytes:
        self._require(self._file.tell() + size)
        return self._file.read(size)

    def _padded(self, size: int) -> bytes:
        return self._bytes(size + -size % 4)[:size]

    def _integer(self, size: int) -> int:
        return int.from_bytes(self._bytes(size), "big")

    def _count(self) -> int:
        return self._integer(self._count_bytes)

    def _dtype(self) -> np.dtype:
        return np.dtype(_DTYPES_BY_CODE[self._integer(4)])

    def _named_list(self, read_item: Callable[[], Any]) -> dict[str, Any]:
        _tag = self._integer(4)
        return {
            self._padded(self._count()).decode(): read_item()
            for _ in range(self._count())
        }

    def _attribute(self) -> str | np.ndarray:
        dtype = self._dtype()
        data = self._padded(self._count() * dtype.itemsize)
        return (
            data.decode(errors="replace").rstrip("\0")
            if dtype.kind == "S"
            else np.frombuffer(data, dtype)
        )

    def _entry(self, dimensions: list[tuple[str, int]]) -> _VariableHeader:
        axes = [dimensions[self._count()] for _ in range(self._count())]
        attributes = self._named_list(self._attribute)
        dtype = self._dtype()
        _size = self._count()
        names = tuple(name for name, _ in axes)
        lengths = tuple(length for _, length in axes)
        return _VariableHeader(
            names, lengths, attributes, dtype, self._integer(self._offset_bytes)
        )
