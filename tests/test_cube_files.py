"""Tests for binary cube files: NetCDF, Arrow, custom decoders and downloads."""

import io
import json
import math
import sys
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from snowline.climate import Period
from snowline.plans.landing import download_cubes, fetch_cubes
from snowline.sources.cube_files import (
    SLAB_SCHEMA,
    SlabFilter,
    FileSplit,
    decode_netcdf,
    scan_cubes,
)
from snowline.sources.time_axis import normalize_time_axis
from snowline.statements import build_query
from tests.support import assert_rows_equal, collect_records, write_inputs

TYPE_CODES = {"int16": 3, "int32": 4, "float32": 5, "float64": 6}


def build_classic_netcdf(dimensions, variables, version=1, unlimited=None):
    """Encode a classic NetCDF file per the format spec. `variables` maps names to (dimensions, attributes, array)."""

    def encode_int(value, size=8 if version == 5 else 4):
        return value.to_bytes(size, "big")

    def pad(data):
        return data + bytes(-len(data) % 4)

    def encode_array(array):
        return pad(np.asarray(array, array.dtype.newbyteorder(">")).tobytes())

    def encode_string(value):
        return encode_int(len(value.encode())) + pad(value.encode())

    def encode_list(tag, items):
        return (
            encode_int(tag if items else 0, 4)
            + encode_int(len(items))
            + b"".join(encode_string(k) + v for k, v in items.items())
        )

    def encode_attribute(value):
        if isinstance(value, str):
            return encode_int(2, 4) + encode_string(value)
        return (
            encode_int(TYPE_CODES[value.dtype.name], 4)
            + encode_int(value.size)
            + encode_array(value)
        )

    record_vars = [
        name for name, (axes, _, _) in variables.items() if axes[:1] == [unlimited]
    ]
    fixed_blocks = {
        name: encode_array(array)
        for name, (_, _, array) in variables.items()
        if name not in record_vars
    }
    blocks = fixed_blocks | {
        name: encode_array(variables[name][2][0]) for name in record_vars
    }

    def encode_header(offset):
        entries = {}
        for name, block in blocks.items():
            axes, attributes, array = variables[name]
            entries[name] = b"".join(
                map(encode_int, [len(axes), *map(list(dimensions).index, axes)])
            )
            entries[name] += encode_list(
                12, {key: encode_attribute(value) for key, value in attributes.items()}
            )
            entries[name] += encode_int(TYPE_CODES[array.dtype.name], 4) + encode_int(
                len(block)
            )
            entries[name] += encode_int(offset, 4 if version == 1 else 8)
            offset += len(block)
        dim_list = encode_list(
            10,
            {
                name: encode_int(0 if name == unlimited else size)
                for name, size in dimensions.items()
            },
        )
        prefix = b"CDF" + bytes([version]) + encode_int(dimensions.get(unlimited, 0))
        return (
            prefix
            + dim_list
            + encode_list(12, {"title": encode_attribute("snø")})
            + encode_list(11, entries)
        )

    record_blocks = (
        encode_array(variables[name][2][step])
        for step in range(dimensions.get(unlimited, 0))
        for name in record_vars
    )
    return encode_header(len(encode_header(0))) + b"".join(
        [*fixed_blocks.values(), *record_blocks]
    )


XS = [-500.0, 500.0, 1500.0]
YS = [30.0, 20.0, 10.0]
PACKED_DEPTHS = (
    np.where(np.arange(36) % 7 == 0, -9999, np.arange(36) * 3)
    .astype("int16")
    .reshape(4, 3, 3)
)


def build_snow_cube(
    x="x", y="y", transposed=False, about_time=(), depth_attrs=(), **format_options
):
    packing = {
        "_FillValue": np.int16(-9999),
        "scale_factor": np.float32(0.5),
        "add_offset": np.float64(1),
    }
    packing |= depth_attrs
    axes, values = (
        (["time", x, y], PACKED_DEPTHS.swapaxes(1, 2))
        if transposed
        else (["time", y, x], PACKED_DEPTHS)
    )
    variables = {
        "crs": ([], {}, np.int32(0)),
        x: ([x], {}, np.array(XS)),
        y: ([y], {}, np.array(YS, "float32")),
        "time": (
            ["time"],
            {"units": "days since 2018-12-23"} | dict(about_time),
            np.arange(4) + 0.25,
        ),
        "snow_depth": (axes, packing, values),
        "age": (axes, {}, values),
    }
    return build_classic_netcdf({"time": 4, y: 3, x: 3}, variables, **format_options)


def depths(time_steps):
    return [
        (
            datetime(2018, 12, 23 + step, 6),
            XS[column],
            YS[row],
            None if raw == -9999 else raw / 2 + 1,
        )
        for (step, row, column), raw in np.ndenumerate(PACKED_DEPTHS)
        if step in time_steps
    ]


@pytest.mark.parametrize(
    ("offset", "units", "expected"),
    [
        (
            6.0,
            "hours since 1900-1-1 0:0:0.0 +00:00",
            (6, "hours since 1900-01-01 00:00:00"),
        ),
        (
            0.5,
            "days since 1970-01-01T06:00Z",
            (43200, "seconds since 1970-01-01 06:00:00"),
        ),
        (2, "minutes since 1970-01-01", (120, "seconds since 1970-01-01 00:00:00")),
        (
            2,
            "hours since 1970-01-01 00:00 +01:00",
            (2, "hours since 1970-01-01 00:00 +01:00"),
        ),
    ],
)
def test_normalizes_time_axis_formats(offset, units, expected):
    offsets, normalized_units = normalize_time_axis(np.array([offset]), units)
    assert (offsets.item(), normalized_units) == expected


@pytest.mark.parametrize(
    "content", [build_snow_cube()[:-30], b"<html>"], ids=["cut off", "error page"]
)
def test_decode_error_includes_file_name(spark, tmp_path, content):
    # Both files are synthetic and deliberately invalid.
    (tmp_path / "sd_1999.nc").write_bytes(content)
    with pytest.raises(PythonException, match="Cannot decode .*sd_1999.nc"):
        scan_cubes(spark, str(tmp_path)).count()


def test_decoder_applies_slab_filter():
    christmas_eve_filter = SlabFilter(["snow_depth"], calendar_day=(12, 24))
    (batch,) = decode_netcdf(
        io.BytesIO(build_snow_cube()),
        FileSplit("sd_2018.nc", 0, 1),
        christmas_eve_filter,
    )
    assert batch["raw"].to_pylist() == PACKED_DEPTHS[1].tolist()


def test_netcdf4_requires_h5netcdf_and_splits_on_chunk_boundaries(monkeypatch):
    class FakeVariable:
        """Test double for an h5netcdf variable."""

        def __init__(self, values, *dimensions, chunks=None, **attrs):
            self.values = np.array(values)
            self.dimensions = dimensions
            self.chunks = chunks
            self.attrs = attrs
            self.shape = self.values.shape

        def __getitem__(self, index):
            return self.values[index]

    def decode():
        return list(
            decode_netcdf(
                io.BytesIO(b"\x89HDF"), FileSplit("sd_2018.nc", 1, 2), SlabFilter()
            )
        )

    monkeypatch.setitem(sys.modules, "h5netcdf", None)
    with pytest.raises(ValueError, match="needs the h5netcdf package"):
        decode()

    variables = {
        "X": FakeVariable(XS, "X"),
        "Y": FakeVariable(YS, "Y"),
        "tg": FakeVariable(PACKED_DEPTHS, "time", "Y", "X", chunks=(1, 2, 3)),
    }
    fake_file = SimpleNamespace(
        variables=variables
        | {"time": FakeVariable(range(4), "time", units="days since 2018-01-01")}
    )
    monkeypatch.setitem(
        sys.modules, "h5netcdf", SimpleNamespace(File=lambda *_: fake_file)
    )
    assert [batch["raw"].to_pylist() for batch in decode()] == PACKED_DEPTHS[
        :, 2:
    ].tolist()


# Synthetic, deliberately invalid cubes, keyed by the expected error message.
INVALID_CUBES = {
    "the NetCDF file is cut off": build_snow_cube(unlimited="time")[:-30],
    "not a NetCDF file": b"<html>",
    "the calendar '360_day' is not Gregorian": build_snow_cube(
        about_time={"calendar": "360_day"}
    ),
    "times in 'steps' cannot be read": build_snow_cube(about_time={"units": "steps"}),
}


def test_download_writes_only_complete_transfers_and_is_idempotent(spark, tmp_path):
    # Synthetic transfers: the first is truncated, and the ".." folder attempts path traversal.
    transfers = [
        ("rå", "sd_1958.nc", n, 200, 4, None, payload)
        for n, payload in enumerate([b"sn", b"snow", b"next"], 1)
    ]
    transfers += [
        ("rå", "sd_1959.nc", 1, 404, None, None, b"gone"),
        ("..", "sd_1958.nc", 1, 200, None, None, b"up"),
    ]
    listings = [
        (f"{folder}/sd_1960.nc", 1, datetime(2024, 1, 1)) for folder in ("rå", "..")
    ]
    input_dir = write_inputs(
        tmp_path / "in", landed_files=listings, mirror_transfers=transfers
    )
    output_dir = tmp_path / "out"

    def run_download() -> dict:
        result_df = download_cubes(
            spark, input_dir, str(output_dir), years=Period(1958, 1960), variable="sd"
        )
        expected = [
            ("rå", "landed", 2),
            ("rå", "failed", 1),
            ("..", "landed", 1),
            ("..", "unavailable", 0),
        ]
        assert_rows_equal(
            result_df.select("folder", "outcome", "attempt_count"), expected
        )
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("sd_*")}

    assert (mtimes := run_download()) == run_download()
    assert {file.read_bytes() for file in mtimes if output_dir in file.parents} == {
        b"snow",
        b"up",
    } and len(mtimes) == 2


def test_scan_applies_filter_when_decoder_ignores_it(spark, tmp_path):
    def decode_json(file, split, _):
        slab = {
            "path": split.path,
            "time_units": "days since 2000-01-01",
            "y": 0,
            "xs": [1],
            "raw": [math.pi],
        }
        yield pa.RecordBatch.from_pylist(
            [slab | entry for entry in json.load(file)], SLAB_SCHEMA
        )

    entries = [
        {"variable": name, "time_offset": offset}
        for name in ("tg", "rr")
        for offset in (0, 1)
    ]
    (tmp_path / "cube.json").write_text(json.dumps(entries))
    slabs_df = scan_cubes(
        spark,
        str(tmp_path),
        decode_json,
        SlabFilter(["rr"], start=datetime(2000, 1, 2)),
        files="true",
    )
    assert_rows_equal(slabs_df.select("variable", "time_offset"), [("rr", 1)])


def test_fetches_only_missing_files(spark, tmp_path):
    mirror_dir = tmp_path / "mirror"
    landing_dir = tmp_path / "landing"
    mirror_dir.mkdir()
    for name in ("weather1957", "snow1958"):
        (mirror_dir / name).write_text(name)
    urls = {
        family: f"{mirror_dir.as_uri()}/{family}{{year}}"
        for family in ("weather", "snow")
    }

    def run_fetch():
        rows = collect_records(
            fetch_cubes(
                spark, str(landing_dir), urls, years=Period(1957, 1958), connections=2
            )
        )
        return {row["path"].rsplit("/", 1)[1]: row["error"] is None for row in rows}

    assert run_fetch() == {
        "grid2020_1957.nc": True,
        "grid2020_1958.nc": False,
        "sd_1958.nc": True,
    }
    (mirror_dir / "weather1958").write_text("late")
    assert run_fetch() == {"grid2020_1958.nc": True}
    assert run_fetch() == {}
    assert sorted(file.read_text() for file in landing_dir.glob("[gs]*")) == [
        "late",
        "snow1958",
        "weather1957",
    ]
