"""Helpers for building small tables and comparing results."""

import csv
import json
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snowline.functions.geometry import GEOMETRY_TYPE
from snowline.sources.schemas import TABLES, to_ddl

NAN, INF = math.nan, math.inf


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(to_ddl(TABLES[schema]) if schema in TABLES else schema)


def _rows_to_arrow(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples. `schema` is a DDL string or the name of an input table."""
    return _rows_to_arrow(to_arrow_schema(_parse_schema(schema)), rows)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), _parse_schema(schema))


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def geom(*polygons: Sequence[Sequence[tuple]], srid: int | None = 25833) -> dict:
    """Build a geometry from polygons, each a list of rings of (x, y) vertices."""
    return {
        "polygons": [
            [[{"x": x, "y": y} for x, y in ring] for ring in rings]
            for rings in polygons
        ],
        "srid": srid,
    }


def layer(
    spark: SparkSession, shapes: Iterable[Sequence], id_col: str = "id"
) -> DataFrame:
    """Create a geometry DataFrame with one row per shape (a list of polygons) and IDs starting at 0."""
    return create_df(
        spark,
        f"{id_col} long, geom {GEOMETRY_TYPE}",
        [(i, geom(*shape)) for i, shape in enumerate(shapes)],
    )


def extract_polygons(geometry: dict) -> list[list[list[tuple]]]:
    return [
        [[(v["x"], v["y"]) for v in ring] for ring in rings]
        for rings in geometry["polygons"]
    ]


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_csv_output(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all CSV part files and their data rows in order."""
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(folder.glob("part-*.csv"))
    ]
    (header,) = {tuple(part[0]) for part in parts}
    return list(header), [row for part in parts for row in part[1:]]


def read_feature_collections(folder: Path) -> list[dict]:
    return [
        json.loads(part.read_text()) for part in sorted(folder.glob("part-*.geojson"))
    ]


def list_data_files(folder: Path) -> set[Path]:
    """Return all part files under `folder`. Names are unique, so an unchanged set means nothing was rewritten."""
    return set(folder.rglob("part-*"))


def _sort_table(arrow_table: pa.Table) -> pa.Table:
    def to_sort_key(column: pa.ChunkedArray):
        if pa.types.is_nested(column.type):
            return pa.array(map(str, column.to_pylist()), pa.string())
        if pa.types.is_floating(column.type):
            return pc.round(
                pc.if_else(
                    pc.greater(pc.abs(column), 1e300), pc.multiply(column, INF), column
                ),
                6,
            )
        return column

    sort_keys = pa.table(
        [to_sort_key(column) for column in arrow_table.columns],
        arrow_table.column_names,
    )
    return arrow_table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in arrow_table.column_names]
        )
    )


def _is_rounding_tie(column: str, row: dict) -> bool:
    """Check for a rounding tie. Summation order decides which way a tie rounds, so either result is valid."""
    if (
        column not in ("diff_abs", "diff_rel")
        or not row.get("baseline")
        or None in (row["latest"], row[column])
    ):
        return False
    unrounded = (
        row["latest"] - row["baseline"]
        if column == "diff_abs"
        else row["latest"] / row["baseline"]
    )
    return abs(abs(unrounded - row[column]) - 0.00005) <= 1e-9


def _find_mismatch_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> Iterable[int]:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(),
            expected.cast(actual.type).to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            equal_nan=True,
        )
        return np.flatnonzero(
            ~is_close | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
        )
    return (
        []
        if actual.equals(expected)
        else (
            i
            for i, (a, b) in enumerate(zip(actual.to_pylist(), expected.to_pylist()))
            if a != b
        )
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats with a tolerance of 1e-9."""
    actual_table, expected_table = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual_table, expected_table = _sort_table(actual_table), _sort_table(
        expected_table
        if isinstance(expected_table, pa.Table)
        else _rows_to_arrow(actual_table.schema, expected_table)
    )
    assert (
        actual_table.column_names == expected_table.column_names
    ), f"got {actual_table.column_names}, expected {expected_table.column_names}"
    min_row_count = min(len(actual_table), len(expected_table))
    for name in actual_table.column_names:
        for index in _find_mismatch_indices(
            actual_table[name][:min_row_count], expected_table[name][:min_row_count]
        ):
            actual_row, expected_row = (
                rows.slice(index, 1).to_pylist()[0]
                for rows in (actual_table, expected_table)
            )
            assert _is_rounding_tie(
                name, actual_row
            ), f"{name}: got {actual_row}, expected {expected_row}"
    assert len(actual_table) == len(
        expected_table
    ), f"got {len(actual_table)} rows, expected {len(expected_table)}"


def query(sql: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in `folder`. `overrides` adds or replaces tables by name."""
    with duckdb.connect() as connection:
        inputs = {
            path.stem: pq.read_table(path)
            for path in Path(folder).glob("*.parquet")
            if path.stem in TABLES
        }
        for name, arrow_table in (inputs | overrides).items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, folder: str, **overrides: pa.Table
) -> None:
    assert_rows_equal(actual, query(sql, folder, **overrides))
