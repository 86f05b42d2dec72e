"""Declared schemas for all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from snowline.functions.geometry import GEOMETRY_TYPE

TABLES = {
    "grid_daily": {
        "time": "date",
        "x": "double",
        "y": "double",
        "tg": "double",
        "rr": "double",
        "snow_depth": "double",
        "received_at": "timestamp_ntz",
    },
    "grid_slabs": {
        "path": "string",
        "variable": "string",
        "time_offset": "bigint",
        "time_units": "string",
        "y": "double",
        "xs": "array<double>",
        "raw": "array<double>",
        "fill_value": "double",
        "scale_factor": "double",
        "add_offset": "double",
    },
    "grid_annual": {
        "year": "int",
        "type": "string",
        "x": "double",
        "y": "double",
        "value": "double",
        "file_name": "string",
    },
    "pop_cells": {
        "cell_id": "bigint",
        "population": "int",
        "average_age": "double",
        "population_male": "int",
        "population_female": "int",
        "geom": GEOMETRY_TYPE,
    },
    "zones": {
        "feature_id": "bigint",
        "zone_number": "bigint",
        "names": "array<string>",
        "languages": "array<string>",
        "geom": GEOMETRY_TYPE,
    },
    "land": {"land_id": "bigint", "geom": GEOMETRY_TYPE},
    "layer_files": {"path": "string", "body": "string"},
    "landed_files": {
        "path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    "series_files": {"path": "string", "body": "string"},
    "areas": {"area_id": "string", "area": "string", "area_code": "string"},
    "projection_documents": {
        "area_id": "string",
        "variable": "string",
        "scenario": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "anomaly_files": {"edition_id": "bigint", "series": "string", "content": "binary"},
    "netcdf_files": {"path": "string", "content": "binary"},
    "mirror_transfers": {
        "folder": "string",
        "file_name": "string",
        "attempt": "int",
        "status": "int",
        "announced_bytes": "bigint",
        "announced_sha256": "string",
        "content": "binary",
    },
}
TABLES["draft_zones"] = TABLES["zones"]


class InvalidInput(ValueError):
    """An input failed validation, and the job cannot recover or is running in strict mode."""


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InvalidInput(
            f"{table} lacks the columns {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `InvalidInput` if `violations` is not empty. `message` is formatted with the first row's columns."""
    for row in violations.take(1):
        raise InvalidInput(message.format(**row.asDict()))
