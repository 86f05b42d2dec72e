"""Tests for job outputs, rejected records and input validation, using hand-computed cases."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from snowline.__main__ import main
from snowline.climate import Period
from snowline.functions.geometry import GEOMETRY_TYPE, LON_LAT
from snowline.operators.timelines import build_zone_snapshots
from snowline.plans import (
    archive,
    comparisons,
    landing,
    maps,
    population,
    timelines,
    trends,
)
from snowline.sinks.geojson import build_point_layer, write_layer
from snowline.sources.inputs import read_input
from snowline.sources.schemas import InvalidInput
from snowline.statements import build_query
from tests import odd_tables
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    box,
    create_df,
    geom,
    read_feature_collections,
    read_csv_output,
    read_parquet,
    table,
    write_inputs,
)

ZONE = (1, 301, ["Town"], ["nor"], geom([box(-10, -10, 9000, 9000)]))


def cell(cell_id, cell_population, x):
    return (
        cell_id,
        cell_population,
        None,
        None,
        None,
        geom([box(x, 0, x + 1000, 1000)], srid=32633),
    )


def read_rejected_rows(output_dir, name, *columns):
    return {
        tuple(row[column] for column in columns)
        for row in read_parquet(output_dir / f"rejected/{name}.parquet")
    }


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return odd_tables.prepare_input_folder("odd", tmp_path_factory)


def test_annual_metrics_rerun_overwrites_only_reprocessed_year(spark, tmp_path):
    def make_readings(year, depths):
        received_at = datetime(year, 2, 1)
        return [
            (date(year, 1, day), 0, 0, None, NAN, depth, received_at)
            for day, depth in enumerate(depths, 1)
        ]

    for rows in (
        make_readings(2000, [0, 5, 6, 25, 26, None]) + make_readings(2001, [99]),
        make_readings(2001, [NAN, None]),
    ):
        metrics_df = archive.annual_metrics(
            spark, write_inputs(tmp_path / "in", grid_daily=rows), str(tmp_path / "out")
        )
    expected_2000 = [
        ("snow_depth", 12.4),
        ("snow_days", 3),
        ("ski_days", 1),
        ("precipitation", 0),
    ]
    expected_2001 = [
        (2001, metric, 0) for metric in ("snow_days", "ski_days", "precipitation")
    ]
    assert_rows_equal(
        metrics_df.select("year", "type", "value"),
        [(2000, *row) for row in expected_2000] + expected_2001,
    )


def test_missing_column_raises_invalid_input(spark, tmp_path):
    pq.write_table(
        table("grid_daily", []).drop_columns("rr"), tmp_path / "grid_daily.parquet"
    )
    with pytest.raises(InvalidInput, match="lacks the columns rr"):
        archive.annual_metrics(spark, str(tmp_path))


def test_zone_timeseries_falls_back_by_rank_and_overwrites_with_sorted_output(
    spark, tmp_path
):
    annual_rows = [
        (2001, "b", 500, 500, NAN),
        (2001, "b", 2500, 500, 7.00004),
        (2001, "b", 4500, 500, 9),
    ]
    annual_rows += [
        (2000, "b", 500, 500, 0),
        (2000, "b", 2500, 500, 1),
        (2002, "a", 4500, 500, None),
    ]
    cells = [cell(3, 9, 0), cell(1, 5, 2000), cell(2, 5, 4000)]
    write_inputs(
        tmp_path / "in",
        grid_annual=[(*row, "f") for row in annual_rows],
        pop_cells=cells,
    )
    for zone in ((1, 999, *ZONE[2:]), ZONE):
        timelines.zone_timeseries(
            spark, write_inputs(tmp_path / "in", zones=[zone]), str(tmp_path)
        )
    (partition_dir,) = (tmp_path / "municipalities").glob("zone_code=*")
    assert partition_dir.name == "zone_code=0301"
    expected_rows = [["a", "2002", ""], ["b", "2000", "0.0"], ["b", "2001", "7.0"]]
    assert read_csv_output(partition_dir) == (["type", "year", "value"], expected_rows)


def test_change_map_from_raw_csv_and_geojson_directories(spark, tmp_path):
    (tmp_path / "grid_annual").mkdir()
    for year, value in {1960: 1, 1965: 10, 1969: 1, 2013: 2, 2018: 20, 2022: 2}.items():
        lines = [
            "year,type,x,y,value",
            f"{year},a,1,1,{value}",
            f"{year},a,1,1,nan",
            f"{year},a,9,9,{value}",
        ]
        (tmp_path / f"grid_annual/a+b c_{year}.csv").write_text(
            "\r\n".join([*lines, f"{year},z,1,1,{year // 2000}"])
        )
    (tmp_path / "grid_annual/old+copy ø.csv").write_text(
        "year,type,x,y,value\n1960,a,1,1,inf\n"
    )
    (tmp_path / "land").mkdir()
    feature = {"geometry": {"type": "Polygon", "coordinates": [box(0, 0, 4, 4)]}}
    land = {
        "crs": {"properties": {"name": "urn:ogc:def:crs:EPSG::25833"}},
        "features": [feature],
    }
    (tmp_path / "land/land.geojson").write_text(json.dumps(land))
    input_dir = str(tmp_path)
    output_dir = tmp_path / "out"

    assert_rows_equal(
        maps.change_map(spark, input_dir, str(output_dir)),
        [("a", 1, 1, 4, 2), ("z", 1, 1, 1, INF)],
    )
    header, lines = read_csv_output(output_dir / "change_map")
    assert (
        header == ["type", "x", "y", "diff_abs", "diff_rel"]
        and ["z", "1.0", "1.0", "1.0", "inf"] in lines
    )
    assert read_rejected_rows(output_dir, "annual_files", "file_name") == {
        ("old+copy ø.csv",)
    }
    assert_rows_equal(
        maps.change_map_endpoints(spark, input_dir).select("type", "diff_abs"),
        [("a", 1), ("z", 1)],
    )
    custom_periods_df = maps.change_map(
        spark, input_dir, baseline=Period(1960, 1965), latest=Period(1965, 1965)
    )
    assert_rows_equal(
        custom_periods_df.select("type", "diff_abs"), [("a", 4.5), ("z", 0)]
    )


def test_csv_headers_are_validated_and_malformed_lines_are_quarantined(spark, tmp_path):
    (tmp_path / "grid_annual").mkdir()
    # Synthetic data: all lines except the first two are intentionally malformed.
    lines = [
        "1960,a,1,2,3",
        "1961,a,1,2,",
        "total,a,1,2,3",
        "1962,a,1,2",
        "1963,a,1,2,n/a",
        "1964,a,,2,3",
    ]
    (tmp_path / "grid_annual/a_1960.csv").write_text(
        "\n".join(["year,type,x,y,value", *lines])
    )
    assert_rows_equal(
        archive.annual_csv_folder(spark, str(tmp_path), str(tmp_path)).select("year"),
        [(1960,), (1961,)],
    )
    assert read_rejected_rows(tmp_path, "annual_lines", "broken_line") == {
        *((line,) for line in lines[2:5]),
        (None,),
    }
    assert_rows_equal(
        read_input(spark, str(tmp_path), "grid_annual").select("year"),
        [(1960,), (1961,)],
    )

    (tmp_path / "grid_annual/b_1960.csv").write_text(
        "year,type,y,x,value\n1960,a,2,1,3"
    )
    with pytest.raises(Exception, match="b_1960.csv"):
        archive.annual_file_audit(spark, str(tmp_path))


def test_zone_snapshots_use_only_available_cell_columns_and_validate_crs(spark):
    values_df = create_df(
        spark,
        "year int, x double, y double, value double",
        [(2000, 1, 2, 7), (2000, 2, 1, 8)],
    )

    def make_cells_df(srid):
        rows = [("0301", "Town", geom([box(0, 0, 9, 9)], srid=srid))]
        return create_df(
            spark, f"zone_code string, zone_name string, geom {GEOMETRY_TYPE}", rows
        )

    assert_rows_equal(
        build_zone_snapshots(values_df, make_cells_df(25833)),
        [(2000, "0301", "Town", 8)],
    )
    with pytest.raises(
        SparkRuntimeException, match="must be in EPSG:25833, not EPSG:4326"
    ):
        build_zone_snapshots(values_df, make_cells_df(4326))


def test_zone_sample_points_is_idempotent(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", pop_cells=[cell(1, 5, 0)], zones=[ZONE])
    for _ in range(2):
        population.zone_sample_points(spark, input_dir, str(tmp_path))
    points = [
        (row["point_type"], row["x"], row["y"])
        for row in read_parquet(tmp_path / "sample_points.parquet")
    ]
    assert len(points) == 13
    assert {
        ("centroid", 500, 500),
        ("5km:right", 5500, 500),
        ("20km:bottom", 500, -19500),
    } < set(points)


def test_projection_outputs_are_sorted_by_year_within_each_request(
    spark, odd, tmp_path
):
    series_df = comparisons.scenario_projections(spark, odd, str(tmp_path))
    header, rows = read_csv_output(tmp_path / "projections/file_key=øvre-zøl-kyst-")
    assert header == [
        "area",
        "area_code",
        "type",
        "year",
        "min",
        "max",
        "model",
        "obs",
        "scenario",
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[2], row[8], row[3]))
    assert len(rows) == series_df.filter("area_id IN ('NO', 'R1')").count()
    assert read_rejected_rows(tmp_path, "projection_documents", "reason") == {
        ("unreadable_body",),
        ("unknown_variable",),
    }


@pytest.mark.parametrize(
    ("job", "name", "columns", "expected"),
    [
        (
            maps.land_mask,
            "land",
            ["land_id", "reason"],
            {(3, "wrong_crs"), (4, "wrong_crs"), (5, "bad_geometry")},
        ),
        (
            archive.annual_file_audit,
            "annual_rows",
            ["reason"],
            {("unknown_type",), ("wrong_year",)},
        ),
        (
            population.rank_zone_cells,
            "zones",
            ["feature_id"],
            {(number,) for number in (5, *range(7, 17))},
        ),
        (
            trends.load_series_files,
            "series_lines",
            ["line_number"],
            {(number,) for number in range(30, 36)},
        ),
        (
            comparisons.global_anomalies,
            "anomalies",
            ["edition_id", "reason"],
            {
                (2, "no_year"),
                (3, "missing_column"),
                (3, "unknown_series"),
                (4, "missing_column"),
            },
        ),
    ],
)
def test_invalid_input_is_quarantined(
    spark, odd, tmp_path, job, name, columns, expected
):
    job(spark, odd, str(tmp_path))
    assert read_rejected_rows(tmp_path, name, *columns) == expected


def test_download_plan_uses_files_in_landing_directory(spark, tmp_path):
    (tmp_path / "landed_files").mkdir()
    (tmp_path / "landed_files/sd_1958.nc").write_text("landed")

    def get_planned_files(variable):
        files_df = landing.download_plan(
            spark, str(tmp_path), years=Period(1957, 1959), variable=variable
        )
        return files_df.select("file_name")

    assert_rows_equal(get_planned_files("sd"), [("sd_1959.nc",)])
    assert_rows_equal(
        get_planned_files("rr"),
        [(f"grid2020_{year}.nc",) for year in (1957, 1958, 1959)],
    )


def test_cli_runs_job_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("snowline.__main__.build_session", lambda: spark)
    input_dir = write_inputs(
        tmp_path / "in", pop_cells=[cell(1, 5, 0), cell(2, 6, 2000)], zones=[ZONE]
    )
    main(["rank-cells", "--input", input_dir, "--output", str(tmp_path)])
    assert [row["cell_id"] for row in read_parquet(tmp_path / "top_cells.parquet")] == [
        2
    ]


def test_large_layers_are_paginated_and_empty_layers_are_valid(spark, tmp_path):
    points_df = create_df(
        spark,
        "id int, x double, y double",
        [(i, 500_000, 0) for i in range(200)] + [(200, None, None)],
    )
    write_layer(
        build_point_layer(points_df, "id", ["id"], LON_LAT),
        str(tmp_path / "layer"),
        page_bytes=4000,
    )
    pages = read_feature_collections(tmp_path / "layer")
    shapes = {
        feature["id"]: feature["geometry"]
        for page in pages
        for feature in page["features"]
    }
    assert len(pages) > 3 and sum(len(page["features"]) for page in pages) == 201
    assert (
        shapes[0] == {"type": "Point", "coordinates": [15, 0]} and shapes[200] is None
    )

    write_layer(
        build_point_layer(points_df.limit(0), "id", ["id"]), str(tmp_path / "layer")
    )
    assert [
        page["features"] for page in read_feature_collections(tmp_path / "layer")
    ] == [[]]


def test_directory_with_unrelated_files_is_not_overwritten(spark, odd, tmp_path):
    (tmp_path / "change_table").mkdir()
    (tmp_path / "change_table/notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        trends.zone_change_table(spark, odd, str(tmp_path))
    assert (tmp_path / "change_table/notes.txt").read_text() == "mine"


def test_fetch_projections_skips_requests_with_valid_stored_response(spark, tmp_path):
    body = json.dumps(
        {"data": {"minMaxModelValues": [], "modelValues": [], "obsValues": []}}
    )
    responses = {"RCP45": body, "RCP85": ""}
    existing_rows = [
        ("NO", "air_temperature", scenario, datetime(2024, 1, 1), text)
        for scenario, text in responses.items()
    ]
    input_dir = write_inputs(
        tmp_path, areas=[("NO", "All", None)], projection_documents=existing_rows
    )
    (
        tmp_path / "climateIndex=air_temperature&period=Annual&area=NO&scenario=RCP85"
    ).write_text(body)
    fetched_df = comparisons.fetch_projections(
        spark, input_dir, f"{tmp_path.as_uri()}/{{request}}"
    )
    failed_rows = [
        ("NO", "precipitation_amount", scenario, None)
        for scenario in ("RCP45", "RCP85")
    ]
    assert_rows_equal(
        fetched_df.drop("fetched_at"),
        [("NO", "air_temperature", "RCP85", body), *failed_rows],
    )


def test_output_names_are_compatible_with_ascii_only_file_system(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr("snowline.storage.takes_only_ascii_names", lambda *_: True)
    assert_matches_sql(
        archive.annual_csv_folder(spark, odd, str(tmp_path)),
        build_query("annual_csv_folder"),
        odd,
    )
    assert all(path.name.isascii() for path in (tmp_path / "annual_csv").iterdir())
