"""End-to-end tests from raw files and prebuilt layers to published outputs. All test files are synthetic."""

import json
from pathlib import Path

import pytest
from snowline.plans import population, timelines
from snowline.sinks.outputs import Outputs
from snowline.sinks.tables import write_csv
from snowline.sources.files import read_written_csv
from snowline.sources.schemas import InvalidInput
from snowline.statements import build_query
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    box,
    get_data_folder,
    create_df,
    geom,
    read_parquet,
    write_inputs,
)
from tests.test_vector_files import make_feature_collection, feature, page, polygon

UTM_CRS = {"properties": {"name": "urn:ogc:def:crs:EPSG::25833"}}


def gml_box(*bounds: float) -> str:
    return polygon(" ".join(f"{x} {y}" for x, y in box(*bounds)))


def make_site_feature(min_x: float, **properties) -> dict:
    return {
        "properties": properties,
        "geometry": {"type": "Polygon", "coordinates": [box(min_x, 0, min_x + 9, 9)]},
    }


def read_rejected_rows(output_dir: Path, name: str) -> set[tuple]:
    return {
        tuple(row.values())
        for row in read_parquet(output_dir / f"rejected/{name}.parquet")
    }


def test_layer_timeseries_falls_back_by_rank_then_population_and_rejects_wrong_crs(
    spark, tmp_path
):
    sites = [
        make_site_feature(0, zone_code="01", population=99),
        make_site_feature(10, zone_code="01", population=1, rank=2),
    ]
    sites += [make_site_feature(20, zone_code="01", rank=1.5), make_site_feature(30)]
    layers = {
        "a.geojson": make_feature_collection(*sites, crs=UTM_CRS),
        "b.geojson": make_feature_collection(make_site_feature(0, zone_code="02")),
    }
    values_by_year = {
        2000: [1, 2, 3, 4],
        2001: [1, NAN, 3, 4],
        2002: [None, None, 3.00005, 4],
        2003: [None] * 3 + [4],
    }
    annual_rows = [
        (year, "t", 10 * n + 9, 9, value, "f")
        for year, values in values_by_year.items()
        for n, value in enumerate(values)
    ]
    input_dir = write_inputs(
        tmp_path / "in", layer_files=layers.items(), grid_annual=annual_rows
    )
    series_df = timelines.timeseries_from_layer(spark, input_dir, str(tmp_path))
    assert_rows_equal(
        series_df.select("year", "value", "position"),
        [(2000, 2, 2), (2001, 1, 1), (2002, 3, 3), (2003, None, 2)],
    )
    assert read_rejected_rows(tmp_path, "layer_files") == {
        ("b.geojson", "is not in EPSG:25833")
    }
    assert read_rejected_rows(tmp_path, "layer_features") == {
        ("a.geojson", 4, "no_zone_code")
    }
    with pytest.raises(InvalidInput, match="b.geojson is not in EPSG:25833"):
        timelines.timeseries_from_layer(spark, input_dir, strict=True)


def test_timeseries_from_exported_and_stored_cells_matches_recomputed_ranking(
    spark, tmp_path
):
    input_dir = get_data_folder("sf0.001")
    population.export_geo_layers(spark, input_dir, str(tmp_path))
    population.rank_zone_cells(spark, input_dir, str(tmp_path))
    for layer in ("geo/zone_cells_utm33", "ranked_cells.parquet"):
        series_df = timelines.zone_timeseries(
            spark, input_dir, layer=str(tmp_path / layer)
        )
        assert_matches_sql(series_df, build_query("zone_timeseries"), input_dir)
    layer_series_df = timelines.timeseries_from_layer(
        spark, input_dir, layer=str(tmp_path / "geo/zone_cells_utm33")
    )
    assert_rows_equal(
        layer_series_df.drop("path", "position"),
        series_df.select("zone_code", "type", "year", "value"),
    )
    with pytest.raises(InvalidInput, match="top_cells_4326.* is not in EPSG:25833"):
        timelines.christmas_eve_snow(
            spark, input_dir, layer=str(tmp_path / "geo/top_cells_4326")
        )


def test_zones_join_to_lowest_numbered_county_covering_their_centre(spark, tmp_path):
    county_bounds = {"7": (0, 0, 105, 9), "8": (100, 0, 300, 9), "x": (0, 0, 999, 9)}
    counties_gml = page(
        *(
            feature("county", gml_box(*bounds), number=[number])
            for number, bounds in county_bounds.items()
        )
    )
    input_dir = write_inputs(
        tmp_path / "in",
        layer_files=[("a.gml", counties_gml), ("again.gml", counties_gml)],
        zones=[
            (n, n, None, None, geom([box(100 * n - 5, -5, 100 * n + 50, 50)]))
            for n in range(4)
        ],
        pop_cells=[
            (n, 1, None, None, None, geom([box(100 * n, 0, 100 * n + 10, 10)]))
            for n in range(4)
        ],
        grid_annual=[
            (2000, "t", 100 * n, 0, value, "f")
            for n, value in enumerate([1, 2.00004, None, 9])
        ],
    )
    series_df = timelines.county_timelines(spark, input_dir, str(tmp_path))
    assert_rows_equal(series_df, [(7, "t", 2000, 1.5, 2), (8, "t", 2000, None, 0)])
    assert read_rejected_rows(tmp_path, "zones_without_county") == {("0003",)}


def test_csv_output_is_readable_with_special_characters_in_partition_values(
    spark, tmp_path
):
    assert read_written_csv(spark, str(tmp_path / "out")) is None
    df = create_df(
        spark,
        "area string, name string, year int",
        [("a}, b", 'two\n"lines"', 1), ("c*", None, 2)],
    )
    write_csv(df, str(tmp_path / "out"), by=["area"])
    assert_rows_equal(
        read_written_csv(spark, str(tmp_path / "out")),
        df.selectExpr("name", "string(year)"),
    )


def test_publish_zone_series_writes_one_file_per_zone(spark, tmp_path):
    series_df = create_df(
        spark,
        "zone_code string, type string, year int, value double",
        [(code, "t", 1, 2) for code in "ab"],
    )
    for _ in range(2):
        with Outputs(spark, str(tmp_path)) as outputs:
            timelines.publish_zone_series(series_df, outputs)
        assert len(list(tmp_path.glob(f"{timelines.ZONE_OUTPUT}/zone_code=*/*"))) == 2
