"""Tests for scalar expressions, using hand-computed cases or an independent reference implementation."""

import math
from datetime import datetime

import numpy as np
import pytest

from snowline.functions import (
    geometry,
    labels,
    numbers,
    packing,
    paths,
    projection,
    text,
)
from snowline.functions.geometry import GEOMETRY_TYPE
from snowline.sources.time_axis import decode_times
from tests.support import INF, NAN, box, create_df, geom, extract_polygons


@pytest.fixture(params=["true", "false"])
def apply(request, spark, set_conf):
    """Evaluate an expression over rows, with ANSI mode on and off."""
    set_conf("spark.sql.ansi.enabled", request.param)
    return (
        lambda expression, schema, rows: create_df(spark, schema, rows)
        .selectExpr(expression)
        .toArrow()[0]
        .to_pylist()
    )


def assert_function_cases(apply, expression, schema, cases):
    """Check an expression against cases of the form `(*inputs, expected)`."""
    assert apply(expression, schema, [case[:-1] for case in cases]) == [
        case[-1] for case in cases
    ]


def test_round_half_even_matches_numpy_on_ties(apply):
    ties = (np.arange(-2000, 2000) + 0.5) / 1e4
    assert (
        apply(numbers.round_half_even("v"), "v double", [(v,) for v in ties])
        == ties.round(4).tolist()
    )


def test_change_ratio_handles_zero_baseline(apply):
    cases = [
        (0, 3, INF),
        (0, -3, -INF),
        (-0.0, 3, INF),
        (0, 0, None),
        (None, 3, None),
        (0, None, None),
        (4, 5, 1.25),
    ]
    assert_function_cases(
        apply, numbers.change_columns("a", "b")[1], "a double, b double", cases
    )


def test_numbers_are_parsed_strictly(apply):
    decimal_cases = [
        ("1e-2", 0.01),
        ("-.5", -0.5),
        ("NaN", None),
        ("1d", None),
        ("1\n", None),
        ("", None),
    ]
    assert_function_cases(apply, numbers.parse_decimal("t"), "t string", decimal_cases)
    assert_function_cases(
        apply,
        numbers.parse_integer("t"),
        "t string",
        [("+07", 7), ("1.0", None), ("3000000000", None)],
    )


def test_label_expressions(apply):
    assert_function_cases(
        apply,
        labels.zone_code("n"),
        "n long",
        [(301, "0301"), (12345, "12345"), (None, None)],
    )
    names = ["A", "B", "C"]
    language_cases = [
        (["sme", "nor"], "B"),
        (["sme", "fkv", "nor"], "A"),
        (["nor", "nor"], "A"),
    ]
    language_cases += [([None, "nor"], "B"), (None, "A")]
    name_cases = [(names, *case) for case in language_cases] + [
        (["A"], ["sme", "nor"], None)
    ]
    assert_function_cases(
        apply,
        labels.preferred_name("n", "l"),
        "n array<string>, l array<string>",
        name_cases,
    )
    key_cases = [
        ("03", "Any", "county-03"),
        ("", "Øvre Zøl (kyst)", "øvre-zøl-kyst-"),
        (None, " I_2", "-i_2"),
    ]
    assert_function_cases(
        apply, labels.area_file_key("c", "n"), "c string, n string", key_cases
    )


def test_extracts_trailing_year_from_file_name(apply):
    cases = [
        ("a_1960.csv", 1960),
        ("0042.csv", 42),
        ("960.csv", None),
        ("1960xcsv", None),
        ("1960.csv\n", None),
    ]
    assert_function_cases(
        apply, paths.extract_trailing_year("n", ".csv"), "n string", cases
    )


def test_decodes_time_offsets_and_unpacks_values(apply):
    time_cases = [
        (1042944, "hours since 1900-01-01", datetime(2018, 12, 24)),
        (2**32, "seconds since 1900-01-01 00:00:01", datetime(2036, 2, 7, 6, 28, 17)),
        (-1, "days since 1582-10-15", datetime(1582, 10, 14)),
        (2**62, "days since 1900-01-01", None),
        (1, "weeks since 1900-01-01", None),
        (1, "days since 1900-02-29", None),
        (1, "days since 1900-01-01 24:00:00", None),
        (1, "days since 1900-01-01\n", None),
    ]
    assert_function_cases(
        apply, packing.decode_time("n", "u"), "n long, u string", time_cases
    )
    assert all(
        decode_times(np.array([offset]), units).tolist() == [time]
        for offset, units, time in time_cases
    )
    value_cases = [
        (150, -9999, 0.5, 1, 76),
        (-9999, -9999, 0.5, 1, None),
        (NAN, 0, 1, 0, None),
        (3, NAN, None, None, 3),
    ]
    assert_function_cases(
        apply,
        packing.unpack_value("r", "f", "s", "o"),
        "r double, f double, s double, o double",
        value_cases,
    )


def test_parses_csv_fields_and_json_documents(apply):
    assert_function_cases(
        apply,
        text.parse_csv_fields("t"),
        "t string",
        [(' a ,"b, ""c""",,', ["a", 'b, "c"', "", ""]), (None, None)],
    )
    json_cases = [
        (' {"a": 1}\n', {"a": 1}),
        ('{"a": []}', {"a": None}),
        ('{"b": 1, "b": 1, "a": 2}', {"a": 2}),
    ]
    json_cases += [
        (body, None)
        for body in (
            '{"a": 1} x',
            '{"a": 1}]',
            '{"a": 1},"end"',
            "{'a': 1}",
            '{"a": NaN}',
            "",
        )
    ]
    assert_function_cases(
        apply, text.parse_json_document("t", "struct<a: int>"), "t string", json_cases
    )


def test_geometry_measures_subtract_holes_regardless_of_winding_order(apply):
    x, y = 500_000, 7_000_000
    shell = box(x, y, x + 4, y + 4)
    hole = box(x, y, x + 2, y + 2)
    shapes = [
        geom([shell, hole]),
        geom([shell[-2::-1], hole]),
        geom([[(0, 0), (1, 1), (2, 2)]]),
    ]
    first, second, line = apply(
        geometry.geometry_measures("g"),
        f"g {GEOMETRY_TYPE}",
        [(shape,) for shape in shapes],
    )
    assert (
        first
        == second
        == pytest.approx(
            {"area": 12, "length": 24, "x": x + 7 / 3, "y": y + 7 / 3}, rel=1e-15
        )
    )
    assert (line["area"], line["x"], line["y"]) == (0, None, None)


def test_clean_geometry_closes_rings_and_drops_consecutive_duplicates(apply):
    ring = [(0, 0), (0, 0), (1, 0), (1, 1), (1, 1)]
    (shape,) = apply(
        geometry.clean_geometry("g"),
        f"g {GEOMETRY_TYPE}",
        [(geom([ring, [*ring, (0, 0), (0, 0)]]),)],
    )
    assert extract_polygons(shape) == [[[(0, 0), (1, 0), (1, 1), (0, 0)]] * 2]


def utm_by_integration(lon, lat, steps=2000):
    """Project to UTM by Runge-Kutta integration of the meridian arc in the complex plane, with no series expansion."""
    e2 = projection.FLATTENING * (2 - projection.FLATTENING)
    sin_lat = math.sin(math.radians(lat))
    step = (
        complex(
            math.atanh(sin_lat) - e2**0.5 * math.atanh(e2**0.5 * sin_lat),
            math.radians(lon - 15),
        )
        / steps
    )

    def derivative(state):
        w = 1 - e2 * np.sin(state[0]) ** 2
        return (
            step
            * np.cos(state[0])
            * np.array([w / (1 - e2), projection.SEMI_MAJOR_AXIS_M / np.sqrt(w)])
        )

    state = np.zeros(2, complex)
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + k1 / 2)
        k3 = derivative(state + k2 / 2)
        state += (k1 + 2 * k2 + 2 * k3 + derivative(state + k3)) / 6
    return 500_000 + 0.9996 * state[1].imag, 0.9996 * state[1].real


def test_projection_is_accurate_to_one_millimetre_far_from_central_meridian(apply):
    lon_lat_points = [(15, 60), (31, 70.4), (4.5, 58), (-10, 55), (28, -5)]
    utm_points = [utm_by_integration(*point) for point in lon_lat_points]
    forward = apply(
        projection.point_to_utm("a", "b"), "a double, b double", lon_lat_points
    )
    inverse = apply(
        projection.point_to_lon_lat("a", "b"), "a double, b double", utm_points
    )
    np.testing.assert_allclose(
        [(p["x"], p["y"]) for p in forward], utm_points, rtol=0, atol=1e-3
    )
    np.testing.assert_allclose(
        [(p["x"], p["y"]) for p in inverse], lon_lat_points, rtol=0, atol=1e-8
    )
