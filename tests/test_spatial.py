"""Tiled spatial joins match brute-force results regardless of tile size and join strategy."""

import math
from itertools import combinations, product
from random import Random

import pytest

from snowline import runtime
from snowline.operators.population import overlay
from snowline.operators.spatial import (
    RegionIndex,
    ShapeIndex,
    join_within_distance,
    find_intersecting_pairs,
)
from tests import brute_force
from tests.support import INF, NAN, assert_rows_equal, box, create_df, geom, layer

LATTICE = list(product(range(-13, 14), repeat=2))
EDGE_CASE_POINTS = [(NAN, 0), (0, INF), (-INF, NAN), (None, 1), (1e300, -1e300)]


def random_shapes(seed, count, size):
    rng = Random(seed)
    corners = (
        (rng.randint(-12, 12 - size), rng.randint(-12, 12 - size)) for _ in range(count)
    )
    return [
        (
            [[box(x, y, x + size, y + 1)]]
            if rng.random() < 0.3
            else brute_force.random_shape(rng, x, y, size)
        )
        for x, y in corners
    ]


def covered(shapes):
    return [
        (*p, i)
        for i, shape in enumerate(shapes)
        for p in LATTICE
        if brute_force.covers(shape, p)
    ]


@pytest.fixture
def points(spark):
    return create_df(spark, "x double, y double", LATTICE + EDGE_CASE_POINTS)


@pytest.mark.parametrize("tile_m", [0.3, 1, 4, 1000])
def test_points_in_regions(spark, points, tile_m):
    regions = random_shapes(1, 12, 22)
    assert_rows_equal(
        RegionIndex(layer(spark, regions), tile_m).covering(points).distinct(),
        covered(regions),
    )


@pytest.mark.parametrize("tile_m", [0.3, 64])
def test_points_in_shapes_of_mixed_sizes(spark, points, tile_m):
    shapes = random_shapes(2, 20, 2) + random_shapes(3, 4, 20)
    assert_rows_equal(
        ShapeIndex(layer(spark, shapes), tile_m).covering(points), covered(shapes)
    )


def test_shuffle_joins_above_broadcast_limit_match_brute_force(
    spark, points, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    regions = random_shapes(4, 6, 20)
    for index_cls in (ShapeIndex, RegionIndex):
        joined_df = index_cls(layer(spark, regions), 4).covering(points)
        assert (
            "BroadcastHashJoin"
            not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_rows_equal(joined_df.distinct(), covered(regions))


@pytest.mark.parametrize("tile_m", [1, 5, 1000])
def test_shapes_intersecting_regions(spark, tile_m):
    shapes = random_shapes(5, 80, 2) + random_shapes(6, 3, 20)
    regions = random_shapes(7, 6, 20) + random_shapes(8, 6, 2)
    result_df = (
        RegionIndex(layer(spark, regions, "region"), tile_m)
        .meeting(layer(spark, shapes))
        .select("id", "region")
    )
    pairs = product(enumerate(shapes), enumerate(regions))
    assert_rows_equal(
        result_df,
        [
            (i, j)
            for (i, shape), (j, region) in pairs
            if brute_force.shapes_intersect(shape, region)
        ],
    )


def test_find_intersecting_pairs_returns_each_pair_once(spark):
    shapes = random_shapes(9, 60, 2) + random_shapes(10, 5, 9)
    result_df = find_intersecting_pairs(layer(spark, shapes), "id", 1).selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    pairs = combinations(enumerate(shapes), 2)
    assert_rows_equal(
        result_df,
        [
            (i, j)
            for (i, left), (j, right) in pairs
            if brute_force.shapes_intersect(left, right)
        ],
    )


def test_oversized_geometry_has_bounded_tile_count(spark):
    oversized = [[[(0, 0), (2.0**60, 0), (0, 2.0**50)]]]
    small = [[box(0, 0, 1000, 1000)]]
    shapes_df = layer(spark, [oversized, small])
    points_df = create_df(spark, "x double, y double", [(5, 5), (2.0**40, 5), (-1, 5)])
    expected = [(5, 5, 0), (5, 5, 1), (2.0**40, 5, 0)]
    assert_rows_equal(RegionIndex(shapes_df).covering(points_df), expected)
    assert_rows_equal(ShapeIndex(shapes_df).covering(points_df), expected)
    assert_rows_equal(
        RegionIndex(layer(spark, [small], "region")).meeting(shapes_df).select("id"),
        [(0,), (1,)],
    )


def test_overlay_tolerates_coordinates_outside_projection_domain(spark):
    # Deliberately invalid: one zone touches the projection's singularity, and one is in metres but labelled as degrees.
    invalid_geoms = [
        geom([[(105, 0), (104.9, 0), (104.9, 0.1)]], srid=4326),
        geom([box(464, 720, 465, 721)], srid=4326),
    ]
    zones = [
        (i, i, None, None, shape)
        for i, shape in enumerate([geom([box(-9, -9, 0, 0)]), *invalid_geoms])
    ]
    cells = [(7, 1, None, None, None, geom([box(-5, -5, -4, -4)]))]
    pairs_df = overlay(
        create_df(spark, "pop_cells", cells), create_df(spark, "zones", zones)
    )
    assert_rows_equal(pairs_df.select("cell_id", "feature_id"), [(7, 0)])


def test_distance_join_radius_is_inclusive(spark, points):
    result_df = join_within_distance(points, points, 5).selectExpr(
        "x", "y", "near.x AS near_x", "near.y AS near_y"
    )
    expected_pairs = [
        (*p, *q) for p, q in product(LATTICE, repeat=2) if math.dist(p, q) <= 5
    ]
    assert_rows_equal(result_df, [*expected_pairs, EDGE_CASE_POINTS[-1] * 2])
