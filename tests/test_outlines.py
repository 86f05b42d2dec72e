"""Tests for ring simplification and geometry repair."""

import math
from fractions import Fraction
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest

from snowline.operators import repair
from snowline.operators.land import get_usable_land
from snowline.operators.repair import make_valid
from snowline.operators.simplify import simplify_ring, simplify_rings
from snowline.operators.zones import get_usable_zones
from snowline.plans.layers import (
    repair_draft_zones,
    repair_zone_polygons,
    simplify_land_outlines,
)
from snowline.sources.inputs import read_input
from tests import brute_force
from tests.support import (
    box,
    get_data_folder,
    layer,
    extract_polygons,
    read_feature_collections,
    read_parquet,
    collect_records,
)


def closed(ring):
    return ring if ring[0] == ring[-1] else [*ring, ring[0]]


def max_deviation(ring, start, end):
    """Return the maximum distance from the vertices between two indices to the segment joining the endpoints."""
    points = np.array(ring[start : end + 1], float) - ring[start]
    t = np.clip(points @ points[-1] / (points[-1] @ points[-1] or 1), 0, 1)
    return np.hypot(*(points - t[:, None] * points[-1]).T).max()


def min_vertex_count(ring):
    min_counts = [1]
    for end in range(1, len(ring)):
        min_counts.append(
            1
            + next(
                min_counts[i]
                for i in np.argsort(min_counts)
                if max_deviation(ring, i, end) <= 100
            )
        )
    return max(min_counts[-1], 4)


def assert_simplified(ring, row):
    positions = row["kept"]
    assert row["vertex_count"] == len(ring) == positions[-1] and positions[0] == 1
    assert positions == sorted(set(positions)) and len(positions) >= 4
    assert all(max_deviation(ring, a - 1, b - 1) <= 100 for a, b in pairwise(positions))


def test_simplified_coastline_is_within_tolerance_and_near_optimal(spark, tmp_path):
    input_dir = get_data_folder("sf0.001")
    land = {
        row["land_id"]: extract_polygons(row["geom"])
        for row in collect_records(
            get_usable_land(read_input(spark, input_dir, "land"))
        )
    }
    rows = collect_records(simplify_land_outlines(spark, input_dir, str(tmp_path)))
    assert len(rows) == sum(len(rings) for shape in land.values() for rings in shape)
    rings = [
        closed(land[row["land_id"]][row["polygon_number"] - 1][row["ring_number"] - 1])
        for row in rows
    ]
    (collection,) = read_feature_collections(tmp_path / "land_outlines")
    output_shapes = {
        feature["id"]: feature["geometry"]["coordinates"]
        for feature in collection["features"]
    }
    for ring, row in zip(rings, rows):
        assert_simplified(ring, row)
        output_ring = output_shapes[row["land_id"]][row["polygon_number"] - 1][
            row["ring_number"] - 1
        ]
        assert output_ring == [list(ring[position - 1]) for position in row["kept"]]
    assert (
        0
        < sum(len(row["kept"]) for row in rows)
        <= 2 * sum(min_vertex_count(np.array(ring)) for ring in rings)
    )


def test_simplifies_small_and_degenerate_rings(spark):
    rings = [
        [(0, 0), (1, 0), (0, 1)],
        [(0, 0), (0, 0), (5, 5), (5, 5), (9, 9), (0, 0)],
        [(0, 0), (5000, 0), (1000, 0), (2000, 0), (2000, 900)],
        [(30 * math.cos(a / 9), 30 * math.sin(a / 9)) for a in range(56)],
    ]
    for row in collect_records(
        simplify_rings(layer(spark, [[[ring]] for ring in rings]), "id")
    ):
        assert_simplified(closed(rings[row["id"]]), row)
        assert len(row["kept"]) == min_vertex_count(closed(rings[row["id"]]))


def thinned(ring) -> list[int]:
    positions = [index + 1 for index in simplify_ring(np.array(ring) @ [1, 1j], 100)]
    assert_simplified(ring, {"kept": positions, "vertex_count": len(ring)})
    return positions


def test_zigzag_within_tolerance_simplifies_to_straight_edge():
    zigzag = [(50 * step, 90 if step % 2 else -90) for step in range(1, 400)]
    assert (
        len(
            thinned(
                closed([(0, 0), *zigzag, (20_000, 0), (20_000, 20_000), (0, 20_000)])
            )
        )
        <= 10
    )


@pytest.mark.parametrize(
    ("radius", "noise"),
    [(0, 45), (0, 80), (300, 60), (3000, 30), (3000, 90), (20_000, 70)],
)
def test_noisy_rings_keep_at_most_twice_the_minimum_vertex_count(radius, noise):
    rng = np.random.default_rng(radius + noise)
    angles = np.linspace(0, 2 * np.pi, 80, endpoint=False)
    for _ in range(5):
        ring = radius * np.column_stack(
            [np.cos(angles), np.sin(angles) / 20]
        ) + rng.normal(0, noise, (80, 2))
        ring = np.vstack([ring, ring[0]])
        assert len(thinned(ring)) <= 2 * min_vertex_count(ring)


@pytest.mark.parametrize(("radius", "noise"), [(40, 5), (200_000, 0), (200_000, 30)])
def test_simplifies_ring_with_300_000_vertices(radius, noise):
    angles = np.linspace(0, 2 * np.pi, 300_000, endpoint=False)
    radii = radius + np.random.default_rng(1).uniform(-noise, noise, (len(angles), 1))
    ring = radii * np.column_stack([np.cos(angles), np.sin(angles)])
    assert len(thinned(np.vstack([ring, ring[0]]))) < 200


def assert_valid_geometry(shape):
    rings = [ring for polygon in shape for ring in polygon]
    assert all(
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3 for ring in rings
    )
    edges = brute_force.edges(rings)
    assert len({frozenset(edge) for edge in edges}) == len(edges)
    assert not any(
        brute_force.segments_cross_properly(e, f) for e, f in combinations(edges, 2)
    )
    for shell, *holes in shape:
        assert brute_force.signed_area(shell) > 0 and all(
            brute_force.signed_area(hole) < 0 for hole in holes
        )
        assert all(
            brute_force.covers([[shell]], vertex) for hole in holes for vertex in hole
        )


# Each case is (input geometry, expected repair action, signed ring areas of each output polygon).
CASES = [
    ([[box(0, 0, 8, 8)[::-1], box(1, 1, 2, 2)]], "none", [[64, -1]]),
    ([[closed([(0, 0), (4, 4), (4, 0), (0, 4)])]], "rebuilt", [[4], [4]]),
    ([[box(0, 0, 4, 4)], [box(2, 2, 6, 6)]], "rebuilt", [[28]]),
    ([[box(0, 0, 4, 4)], [box(4, 1, 6, 3)]], "rebuilt", [[20]]),
    ([[box(0, 0, 4, 4)], [box(0, 0, 4, 4)]], "rebuilt", [[16]]),
    ([[box(0, 0, 4, 4)], [box(4, 4, 5, 5)]], "none", [[16], [1]]),
    ([[box(0, 0, 4, 4), box(9, 9, 10, 10)]], "rebuilt", [[16], [1]]),
    (
        [[box(3, 3, 6, 6), box(0, 0, 9, 9), box(1, 1, 8, 8), box(4, 4, 5, 5)]],
        "rebuilt",
        [[81, -49], [9, -1]],
    ),
    (
        [[closed([(0, 0), (4, 0), (3, 2), (5, 2), (4, 0), (8, 0), (8, 8), (0, 8)])]],
        "rebuilt",
        [[64, -2]],
    ),
    ([[closed([(0, 0), (4, 0), (9, 0), (4, 0), (4, 4)])]], "rebuilt", [[8]]),
    ([[closed([(0, 0), (1, 1), (2, 2)])]], "collapsed", []),
]


def test_make_valid_matches_hand_computed_cases(spark):
    rows = collect_records(
        make_valid(layer(spark, [case[0] for case in CASES]), "id").orderBy("id")
    )
    for row, (_, action, areas) in zip(rows, CASES, strict=True):
        shape = extract_polygons(row["geom"])
        assert_valid_geometry(shape)
        assert (
            row["repair"],
            [list(map(brute_force.signed_area, rings)) for rings in shape],
        ) == (action, areas)


def test_trivially_valid_geometries_skip_python_repair(spark, monkeypatch):
    monkeypatch.setattr(
        repair, "_assemble", lambda pieces: pytest.fail("A valid shape was rebuilt")
    )
    island_in_lake = [
        [box(0, 0, 9000, 9000)[::-1], box(1, 1, 800, 800)],
        [box(2, 2, 3, 3)],
    ]
    (row,) = collect_records(make_valid(layer(spark, [island_in_lake]), "id"))
    assert row["repair"] == "none"
    assert_valid_geometry(extract_polygons(row["geom"]))


def test_repair_converges_on_nearly_parallel_intersecting_edges(spark):
    rng = Random(5)
    zigzag = [
        (1000 * (step % 2), 6_600_000 + rng.uniform(0, 2e-5)) for step in range(24)
    ]
    (row,) = collect_records(
        make_valid(layer(spark, [[[closed([*zigzag, (500, 6_601_000)])]]]), "id")
    )
    assert_valid_geometry(extract_polygons(row["geom"]))
    area = sum(
        brute_force.signed_area(ring)
        for rings in extract_polygons(row["geom"])
        for ring in rings
    )
    assert row["repair"] == "rebuilt" and float(area) == pytest.approx(500_000)


def test_repair_draft_zones_writes_only_valid_geometries(spark, tmp_path):
    results = collect_records(
        repair_draft_zones(spark, get_data_folder("sf0.001"), str(tmp_path))
    )
    written_rows = read_parquet(tmp_path / "valid_draft_zones.parquet")
    assert len(written_rows) == sum(row["repair"] != "collapsed" for row in results)
    assert any(row["repair"] == "rebuilt" for row in written_rows)
    for row in written_rows:
        assert_valid_geometry(extract_polygons(row["geom"]))


def test_repair_of_random_geometries_preserves_coverage_and_is_idempotent(spark):
    rng = Random(4)
    shapes = [
        brute_force.random_shape(rng, -600, -600, 1200, step=200) for _ in range(60)
    ]
    shapes = [[list(map(closed, rings)) for rings in shape] for shape in shapes]
    sample_points = [
        (x + Fraction(1, 7), y + Fraction(1, 13))
        for x, y in product(range(-610, 610, 170), repeat=2)
    ]
    repaired_df = make_valid(layer(spark, shapes), "id")
    for row in collect_records(repaired_df):
        before, after = shapes[row["id"]], extract_polygons(row["geom"])
        assert_valid_geometry(after)
        assert [brute_force.covers(after, p) for p in sample_points] == [
            brute_force.covers(before, p) for p in sample_points
        ]
    second_pass_df = make_valid(
        repaired_df.filter("repair != 'collapsed'").drop("repair"), "id"
    )
    assert {row["repair"] for row in collect_records(second_pass_df)} == {"none"}


def test_zones_are_rebuilt_if_and_only_if_edges_cross(spark, tmp_path):
    input_dir = get_data_folder("sf0.001")
    input_shapes = {
        row["feature_id"]: row["geom"]
        for row in collect_records(
            get_usable_zones(read_input(spark, input_dir, "zones"))
        )
    }
    for row in collect_records(repair_zone_polygons(spark, input_dir, str(tmp_path))):
        before, after = (
            sum(extract_polygons(shape), [])
            for shape in (input_shapes.pop(row["feature_id"]), row["geom"])
        )
        self_intersects = any(
            brute_force.segments_cross_properly(e, f)
            for e, f in combinations(brute_force.edges(before), 2)
        )
        assert row["repair"] == ("rebuilt" if self_intersects else "none")
        assert row["area_m2"] == pytest.approx(
            float(sum(map(brute_force.signed_area, after)))
        )
    assert not input_shapes
