"""Rebuild geometries with crossing, touching or overlapping rings as valid multipolygons of the same area.

Most shapes can be validated using joins alone. The rest are repaired in three steps:

1. A tile join finds the intersections between a shape's edges, and the edges are split at those points.
2. Each segment is tested against the shape's chips to find which of its sides are interior. Segments with the
   interior on exactly one side form the boundary.
3. The boundary segments of each shape are traced into simple rings, and holes are assigned to their shells.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snowline.functions import exprs, let
from snowline.functions.geometry import (
    POLYGONS_TYPE,
    UTM33,
    edge,
    edge_bbox_intersects,
    edges_intersect,
    geometry,
    on_edge,
    point,
    quantize_geometry,
    next_vertices,
    edge_orientation,
)
from snowline.functions.numbers import round_half_even
from snowline.operators.groups import salted_join
from snowline.operators.tiling import (
    TILE,
    attributes,
    chip_parity,
    build_chips,
    assign_edges_to_tiles,
    explode_polygon_edges,
    tile_coordinate,
)
from snowline.runtime import (
    broadcast_if_small,
    materialize,
    scratch_tables,
    get_task_count,
)

_TILE_M = 256

# Shapes whose edges need splitting are snapped to a micrometre grid.
_GRID_DECIMALS = 6

_Materializer = Callable[[DataFrame], DataFrame]
_POLYGONS = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)


def make_valid(layer: DataFrame, key: str) -> DataFrame:
    """Repair a layer of cleaned geometries in metres, orienting shells anticlockwise and holes clockwise.

    The `repair` column is "none" if the shape was already valid, "rebuilt", or "collapsed" if no area remains.
    """
    with scratch_tables(layer.sparkSession) as persist:
        layer = persist(
            layer.selectExpr(*attributes(layer), f"{_orient_rings('geom')} AS geom")
        )
        candidate_keys = broadcast_if_small(
            _find_repair_candidates(layer.select(key, "geom"), key, persist)
        )
        candidates = persist(layer.join(candidate_keys, key))
        snapped = candidates.selectExpr(
            key,
            f"if(needs_cuts, {quantize_geometry('geom', _GRID_DECIMALS)}, geom) AS geom",
        )
        segments = _snap_round_edges(
            explode_polygon_edges(snapped, _TILE_M),
            candidates.filter("needs_cuts"),
            key,
            persist,
        )
        rebuilt = (
            _boundary(segments.drop("polygon").distinct(), segments, key)
            .repartition(get_task_count(layer.sparkSession), key)
            .groupBy(key)
            .applyInArrow(
                _assemble, f"{key} {dict(layer.dtypes)[key]}, polygons {POLYGONS_TYPE}"
            )
        )
        repair_status = f"""CASE WHEN polygons IS NULL THEN 'collapsed'
                     WHEN {_normalize_polygons('polygons')} = {_normalize_polygons('geom.polygons')} THEN 'none' ELSE 'rebuilt' END"""
        repaired = candidates.join(rebuilt, key, "left").selectExpr(
            *attributes(layer),
            f"{repair_status} AS repair",
            f"{geometry('coalesce(polygons, array())', UTM33)} AS geom",
        )
        valid = layer.join(candidate_keys, key, "anti").selectExpr(
            *attributes(layer), "'none' AS repair", "geom"
        )
        return materialize(valid.union(repaired))


def _orient_rings(geom: str) -> str:
    """Return SQL that orients each polygon's first ring anticlockwise and its other rings clockwise."""
    cross_product = (
        "(a.x - ring[0].x) * (b.y - ring[0].y) - (b.x - ring[0].x) * (a.y - ring[0].y)"
    )
    signed_area = f"aggregate(zip_with(ring, {next_vertices('ring')}, (a, b) -> {cross_product}), 0D, (total, term) -> total + term)"
    oriented_rings = f"transform(rings, (ring, position) -> if(({signed_area} > 0) = (position = 0), ring, reverse(ring)))"
    return geometry(
        f"transform({geom}.polygons, rings -> {oriented_rings})", f"{geom}.srid"
    )


def _find_repair_candidates(
    shapes: DataFrame, key: str, persist: _Materializer
) -> DataFrame:
    """Return the keys of oriented shapes that may be invalid, with `needs_cuts` set if their edges need splitting.

    A shape is valid if its rings touch neither themselves nor each other, and the first edge of each ring has
    the interior on its left only.
    """
    edges = persist(explode_polygon_edges(shapes, _TILE_M))
    endpoints = edges.selectExpr(
        key,
        f"explode(array({point('e.x1', 'e.y1')}, {point('e.x2', 'e.y2')})) AS corner",
    )
    junctions = endpoints.groupBy(key, "corner").count().filter("count > 2")
    directed_coords = (
        f"get(ring, {n - 1}).{axis} AS {axis}{n}" for n in (1, 2) for axis in "xy"
    )
    first_edges = persist(
        shapes.selectExpr(key, "explode(flatten(geom.polygons)) AS ring")
        .selectExpr(
            key, f"{edge('get(ring, 0)', 'get(ring, 1)')} AS e", *directed_coords
        )
        .join(edges.select(key, "tile_m").distinct(), key, "left")
    )
    boundary_edges = _boundary(first_edges.select(key, "tile_m", "e"), edges, key)
    unmatched_edges = first_edges.join(boundary_edges, boundary_edges.columns, "anti")
    topology_candidates = (
        junctions.select(key)
        .union(unmatched_edges.select(key))
        .selectExpr(key, "false AS needs_cuts")
    )
    candidates = topology_candidates.union(
        _find_edge_intersections(edges, key, on_edge).selectExpr(key, "true")
    )
    return candidates.groupBy(key).agg(*exprs("max(needs_cuts) AS needs_cuts"))


def _normalize_polygons(polygons: str) -> str:
    """Return SQL that normalizes closed polygons for comparison, ignoring orientation, starting vertex and order."""
    vertex_sets = "transform(rings, ring -> sort_array(slice(ring, 2, size(ring))))"
    polygon = let(
        "sets",
        vertex_sets,
        "concat(slice(sets, 1, 1), sort_array(slice(sets, 2, size(sets))))",
    )
    return f"sort_array(transform({polygons}, rings -> {polygon}))"


def _snap_round_edges(
    edges: DataFrame, shapes_to_split: DataFrame, key: str, persist: _Materializer
) -> DataFrame:
    """Split edges until they intersect only at endpoints, using iterated snap rounding (Halperin and Packer, 2002).

    Rounding an intersection shifts both edges slightly, which could create new crossings indefinitely. To avoid
    this, an edge is also snapped to every vertex whose hot pixel it intersects. A shape has converged once an
    iteration splits none of its edges.
    """
    converged = []
    while True:
        # Duplicate edges within a polygon cancel in pairs, since they enclose no area.
        edges = persist(
            edges.groupBy(key, "tile_m", "polygon", "e")
            .count()
            .filter("count % 2 = 1")
            .drop("count")
        )
        split_points = persist(
            _collect_split_points(edges.join(shapes_to_split, key, "semi"), key)
        )
        if split_points.isEmpty():
            return persist(reduce(DataFrame.union, converged, edges))
        shapes_to_split = split_points.select(key).distinct()
        converged.append(edges.join(shapes_to_split, key, "anti"))
        vertices_expr = f"concat(array({point('e.x1', 'e.y1')}), coalesce(cuts, array()), array({point('e.x2', 'e.y2')}))"
        segments_expr = f"transform(slice(stops, 2, size(stops)), (stop, i) -> {edge('stops[i]', 'stop')})"
        edges = (
            edges.join(shapes_to_split, key, "semi")
            .join(split_points, [key, "e"], "left")
            .selectExpr(key, "tile_m", "polygon", f"{vertices_expr} AS stops")
            .selectExpr(key, "tile_m", "polygon", f"explode({segments_expr}) AS e")
        )


def _intersects_hot_pixel(e: str, x: str, y: str) -> str:
    """SQL predicate: the edge, whose endpoints lie on the grid, intersects the grid cell centred on the point."""
    threshold = f"0.5e-{_GRID_DECIMALS} * (abs({e}.x2 - {e}.x1) + {e}.y2 - {e}.y1)"
    return f"({edge_bbox_intersects(e, x, y, x, y)} AND abs({edge_orientation(e, x, y)}) < {threshold})"


def _collect_split_points(edges: DataFrame, key: str) -> DataFrame:
    """Collect the points where other edges cross or end on each edge, ordered by distance along it."""
    sorted_points = "sort_array(collect_set(struct(hypot(place.x - e.x1, place.y - e.y1), place))).place AS cuts"
    return (
        _find_edge_intersections(edges, key, _intersects_hot_pixel)
        .groupBy(key, "e")
        .agg(*exprs(sorted_points))
    )


def _find_edge_intersections(
    edges: DataFrame, key: str, intersects_point: Callable[[str, str, str], str]
) -> DataFrame:
    """Return each interior point `place` of an edge `e` where another edge crosses it or ends on it.

    The `intersects_point` predicate determines whether an endpoint lies on the edge.
    """
    tiled_edges = assign_edges_to_tiles(edges.drop("polygon").distinct()).drop("step")
    touching_endpoints = (
        f"if({intersects_point('e', f'f.x{n}', f'f.y{n}')}, {point(f'f.x{n}', f'f.y{n}')}, NULL)"
        for n in (1, 2)
    )
    orientations = [
        edge_orientation(line, f"{other}.x{n}", f"{other}.y{n}")
        for line, other in (("b", "a"), ("a", "b"))
        for n in (1, 2)
    ]
    fraction = f"try_divide({orientations[0]}, {orientations[0]} - {orientations[1]})"
    intersection = point(
        *(
            round_half_even(
                f"a.{axis}1 + {fraction} * (a.{axis}2 - a.{axis}1)", _GRID_DECIMALS
            )
            for axis in "xy"
        )
    )
    proper_intersection = f"if({' AND '.join([edges_intersect('a', 'b'), *(f'{orientation} != 0' for orientation in orientations)])}, {intersection}, NULL)"
    return (
        salted_join(tiled_edges, tiled_edges.withColumnRenamed("e", "f"), [key, *TILE])
        .filter(
            f"e != f AND {edge_bbox_intersects('e', 'least(f.x1, f.x2)', 'f.y1', 'greatest(f.x1, f.x2)', 'f.y2')}"
        )
        # Put the pair in canonical order so that both edges get exactly the same intersection point.
        .selectExpr(key, "e", "f", "least(e, f) AS a", "greatest(e, f) AS b")
        .selectExpr(
            key,
            "e",
            f"explode(array({', '.join(touching_endpoints)}, {proper_intersection})) AS place",
        )
        .filter(
            f"place != {point('e.x1', 'e.y1')} AND place != {point('e.x2', 'e.y2')}"
        )
    )


def _boundary(candidates: DataFrame, pieces: DataFrame, key: str) -> DataFrame:
    """Return the candidate segments on the boundary, as (x1, y1, x2, y2) with the interior on the left."""
    midpoints = candidates.selectExpr(
        "*", "(e.x1 + e.x2) / 2 AS x", "(e.y1 + e.y2) / 2 AS y"
    ).selectExpr(
        "*", f"{tile_coordinate('x')} AS tile_x", f"{tile_coordinate('y')} AS tile_y"
    )
    # Excluding the segment itself is equivalent to casting the ray from just east of it (north, if it is horizontal).
    return (
        midpoints.join(build_chips(pieces), [key, *TILE])
        .selectExpr(
            key,
            "e",
            f"{chip_parity('x', 'y', 'side != e')} AS near",
            "array_contains(edges, e) AS bounds",
        )
        .groupBy(key, "e")
        .agg(
            *exprs(
                "max(near != (bounds AND e.y1 != e.y2)) AS covered_left",
                "max(near != (bounds AND e.y1 = e.y2)) AS covered_right",
            )
        )
        .filter("covered_left != covered_right")
        .selectExpr(
            key,
            *(
                f"if(covered_left, e.{axis}{n}, e.{axis}{3 - n}) AS {axis}{n}"
                for n in (1, 2)
                for axis in "xy"
            ),
        )
    )


def _assemble(pieces: pa.Table) -> pa.Table:
    starts, ends = (
        (pieces[f"x{n}"].to_numpy() + 1j * pieces[f"y{n}"].to_numpy()) for n in (1, 2)
    )
    if not np.array_equal(np.sort(starts), np.sort(ends)):
        raise ArithmeticError(f"The boundary of shape {pieces[0][0]} does not close")
    polygons = _build_polygons(list(_trace_rings(starts, ends)))
    coordinates = [
        [[{"x": z.real, "y": z.imag} for z in ring.tolist()] for ring in rings]
        for rings in polygons
    ]
    return (
        pieces.select([0])
        .slice(0, 1)
        .append_column("polygons", pa.array([coordinates], _POLYGONS))
    )


def _trace_rings(starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Yield closed simple rings, taking the leftmost turn at junctions and closing a ring at each repeated vertex."""
    outgoing = defaultdict(list)
    for segment in np.lexsort((ends, starts)).tolist():
        outgoing[starts[segment]].append(segment)
    directions = ends - starts
    visited = set()
    for segment in (segment for segments in outgoing.values() for segment in segments):
        path = {starts[segment]: None}
        while segment not in visited:
            visited.add(segment)
            vertex = ends[segment]
            if vertex in path:
                ring = [vertex]
                while vertex in path:
                    ring.append(path.popitem()[0])
                yield np.array(ring[::-1])
            path[vertex] = None
            candidates = outgoing[vertex]
            segment = candidates[
                (
                    np.angle(directions[candidates] / directions[segment]).argmax()
                    if len(candidates) > 1
                    else 0
                )
            ]


def _build_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons, largest first.

    Each clockwise ring becomes a hole of the smallest anticlockwise ring that contains it.
    """
    areas = [
        np.sum(((ring[:-1] - ring[0]).conj() * (ring[1:] - ring[0])).imag)
        for ring in rings
    ]
    polygons = [
        [rings[index]] for index in np.argsort(areas, kind="stable") if areas[index] > 0
    ]
    for hole in (ring for ring, area in zip(rings, areas) if area < 0):
        enclosing = next(
            (
                polygon
                for polygon in polygons
                if _ring_contains(polygon[0], (hole[0] + hole[1]) / 2)
            ),
            None,
        )
        if enclosing is None:
            raise ArithmeticError(f"The hole at {hole[0]} lies in no shell")
        enclosing.append(hole)
    return polygons[::-1]


def _ring_contains(ring: np.ndarray, place: complex) -> bool:
    return np.angle((ring[1:] - place) / (ring[:-1] - place)).sum() > np.pi
