"""Planar geometry on native nested columns.

A geometry is `struct<polygons, srid>`, nested as polygon, ring, vertex. The first ring of a polygon is its exterior.
Rings may use either winding order, and open rings are implicitly closed. A polygon covers the points on its
boundary or inside an odd number of its rings (the even-odd rule).

An edge is `struct<x1, y1, x2, y2>` with its lower endpoint first, so that no predicate depends on winding order.
An outline is the array of all edges of one polygon.

Expressions must not fail on invalid geometries, because Spark may evaluate them before the filter that guards them.
"""

from snowline.functions import let
from snowline.functions.numbers import is_finite, round_half_even

POLYGONS_TYPE = "array<array<array<struct<x:double,y:double>>>>"
GEOMETRY_TYPE = f"struct<polygons:{POLYGONS_TYPE},srid:int>"

# EPSG codes. The two UTM zone 33 systems differ by less than a millimetre and are treated as equivalent.
UTM33 = 25833
WGS84_UTM33 = 32633
LON_LAT = 4326

COORDINATE_DECIMALS = 5


def point(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def geometry(polygons: str, srid: int | str) -> str:
    return f"named_struct('polygons', {polygons}, 'srid', {srid})"


def map_rings(polygons: str, ring_expr: str) -> str:
    """Apply `ring_expr` to each ring, which it references as `ring`."""
    return f"transform({polygons}, rings -> transform(rings, ring -> {ring_expr}))"


def map_vertices(polygons: str, vertex_expr: str) -> str:
    """Apply `vertex_expr` to each vertex, which it references as `v`."""
    return map_rings(polygons, f"transform(ring, v -> {vertex_expr})")


def is_usable(geom: str) -> str:
    """Check for a supported SRID, no null or empty arrays, finite coordinates and 3+ distinct vertices per ring."""
    # Avoid array_distinct: it is quadratic on structs, which is too slow for long coastlines.
    others = "filter(ring, v -> v != ring[0])"
    is_valid_ring = f"forall(ring, v -> {is_finite('v.x')} AND {is_finite('v.y')}) AND array_min({others}) != array_max({others})"
    return f"""coalesce(
        {geom}.srid IN ({UTM33}, {WGS84_UTM33}, {LON_LAT}) AND size({geom}.polygons) > 0
        AND forall({geom}.polygons, rings -> size(rings) > 0 AND forall(rings, ring -> {is_valid_ring})), false)"""


def close_ring(ring: str) -> str:
    """Append the ring's first vertex unless the ring is already closed."""
    return f"if(get({ring}, 0) = try_element_at({ring}, -1), {ring}, concat({ring}, slice({ring}, 1, 1)))"


def clean_geometry(geom: str) -> str:
    """Remove consecutive duplicate vertices from a valid geometry and close its rings."""
    deduped_ring = "filter(ring, (v, i) -> NOT v <=> get(ring, i - 1))"
    return geometry(
        map_rings(f"{geom}.polygons", let("kept", deduped_ring, close_ring("kept"))),
        f"{geom}.srid",
    )


def quantize_geometry(geom: str, decimals: int = COORDINATE_DECIMALS) -> str:
    """Round a geometry's coordinates to `decimals` places."""
    vertex = point(round_half_even("v.x", decimals), round_half_even("v.y", decimals))
    return geometry(map_vertices(f"{geom}.polygons", vertex), f"{geom}.srid")


def vertices(geom: str) -> str:
    return f"flatten(flatten({geom}.polygons))"


def first_vertex(geom: str) -> str:
    return f"get(get(get({geom}.polygons, 0), 0), 0)"


def bounds_columns(geom: str) -> list[str]:
    """Return the bounding box columns `min_x`, `min_y`, `max_x` and `max_y`."""
    return [
        f"array_{bound}({vertices(geom)}.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    ]


def count_columns(geom: str) -> list[str]:
    """Return the `polygon_count`, `ring_count` and `vertex_count` columns."""
    return [
        f"array_size({geom}.polygons) AS polygon_count",
        f"array_size(flatten({geom}.polygons)) AS ring_count",
        f"array_size({vertices(geom)}) AS vertex_count",
    ]


def next_vertices(ring: str) -> str:
    """Rotate the ring left by one position to get each vertex's successor."""
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def geometry_measures(geom: str) -> str:
    """Compute `struct<area, length, x, y>`: the area excluding holes, the total ring length and the centroid.

    The shoelace sums are computed relative to the first vertex, since products of full UTM coordinates would lose
    most of their precision. The centroid is null for a zero-area geometry.
    """

    def sum_terms(terms: str) -> str:
        return f"aggregate({terms}, array(0D, 0D, 0D, 0D), (sums, term) -> zip_with(sums, term, (s, t) -> s + t))"

    cross = "(a.x * b.y - b.x * a.y)"
    edge_term = f"array({cross}, (a.x + b.x) * {cross}, (a.y + b.y) * {cross}, hypot(b.x - a.x, b.y - a.y))"
    sign = "signum(own[0]) * if(position = 0, 1, -1)"
    ring_term = let(
        "own",
        sum_terms(f"zip_with(ring, {next_vertices('ring')}, (a, b) -> {edge_term})"),
        f"array(own[0] * {sign}, own[1] * {sign}, own[2] * {sign}, own[3])",
    )
    shifted = map_vertices(
        f"{geom}.polygons", point("v.x - origin.x", "v.y - origin.y")
    )
    totals = sum_terms(
        f"flatten(transform({shifted}, rings -> transform(rings, (ring, position) -> {ring_term})))"
    )
    measures = """named_struct('area', whole[0] / 2, 'length', whole[3],
                             'x', origin.x + try_divide(whole[1], 3 * whole[0]),
                             'y', origin.y + try_divide(whole[2], 3 * whole[0]))"""
    return let("origin", first_vertex(geom), let("whole", totals, measures))


def edge(a: str, b: str) -> str:
    """Build the edge between two vertices, with its endpoints ordered by y, then x."""

    def directed_edge(start: str, end: str) -> str:
        return f"named_struct('x1', {start}.x, 'y1', {start}.y, 'x2', {end}.x, 'y2', {end}.y)"

    return f"if({a}.y < {b}.y OR ({a}.y = {b}.y AND {a}.x <= {b}.x), {directed_edge(a, b)}, {directed_edge(b, a)})"


def outlines(geom: str) -> str:
    """Return one outline (array of edges) per polygon."""
    ring_edges = f"array_compact(zip_with(ring, {next_vertices('ring')}, (a, b) -> if(a != b, {edge('a', 'b')}, NULL)))"
    return f"transform({geom}.polygons, rings -> flatten(transform(rings, ring -> {ring_edges})))"


def edge_orientation(e: str, x: str, y: str) -> str:
    """Compute the cross product: positive if the point is left of the edge, negative if right, zero if collinear."""
    return f"(({e}.x2 - {e}.x1) * ({y} - {e}.y1) - ({e}.y2 - {e}.y1) * ({x} - {e}.x1))"


def edge_bbox_intersects(e: str, min_x: str, min_y: str, max_x: str, max_y: str) -> str:
    """Check whether the edge's bounding box intersects or touches the given box."""
    return f"""({e}.y1 <= {max_y} AND {e}.y2 >= {min_y}
                AND least({e}.x1, {e}.x2) <= {max_x} AND greatest({e}.x1, {e}.x2) >= {min_x})"""


def on_edge(e: str, x: str, y: str) -> str:
    return (
        f"({edge_bbox_intersects(e, x, y, x, y)} AND {edge_orientation(e, x, y)} = 0)"
    )


def crosses_ray(e: str, x: str, y: str) -> str:
    """Check whether an eastward ray from the point crosses the edge (lower endpoint inclusive, upper exclusive)."""
    return f"({e}.y1 <= {y} AND {y} < {e}.y2 AND {edge_orientation(e, x, y)} > 0)"


def edges_intersect(e: str, f: str) -> str:
    """Check whether two edges intersect or touch."""

    def straddles(line: str, segment: str) -> str:
        sides = (
            f"signum({edge_orientation(line, f'{segment}.x{end}', f'{segment}.y{end}')})"
            for end in (1, 2)
        )
        return f"{' * '.join(sides)} <= 0"

    bbox_overlap = edge_bbox_intersects(
        e, f"least({f}.x1, {f}.x2)", f"{f}.y1", f"greatest({f}.x1, {f}.x2)", f"{f}.y2"
    )
    return f"({bbox_overlap} AND {straddles(e, f)} AND {straddles(f, e)})"


def covers(shape: str, x: str, y: str) -> str:
    """Check whether any outline in `shape` covers the point, including its boundary."""
    return f"""exists({shape}, outline ->
        size(filter(outline, side -> {crosses_ray('side', x, y)})) % 2 = 1
        OR exists(outline, side -> {on_edge('side', x, y)}))"""


def intersects_edge(shape: str, e: str) -> str:
    """Check whether the edge intersects the interior or boundary of any outline in `shape`."""
    return f"(exists(flatten({shape}), side -> {edges_intersect('side', e)}) OR {covers(shape, f'{e}.x1', f'{e}.y1')})"
