"""Brute-force reference geometry in exact rational arithmetic, used to verify the tiled spatial joins.

A shape is a list of polygons, a polygon is a list of rings, and a ring is a list of (x, y) vertices.
"""

from fractions import Fraction
from itertools import product


def edges(rings):
    return [
        (ring[i - 1], ring[i])
        for ring in rings
        for i in range(len(ring))
        if ring[i - 1] != ring[i]
    ]


def orientation(a, b, p):
    (ax, ay), (bx, by), (px, py) = (
        [Fraction(v) if isinstance(v, float) else v for v in point]
        for point in (a, b, p)
    )
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def on_segment(a, b, p):
    return (
        all(min(a[i], b[i]) <= p[i] <= max(a[i], b[i]) for i in (0, 1))
        and orientation(a, b, p) == 0
    )


def segments_cross_properly(e, f):
    bboxes_disjoint = any(
        max(p[i] for p in g) < min(p[i] for p in h)
        for i in (0, 1)
        for g, h in ((e, f), (f, e))
    )
    return (
        not bboxes_disjoint
        and orientation(*e, f[0]) * orientation(*e, f[1]) < 0
        and orientation(*f, e[0]) * orientation(*f, e[1]) < 0
    )


def covers(shape, p):
    """Test whether `p` is inside `shape` or on its boundary. Unlike the library, this casts the ray north."""

    def polygon_covers(segments):
        crossings = sum(
            min(a, b)[0] <= p[0] < max(a, b)[0]
            and orientation(min(a, b), max(a, b), p) < 0
            for a, b in segments
        )
        return crossings % 2 == 1 or any(on_segment(a, b, p) for a, b in segments)

    return any(polygon_covers(edges(rings)) for rings in shape)


def shapes_intersect(left, right):
    left_edges, right_edges = (
        [e for rings in shape for e in edges(rings)] for shape in (left, right)
    )
    return (
        any(covers(right, a) for a, _ in left_edges)
        or any(covers(left, a) for a, _ in right_edges)
        or any(
            segments_cross_properly(e, f) for e, f in product(left_edges, right_edges)
        )
    )


def signed_area(ring):
    return sum(orientation(ring[0], a, b) for a, b in edges([ring])) / 2


def random_shape(rng, west, south, size, step=1, max_vertices=7):
    """Generate random polygons on a coarse lattice, so that they often touch, overlap and self-intersect."""

    def generate_ring():
        lattice = list(
            product(
                range(west, west + size + 1, step), range(south, south + size + 1, step)
            )
        )
        vertices = rng.sample(lattice, rng.randint(3, max_vertices))
        return vertices + vertices[: rng.randint(0, 1)]

    return [
        [generate_ring() for _ in range(rng.randint(1, 2))]
        for _ in range(rng.randint(1, 2))
    ]
