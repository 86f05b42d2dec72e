"""Exact spatial joins. Geometries are in a `geom` column, usable and in metres; points are in `x` and `y`.

Predicates include boundaries: a point on a ring is covered, and shapes that only touch still intersect. Tile sizes
affect only performance.
"""

from pyspark.sql import DataFrame

from snowline.functions import exprs
from snowline.functions.geometry import covers, edge_bbox_intersects, intersects_edge
from snowline.functions.numbers import is_finite
from snowline.operators.groups import salted_join
from snowline.operators.tiling import (
    SHAPE_COLUMNS,
    TILE,
    attributes,
    chip_covers,
    with_shape_metadata,
    index_regions,
    index_shapes,
    tile_coordinate,
)

SHAPE_TILE_M = 256
REGION_TILE_M = 2048


class ShapeIndex:
    """A reusable spatial index for geometries with few vertices."""

    def __init__(self, layer: DataFrame, tile_m: float = SHAPE_TILE_M):
        self._attributes = attributes(layer)
        self._index = index_shapes(with_shape_metadata(layer, tile_m), self._attributes)

    def covering(self, points: DataFrame) -> DataFrame:
        """Join each point row to every shape that covers it, adding the shape's attributes."""
        in_bounds = "x >= min_x AND x <= max_x AND y >= min_y AND y <= max_y"
        return (
            self._index.place_points(points)
            .join(self._index.pieces, TILE)
            .filter(f"{in_bounds} AND (is_box OR {covers('shape', 'x', 'y')})")
            .selectExpr(*points.columns, *self._attributes)
        )


class RegionIndex:
    """A reusable spatial index for large or detailed geometries.

    The layer's attributes must uniquely identify each row.
    """

    def __init__(self, layer: DataFrame, tile_m: float = REGION_TILE_M):
        self._attributes = attributes(layer)
        self._index = index_regions(layer, tile_m)

    def covering(self, points: DataFrame) -> DataFrame:
        """Join each point row to every polygon that covers it, adding the attributes of the polygon's region."""
        matches = (
            self._index.place_points(points)
            .join(self._index.pieces, TILE)
            .filter(chip_covers("x", "y"))
        )
        return matches.selectExpr(*points.columns, *self._attributes)

    def covered(self, points: DataFrame) -> DataFrame:
        """Filter distinct point rows to those covered by any region. A single tile size avoids a shuffle."""
        if len(self._index.grids) > 1:
            return self.covering(points).select(*points.columns).distinct()
        tiled_points = self._index.place_points(points).alias("point")
        chips = self._index.pieces.alias("chip")
        same_tile = (f"point.{name} = chip.{name}" for name in TILE)
        return tiled_points.join(
            chips, exprs(*same_tile, chip_covers("x", "y")), "semi"
        ).select(*points.columns)

    def meeting(self, shapes: DataFrame) -> DataFrame:
        """Join small shapes to the attributes of the regions they intersect, returning distinct rows.

        A shape intersects a region if it intersects one of the region's edges, or else if one of its rings lies
        inside the region. Testing a single vertex per ring is sufficient for the second case.
        """
        x, y = "get(ring, 0).x", "get(ring, 0).y"
        ring_inside = f"{tile_coordinate(x)} = tile_x AND {tile_coordinate(y)} = tile_y AND {chip_covers(x, y)}"
        edge_intersects_shape = f"{edge_bbox_intersects('e', 'min_x', 'min_y', 'max_x', 'max_y')} AND {intersects_edge('shape', 'e')}"
        return (
            self._index.place_shapes(with_shape_metadata(shapes, SHAPE_TILE_M))
            .join(self._index.pieces, TILE)
            .filter(
                f"exists(flatten(geom.polygons), ring -> {ring_inside}) OR exists(edges, e -> {edge_intersects_shape})"
            )
            .selectExpr(*shapes.columns, *self._attributes)
            .distinct()
        )


def find_intersecting_pairs(
    shapes: DataFrame, key: str, tile_m: float = 1
) -> DataFrame:
    """Return each pair of intersecting small shapes once, as different keys `a` and `b` with a nearby `x`, `y`.

    Each shape uses tiles of roughly its own size, so a tile holds many shapes only where they overlap.
    """
    shapes_with_metadata = with_shape_metadata(shapes, tile_m).select(
        key, *SHAPE_COLUMNS, "own_tile_m"
    )
    index = index_shapes(shapes_with_metadata, [key])
    x = "greatest(one.min_x, other.min_x)"
    y = "greatest(one.min_y, other.min_y)"
    intersection_predicates = [
        f"exists(flatten({first}.shape), e -> {intersects_edge(f'{second}.shape', 'e')})"
        for first, second in (("one", "other"), ("other", "one"))
    ]
    # To avoid duplicates, probe from the smaller shape and match only in the tile containing the lower-left corner
    # of the bounding boxes' intersection.
    probes = index.place_shapes(
        shapes_with_metadata, "tile_m >= own_tile_m"
    ).selectExpr(*TILE, "struct(*) AS one")
    return (
        salted_join(probes, index.stored.selectExpr(*TILE, "struct(*) AS other"), TILE)
        .filter(
            f"if(one.own_tile_m = tile_m, one.{key} < other.{key}, one.{key} != other.{key})"
        )
        .filter(f"{tile_coordinate(x)} = tile_x AND {tile_coordinate(y)} = tile_y")
        .filter(
            f"{x} <= least(one.max_x, other.max_x) AND {y} <= least(one.max_y, other.max_y)"
        )
        .filter(
            f"(one.is_box AND other.is_box) OR {' OR '.join(intersection_predicates)}"
        )
        .selectExpr(f"one.{key} AS a", f"other.{key} AS b", f"{x} AS x", f"{y} AS y")
    )


def join_within_distance(
    points: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Join each point row to every candidate within `radius_m`, as the struct `near` with its distance `gap_m`."""
    has_finite_coords = f"{is_finite('x')} AND {is_finite('y')}"
    tile_size = f"{2 * radius_m!r}D"
    padded_radius = f"{radius_m * (1 + 1e-9)!r}D"
    probes = points.filter(has_finite_coords)
    for axis in "xy":
        tiles = f"sequence(floor(({axis} - {padded_radius}) / {tile_size}), floor(({axis} + {padded_radius}) / {tile_size}))"
        probes = probes.selectExpr("*", f"explode({tiles}) AS tile_{axis}")
    tiled_candidates = candidates.filter(has_finite_coords).selectExpr(
        "struct(*) AS near",
        f"floor(x / {tile_size}) AS tile_x",
        f"floor(y / {tile_size}) AS tile_y",
    )
    return (
        salted_join(probes, tiled_candidates, ["tile_x", "tile_y"])
        .selectExpr(
            *points.columns,
            "near",
            "sqrt(pow(near.x - x, 2) + pow(near.y - y, 2)) AS gap_m",
        )
        .filter(f"gap_m <= {radius_m!r}D")
    )
