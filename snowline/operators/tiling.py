"""Tile indexes that turn spatial predicates into equi-joins.

Based on Patel and DeWitt, "Partition Based Spatial-Merge Join" (SIGMOD 1996). There are two kinds of layer:

* *Shapes*, such as population cells, have few vertices. Each is replicated to the few tiles that it touches.
* *Regions*, such as zones and land, can cover much of the map and have very long rings. Each is split into *chips*,
  one per tile, that hold only the edges near that tile. This distributes a large region across many join keys, and a
  test against it costs the same as a test against a small one.

A geometry that would span too many tiles uses tiles 4, 16, 64... times as wide, which bounds its tile count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from snowline.functions import exprs
from snowline.functions.geometry import (
    bounds_columns,
    crosses_ray,
    edge,
    on_edge,
    outlines,
    next_vertices,
    vertices,
)
from snowline.functions.numbers import INFINITY, is_finite
from snowline.runtime import (
    broadcast_within_limit,
    materialize,
    row_size_expr,
    get_task_count,
)

TILE = ["tile_m", "tile_x", "tile_y"]
SHAPE_COLUMNS = ["min_x", "min_y", "max_x", "max_y", "shape", "is_box"]

_GRID_TYPE = "struct<tile_m:double,west:long,east:long,south:long,north:long>"
_SHAPE_SPAN_TILES = 2
_REGION_SPAN_TILES = 512


def tile_coordinate(coordinate: str) -> str:
    return f"floor(({coordinate}) / tile_m)"


def _tile_size(span: str, max_tiles: int, min_tile_m: float) -> str:
    scale_factor = (
        f"greatest(nanvl({span}, {INFINITY}) / {max_tiles * min_tile_m!r}D, 1)"
    )
    return f"{min_tile_m!r}D * pow(4, ceil(log(4, {scale_factor})))"


def attributes(layer: DataFrame) -> list[str]:
    """Return the names of a layer's non-geometry columns."""
    return [name for name in layer.columns if name != "geom"]


@dataclass(frozen=True)
class TileIndex:
    """A layer's materialized index rows, keyed by tile, and the grid extent for each tile size in use."""

    stored: DataFrame
    grids: list[Row]

    @classmethod
    def build(cls, index_rows: DataFrame, edge_count_expr: str) -> "TileIndex":
        """Materialize the index rows and estimate their size from `edge_count_expr` to decide whether to broadcast."""
        index_rows = materialize(index_rows)
        extent_exprs = (
            "min(tile_x) AS west",
            "max(tile_x) AS east",
            "min(tile_y) AS south",
            "max(tile_y) AS north",
        )
        size_expr = (
            f"sum({row_size_expr(index_rows)} + 48 * {edge_count_expr}) AS bytes"
        )
        return cls(
            index_rows,
            index_rows.groupBy("tile_m")
            .agg(*exprs(*extent_exprs, size_expr))
            .collect(),
        )

    @property
    def pieces(self) -> DataFrame:
        """The index rows to join against, broadcast if they fit within the size limit."""
        return broadcast_within_limit(
            self.stored, sum(grid.bytes for grid in self.grids)
        )

    def _in_each_grid(self, df: DataFrame) -> DataFrame:
        literals = (
            f"(double('{g.tile_m!r}'), {g.west}L, {g.east}L, {g.south}L, {g.north}L)"
            for g in self.grids
        )
        grids = f"CAST(array({', '.join(literals)}) AS array<{_GRID_TYPE}>)"
        grid = f"{grids}[0]" if len(self.grids) == 1 else f"explode({grids})"
        return df.selectExpr("*", f"{grid} AS grid").selectExpr("*", "grid.tile_m")

    def place_points(self, points: DataFrame) -> DataFrame:
        """Assign each row with a finite `x` and `y` to its tile in every grid."""
        points_by_grid = self._in_each_grid(
            points.filter(f"{is_finite('x')} AND {is_finite('y')}")
        )
        return points_by_grid.selectExpr(
            "* EXCEPT (grid)",
            f"{tile_coordinate('x')} AS tile_x",
            f"{tile_coordinate('y')} AS tile_y",
        )

    def place_shapes(self, shapes: DataFrame, grid_filter: str = "true") -> DataFrame:
        """Assign each shape to the tiles that its bounding box intersects within each grid's extent.

        `shapes` must have the columns added by `with_shape_metadata`.
        """

        def explode_tile_range(
            min_col: str, max_col: str, grid_min: str, grid_max: str
        ) -> str:
            start = f"greatest({tile_coordinate(min_col)}, grid.{grid_min})"
            stop = f"least({tile_coordinate(max_col)}, grid.{grid_max})"
            return f"explode(if({start} <= {stop}, sequence({start}, {stop}), NULL))"

        return (
            self._in_each_grid(shapes)
            .filter(grid_filter)
            .selectExpr(
                "*", f"{explode_tile_range('min_x', 'max_x', 'west', 'east')} AS tile_x"
            )
            .selectExpr(
                "*",
                f"{explode_tile_range('min_y', 'max_y', 'south', 'north')} AS tile_y",
            )
            .drop("grid")
        )


def with_shape_metadata(shapes: DataFrame, min_tile_m: float) -> DataFrame:
    """Add each shape's bounds, outlines and tile size, and a flag for whether it equals its bounding box."""
    sides = (
        ("min_x", "min_y", "min_x", "max_y"),
        ("min_x", "min_y", "max_x", "min_y"),
        ("min_x", "max_y", "max_x", "max_y"),
        ("max_x", "min_y", "max_x", "max_y"),
    )
    bbox_edges = ", ".join(
        "named_struct('x1', {}, 'y1', {}, 'x2', {}, 'y2', {})".format(*side)
        for side in sides
    )
    return shapes.selectExpr(
        "*", *bounds_columns("geom"), f"{outlines('geom')} AS shape"
    ).selectExpr(
        "*",
        f"size(shape) = 1 AND sort_array(shape[0]) = array({bbox_edges}) AS is_box",
        f"{_tile_size('greatest(max_x - min_x, max_y - min_y)', _SHAPE_SPAN_TILES, min_tile_m)} AS own_tile_m",
    )


def index_shapes(shapes: DataFrame, columns: list[str]) -> TileIndex:
    """Build a tile index from the output of `with_shape_metadata`, retaining `columns`."""
    tiled_shapes = (
        shapes.selectExpr(*columns, *SHAPE_COLUMNS, "own_tile_m AS tile_m")
        .selectExpr(
            "*",
            f"explode(sequence({tile_coordinate('min_x')}, {tile_coordinate('max_x')})) AS tile_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({tile_coordinate('min_y')}, {tile_coordinate('max_y')})) AS tile_y",
        )
    )
    return TileIndex.build(tiled_shapes, "size(flatten(shape))")


def explode_polygon_edges(regions: DataFrame, min_tile_m: float) -> DataFrame:
    """Return one row per edge `e` of each `polygon`, with the tile size chosen for its region."""
    keys = [*attributes(regions), "tile_m"]
    spans = (
        f"array_max({vertices('geom')}.{axis}) - array_min({vertices('geom')}.{axis})"
        for axis in "xy"
    )
    tile_size = _tile_size(
        f"greatest({', '.join(spans)})", _REGION_SPAN_TILES, min_tile_m
    )
    # Use an outer explode: otherwise Spark infers a filter on the array and evaluates a derived geometry three times.
    return (
        regions.selectExpr("*", f"{tile_size} AS tile_m")
        .selectExpr(*keys, "posexplode_outer(geom.polygons) AS (polygon, rings)")
        .selectExpr(*keys, "polygon", "explode(rings) AS ring")
        .selectExpr(
            *keys,
            "polygon",
            f"inline(arrays_zip(ring, {next_vertices('ring')})) AS (a, b)",
        )
        .filter("a != b")
        .selectExpr(*keys, "polygon", f"{edge('a', 'b')} AS e")
    )


def assign_edges_to_tiles(edges: DataFrame) -> DataFrame:
    """Return one row per edge and tile that it may intersect; `step` indexes the edge's tiles within a tile row."""

    def interpolate_x(y: str, horizontal_fallback: str) -> str:
        fraction = f"try_divide(least(greatest({y}, e.y1), e.y2) - e.y1, e.y2 - e.y1)"
        return f"coalesce(e.x1 + {fraction} * (e.x2 - e.x1), {horizontal_fallback})"

    # The margin absorbs rounding error: tile assignment may produce false positives, but never false negatives.
    margin = "tile_m * 1e-6"
    x_bounds = f"{interpolate_x(f'tile_y * tile_m - {margin}', 'e.x1')}, {interpolate_x(f'(tile_y + 1D) * tile_m + {margin}', 'e.x2')}"
    tile_x_range = f"sequence({tile_coordinate(f'least({x_bounds}) - {margin}')}, {tile_coordinate(f'greatest({x_bounds}) + {margin}')})"
    edges_by_tile_row = edges.selectExpr(
        "*",
        f"explode(sequence({tile_coordinate('e.y1')}, {tile_coordinate('e.y2')})) AS tile_y",
    )
    return edges_by_tile_row.selectExpr(
        "*", f"posexplode({tile_x_range}) AS (step, tile_x)"
    )


def index_regions(regions: DataFrame, min_tile_m: float) -> TileIndex:
    return TileIndex.build(
        build_chips(explode_polygon_edges(regions, min_tile_m)), "size(edges)"
    )


def build_chips(edges: DataFrame) -> DataFrame:
    """Split polygons, given as their edges, into per-tile chips.

    A point is inside if a ray cast east from it crosses an odd number of edges. A chip tests its own `edges`
    individually. The edges further east form chains, and the crossing parity of a chain depends only on its two
    endpoints. Endpoints below the tile row are counted in `entries`. Endpoints within it, where a chain joins one
    of the chip's own edges, have their y-coordinate stored in `loose_ends`. Fully interior tiles get a chip
    without edges, and fully exterior tiles get no chip.
    """
    partition_keys = [*edges.drop("e", "tile_m").columns, "tile_y"]
    endpoint_exprs = (
        f"collect_list(if({tile_coordinate(f'e.y{end}')} = tile_y AND {tile_coordinate(f'e.x{end}')} > tile_x, e.y{end}, NULL))"
        for end in (1, 2)
    )
    window_spec = (
        f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY tile_x DESC)"
    )
    return (
        assign_edges_to_tiles(edges)
        .repartition(get_task_count(edges.sparkSession), *partition_keys)
        .groupBy(*partition_keys, "tile_m", "tile_x")
        .agg(
            *exprs(
                "collect_list(e) AS edges",
                f"concat({', '.join(endpoint_exprs)}) AS loose_ends",
                f"count_if(step = 0 AND {tile_coordinate('e.y1')} < tile_y) AS entering",
            )
        )
        .selectExpr(
            "*",
            f"sum(entering) {window_spec} - entering AS entries",
            f"lag(tile_x) {window_spec} AS next_x",
        )
        .selectExpr(
            "*",
            "explode(sequence(tile_x, if(entries % 2 = 1, next_x - 1, tile_x))) AS filled_x",
        )
        .selectExpr(
            *partition_keys,
            "tile_m",
            "filled_x AS tile_x",
            "entries",
            *(
                f"if(filled_x = tile_x, {name}, array()) AS {name}"
                for name in ("edges", "loose_ends")
            ),
        )
    )


def chip_parity(x: str, y: str, edge_filter: str = "true") -> str:
    """SQL predicate: the ray from a point in the chip's tile crosses an odd number of edges matching `edge_filter`."""
    local_crossings = (
        f"size(filter(edges, side -> {crosses_ray('side', x, y)} AND {edge_filter}))"
    )
    return f"((entries + {local_crossings} + size(filter(loose_ends, height -> height <= {y}))) % 2 = 1)"


def chip_covers(x: str, y: str) -> str:
    """SQL predicate: the chip's polygon covers a point in its tile, boundary included."""
    return f"(size(edges) = 0 OR {chip_parity(x, y)} OR exists(edges, side -> {on_edge('side', x, y)}))"
