"""Impute missing values in a point map by breadth-first propagation from neighbouring points.

A value propagates at most one neighbour radius per step. A tile padded with a halo of that radius times the
number of steps can therefore run all those steps independently and give exact results in its core. One shuffle thus
advances the frontier by many steps, and later sweeps process only the frontier and the unfilled points. While
any tile is too dense for one task, single steps run as a join instead, which distributes the work across tasks.
"""

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from snowline.functions import exprs
from snowline.functions.numbers import is_finite
from snowline.operators.spatial import join_within_distance
from snowline.runtime import materialize, scratch_tables, get_task_count

_SCHEMA = "x double, y double, value double, fill_round int"
_TILE_WIDTH_IN_HALOS = 4
# A tile is dense if the point pair count, summed over its cells (one neighbour radius wide), exceeds this limit.
_MAX_PAIRS_PER_TILE = 250_000


def fill_gaps(
    points_df: DataFrame, radius_m: float, steps_per_sweep: int = 32
) -> DataFrame:
    """Fill the null values of distinct points (x, y, value) with the mean of their already filled neighbours.

    `fill_round` is the number of hops to the nearest original value. Points that are unreachable from any
    original value stay null.
    """
    points_df = materialize(
        points_df.selectExpr(
            "x", "y", "value", "if(value IS NULL, NULL, 0) AS fill_round"
        )
    )
    has_coordinates = f"{is_finite('x')} AND {is_finite('y')}"
    completed_dfs = [points_df.where(f"fill_round = 0 OR NOT ({has_coordinates})")]
    active_df = points_df.where(has_coordinates)
    steps_done = 0
    with scratch_tables(points_df.sparkSession) as checkpoint:
        while True:
            if _has_dense_tiles(active_df, radius_m, steps_per_sweep):
                updated_df, steps_done = (
                    checkpoint(_run_fill_step(active_df, radius_m, steps_done)),
                    steps_done + 1,
                )
            else:
                updated_df, steps_done = (
                    checkpoint(
                        _run_fill_sweep(
                            active_df, radius_m, steps_done, steps_per_sweep
                        )
                    ),
                    steps_done + steps_per_sweep,
                )
            if updated_df.where(f"fill_round = {steps_done}").isEmpty():
                return materialize(
                    reduce(DataFrame.union, [*completed_dfs, updated_df])
                )
            completed_dfs.append(updated_df.where("fill_round IS NOT NULL"))
            active_df = updated_df.where(
                f"fill_round IS NULL OR fill_round = {steps_done}"
            )


def _has_dense_tiles(points_df: DataFrame, radius_m: float, steps: int) -> bool:
    cell_counts_df = points_df.groupBy(
        *exprs(*(f"floor({axis} / {radius_m!r}D) AS {axis}" for axis in "xy"))
    ).count()
    by_tile = cell_counts_df.groupBy(
        *exprs(*(f"floor({axis} / {steps * _TILE_WIDTH_IN_HALOS})" for axis in "xy"))
    )
    return (
        not by_tile.agg(*exprs("sum(pow(count, 2)) AS pairs"))
        .where(f"pairs > {_MAX_PAIRS_PER_TILE}")
        .isEmpty()
    )


def _run_fill_step(points_df: DataFrame, radius_m: float, steps_done: int) -> DataFrame:
    """Run one fill step as a distance join and return the previously unfilled points."""
    unfilled_df = points_df.where("fill_round IS NULL").select("x", "y")
    frontier_df = points_df.where("fill_round IS NOT NULL")
    neighbours_by_point = join_within_distance(
        unfilled_df, frontier_df, radius_m
    ).groupBy("x", "y")
    filled_df = neighbours_by_point.agg(
        *exprs("avg(near.value) AS value", f"{steps_done + 1} AS fill_round")
    )
    return unfilled_df.join(filled_df, ["x", "y"], "left")


def _run_fill_sweep(
    points_df: DataFrame, radius_m: float, steps_done: int, steps: int
) -> DataFrame:
    """Run `steps` fill steps within each tile and return the previously unfilled points."""
    halo_m = radius_m * (steps + 0.5)
    tile_m = halo_m * _TILE_WIDTH_IN_HALOS
    for axis in "xy":
        tiles_expr = f"sequence(floor(({axis} - {halo_m!r}D) / {tile_m!r}D), floor(({axis} + {halo_m!r}D) / {tile_m!r}D))"
        points_df = points_df.selectExpr("*", f"explode({tiles_expr}) AS tile_{axis}")
    return (
        points_df.selectExpr(
            "*",
            f"floor(x / {tile_m!r}D) = tile_x AND floor(y / {tile_m!r}D) = tile_y AS in_core",
        )
        .repartition(get_task_count(points_df.sparkSession), "tile_x", "tile_y")
        .groupBy("tile_x", "tile_y")
        .applyInPandas(
            lambda tile: _fill_tile(
                tile, radius_m, range(steps_done + 1, steps_done + steps + 1)
            ),
            _SCHEMA,
        )
    )


def _fill_tile(tile: pd.DataFrame, radius_m: float, steps: range) -> pd.DataFrame:
    values = tile["value"].to_numpy(float, copy=True)
    fill_rounds = tile["fill_round"].to_numpy(float, copy=True)
    was_unfilled = np.isnan(fill_rounds)
    source, target = _find_neighbour_pairs(
        tile["x"].to_numpy(), tile["y"].to_numpy(), was_unfilled, radius_m
    )
    for step in steps:
        is_frontier_edge = (fill_rounds[source] == step - 1) & np.isnan(
            fill_rounds[target]
        )
        if not is_frontier_edge.any():
            break
        fill_indices, group_ids, counts = np.unique(
            target[is_frontier_edge], return_inverse=True, return_counts=True
        )
        values[fill_indices] = (
            np.bincount(group_ids, values[source[is_frontier_edge]]) / counts
        )
        fill_rounds[fill_indices] = step
    result = tile[["x", "y"]].assign(
        value=values, fill_round=pd.array(fill_rounds, "Int32")
    )
    return result[was_unfilled & tile["in_core"].to_numpy()]


def _find_neighbour_pairs(
    x: np.ndarray, y: np.ndarray, is_target: np.ndarray, radius_m: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (source, target) index pairs at most `radius_m` apart by searching the 3x3 buckets around each target."""
    column, row = (
        ((axis - axis.min()) // (radius_m * 1.001)).astype(np.int64) for axis in (x, y)
    )
    stride = row.max() + 2
    buckets = pd.DataFrame(
        {"bucket": column * stride + row, "source": np.arange(len(x))}
    )
    targets = buckets[is_target].rename(columns={"source": "target"})
    offsets = [dx * stride + dy for dx, dy in product((-1, 0, 1), repeat=2)]
    neighbour_buckets = pd.concat(
        targets.assign(bucket=targets["bucket"] + offset) for offset in offsets
    )
    source, target = (
        neighbour_buckets.merge(buckets, on="bucket")[["source", "target"]].to_numpy().T
    )
    is_within_radius = (
        np.hypot(x[source] - x[target], y[source] - y[target]) <= radius_m
    )
    return source[is_within_radius], target[is_within_radius]
