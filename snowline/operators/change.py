"""Change between two periods, and datasets derived from a change map (type, x, y, diff_abs, diff_rel)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowline.climate import (
    BASELINE_DECADE,
    GRID_SPACING_M,
    LATEST_DECADE,
    METRICS,
    Period,
)
from snowline.functions import exprs
from snowline.functions.numbers import change_columns, is_finite, nan_to_null
from snowline.functions.projection import point_to_lon_lat
from snowline.operators.components import connected_components
from snowline.operators.groups import top_per_group, with_group_totals
from snowline.operators.spatial import join_within_distance
from snowline.runtime import materialize

TILE_SIZES_M = (3000, 12000, 48000)

# Minimum number of lost days for a ski season to count as substantially shorter.
SKI_DAY_LOSS_THRESHOLD = 20

_HAS_CHANGE = is_finite("diff_abs")
_BLOCK_WIDTH_IN_POINTS = 64


def compute_period_change(
    df: DataFrame,
    keys: Sequence[str],
    baseline: Period = BASELINE_DECADE,
    latest: Period = LATEST_DECADE,
) -> DataFrame:
    """Compute each period's count and mean of `value`, and the change in the mean, in one aggregation by `keys`."""
    value_exprs = {
        name: f"if({period.holds()}, {nan_to_null('value')}, NULL)"
        for name, period in (("baseline", baseline), ("latest", latest))
    }
    count_exprs = (
        f"count({expr}) AS {name}_count" for name, expr in value_exprs.items()
    )
    mean_exprs = (f"avg({expr}) AS {name}" for name, expr in value_exprs.items())
    return (
        df.filter(f"{baseline.holds()} OR {latest.holds()}")
        .groupBy(*keys)
        .agg(*exprs(*count_exprs, *mean_exprs))
        .selectExpr("*", *change_columns("baseline", "latest"))
    )


def pivot_change_by_point(changes_df: DataFrame) -> DataFrame:
    """Pivot to one row per point, with its longitude, latitude and one absolute change column per metric."""
    metric_exprs = (
        f"max(if(type = '{metric}', diff_abs, NULL)) AS {metric}" for metric in METRICS
    )
    lon_lat_expr = f"inline(array({point_to_lon_lat('x', 'y')})) AS (lon, lat)"
    return (
        changes_df.groupBy("x", "y")
        .agg(*exprs(*metric_exprs))
        .selectExpr("x", "y", lon_lat_expr, *METRICS)
    )


def aggregate_change_by_tile(
    changes_df: DataFrame, tile_sizes_m: Sequence[int] = TILE_SIZES_M
) -> DataFrame:
    """Compute the point count and the mean, minimum and maximum change for square tiles of each size."""
    return (
        changes_df.filter(_HAS_CHANGE)
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{size:d}' for size in tile_sizes_m)})) AS tile_size",
        )
        .groupBy(
            *exprs(
                "type",
                "tile_size",
                "floor(x / tile_size) AS tile_x",
                "floor(y / tile_size) AS tile_y",
            )
        )
        .agg(
            *exprs(
                "count(*) AS point_count",
                "avg(diff_abs) AS mean_change",
                "min(diff_abs) AS min_change",
                "max(diff_abs) AS max_change",
            )
        )
    )


def compute_decile_breaks(changes_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the nine approximate decile boundaries per metric, with a rank error of 1/accuracy."""
    quantiles_sql = ", ".join(f"0.{decile}D" for decile in range(1, 10))
    return (
        changes_df.filter(_HAS_CHANGE)
        .groupBy("type")
        .agg(
            *exprs(
                "count(*) AS point_count",
                f"percentile_approx(diff_abs, array({quantiles_sql}), {accuracy:d}) AS breaks",
            )
        )
        .selectExpr(
            "type", "point_count", "posexplode(breaks) AS (position, break_value)"
        )
        .selectExpr("type", "position + 1 AS decile", "point_count", "break_value")
    )


def select_ski_day_changes(changes_df: DataFrame) -> DataFrame:
    """Return (x, y, diff_abs) for points with a finite change in ski days."""
    return changes_df.filter(f"type = 'ski_days' AND {_HAS_CHANGE}").select(
        "x", "y", "diff_abs"
    )


def find_loss_regions(
    changes_df: DataFrame,
    min_days_lost: float = SKI_DAY_LOSS_THRESHOLD,
    radius_m: float = GRID_SPACING_M,
) -> DataFrame:
    """Group points that lost at least `min_days_lost` ski days into connected regions of neighbouring points.

    A region is identified by its southernmost, then westernmost, point.
    """
    losses_df = select_ski_day_changes(changes_df).filter(
        f"diff_abs <= {-min_days_lost!r}D"
    )
    points_df = materialize(
        losses_df.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    nodes_df = points_df.drop("diff_abs")
    edges_df = join_within_distance(nodes_df, nodes_df, radius_m).filter(
        "node < near.node"
    )
    components_df = connected_components(
        edges_df.selectExpr("node AS a", "near.node AS b", "x", "y"),
        radius_m * _BLOCK_WIDTH_IN_POINTS,
    )
    members_df = points_df.join(components_df, "node", "left").selectExpr(
        "x", "y", "diff_abs", "coalesce(component, node) AS region"
    )
    return with_group_totals(
        materialize(members_df),
        ["region"],
        "min(struct(y, x)) AS first",
        "count(*) AS point_count",
        "avg(diff_abs) AS mean_change",
    ).selectExpr(
        "x",
        "y",
        "first.x AS region_x",
        "first.y AS region_y",
        "point_count",
        "mean_change",
    )


def get_extreme_zones(zone_changes_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` and bottom `n` zones by `diff_abs` for each metric."""
    candidates_df = zone_changes_df.filter(_HAS_CHANGE).selectExpr(
        "*",
        "stack(2, 'highest', -diff_abs, 'lowest', diff_abs) AS (direction, sort_key)",
    )
    return top_per_group(
        candidates_df, ["type", "direction"], ["sort_key", "zone_code"], n, "position"
    ).drop("sort_key")
