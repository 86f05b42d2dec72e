"""Tests for ranking, connected components and gap filling on inputs spanning many partitions, blocks and sweeps."""

import math
from itertools import count, groupby, product
from random import Random
from statistics import fmean

import pytest

from snowline.operators.change import find_loss_regions
from snowline.operators.components import connected_components
from snowline.operators.gap_fill import fill_gaps
from snowline.operators.groups import number_rows
from snowline.operators.settlements import cluster_settlements
from snowline.operators.spatial import join_within_distance
from snowline.plans.maps import fill_masked_points
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    box,
    create_df,
    geom,
    write_inputs,
)


def test_number_rows_handles_skewed_group_spanning_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + list("abxyz")), rng.choice([1, 1, 1, 2, 9]), i)
        for i in range(3000)
    ]
    ranked_df = number_rows(
        create_df(spark, "zone string, size int, id int", rows),
        "zone",
        ["-size", "id"],
        "rank",
    )
    groups = groupby(
        sorted(rows, key=lambda row: (row[0], -row[1], row[2])), key=lambda row: row[0]
    )
    assert_rows_equal(
        ranked_df,
        [(*row, rank) for _, group in groups for rank, row in enumerate(group, 1)],
    )


def test_connected_components_merges_long_chains_across_blocks_and_axes(spark):
    rng = Random(2)
    points = list(product(range(-20, 20), repeat=2))
    node_ids = dict(zip(points, rng.sample(range(-(2**62), 2**62, 2**40), len(points))))
    adjacent_pairs = (
        (p, q) for p in points for q in ((p[0] + 1, p[1]), (p[0], p[1] + 1))
    )
    edges = [
        (node_ids[p], node_ids[q], *p)
        for p, q in adjacent_pairs
        if q in node_ids and rng.random() < 0.52
    ]

    component_by_node = {n: {n} for edge in edges for n in edge[:2]}
    for a, b, *_ in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        create_df(spark, "a long, b long, x double, y double", edges * 2), block_m=1
    )
    assert_rows_equal(
        actual_df, [(n, min(component)) for n, component in component_by_node.items()]
    )


def test_clustering_avoids_pairwise_join_of_identical_geometries(spark):
    square_df = create_df(
        spark, "pop_cells", [(0, 60, None, None, None, geom([box(0, 0, 1000, 1000)]))]
    )
    cells_df = square_df.selectExpr(
        "explode(sequence(1L, 50000)) AS cell_id", "population", "geom"
    )
    assert_rows_equal(
        cluster_settlements(cells_df).drop("cell_id").distinct(),
        [(1, 50_000, 3_000_000, 1)],
    )


def test_clustering_merges_overlapping_cells_but_not_small_disjoint_cells(spark):
    overlapping = [
        box(offset, offset, offset + 1000, offset + 1000) for offset in range(600)
    ]
    disjoint = [
        box(5000 + 2 * i, 2 * j, 5001 + 2 * i, 2 * j + 1)
        for i, j in product(range(30), repeat=2)
    ]
    cells_df = create_df(
        spark,
        "pop_cells",
        [
            (n, 50, None, None, None, geom([ring]))
            for n, ring in enumerate(overlapping + disjoint)
        ],
    )
    expected = [(0, 600), *((n, 1) for n in range(600, 1500))]
    assert_rows_equal(
        cluster_settlements(cells_df).select("settlement_id", "cell_count").distinct(),
        expected,
    )


def brute_force_fill_gaps(values, radius):
    filled = {point: (value, 0) for point, value in values.items() if value is not None}
    for step in count(1):
        neighbour_values = {
            p: [v for q, (v, _) in filled.items() if math.dist(p, q) <= radius]
            for p in values
            if p not in filled
        }
        newly_filled = {
            point: (fmean(samples), step)
            for point, samples in neighbour_values.items()
            if samples
        }
        if not newly_filled:
            return [(*point, *filled.get(point, (None, None))) for point in values]
        filled |= newly_filled


@pytest.mark.parametrize("steps_per_sweep", [3, 32])
def test_fill_gaps_matches_brute_force(spark, steps_per_sweep):
    rng = Random(3)
    grid = [
        (1500 * i, 1500 * j)
        for i, j in product(range(-14, 14), range(-4, 4))
        if rng.random() < 0.85
    ]
    values = dict.fromkeys(
        [*grid, *((x + 500, y) for x, y in grid[::9]), (90000, 0), (INF, 0)]
    )
    values |= {grid[0]: 1.0, grid[5]: -7.0, grid[60]: 20.0}
    points_df = create_df(
        spark,
        "x double, y double, value double",
        [(*point, value) for point, value in values.items()],
    )
    expected = brute_force_fill_gaps(values, 1500)
    assert max(row[3] or 0 for row in expected) > 15
    assert_rows_equal(fill_gaps(points_df, 1500, steps_per_sweep), expected)


def test_fill_masked_points_uses_finite_temperatures_from_normal_period(
    spark, tmp_path
):
    rows = [
        (1991, "temperature", 0, 2),
        (2020, "temperature", 0, 4),
        (2020, "temperature", 0, INF),
    ]
    rows += [
        (1990, "temperature", 1500, 99),
        (2000, "temperature", 3000, 9),
        (2000, "temperature", 4500, NAN),
    ]
    rows += [(2000, "ski_days", 6000, 1), (2000, "ski_days", 7501, 1)]
    input_dir = write_inputs(
        tmp_path,
        grid_annual=[
            (year, metric, x, 0, value, "f") for year, metric, x, value in rows
        ],
    )
    expected = [
        (0, 3, 0),
        (1500, 6, 1),
        (3000, 9, 0),
        (4500, 9, 1),
        (6000, 9, 2),
        (7501, None, None),
    ]
    assert_rows_equal(fill_masked_points(spark, input_dir).drop("y"), expected)


DENSE_PATCH = [(10.0 + 35 * i, 10.0 + 35 * j) for i, j in product(range(40), repeat=2)]


def test_distance_join_distributes_skewed_tile_across_tasks(spark):
    points_df = create_df(spark, "x double, y double", DENSE_PATCH)
    task_counts_df = (
        join_within_distance(points_df, points_df, 1500)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [row["count"] for row in task_counts_df.collect()]
    assert sum(counts) == sum(
        math.dist(p, q) <= 1500 for p, q in product(DENSE_PATCH, repeat=2)
    )
    assert len(counts) >= min(3, spark.sparkContext.defaultParallelism)


def test_gap_filling_and_loss_regions_handle_dense_points(spark):
    values = dict.fromkeys(
        [*DENSE_PATCH, *((1375 + 1500 * step, 10) for step in range(1, 4)), (9000, 10)]
    )
    values |= {DENSE_PATCH[0]: 1.0, DENSE_PATCH[3]: 8.0}
    points_df = create_df(
        spark,
        "x double, y double, value double",
        [(*point, value) for point, value in values.items()],
    )
    assert_rows_equal(fill_gaps(points_df, 1500), brute_force_fill_gaps(values, 1500))
    regions_df = find_loss_regions(
        points_df.selectExpr("'ski_days' AS type", "x", "y", "-30D AS diff_abs")
    )
    assert_rows_equal(
        regions_df.select("region_x", "point_count").distinct(), [(10, 1603), (9000, 1)]
    )
