"""Physical plan properties that jobs need in order to scale to large tables."""

import math
import re
from types import SimpleNamespace

import pytest

from snowline.operators.spatial import RegionIndex
from snowline.operators.tiling import TILE, build_chips, explode_polygon_edges
from snowline.plans import daily, maps, population, timelines, trends
from snowline.runtime import get_shared_folder
from snowline.sources.inputs import read_input
from tests.support import box, get_data_folder, geom, layer, write_inputs


@pytest.fixture
def plan_of(spark, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    return (
        lambda job: job(spark, get_data_folder("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "job",
    [
        daily.daily_land_anomalies,
        daily.ski_spells,
        daily.snow_seasons,
        daily.approx_snow_extent,
        maps.read_land_changes,
        timelines.read_zone_series,
        timelines.zone_area_means,
        trends.record_years,
        trends.rolling_decade_change,
    ],
)
def test_grid_rows_stay_in_jvm_and_are_partially_aggregated_before_shuffle(
    plan_of, job
):
    plan = plan_of(job)
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas|SinglePartition", plan
    )
    plan_above_scan, _ = plan.split("FileScan parquet")
    assert "partial_" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(year,1960)" in plan_of(maps.read_land_changes)
    assert "GreaterThanOrEqual(time,1991-01-01)" in plan_of(daily.monthly_normals)
    assert "In(time, [1961-12-24,1962-12-24," in plan_of(timelines.white_christmas_odds)
    assert (
        "struct<time:date,x:double,y:double,snow_depth:double,received_at"
        in plan_of(daily.ski_spells)
    )


@pytest.mark.parametrize(
    "job", [population.top_cell_points, trends.zone_change_rankings]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of(job))


def test_large_polygon_is_split_across_many_join_keys(spark):
    angles = [2 * math.pi * step / 20_000 for step in range(20_000)]
    polygon_df = layer(
        spark,
        [
            [
                [
                    [
                        (200_000 * math.cos(angle), 200_000 * math.sin(angle))
                        for angle in angles
                    ]
                ]
            ]
        ],
    )
    chips_df = build_chips(explode_polygon_edges(polygon_df, 2048))
    key_count, max_edges = chips_df.selectExpr(
        f"count(DISTINCT {', '.join(TILE)})", "max(size(edges))"
    ).first()
    assert key_count > 29_000 and max_edges < 60


def test_large_index_from_small_file_is_not_broadcast(spark, tmp_path):
    squares = [(n, geom([box(n * 2e6, 0, n * 2e6 + 1e6, 1e6)])) for n in range(8)]
    region_index = RegionIndex(
        read_input(spark, write_inputs(tmp_path, land=squares), "land")
    )
    joined_df = region_index.covering(
        spark.range(10**9).selectExpr("double(id) AS x", "1D AS y")
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
