"""Compare approximate aggregates with exact results and evaluate models on held-out years."""

import numpy as np
import pytest

from snowline.models.regions import NORMALS, RegionModel
from snowline.models.ski_days import SkiDaysModel
from snowline.models.snow_cover import SnowCoverModel
from snowline.operators.readings import QUANTILES, get_latest_readings
from snowline.plans import daily, learning, maps
from snowline.sources.inputs import read_input
from snowline.statements import build_query
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    create_df,
    query,
    collect_records,
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, tmp_path_factory):
    return odd_tables.prepare_input_folder(request.param, tmp_path_factory)


def assert_near_rank(estimate, values, quantile, relative_error):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


def test_daily_quantiles(spark, folder):
    sql = """SELECT year(time) AS year, variable, list(value) AS exact
             FROM grid_daily UNPIVOT (value FOR variable IN (tg, rr, snow_depth)) WHERE isfinite(value) GROUP BY ALL"""
    groups = {
        (row["year"], row["variable"]): row["exact"]
        for row in query(sql, folder).to_pylist()
    }
    for row in collect_records(daily.approx_daily_quantiles(spark, folder)):
        values = groups.pop((row["year"], row["variable"]))
        assert (
            row["value_count"] == len(values)
            and row["p05"] <= row["p50"] <= row["p95"] <= row["p99"]
        )
        for name, quantile in QUANTILES.items():
            assert_near_rank(row[name], values, quantile, 0.002)
    assert not groups


def test_change_breaks(spark, folder):
    sql = f"SELECT type, list(diff_abs) AS exact FROM ({build_query('change_map')}) WHERE isfinite(diff_abs) GROUP BY ALL"
    groups = {row["type"]: row["exact"] for row in query(sql, folder).to_pylist()}
    rows = collect_records(maps.approx_change_breaks(spark, folder))
    assert (
        len({(row["type"], row["decile"]) for row in rows})
        == len(rows)
        == 9 * len(groups)
    )
    for row in rows:
        assert row["point_count"] == len(groups[row["type"]])
        assert_near_rank(
            row["break_value"], groups[row["type"]], row["decile"] / 10, 0.01
        )


def test_snow_extent(spark, folder):
    sql = """SELECT level, date_trunc(level, time)::DATE AS period_start, count(*) AS row_count,
                    count(DISTINCT (x, y)) FILTER (snow_depth > 5 AND NOT isnan(snow_depth)) AS snow_points,
                    count(DISTINCT (x, y)) FILTER (snow_depth > 25 AND NOT isnan(snow_depth)) AS ski_points
             FROM (SELECT *, unnest(['month', 'year', 'decade']) AS level FROM grid_daily) GROUP BY ALL ORDER BY ALL"""
    estimates = collect_records(
        daily.approx_snow_extent(spark, folder).orderBy("level", "period_start")
    )
    for estimate, exact in zip(estimates, query(sql, folder).to_pylist(), strict=True):
        approx_columns = [name for name in ("snow_points", "ski_points") if exact[name]]
        assert estimate == exact | {
            name: pytest.approx(exact[name], rel=0.05, abs=2) for name in approx_columns
        }


def test_models_score_all_eligible_rows_within_range(spark, folder):
    seasons_sql = """SELECT x, y, year, avg(value) FILTER (type = 'ski_days') AS ski_days FROM grid_annual
               WHERE year >= 2013 AND isfinite(value)
                 AND type IN ('temperature', 'precipitation', 'ski_days', 'snow_depth')
               GROUP BY ALL HAVING count(DISTINCT type) = 4"""
    in_range = "predicted BETWEEN 0 AND 366 AND predicted_warmer BETWEEN 0 AND 366"
    seasons_df = learning.ski_days_model(spark, folder).where(in_range)
    assert_matches_sql(
        seasons_df.drop("predicted", "predicted_warmer"), seasons_sql, folder
    )

    readings_sql = f"""SELECT time, x, y, snow_depth > 5 AS is_snow_day FROM ({build_query("daily_revision_merge")})
                   WHERE year(time) >= 2013 AND isfinite(tg) AND isfinite(rr)"""
    days_df = learning.snow_day_classifier(spark, folder).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(days_df.drop("probability"), readings_sql, folder)

    mean_exprs = ", ".join(
        f"avg(value) FILTER (type = '{name}') AS {name}" for name in NORMALS
    )
    normals_sql = f"""SELECT x, y, {mean_exprs} FROM grid_annual WHERE year BETWEEN 1991 AND 2020 AND isfinite(value)
                  GROUP BY ALL HAVING {" + ".join(NORMALS)} IS NOT NULL"""
    regions_df = learning.climate_regions(spark, folder).where("region BETWEEN 1 AND 6")
    assert_matches_sql(regions_df.drop("region"), normals_sql, folder)


def write_modified_future_inputs(spark, tmp_path, table_name, column, expr):
    df = read_input(spark, get_data_folder("sf0.01"), table_name)
    df.selectExpr(f"* EXCEPT ({column})", f"{expr} AS {column}").write.parquet(
        str(tmp_path / f"{table_name}.parquet")
    )
    return str(tmp_path)


def test_ski_days_on_held_out_years(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    scored_df = learning.ski_days_model(spark, folder, str(tmp_path))
    pdf = scored_df.toArrow().to_pandas()
    sql = """SELECT avg(value)
             FROM grid_annual SEMI JOIN (FROM grid_annual WHERE type = 'snow_depth') USING (x, y, year)
             WHERE type = 'ski_days' AND year < 2013 AND isfinite(value)"""
    training_mean = query(sql, folder)[0][0].as_py()
    assert np.linalg.norm(pdf.predicted - pdf.ski_days) <= 0.25 * np.linalg.norm(
        training_mean - pdf.ski_days
    )
    assert (pdf.predicted_warmer < pdf.predicted).all()

    longer_seasons_expr = "value + if(type = 'ski_days' AND year > 2012, 50, 0)"
    modified_folder = write_modified_future_inputs(
        spark, tmp_path, "grid_annual", "value", longer_seasons_expr
    )
    assert_rows_equal(
        learning.ski_days_model(spark, modified_folder).drop("ski_days"),
        scored_df.drop("ski_days"),
    )

    climates_df = create_df(
        spark, "temperature double, precipitation double", [(-5, 1000), (20, 1000)]
    )
    cold, hot = collect_records(
        SkiDaysModel.load(spark, str(tmp_path / "models/ski_days")).predict(
            climates_df, "days"
        )
    )
    assert cold["days"] > 150 and hot["days"] < 1


def test_snow_cover_on_held_out_years(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    scored_df = learning.snow_day_classifier(spark, folder, str(tmp_path))
    sql = """SELECT sum((probability - is_snow_day::INT) ^ 2) / sum((usual - is_snow_day::INT) ^ 2)
             FROM scored JOIN (SELECT month(time) AS month, avg((snow_depth > 5)::INT) AS usual FROM grid_daily
                               WHERE year(time) < 2013 AND NOT isnan(snow_depth) GROUP BY ALL) ON month = month(time)"""
    assert query(sql, folder, scored=scored_df.toArrow())[0][0].as_py() <= 0.4

    modified_folder = write_modified_future_inputs(
        spark,
        tmp_path,
        "grid_daily",
        "snow_depth",
        "if(year(time) > 2012, 99, snow_depth)",
    )
    assert_rows_equal(
        learning.snow_day_classifier(spark, modified_folder).drop("is_snow_day"),
        scored_df.drop("is_snow_day"),
    )

    holdout_df = get_latest_readings(read_input(spark, folder, "grid_daily")).join(
        scored_df, ["time", "x", "y"], "semi"
    )
    rescored_df = SnowCoverModel.load(
        spark, str(tmp_path / "models/snow_cover")
    ).predict(holdout_df)
    assert_rows_equal(
        rescored_df.select("time", "x", "y", "probability"),
        scored_df.drop("is_snow_day"),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_climate_regions_are_compact_and_ordered(spark, tmp_path, scale):
    assigned_df = learning.climate_regions(spark, get_data_folder(scale), str(tmp_path))
    points_pdf = assigned_df.toArrow().to_pandas()
    normals = points_pdf[list(NORMALS)]
    scaled = (normals - normals.mean()) / normals.std(ddof=0)
    centroids = scaled.groupby(points_pdf.region).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.temperature.is_monotonic_increasing
    )
    sq_dists = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[points_pdf.index, points_pdf.region - 1]
    assert (
        assigned_sq_dists <= sq_dists.min(axis=1)
    ).mean() >= 0.97 and assigned_sq_dists.sum() <= 0.2 * scaled.size
    loaded_model = RegionModel.load(spark, str(tmp_path / "models/climate_regions"))
    assert_rows_equal(loaded_model.assign(assigned_df.drop("region")), assigned_df)


@pytest.mark.parametrize(
    ("climates", "regions"),
    [([1], 1), ([1, 2, 3], 3), ([0, 1e-9, 2e-9, 3e-9, 4e-9, 5e-9, 90], 6)],
)
def test_region_count_with_few_distinct_climates(spark, climates, regions):
    points_df = create_df(
        spark,
        ", ".join(f"{name} double" for name in NORMALS),
        [(t, 0.1, 7) for t in climates] * 20,
    )
    assigned_df = RegionModel.fit(points_df).assign(points_df)
    assert_rows_equal(
        assigned_df.select("region").distinct(),
        [(region + 1,) for region in range(regions)],
    )


@pytest.mark.parametrize(
    "cases",
    [
        [(3, 900, 40)],
        [(3, 900, 0), (5, 0, 0), (9, -1, 0)],
        [(-9, 900, 366), (9, 900, 0)],
        [(0, 0, 183), (0, 0, 183)],
    ],
    ids=["one case", "never skiable", "perfectly separated", "nothing to learn"],
)
def test_ski_days_model_fits_degenerate_training_sets(spark, cases):
    train_df = create_df(
        spark, "temperature double, precipitation double, ski_days double", cases
    )
    for row in collect_records(
        SkiDaysModel.fit(train_df).predict(train_df, "predicted")
    ):
        assert row["predicted"] == pytest.approx(row["ski_days"], abs=1)
