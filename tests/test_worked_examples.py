"""Check job output against hand-calculated results for a small synthetic country with two zones."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from snowline.plans import comparisons, daily, maps, population, timelines, trends
from tests.support import INF, NAN, assert_rows_equal, box, geom, write_inputs

# Cells 1 and 2 are in West, cell 3 is in East, cell 4 touches their border and cell 5 is outside both zones.
CELLS = [
    (1, 60, 30.0, 25, 35, 0),
    (2, 40, 55.0, None, None, 2000),
    (3, 300, NAN, 100, 200, 12_000),
]
CELLS += [(4, 999, None, None, None, 9000), (5, 1, None, None, None, 50_000)]

# Ski days by year for the grid points in cells 1, 2 and 3, and for one offshore point in East.
SKI_DAYS = {
    500: {1961: 50, 1991: NAN, 2013: 20},
    2500: {1961: 0, 1991: 30, 2013: 30},
    12_500: {1961: 10, 2013: 36},
    19_000: {1961: 7, 2013: 7},
}

# Snow depths keyed by date, then by x. The reading for 1991-12-31 was revised downwards.
DEPTHS = {
    (1989, 12, 24): {500: 5},
    (1990, 12, 24): {500: None, 2500: 6},
    (1991, 12, 24): {500: 30},
}
DEPTHS |= {
    (1991, 12, 31): {500: 40},
    (1992, 1, 9): {500: 40},
    (1992, 6, 30): {500: 25},
    (1992, 7, 1): {500: 26},
}
REVISED_READING = (date(1991, 12, 31), 500, 500, None, None, 99, datetime(1992, 1, 1))

PUBLISHED_CSV = "type,year,value\nski_days,1961,9\nski_days,1961,50.00004\nski_days,1971,20\nski_days,2013,41\n"


def response(model_value: float) -> str:
    bands = [[2031, 0, 2], [2032, 0, 2]]
    modelled = [[2031, 1], [2032, model_value]]
    observed = [[2031, 2], [2032, 3]]
    return json.dumps(
        {
            "data": {
                "minMaxModelValues": bands,
                "modelValues": modelled,
                "obsValues": observed,
            }
        }
    )


def make_slab_row(year: int, day_offset: int, raw_values: list[float]) -> tuple:
    return (
        f"sd_{year}.nc",
        "snow_depth",
        day_offset,
        "days since 2018-12-01",
        500,
        [500, 2500, 12_500],
        raw_values,
        -1,
        0.1,
        None,
    )


def make_case(job, columns: str, *expected_rows: tuple, where: str = "true"):
    return pytest.param(job, columns.split(), where, expected_rows, id=job.__name__)


CASES = [
    make_case(
        population.cell_zone_overlay,
        "cell_id zone_name",
        (1, "West"),
        (2, "West"),
        (3, "East"),
        (4, "West"),
        (4, "East"),
    ),
    make_case(
        population.cell_assignment_report,
        "cell_id status",
        (3, "ranked"),
        (4, "border"),
        (5, "outside"),
        where="cell_id > 2",
    ),
    make_case(
        population.zone_demographics,
        "*",
        ("0001", 2, 100, 25, 35, 40, 0.6, 1),
        ("0002", 1, 300, 100, 200, None, 1, 1),
    ),
    make_case(
        timelines.national_averages,
        "year value zone_count",
        (1961, 30, 2),
        (1991, 30, 1),
        (2013, 28, 2),
    ),
    make_case(
        timelines.population_weighted_averages,
        "year weighted_value",
        (1961, 20),
        (1991, 30),
        (2013, 32),
    ),
    make_case(
        timelines.zone_fallback_report,
        "*",
        ("0001", "ski_days", 3, 1, 2, 2, 2, 0),
        where="zone_code = '0001'",
    ),
    make_case(
        timelines.zone_area_means,
        "zone_code value_count mean_value",
        ("0001", 2, 25),
        ("0002", 1, 10),
        where="year = 1961",
    ),
    make_case(
        timelines.cell_point_join,
        "cell_id rank x",
        (1, 1, 500),
        (2, 2, 2500),
        (3, 1, 12_500),
    ),
    make_case(
        timelines.christmas_eve_snow,
        "*",
        (2018, "0001", "West", 0, 40, 2),
        (2018, "0002", "East", None, 300, 1),
    ),
    make_case(
        timelines.white_christmas_odds,
        "*",
        ("0001", "1961-1990", 2, 1, 0.5, 5.5, 1990),
        ("0001", "1991-2020", 1, 1, 1, 30, 1991),
    ),
    make_case(
        timelines.population_exposure,
        "*",
        ("0001", 100, 100, 60, -6),
        ("0002", 300, 300, 0, 26),
    ),
    make_case(
        timelines.publication_diff,
        "year old_value new_value change",
        *[
            (1961, 50, 50, "same"),
            (1971, 20, None, "removed"),
            (1991, None, 30, "added"),
            (2013, 41, 20, "changed"),
        ],
        where="zone_code = '0001'",
    ),
    make_case(
        maps.normals_map,
        "x diff_abs diff_rel",
        (500, -30, 0.4),
        (2500, 30, INF),
        (12_500, 26, 3.6),
    ),
    make_case(
        maps.change_map_tiles,
        "tile_x point_count mean_change",
        (0, 2, 0),
        (1, 1, 26),
        where="tile_size = 12000",
    ),
    make_case(
        trends.record_years,
        "*",
        *(
            ("ski_days", *row)
            for row in [(1961, 3, 0, 0, 1), (1991, 1, 1, 0, 1), (2013, 3, 1, 1, 1)]
        ),
    ),
    make_case(
        trends.point_trends,
        "x slope_per_decade fitted_2022 r_squared",
        (12_500, 5, 40.5, 1),
        (19_000, 0, 7, None),
        where="x > 9000",
    ),
    make_case(
        trends.rolling_decade_change,
        "year year_count change",
        (1961, 1, 0),
        (2013, 1, -30),
        where="x = 500",
    ),
    make_case(
        trends.zone_robust_trends,
        "*",
        ("0001", "ski_days", 3, 10 * (41 - 29.50002) / 52, 2, 1, 1 / 3),
    ),
    make_case(
        trends.zone_anomalies,
        "year anomaly year_rank",
        (1961, 4.75001, 2),
        (1971, -4.75001, 3),
        (2013, 16.24999, 1),
    ),
    make_case(
        trends.zone_change_rankings,
        "direction zone_name diff_abs",
        ("highest", "West", 11.5),
        ("lowest", "West", 11.5),
    ),
    make_case(
        daily.ski_spells,
        "start_date end_date reading_count peak_depth ongoing",
        (date(1991, 12, 24), date(1992, 1, 9), 3, 40, False),
        (date(1992, 7, 1), date(1992, 7, 1), 1, 26, True),
    ),
    make_case(
        daily.snow_seasons,
        "*",
        (
            500,
            500,
            1992,
            4,
            4,
            3,
            date(1991, 12, 24),
            date(1992, 6, 30),
            40,
            date(1991, 12, 31),
        ),
        where="winter = 1992",
    ),
    make_case(
        daily.monthly_normals,
        "*",
        (500, 500, 12, 2, None, None, 35, 1),
        where="month = 12",
    ),
    make_case(
        daily.daily_coverage,
        "variable day_count point_count full_points empty_points coverage",
        *[
            ("tg", 1, 2, 0, 2, 0),
            ("rr", 1, 2, 0, 2, 0),
            ("snow_depth", 1, 2, 1, 1, 0.5),
        ],
        where="year = 1990",
    ),
    make_case(
        comparisons.scenario_gap, "period rcp45 rcp85 gap", ("2031-2060", 1.5, 3, 1.5)
    ),
    make_case(
        comparisons.projection_band_check,
        "scenario below_count inside_count above_count bias mean_abs_error",
        ("RCP45", 0, 1, 1, 1, 1),
        ("RCP85", 0, 1, 1, -0.5, 1.5),
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per job. Jobs run concurrently because they are mostly idle on small tables."""
    now = datetime(2024, 1, 1)
    readings = [
        (date(*day), x, 500, NAN, None, depth, now)
        for day, by_x in DEPTHS.items()
        for x, depth in by_x.items()
    ]
    zone_boundaries = {
        "West": box(-9, -9, 10_000, 2000),
        "East": box(10_000, -9, 20_000, 2000),
    }
    folder = write_inputs(
        tmp_path_factory.mktemp("country"),
        zones=[
            (n, n, [name], ["nor"], geom([ring]))
            for n, (name, ring) in enumerate(zone_boundaries.items(), 1)
        ],
        land=[(1, geom([box(0, 0, 15_000, 2000)]))],
        pop_cells=[
            (*fields, geom([box(x, 0, x + 1000, 1000)])) for *fields, x in CELLS
        ],
        grid_annual=[
            (year, "ski_days", x, 500, n, f"{year}.csv")
            for x, by_year in SKI_DAYS.items()
            for year, n in by_year.items()
        ],
        grid_daily=[*readings, REVISED_READING],
        grid_slabs=[
            make_slab_row(2018, 23, [-1, 0, NAN]),
            make_slab_row(2018, 22, [5] * 3),
            make_slab_row(2017, 23, [5] * 3),
        ],
        series_files=[("out/0001.csv", PUBLISHED_CSV)],
        areas=[("NO", "All", None)],
        projection_documents=[
            ("NO", "air_temperature", s, now, response(m))
            for s, m in (("RCP45", 2), ("RCP85", 5))
        ],
    )
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
        for job, *_ in (c.values for c in CASES)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "columns", "where", "expected"), CASES)
def test_job_matches_hand_calculated_results(
    spark, results, job, columns, where, expected
):
    assert_rows_equal(
        spark.createDataFrame(results[job].result()).filter(where).select(*columns),
        expected,
    )
