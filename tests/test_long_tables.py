"""Tests for correctness and per-row shuffle size of jobs that retain nearly every row of a long table."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pytest

from snowline.operators import long_tables
from snowline.plans import archive, daily, learning
from snowline.sources.schemas import TABLES
from snowline.statements import build_query
from snowline.streaming import daily as daily_streams
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    box,
    create_df,
    geom,
    write_inputs,
)

POINTS = [(1000 * x + 500, 1000 * y + 500) for x, y in product(range(20), range(15))]
DAYS = [date(2012, 3, 1) + timedelta(days) for days in range(400)]
ROW_COUNT = len(POINTS) * len(DAYS)
# Shuffle budget. A single row-level shuffle of this data writes about twice as much.
BYTES_PER_ROW = 10


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    randrange, daily_rows = Random(1).randrange, []
    for day, (x, y) in product(DAYS, POINTS):
        for delay in (1, 1, 60) if randrange(50) == 0 else (1,):
            received_at = datetime.fromordinal(day.toordinal() + delay)
            values = [hash((day.toordinal(), x, y, delay, n)) % 11 for n in range(3)]
            daily_rows.append((day, x, y, *values, received_at))
    annual_keys = product(
        range(1940, 2020),
        ["temperature", "precipitation", "ski_days", "snow_days", "snow_days"],
        POINTS,
    )
    input_dir = tmp_path_factory.mktemp("long")
    write_inputs(input_dir, **dict.fromkeys(TABLES, ()))
    return write_inputs(
        input_dir,
        grid_daily=daily_rows,
        grid_annual=[
            (year, metric, x, y, randrange(9), f"{randrange(2)}_{year}.csv")
            for year, metric, (x, y) in annual_keys
        ],
        zones=[
            (n, n, None, None, geom([box(x - 50, y - 50, x + 50, y + 50)]))
            for n, (x, y) in enumerate(POINTS)
        ],
        pop_cells=[
            (n, n, None, None, None, geom([box(x, y, x + 9, y + 9)]))
            for n, (x, y) in enumerate(POINTS, 1)
        ],
    )


def measure_shuffle_bytes(spark, job: Callable):
    """Run `job` and return its result as an Arrow table, along with the shuffle bytes written."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    rows = job().toArrow()
    return rows, get_total_shuffle_write() - bytes_before


def make_edge_case_df(spark, row_count: int):
    rng = Random(2)
    column_choices = (
        [None, 1, 2, 2, 2, 3],
        [None, NAN, 0.0, -0.0, *range(1, 30)],
        [None, "a", "z", "é"],
        [None, -1, 0, 5],
    )
    rows = [
        [rng.choice(choices) for choices in column_choices] for _ in range(row_count)
    ]
    return create_df(spark, "year int, x double, name string, value double", rows)


@pytest.mark.parametrize(("count", "greatest"), [(0, True), (900, True), (900, False)])
def test_deduplication_by_key_matches_group_by_aggregate(
    spark, monkeypatch, count, greatest
):
    monkeypatch.setattr(long_tables, "ROWS_PER_TASK", 130)
    df = make_edge_case_df(spark, count)
    agg_expr = f"{'max' if greatest else 'min'}(struct(name, value))"
    expected_df = spark.sql(
        f"SELECT year, x, {agg_expr} AS winner FROM {{rows}} GROUP BY year, x", rows=df
    )
    actual_df = long_tables.one_per_key(
        df, ["year", "x"], ["name", "value + 1"], greatest=greatest
    )
    assert_rows_equal(actual_df, expected_df.select("year", "x", "winner.*"))


def test_annual_upsert_stays_within_shuffle_budget(spark, folder):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: archive.annual_upsert(spark, folder)
    )
    assert_matches_sql(rows, build_query("annual_upsert"), folder)
    assert 0 < shuffle_bytes < BYTES_PER_ROW * ROW_COUNT


def test_monthly_close_stays_within_shuffle_budget(spark, folder):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: daily_streams.stream_monthly_close(spark, folder)
    )
    assert_matches_sql(rows, build_query("stream_monthly_close"), folder)
    assert 0 < shuffle_bytes < BYTES_PER_ROW * ROW_COUNT


def test_revision_merge_stays_within_shuffle_budget(spark, folder):
    since = datetime(2013, 3, 15)
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: daily.daily_revision_merge(spark, folder, since=since)
    )
    assert_matches_sql(rows, build_query("daily_revision_merge"), folder)
    assert 0 < shuffle_bytes < BYTES_PER_ROW * ROW_COUNT


def test_join_lookup_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(long_tables, "ROWS_PER_TASK", 130)
    lookup_rows = [
        (year, x, n)
        for n, (year, x) in enumerate(
            product([None, 2, 3, 4], [None, NAN, -0.0, 7, 8, 99])
        )
    ]
    df = make_edge_case_df(spark, 900)
    lookup_df = create_df(spark, "year int, x double, entry long", lookup_rows)
    expected_df = df.join(lookup_df, ["year", "x"], "left")
    assert_rows_equal(
        long_tables.join_lookup(df, lookup_df, ["year", "x"]), expected_df
    )


def test_snow_day_classifier_stays_within_shuffle_budget_without_broadcast(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("snowline.runtime.BROADCAST_LIMIT_BYTES", 0)
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: learning.snow_day_classifier(spark, folder)
    )
    assert len(rows) == len(POINTS) * sum(day.year == 2013 for day in DAYS)
    assert 0 < shuffle_bytes < BYTES_PER_ROW * ROW_COUNT


def test_zone_snow_stream_stays_within_shuffle_budget(spark, folder):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: daily_streams.stream_zone_snow(spark, folder)
    )
    assert_matches_sql(rows, build_query("stream_zone_snow"), folder)
    assert len(rows) == ROW_COUNT and 0 < shuffle_bytes < 2 * BYTES_PER_ROW * ROW_COUNT
