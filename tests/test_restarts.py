"""Jobs that keep state survive being stopped at the worst moment, and being run again."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snowline.plans import archive, daily
from snowline.sinks.merge import StoredTable
from snowline.statements import build_query
from snowline.streaming import daily as daily_streams
from snowline.streaming import landing as landing_streams
from snowline.streaming import maps as map_streams
from snowline.streaming.feed import Feed
from snowline.streaming.log import BatchLog
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    create_df,
    query,
    read_parquet,
    collect_records,
    table,
    write_inputs,
)

TABLES = odd_tables.build()


class Stop(Exception):
    """Stands in for a killed job."""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **TABLES)


def inject_failure_after(patch, owner, name, calls):
    """Let a function do its work, but stop the job right after its `calls`-th call."""
    original = getattr(owner, name)
    remaining = iter(range(calls - 1, -1, -1))

    def stopping(*args, **kwargs):
        original(*args, **kwargs)
        if not next(remaining):
            raise Stop

    patch.setattr(owner, name, stopping)


def test_a_merge_stopped_while_replacing_a_folder_loses_nothing(
    spark, tmp_path, monkeypatch
):
    schema = "id int, value string, year int"
    first = create_df(
        spark, schema, [(1, "old", 2000), (2, "old", 2000), (3, "old", 2001)]
    )
    stored = StoredTable(spark, str(tmp_path / "table"), first.schema, "year")
    stored.create_if_absent(first)
    untouched = list_data_files(tmp_path / "table/year=2001")

    def ruin_folder_and_stop(*_):
        for part in list_data_files(tmp_path / "table/year=2000"):
            part.write_bytes(b"")
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(StoredTable, "_replace", ruin_folder_and_stop)
        stored.upsert(create_df(spark, schema, [(2, "new", 2000)]), ["id"])
    assert_rows_equal(
        stored.read(), [(1, "old", 2000), (2, "new", 2000), (3, "old", 2001)]
    )

    stored.create_if_absent(first)
    stored.upsert(create_df(spark, schema, [(2, "newer", 2000), (4, None, -7)]), ["id"])
    assert_rows_equal(
        stored.read(),
        [(1, "old", 2000), (2, "newer", 2000), (3, "old", 2001), (4, None, -7)],
    )
    assert list_data_files(tmp_path / "table/year=2001") == untouched


def test_upserting_the_archive_again_touches_only_the_new_years(
    spark, folder, tmp_path
):
    first = archive.annual_upsert(spark, folder, str(tmp_path)).drop("action").toArrow()
    before = list_data_files(tmp_path / "annual_archive.parquet")
    again = archive.annual_upsert(spark, folder, str(tmp_path))
    assert_rows_equal(again.drop("action"), first)
    assert {row["action"] for row in collect_records(again)} == {"kept", "updated"}
    rewritten = before - list_data_files(tmp_path / "annual_archive.parquet")
    assert {part.parent.name for part in rewritten} == {"year=2022", "year=2023"}


def test_revisions_merge_to_the_same_table_however_they_are_split(
    spark, folder, tmp_path
):
    for since in (datetime(1991, 1, 5), datetime(1960, 1, 1)):
        merged = daily.daily_revision_merge(spark, folder, str(tmp_path), since=since)
        assert_matches_sql(merged, build_query("daily_revision_merge"), folder)


STREAMS = [
    (daily_streams.stream_annual_metrics, "grid_daily"),
    (daily_streams.stream_zone_snow, "grid_daily"),
    (daily_streams.stream_snow_cover, "grid_daily"),
    (daily_streams.stream_monthly_close, "grid_daily"),
    (map_streams.stream_change_map, "grid_annual"),
    (landing_streams.stream_complete_years, "landed_files"),
]


def write_source_batches(arrivals: Path, source: str, *parts: int) -> Feed:
    """Put some thirds of a shuffled table into the folder of arrivals."""
    rows = Random(1).sample(TABLES[source], len(TABLES[source]))
    arrivals.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(table(source, rows[part::3]), arrivals / f"{part}.parquet")
    return Feed(str(arrivals), files_per_batch=1)


@pytest.mark.parametrize(("job", "source"), STREAMS)
def test_a_stream_stopped_between_writing_and_committing_a_batch(
    spark, folder, tmp_path, monkeypatch, job, source
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inject_failure_after(
            patch,
            *(
                (BatchLog, "write")
                if source == "landed_files"
                else (StoredTable, "upsert")
            ),
            calls=2,
        )
        job(
            spark,
            folder,
            str(tmp_path / "out"),
            feed=write_source_batches(tmp_path / "in", source, 0, 1),
        )
    result = job(
        spark,
        folder,
        str(tmp_path / "out"),
        feed=write_source_batches(tmp_path / "in", source, 2),
    )
    assert_matches_sql(result, build_query(job.__name__), folder)


def test_late_readings_are_set_aside_once(spark, folder, tmp_path):
    feed = write_source_batches(tmp_path / "in", "grid_daily", 0, 1, 2)
    months = collect_records(
        daily_streams.stream_monthly_close(spark, folder, str(tmp_path), feed=feed)
    )
    assert len(list(tmp_path.glob("streams/*/checkpoint/commits/[0-9]"))) == 3
    late = read_parquet(tmp_path / "late_readings.parquet")
    assert len(late) == sum(month["late_count"] for month in months)
    assert min(
        row["received_at"] for row in late if row["time"] == date(1968, 6, 30)
    ) == datetime(1968, 7, 8)


def test_every_stream_follows_its_input_table_as_it_grows(spark, tmp_path):
    def follow(job, source: str) -> None:
        inputs = tmp_path / job.__name__
        rows = Random(1).sample(TABLES[source], len(TABLES[source]))
        write_inputs(
            inputs, **{name: TABLES[name] for name in TABLES if name != source}
        )
        (inputs / f"{source}.parquet").mkdir()
        for parts in ([0], [1], [2], [3, 4]):
            for part in parts:
                pq.write_table(
                    table(source, rows[part::5]),
                    inputs / f"{source}.parquet/{part}.parquet",
                )
            assert_matches_sql(
                job(spark, str(inputs), str(inputs / "out")),
                build_query(job.__name__),
                inputs,
            )

    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                follow,
                *zip(
                    *STREAMS, (landing_streams.stream_conversion_queue, "landed_files")
                ),
            )
        )


def test_a_partitioned_table_is_streamed_where_it_lies(spark, folder, tmp_path):
    inputs = write_inputs(tmp_path / "in", land=TABLES["land"])
    for is_recent in (False, True):
        rows = table(
            "grid_annual",
            [row for row in TABLES["grid_annual"] if (row[0] > 2000) == is_recent],
        )
        pq.write_to_dataset(rows, f"{inputs}/grid_annual.parquet", ["year"])
        changes = map_streams.stream_change_map(spark, inputs, str(tmp_path / "out"))
    assert_matches_sql(changes, build_query("stream_change_map"), folder)
    assert not list_data_files(tmp_path / "out/streams")


@pytest.mark.parametrize(
    "job",
    [
        daily_streams.stream_zone_snow,
        daily_streams.stream_snow_cover,
        daily_streams.stream_monthly_close,
    ],
)
def test_a_new_day_reads_and_writes_only_its_own_month(spark, folder, tmp_path, job):
    feed = write_source_batches(tmp_path / "in", "grid_daily", 0, 1)
    outputs = tmp_path / "out"
    job(spark, folder, str(outputs), feed=feed)

    def of_other_months() -> set[Path]:
        return set(outputs.glob("**/month=*/**/part-*")) - set(
            outputs.glob("**/month=196806/**/part-*")
        )

    # Files that are ruined on purpose would fail any batch that opened them.
    for part in (ruined := of_other_months()):
        part.write_bytes(b"ruined")
    one_day = [row for row in TABLES["grid_daily"] if row[0] == date(1968, 6, 30)]
    pq.write_table(table("grid_daily", one_day), tmp_path / "in/day.parquet")
    before = set(outputs.glob("**/month=196806/**/part-*"))
    job(spark, folder, str(outputs), feed=feed)
    assert (
        ruined
        and of_other_months() == ruined
        and set(outputs.glob("**/month=196806/**/part-*")) - before
    )
