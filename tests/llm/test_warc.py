"""Tests for the WARC format and data source. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from snowline.llm import jobs
from snowline.llm.statements import ARCHIVED_PAGES_SQL
from snowline.llm.warc import payload_inventory, write_pages
from snowline.llm.warc_format import CorruptArchiveError, encode_record, read_records
from snowline.llm.warc_source import WarcReader, WarcWriter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    create_df,
    table,
)

BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    generate_text(1, 9000).encode(),
    b"last",
]
LAYOUTS = {
    "plain": lambda records: b"".join(
        encode_record(*record, None) for record in records
    ),
    "stated members": lambda records: b"".join(
        encode_record(*record, 6) for record in records
    ),
    "foreign members": lambda records: b"".join(
        gzip.compress(encode_record(*record, None)) for record in records
    ),
    "one member": lambda records: gzip.compress(
        b"".join(encode_record(*record, None) for record in records)
    ),
}


def build_archive(layout: str) -> bytes:
    return LAYOUTS[layout](
        [
            ({"WARC-Type": f"type{n % 2}", "Number": str(n)}, block)
            for n, block in enumerate(BLOCKS)
        ]
    )


def read(folder, schema: str, *filters: ds.Filter, **options: str) -> list[tuple]:
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(folder), **options})
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_any_subset_of_blocks(layout):
    for bitmask in range(2 ** len(BLOCKS)):
        selected = [bool(bitmask >> n & 1) for n in range(len(BLOCKS))]
        records = read_records(io.BytesIO(build_archive(layout)))
        actual = [
            selected[int(headers["number"])] and read_block()
            for headers, read_block in records
        ]
        assert actual == [
            is_selected and block for is_selected, block in zip(selected, BLOCKS)
        ]


def test_compressed_archive_is_valid_gzip():
    assert gzip.decompress(build_archive("stated members")) == build_archive("plain")


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("schema", ["number string", "number string, block binary"])
def test_truncated_archive_raises_unless_ignoring_corrupt_files(
    spark, tmp_path, layout, schema
):
    (tmp_path / "a.warc").write_bytes(build_archive(layout)[:-3000])
    with pytest.raises(CorruptArchiveError, match="a.warc"):
        read(tmp_path, schema)
    assert [row[0] for row in read(tmp_path, schema, ignoreCorruptFiles="true")][
        :2
    ] == ["0", "1"]


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    corrupt_archive = bytearray(build_archive("stated members"))
    corrupt_archive[-2000:-1000] = b"\xff" * 1000
    (tmp_path / "a.warc.gz").write_bytes(corrupt_archive)
    schema = "record_type string, payload binary"
    assert read(tmp_path, schema, ds.EqualTo(("record_type",), "type1")) == [
        ("type1", BLOCKS[1]),
        ("type1", b"last"),
    ]
    with pytest.raises(CorruptArchiveError):
        read(tmp_path, schema)


def test_pushed_filters_treat_missing_headers_as_sql_nulls(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(build_archive("plain"))

    def read_numbers(*filters: ds.Filter) -> str:
        return "".join(
            row[0]
            for row in read(
                tmp_path, "number string, date string, content_length long", *filters
            )
        )

    assert read_numbers(ds.Not(ds.EqualTo(("date",), "x"))) == ""
    assert (
        read_numbers(ds.Not(ds.EqualNullSafe(("date",), "x")), ds.IsNull(("date",)))
        == "0123"
    )
    assert read_numbers(ds.Not(ds.In(("number",), ("1", None)))) == ""
    assert (
        read_numbers(
            ds.In(("number",), ("0", "1", "3")), ds.GreaterThan(("content_length",), 3)
        )
        == "13"
    )


def test_commits_only_accepted_task_attempts(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "fileBytes": "100"})
    batches = table(
        "number string, block binary",
        [(str(n), block) for n, block in enumerate(BLOCKS)],
    ).to_batches()
    writer.write(iter(batches))
    commit_message = writer.write(iter(batches))
    assert len(commit_message.names) > 1 and read(tmp_path, "number string") == []
    writer.commit([commit_message])
    assert sorted(read(tmp_path, "block binary", partitionBytes="1")) == sorted(
        (block,) for block in BLOCKS
    )
    assert {file.name for file in tmp_path.iterdir()} == set(commit_message.names)


def test_edge_case_pages_round_trip(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        BLOCKS[1].decode(),
        generate_text(1, 500_000),
        "One",
        *["<p>copied</p>"] * 200,
    ]
    rows = [
        (n, None if n % 2 else "http://a.example/ø\r\nWARC-Type: x", body)
        for n, body in enumerate(bodies)
    ]
    rows += [(None, "", "<p>copied</p>"), rows[10], rows[11]]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    write_pages(pages_df, str(tmp_path), min_revisit_bytes=4)

    def expected_row(page_id: int | None, payload: bytes) -> tuple:
        type_and_ref = ("revisit", 10) if (page_id or 0) > 10 else ("response", None)
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    assert_rows_equal(
        payload_inventory(spark, str(tmp_path)),
        [expected_row(n, (body or "").encode()) for n, _, body in rows],
    )
    records_df = spark.read.format("warc").load(str(tmp_path))
    filtered_df = records_df.filter(
        "record_type = 'response' AND target_uri LIKE 'about%'"
    )
    assert "Filter" not in get_executed_plan(filtered_df).partition("BatchScan")[0]
    assert_rows_equal(
        filtered_df.select("payload"),
        [((body or "").encode(),) for body in bodies[1:10:2]],
    )


def test_empty_table(spark, tmp_path):
    write_pages(
        create_df(spark, "page_id long, url string, html string", []),
        str(tmp_path / "new"),
    )
    assert payload_inventory(spark, str(tmp_path / "new")).collect() == []


def test_job_matches_reference_sql(spark):
    folder = get_data_folder("sf0.1")
    pages = jobs.read_table(spark, folder, "pages").toArrow()
    assert_matches_sql(
        jobs.archived_pages(spark, folder), ARCHIVED_PAGES_SQL, "", pages=pages
    )
