import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from snowline.llm import jobs
from snowline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows
from tests.support import assert_rows_equal, get_data_folder, collect_records


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    sizes = [row["size"] for row in rows]
    mean_shard_size = sum(sizes) / num_shards
    assert {row["shard"] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - mean_shard_size) <= max(
            0.02 * mean_shard_size, *sizes
        )


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    frequent_text = generate_text(0, 10)
    rows = list(
        enumerate(
            [frequent_text] * 4000
            + [generate_text(n // 2 + 1, 5 + n // 2 % 11) for n in range(8000)]
        )
    )
    assigned_df = assign_shards(documents(spark, rows).coalesce(1), 7).select(
        "doc_id", "text", "size", "shard", "slot"
    )
    assert_balanced_and_contiguous(assignments := collect_records(assigned_df), 7)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        frequent_text
    ]
    assert_rows_equal(
        assign_shards(documents(spark, rows[::-1]).repartition(3), 7).select(
            *assigned_df.columns
        ),
        assigned_df,
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_every_edge_case_row_to_a_shard(spark, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        *[(3, "One")] * 3,
        (9, generate_text(1, 99_000)),
    ]
    docs_df = documents(spark, rows)
    assigned_df = assign_shards(docs_df, shards)
    assert_balanced_and_contiguous(collect_records(assigned_df), shards)
    assert_rows_equal(
        assigned_df.drop("size", "shard", "slot"), docs_df.drop("size", "shard", "slot")
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(
            documents(spark, [(n, generate_text(n, 9)) for n in range(300)]), 3
        ),
        str(tmp_path / "out"),
    )
    shard_files = [
        sorted(shard_dir.glob("part-*"))
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    shard_slots = [
        [slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()]
        for paths in shard_files
    ]
    assert (
        len(shard_files) == 3
        and sum(map(len, shard_slots)) == 300
        and all(slots == list(range(len(slots))) for slots in shard_slots)
    )


def test_job_assigns_every_document_to_a_shard(spark):
    assigned_df = jobs.shard_assignments(spark, get_data_folder("sf0.01"))
    assert_balanced_and_contiguous(collect_records(assigned_df), 24)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows("documents", "sf0.01")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(assigned_df.drop("shard", "slot"), expected)
