import random

from snowline import runtime
from snowline.llm import jobs
from snowline.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from snowline.llm.inverted_index import InvertedIndex
from snowline.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    create_df,
)


def benchmark(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def assert_job_matches_sql(spark, input_dir: str) -> None:
    tables = {
        name: jobs.read_table(spark, input_dir, name).toArrow()
        for name in ("documents", "benchmark")
    }
    assert_matches_sql(
        jobs.benchmark_contamination(spark, input_dir),
        BENCHMARK_CONTAMINATION_SQL,
        "",
        **tables,
    )


def test_job_matches_reference_sql(spark):
    assert_job_matches_sql(spark, get_data_folder("sf0.01"))


def test_handles_frequent_terms_and_edge_cases_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    rng = random.Random(1)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        *EDGE_CASE_TEXTS,
        *(make_text(size) for size in (3, 9, 10, 11, 14, 14)),
        "a " * 30,
        generate_text(1, 12),
        "never seen",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_text, range(60)),
        "a " * 200,
        "É " * 20,
        f"{generate_text(2, 3000)} {generate_text(1, 11)}",
    ]
    benchmark(
        spark, [*enumerate(items), (3, "two"), (3, "One"), (None, "words")]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_job_matches_sql(spark, str(tmp_path))


def test_persisted_index_finds_matches_within_slop(spark, tmp_path):
    texts = [
        "the quick fox ran",
        "so the quick red fox ran",
        "the quick big old red fox ran",
        "quick the fox ran",
    ]
    InvertedIndex.build(
        documents(spark, enumerate([*texts, "the fox ran"])), str(tmp_path / "index")
    )
    index = InvertedIndex.open(spark, str(tmp_path / "index"))
    matches = find_benchmark_matches(
        index, benchmark(spark, [(7, "The quick fox ran.")]), slop=2
    )
    assert_rows_equal(
        matches.drop("doc_no"),
        [(7, 0, 0, 3, True), (7, 1, 1, 5, False), (7, 3, 0, 3, False)],
    )


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    item = generate_text(1, 15)
    clean = [
        (1, generate_text(2, 30)),
        (1, generate_text(2, 30)),
        (None, generate_text(1, 9)),
        (2, None),
        (3, generate_text(3, 200_000)),
    ]
    contaminated = [
        (1, item),
        (None, f"x {item.upper()}"),
        (4, f"{generate_text(3, 200_000)} {generate_text(1, 10)}"),
    ]
    result = drop_contaminated(
        documents(spark, clean + contaminated), benchmark(spark, [(1, item)])
    )
    assert_rows_equal(result, documents(spark, clean))


def test_empty_tables(spark):
    assert (
        contamination_report(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert_rows_equal(
        contamination_report(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [])],
    )
