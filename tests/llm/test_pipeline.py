from itertools import pairwise

import pytest

import corpus_pipeline
from snowline.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_conflicting_columns
from tests.llm.test_simhash import brute_force_clusters, simhash
from tests.support import (
    get_data_folder,
    create_df,
    query,
    read_parquet,
    collect_records,
    table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    result = collect_records(
        corpus_pipeline.run_pipeline(spark, get_data_folder("sf0.01"), str(tmp_path))
    )
    stage_rows = [read_sample_rows("documents", "sf0.01")]
    stage_rows += [
        read_parquet(tmp_path / f"{name}.parquet") for name, _ in corpus_pipeline.STAGES
    ]
    *filtered, sharded = ({row["doc_id"]: row for row in rows} for rows in stage_rows)
    for before, after in pairwise(filtered):
        assert len(after) < len(before) and all(
            before[doc_id] == row for doc_id, row in after.items()
        )
    _, high_quality, deduplicated, decontaminated, sampled = filtered

    labels = read_sample_rows("labels", "sf0.01")
    assert sum(
        (row["doc_id"] in high_quality) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert set(deduplicated) == set(
        brute_force_clusters(
            {doc_id: simhash(row["text"]) for doc_id, row in high_quality.items()}
        ).values()
    )
    docs_table = table(
        "doc_id long, text string",
        [(doc_id, row["text"]) for doc_id, row in deduplicated.items()],
    )
    benchmark_table = table(
        "item_id long, text string",
        [row.values() for row in read_sample_rows("benchmark", "sf0.01")],
    )
    contamination_rows = query(
        BENCHMARK_CONTAMINATION_SQL, "", documents=docs_table, benchmark=benchmark_table
    ).to_pylist()
    assert set(decontaminated) == {
        row["doc_id"] for row in contamination_rows if not row["contaminated"]
    }
    assert 0.4 < len(sampled) / len(decontaminated) < 0.6
    assert set(sharded) == set(sampled) and len(
        {(row["shard"], row["slot"]) for row in result}
    ) == len(sampled)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_preserves_or_drops_edge_case_rows(spark, stage):
    rows = [
        (n, text, None, "web" if n % 2 else None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*rows, rows[4], (None, "no id", "en", "web", 5)]
        )
    )
    output_df = stage(spark, docs_df, get_data_folder("sf0.001"))
    assert set(output_df.columns) == set(docs_df.columns)
    before, after = (
        collect_records(df.drop("size", "shard", "slot")) for df in (docs_df, output_df)
    )
    assert after and all(row in before for row in after)
