from collections import Counter

import pytest
from pyspark.sql import functions as F

from snowline import runtime
from snowline.llm import jobs
from snowline.llm.mixing import (
    Marginal,
    calibrate_sampling_rates,
    build_mixture,
    expand_sampled_rows,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_data_folder, create_df, collect_records

STRATUM_COUNTS = {
    ("web", "en"): 6000,
    ("web", "fr"): 1000,
    ("books", "en"): 500,
    ("books", "fr"): 1500,
    ("spam", "en"): 1000,
}
TARGETS = [
    Marginal("source", {"web": 3, "books": 2, "absent": 9}),
    Marginal("lang", exponent=0),
]


def make_corpus(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string, lang string", rows)
    )


def make_skewed_corpus(spark):
    return make_corpus(
        spark,
        [
            (n, "two words", *stratum)
            for n, stratum in enumerate(Counter(STRATUM_COUNTS).elements())
        ],
    )


def test_sampling_rates_match_both_marginals_and_preserve_odds_ratio(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    mixture = collect_records(
        build_mixture(
            make_skewed_corpus(spark), TARGETS, word_count(F.col("text")), budget=0.2
        )
    )
    rates = {tuple(row["values"]): row["rate"] for row in mixture}
    assert rates["spam", "en"] == 0
    assert rates["web", "en"] * rates["books", "fr"] == pytest.approx(
        rates["web", "fr"] * rates["books", "en"]
    )
    for value, expected in {"web": 1200, "books": 800, "en": 1000, "fr": 1000}.items():
        assert sum(
            row["rate"] for row in mixture if value in row["values"]
        ) == pytest.approx(expected, rel=0.005)
        assert sum(
            row["copies"] for row in mixture if value in row["values"]
        ) == pytest.approx(expected, rel=0.1)


def test_upsampling_is_capped_at_max_epochs(spark):
    marginals = [Marginal("source", {"web": 1, "books": 1})]
    rates_df = calibrate_sampling_rates(
        make_skewed_corpus(spark), marginals, F.lit(1), budget=0.7
    )
    assert_rows_equal(
        rates_df, [("web", 7000, 0.5), ("books", 2000, 1.0), ("spam", 1000, 0.0)]
    )
    sampled_df = expand_sampled_rows(
        build_mixture(
            make_skewed_corpus(spark), marginals, F.lit(1), budget=0.7, max_epochs=2
        )
    )
    copies = Counter(
        row.doc_id
        for row in sampled_df.where("source = 'books'").select("doc_id").collect()
    )
    assert (
        len(copies) == 2000
        and set(copies.values()) == {1, 2}
        and copies.total() == pytest.approx(3500, rel=0.03)
    )


def test_handles_edge_case_rows_and_nulls(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    rows = [
        (n % 3 or None, text, None if n % 2 else "a", None)
        for n, text in enumerate(texts)
    ] * 2
    marginals = [Marginal("source"), Marginal("lang", {None: 1})]
    sampled_df = expand_sampled_rows(
        build_mixture(
            make_corpus(spark, rows), marginals, word_count(F.col("text")), budget=1
        )
    )
    assert_rows_equal(
        sampled_df, make_corpus(spark, [row for row in rows if split_words(row[1])])
    )


def test_empty_table(spark):
    assert (
        expand_sampled_rows(jobs.balanced_mixture(make_corpus(spark, []))).collect()
        == []
    )


def test_job_rebalances_all_three_marginals_without_python_udfs(spark):
    mixture_df = jobs.source_mixture(spark, get_data_folder("sf0.1"))
    assert "Python" not in get_executed_plan(mixture_df)
    pdf = mixture_df.toPandas().eval("expected = n_tokens * probability")
    assert pdf.probability.between(0, 1).all()
    assert pdf.n_tokens[pdf.selected].sum() == pytest.approx(
        pdf.n_tokens.sum() / 2, rel=0.05
    )
    for column in ("source", "lang", "topic"):
        totals = pdf.groupby(column)[["n_tokens", "expected"]].sum()
        target_tokens = (
            totals.n_tokens**0.7 / (totals.n_tokens**0.7).sum() * pdf.n_tokens.sum() / 2
        )
        assert totals.expected.tolist() == pytest.approx(
            target_tokens.tolist(), rel=0.01
        )
