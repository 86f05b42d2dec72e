import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from snowline.llm import jobs
from snowline.llm.bloom import LEVEL_COUNTS, LogFrequencyFilter
from snowline.llm.language_model import train_language_model
from snowline.llm.statements import UNIGRAM_BASELINE_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_matches_sql, assert_rows_equal, get_data_folder, table

END = " "


def compute_reference_scores(
    train_texts: list[str | None], rows: list[tuple], order: int
) -> list[tuple]:
    """Compute expected scores by applying the model's formula to a dictionary of quantized n-gram counts."""

    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [END, *split_words(text), END]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
            for i in range(1, len(tokens))
        ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def estimate_prob(ngrams: list[tuple]) -> float:
        prob = min(
            (LEVEL_COUNTS[counts[ngrams[0]].bit_length()] + 1) / smoothed_total, 1
        )
        for ngram in ngrams[1:]:
            ngram_count, context_count = (
                LEVEL_COUNTS[counts[key].bit_length()] for key in (ngram, ngram[:-1])
            )
            backoff_weight = 16 * math.sqrt(max(context_count, 1))
            prob = (ngram_count + backoff_weight * prob) / (
                context_count + backoff_weight
            )
        return prob

    def score_text(text: str | None) -> tuple:
        unigram_counts = [counts[ngrams[0]] for ngrams in extract_ngrams(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            base_score,
            sum(math.log10(estimate_prob(ngrams)) for ngrams in extract_ngrams(text)),
        )

    return [(doc_id, *score_text(text)) for doc_id, text in rows]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(1.8, 49_999), 2**40)
    bloom = LogFrequencyFilter.build(keys, counts, 10)
    errors = bloom.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.02
        and (bloom.levels(absent_keys) > 0).mean() < 0.02
    )


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scores_match_reference(spark, order):
    rng = random.Random(1)
    random_texts = [
        " ".join(rng.choices("aAbcdé", k=rng.randrange(30))) for _ in range(200)
    ]
    train_texts = [*EDGE_CASE_TEXTS, *random_texts[:150], *[random_texts[0]] * 40]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts[100:], "a b c " * 20_000]),
        (None, "a unknown b"),
        (3, "c"),
        (3, "c"),
    ]
    model = train_language_model(
        documents(spark, enumerate(train_texts)), order, bits_per_entry=2000
    )
    expected = compute_reference_scores(train_texts, rows, order)
    assert_rows_equal(model.score(documents(spark, rows)), expected)
    assert_rows_equal(
        model.score(documents(spark, rows).repartition(3), broadcast_bytes=0), expected
    )


def test_false_positives_match_with_and_without_broadcast(spark):
    model = train_language_model(
        documents(spark, [(n, generate_text(n, 300)) for n in range(50)]),
        bits_per_entry=3,
    )
    docs = documents(spark, [(n, generate_text(n, 300)) for n in range(40, 60)])
    assert_rows_equal(model.score(docs, broadcast_bytes=0), model.score(docs))


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    for broadcast_limit in (1000, -1):
        assert_rows_equal(
            model.score(documents(spark, [(1, "a b")]), broadcast_limit),
            [(1, 3, 0, 0.0, 0.0)],
        )


def test_job_matches_sql_baseline_and_outperforms_it_on_held_out_data(spark):
    docs = jobs.read_table(spark, get_data_folder("sf0.01"), "documents").toArrow()
    ids = docs["doc_id"].to_pylist()
    folds = table(
        "doc_id long, held_out boolean",
        [(n, zlib.crc32(str(n).encode()) % 7 == 2) for n in ids],
    )
    scores = jobs.language_model_scores(spark, get_data_folder("sf0.01")).toArrow()
    assert_matches_sql(
        scores.drop_columns("score"),
        UNIGRAM_BASELINE_SQL,
        "",
        documents=docs,
        folds=folds,
    )
    held_out = scores.to_pandas().query("held_out")
    assert (
        held_out.base_score.sum() < held_out.score.sum() and (held_out.score < 0).all()
    )
