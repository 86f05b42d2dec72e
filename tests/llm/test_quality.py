import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from snowline.llm import jobs
from snowline.llm.quality import Featurizer, Ftrl, train_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows
from tests.support import assert_rows_equal, get_data_folder, create_df, collect_records

SMALL_FEATURIZER = Featurizer(bits=14)


def labels(spark, rows):
    return create_df(spark, "doc_id long, label int", rows)


def test_ftrl_without_regularisation_matches_adagrad():
    optimizer = Ftrl(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 1))
    weight = squared_gradient_sum = 0.0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1), (1.5, 0)]:
        optimizer.learn(state, np.array([0]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= 0.3 * gradient / (1 + math.sqrt(squared_gradient_sum))
        assert optimizer.weights(state)[0] == pytest.approx(weight)
    assert Ftrl(l1=10).weights(state)[0] == 0


def test_distributed_training_learns_word_order_regardless_of_partitioning(spark):
    rows = [
        (n, f"{generate_text(n, 3)} {'dog bites man' if n % 2 else 'man bites dog'}")
        for n in range(6000)
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(6000)])
    first_model, second_model = (
        train_classifier(
            documents(spark, rows).repartition(num_partitions),
            labels_df,
            3000,
            epochs=2,
            featurizer=SMALL_FEATURIZER,
        )
        for num_partitions in (1, 5)
    )
    np.testing.assert_allclose(first_model.weights, second_model.weights, atol=1e-9)
    unseen_rows = [
        (None, "a dog bites man"),
        (1, "a man bites dog"),
        (1, "dog bites man " * 100_000),
    ]
    assert_rows_equal(
        first_model.keep(documents(spark, unseen_rows)),
        documents(spark, unseen_rows[::2]),
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "again"), (None, "no id")]
    )
    labels_df = labels(
        spark,
        [(0, 0), (1, 0), (3, 1), (3, 1), (4, None), (5, 0), (5, 1), (None, 1), (99, 1)],
    )
    classifier = train_classifier(docs_df, labels_df, featurizer=SMALL_FEATURIZER)
    scores = dict(docs_df.select("text", classifier.score(F.col("text"))).collect())
    assert (
        0
        < scores[None]
        == scores[""]
        == scores[EDGE_CASE_TEXTS[2]]
        < 0.5
        < scores["One"]
        < 1
    )


def test_keeps_all_rows_when_training_set_is_empty(spark):
    classifier = train_classifier(
        documents(spark, []), labels(spark, [(1, 0)]), featurizer=SMALL_FEATURIZER
    )
    assert classifier.keep(documents(spark, [(1, "any"), (2, None)])).count() == 2
    assert classifier.keep(documents(spark, [])).count() == 0


def test_job_is_accurate_on_both_classes_of_held_out_labels(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    scored = collect_records(jobs.quality_scores(spark, get_data_folder("sf0.01")))
    assert len(scored) == len(read_sample_rows("documents", "sf0.01"))
    for label in (0, 1):
        held_out = [
            row
            for row in scored
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9
