from itertools import product

import numpy as np
import pytest

from snowline.llm import jobs
from snowline.llm.hilbert import hilbert_keys
from snowline.llm.neighbours import nearest_neighbours
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import INF, NAN, assert_rows_equal, get_data_folder, create_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[idx]), scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list, expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_with_varying_norms_need_only_narrow_search_window(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 24))[rng.integers(0, 80, 6000)] + rng.normal(
        0, 0.1, (6000, 24)
    )
    vectors = dict(enumerate((points * rng.uniform(0.9, 1.1, (6000, 1))).tolist()))
    vectors_df = embeddings(spark, vectors.items())
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, sample_queries=100
    )
    assert (
        recall(result.rows.collect(), brute_force_knn(vectors, list(vectors)[::10], 10))
        >= 0.9
    )
    assert result.reach <= result.blocks / 8


def test_handles_edge_case_vectors_and_ties(spark):
    valid_vectors = {
        1: [1, 0],
        2: [1, 0],
        3: [1, 0],
        4: [-2, 1],
        5: [0.5, 0],
        6: [1e30, 1e30],
        7: [0, 1e-30],
    }
    invalid_vectors = [None, [], [0, -0.0], [1, None], [NAN, 1], [-INF, 1]]
    rows = [
        *(valid_vectors | {5: [0.5]}).items(),
        *enumerate(invalid_vectors, 20),
        (None, [1, 1]),
        (2, [1, 0]),
        (4, [5, 5]),
    ]
    result = nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows), 20)
    assert_rows_equal(
        result.rows, brute_force_knn(valid_vectors, list(valid_vectors), 20)
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(900, 8))
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = embeddings(spark, vectors.items())
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, target_recall=1
    )
    assert_rows_equal(result.rows, brute_force_knn(vectors, list(vectors)[::20], 5))


def test_duplicate_queries_do_not_widen_search_window(spark):
    vectors = {n: [1.0, 2.0] for n in range(1000)}
    result = nearest_neighbours(*[embeddings(spark, vectors.items())] * 2, 3)
    assert result.reach == 1
    assert_rows_equal(result.rows, brute_force_knn(vectors, list(vectors), 3))


@pytest.mark.parametrize(
    ("vectors", "queries"), [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    assert (
        nearest_neighbours(
            embeddings(spark, vectors), embeddings(spark, queries), 3
        ).rows.collect()
        == []
    )


def test_job_meets_target_recall_with_exact_scores(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows("embeddings", "sf0.1")
    }
    actual = sorted(jobs.similar_embeddings(spark, get_data_folder("sf0.1")).collect())
    assert (
        recall(
            actual, brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
        )
        >= 0.9
    )
    assert [row.score for row in actual] == pytest.approx(
        [np.dot(vectors[r[0]], vectors[r[2]]) for r in actual], 1e-12
    )
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
