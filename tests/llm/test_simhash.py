import random

import numpy as np
import pytest
import xxhash

from snowline.llm import jobs
from snowline.llm.gray_index import (
    gray_rank,
    find_near_duplicate_links,
    find_near_pairs,
)
from snowline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from snowline.operators.components import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_data_folder, create_df


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    roots = {}
    for root in sorted(fingerprints):
        stack = [] if root in roots else [root]
        while stack:
            roots[node := stack.pop()] = root
            neighbours = [
                i
                for i in fingerprints
                if i not in roots
                and (fingerprints[i] ^ fingerprints[node]).bit_count() <= max_distance
            ]
            roots |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return roots


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_fingerprint_chain(seed: int, steps: int) -> list[int]:
    """Generate fingerprints, each at a Hamming distance of 1 to 4 from the previous one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(steps):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return fingerprints


def test_gray_rank_inverts_the_gray_code(spark):
    ranks = [0, 1, 2, 3, 12345, 2**63 - 1, 2**63, 2**64 - 1]
    codes_df = create_df(
        spark, "code long", [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks]
    )
    assert_rows_equal(
        codes_df.select(gray_rank(codes_df.code).alias("rank")),
        [(to_signed_int64(rank),) for rank in ranks],
    )


@pytest.mark.parametrize("sizes", [(1, 1), (1, 700), (333, 1025)])
def test_pruning_preserves_all_near_pairs(sizes):
    rng = np.random.default_rng(1)
    left, right = (
        np.sort(rng.integers(0, 2**14, size, np.uint64) << 25) for size in sizes
    )
    actual = [
        pair
        for a, b in find_near_pairs(left, right, 3)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(actual) == [
        tuple(pair)
        for pair in np.argwhere(np.bitwise_count(left[:, None] ^ right) <= 3).tolist()
    ]


def test_multilevel_index_matches_brute_force_clusters(spark):
    values = list(
        {value for seed in range(40) for value in generate_fingerprint_chain(seed, 20)}
        | {0, 2**63, 2**64 - 1, 2**63 - 1}
    )
    fingerprints = dict(enumerate(values))
    fingerprints_df = create_df(
        spark,
        "id long, fingerprint long",
        [(i, to_signed_int64(value)) for i, value in fingerprints.items()],
    )
    expected = [
        (node, root)
        for node, root in brute_force_clusters(fingerprints).items()
        if node != root
    ]
    assert_rows_equal(
        find_component_roots(
            find_near_duplicate_links(fingerprints_df, 3, block_size=11)
        ),
        expected,
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (5000, leaf) for leaf in range(1000, 3000)
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert_rows_equal(
        find_component_roots(create_df(spark, "node long, parent long", edges * 2)),
        expected,
    )


def test_groups_edge_case_long_and_duplicate_texts(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        *[generate_text(2, 50)] * 300,
        generate_text(2, 50).upper(),
        "a b c a b c a b",
    ]
    fingerprints = {doc_id: simhash(text) for doc_id, text in enumerate(texts, -3)}
    roots = brute_force_clusters(fingerprints)
    expected = [
        (doc_id, to_signed_int64(value), roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert len(set(roots.values())) == 8
    assert_rows_equal(
        near_duplicate_groups(documents(spark, enumerate(texts, -3))), expected
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c = (generate_text(seed, 40) for seed in range(3))
    docs_df = documents(
        spark,
        [(1, a), (1, a), (2, a), (2, b), (3, b), (None, a), (4, c), (5, None), (6, "")],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        documents(spark, [(1, a), (None, a), (4, c), (5, None)]),
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_clusters(spark):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_sample_rows("documents", "sf0.01")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_clusters(fingerprints).items()
    ]
    assert_rows_equal(jobs.near_duplicates(spark, get_data_folder("sf0.01")), expected)
