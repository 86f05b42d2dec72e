import random
from collections import defaultdict
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameWriter

from snowline.llm import chaining, jobs, shared_seeds, waves
from snowline.llm.chaining import (
    GAP_COST,
    MAX_EXTENSION_WORDS,
    Match,
    align_chain,
    collinear_chains,
    edit_distance,
    max_extension_lengths,
)
from snowline.llm.partners import PartnerSearch
from snowline.llm.passages import PassageFinder, remove_passages
from snowline.llm.word_spans import WordSpans
from snowline.llm.words import Words
from snowline.runtime import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_data_folder, create_df, collect_records
from tests.test_long_tables import measure_shuffle_bytes


def levenshtein(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_exact_duplicate_positions(
    texts: dict[int, str | None],
) -> set[tuple[int, int]]:
    """Return (doc_id, position) for every word in a 50-gram that also occurs in an earlier document."""
    first_doc_by_hash, duplicate_positions = {}, set()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(
                    (doc_id, pos) for pos in range(start, start + 50)
                )
    return duplicate_positions


def has_shared_passage(a: list[str], b: list[str]) -> bool:
    """Check for a shared passage by computing the full edit distance matrix from every pair of equal words."""
    for start, source_start in (
        (i, j) for i, x in enumerate(a[:-49]) for j, y in enumerate(b) if x == y
    ):
        row = list(range(len(b) - source_start + 1))
        for i, x in enumerate(a[start:], 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b[source_start:]):
                if x == y and i >= 50 and 5 * prev_row[j] <= max(i, j + 1):
                    return True
                row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return False


def assert_sound_and_complete(
    passages: list[dict], texts: dict[int, str | None]
) -> None:
    covered = {
        (row["doc_id"], pos)
        for row in passages
        for pos in range(row["start"], row["end"])
    }
    assert find_exact_duplicate_positions(texts) <= covered
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    for row in passages:
        passage_words = words[row["doc_id"]][row["start"] : row["end"]]
        source_words = words[row["source_id"]][row["source_start"] : row["source_end"]]
        assert (
            row["source_id"] < row["doc_id"]
            and len(passage_words) == row["end"] - row["start"] >= 50
        )
        assert edit_distance(passage_words, source_words, row["edits"]) is not None
        assert row["edits"] <= 0.2 * max(len(passage_words), len(source_words)) + 1e-9


def test_edit_distance_matches_reference_levenshtein():
    rng = random.Random(1)
    for _ in range(2000):
        a, b = (rng.choices("abc", k=rng.randrange(9)) for _ in range(2))
        distance = levenshtein(a, b)
        assert edit_distance(a, b, 4) == (distance if distance <= 4 else None)


def test_first_chain_has_optimal_score():
    def gap_penalty(a: Match, b: Match) -> float:
        return GAP_COST * (b.start - a.end + b.source_start - a.source_end)

    rng = random.Random(2)
    for _ in range(300):
        matches = sorted(
            {
                Match(*rng.choices(range(900), k=2), rng.randint(1, 30))
                for _ in range(25)
            }
        )
        best_scores = {}
        for b in matches:
            predecessor_scores = [
                best_scores[a] - gap_penalty(a, b)
                for a in best_scores
                if a.end <= b.start and a.source_end <= b.source_start
            ]
            best_scores[b] = b.length + max([0, *predecessor_scores])
        chains = collinear_chains(matches)
        score = sum(match.length for match in chains[0]) - sum(
            gap_penalty(a, b) for a, b in pairwise(chains[0])
        )
        assert abs(score - max(best_scores.values())) < 1e-9
        assert sorted(match for chain in chains for match in chain) == matches


def test_finds_exact_and_near_duplicate_passages_among_edge_case_rows(spark):
    shared = generate_text(1, 120).split()
    edited = [
        *shared[:30],
        "changed",
        *shared[31:60],
        "two",
        "more",
        *shared[60:90],
        *shared[93:],
    ]
    rows = [
        (1, f"{generate_text(2, 10)} {' '.join(shared)} {generate_text(3, 10)}"),
        (2, f"{generate_text(4, 300)}\n{' '.join(shared).upper()}"),
        (3, f"{' '.join(edited)} {generate_text(5, 40)}"),
        (4, f"{generate_text(6, 30)} {' '.join(shared[:49])} {generate_text(7, 30)}"),
        (5, f"{generate_text(8, 60)} {generate_text(8, 60)}"),
        *[(6, generate_text(9, 50))] * 2,
        *((doc_id, generate_text(9, 50)) for doc_id in range(100, 400)),
        (6, "z same id"),
        (None, generate_text(9, 50)),
        (7, f"{generate_text(10, 150_000)} {' '.join(shared[5:55])}"),
        *enumerate(EDGE_CASE_TEXTS * 2, 10),
    ]
    expected = [
        (2, 300, 420, 1, 10, 130, 0),
        (3, 0, 119, 1, 10, 130, 6),
        (7, 150_000, 150_050, 1, 15, 65, 0),
    ]
    expected += [(doc_id, 0, 50, 6, 0, 50, 0) for doc_id in range(100, 400)]
    assert_rows_equal(PassageFinder().find(documents(spark, rows)), expected)


def test_finds_all_exact_duplicates_despite_partial_matches_and_repetitive_text(spark):
    rng = random.Random(3)
    base_words = generate_text(1, 400).split()
    fragments = [
        " ".join(base_words[start : start + 45]) + f" {generate_text(start, 20)}"
        for start in range(10, 360, 15)
    ]
    spans_per_doc = [
        [(rng.randrange(350), rng.randint(20, 60)) for _ in range(3)] for _ in range(60)
    ]
    spliced_texts = [
        " ".join(
            word for start, size in spans for word in base_words[start : start + size]
        )
        for spans in spans_per_doc
    ]
    texts = dict(
        enumerate(
            [
                *fragments,
                *spliced_texts,
                "a " * 70,
                "b " + "a " * 3000,
                "x y z " * 40,
                "y z x " * 500,
            ]
        )
    )
    assert_sound_and_complete(
        collect_records(PassageFinder().find(documents(spark, texts.items()))), texts
    )


def test_finds_edited_passages_despite_earlier_partial_matches(spark):
    # The passage and its corrupted copies are synthetic test data.
    base_words = generate_text(1, 400).split()
    fragments = [
        f"{' '.join(base_words[start : start + 45])}{f' own{start}-{n}' * 20}"
        for start in range(0, 400, 15)
        for n in range(3)
    ]
    edited = [
        "changed" if pos % 40 == 20 else word for pos, word in enumerate(base_words)
    ]
    texts = dict(enumerate(fragments)) | {
        1000: " ".join(base_words),
        1001: " ".join(edited),
    }
    passages_df = PassageFinder().find(documents(spark, texts.items()))
    assert_rows_equal(
        passages_df, [(1001, 0, 400, 1000, 0, 400, levenshtein(edited, base_words))]
    )


def test_finds_single_match_among_thousands_of_documents_sharing_a_line(spark):
    # The passage and its corrupted copy are synthetic test data.
    line = generate_text(1, 24)
    suffix = generate_text(2, 27).split()
    edited = ["changed" if pos % 3 == 0 else word for pos, word in enumerate(suffix)]
    texts = {doc_id: line + f" own{doc_id}" * 30 for doc_id in range(9000)}
    texts |= {7000: f"{line} {' '.join(suffix)}", 8000: f"{line} {' '.join(edited)}"}
    assert_rows_equal(
        PassageFinder().find(documents(spark, texts.items())),
        [(8000, 0, 51, 7000, 0, 51, 9)],
    )


def test_finds_all_passages_with_scattered_edits(spark):
    rng = random.Random(4)
    texts = []
    expected_ids = defaultdict(set)
    min_counts = {(60, 3): 40, (60, 6): 40, (120, 12): 40, (120, 18): 40, (400, 60): 40}
    for size, edits in [*min_counts] * 40:
        words = generate_text(len(texts), size).split()
        texts.append(" ".join(words))
        for pos in rng.sample(range(size), edits):
            words[pos] = "changed"
        expected_ids[size, edits].add(len(texts))
        texts.append(
            f"{generate_text(len(texts), 30)} {' '.join(words)} {generate_text(1000 + len(texts), 30)}"
        )
    passages = collect_records(PassageFinder().find(documents(spark, enumerate(texts))))
    assert_sound_and_complete(passages, dict(enumerate(texts)))
    match_counts = {
        case: len(ids & {row["doc_id"] for row in passages})
        for case, ids in expected_ids.items()
    }
    assert all(
        match_counts[case] >= min_count for case, min_count in min_counts.items()
    ), match_counts


def test_finds_minimum_length_passages_at_20_percent_edit_rate(spark):
    # The passages and their corrupted copies are synthetic test data.
    rng = random.Random(5)
    texts = []
    expected_positions = {}
    cases = [
        (50, range(3, 50, 5)),
        (50, range(4, 44, 4)),
        (50, range(20, 30)),
        (122, range(49, 73)),
    ]
    cases += [
        (size, rng.sample(range(1, size - 1), size // 5)) for size in (50, 60, 120) * 40
    ]
    for size, edit_positions in cases:
        words = generate_text(len(texts), size).split()
        texts += [
            " ".join(words),
            " ".join(
                "changed" if pos in edit_positions else word
                for pos, word in enumerate(words)
            ),
        ]
        unedited_spans = [
            range(start, start + 4)
            for start in range(size - 3)
            if set(edit_positions).isdisjoint(range(start, start + 4))
        ]
        expected_positions[len(texts) - 1] = (
            set(range(50)) if size == 50 else set().union(*unedited_spans)
        )
    passages = collect_records(PassageFinder().find(documents(spark, enumerate(texts))))
    covered = defaultdict(set)
    assert_sound_and_complete(passages, dict(enumerate(texts)))
    for row in passages:
        covered[row["doc_id"]].update(range(row["start"], row["end"]))
    assert sum(
        positions <= covered[doc_id] for doc_id, positions in expected_positions.items()
    ) == len(cases)


def test_edited_passages_with_earlier_fragments_match_brute_force(spark):
    # The passages and their corrupted copies are synthetic test data.
    rng, texts, expected = random.Random(6), [], set()
    for group_id in range(40):
        base_words = [f"{group_id}-{rng.randrange(60)}" for _ in range(58)]
        variants = [
            base_words[start : start + 35] + [f"own{group_id}-{start}"] * 20
            for start in (0, 12, 23)
        ]
        for _ in range(4):
            words = list(base_words)
            for pos in sorted(rng.sample(range(58), rng.randint(4, 9)), reverse=True):
                words[pos : pos + 1] = rng.choice(
                    [[], [f"new{len(variants)}"], [words[pos], f"new{len(variants)}"]]
                )
            variants.append(words)
        for idx, words in enumerate(variants):
            if any(has_shared_passage(words, source) for source in variants[:idx]):
                expected.add(len(texts))
            texts.append(" ".join(words))
    passages = collect_records(PassageFinder().find(documents(spark, enumerate(texts))))
    assert_sound_and_complete(passages, dict(enumerate(texts)))
    actual = {row["doc_id"] for row in passages}
    assert expected and actual == expected, f"{len(actual)} of {len(expected)}"


def test_shuffle_size_is_bounded_for_common_phrases_and_unique_words(spark):
    texts = {
        n: " one of the most ".join(
            generate_text(10 * n + part, 60) for part in range(8)
        )
        for n in range(600)
    }
    texts[600] = f"{generate_text(-7777, 30)} {generate_text(13, 60)}"
    passages, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: PassageFinder().find(documents(spark, texts.items()))
    )
    assert [tuple(row.values()) for row in passages.to_pylist()] == [
        (600, 30, 90, 1, 192, 252, 0)
    ]
    assert 0 < shuffle_bytes < 16 * sum(len(text.split()) for text in texts.values())


def test_long_run_of_repeated_word_matches_shorter_run(spark):
    # The repetitive texts are synthetic test data.
    texts = {
        1: "a " * 44 + generate_text(1, 30),
        2: f"{generate_text(2, 30)} {'a ' * 50}{generate_text(3, 30)}",
        3: "b " * 39,
        4: "b " * 50,
    }
    passages = collect_records(PassageFinder().find(documents(spark, texts.items())))
    assert_sound_and_complete(passages, texts)
    assert {(row["doc_id"], row["start"], row["end"]) for row in passages} == {
        (2, 30, 80)
    }


def find_earliest_seed_matches(
    texts: list[list[str]], seed_words: int, min_words: int
) -> set[tuple[int, int, int]]:
    """Return (doc_id, start, source_id) for every seed in a shared passage of at least `min_words` words.

    Uses full edit distance matrices to find the earliest matching source document.
    """

    def get_extension_endpoints(a: list[str], b: list[str]) -> np.ndarray:
        endpoints = [(0, 0, 0)]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b):
                row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
                endpoints += [(i, j + 1, row[-1])] * (x == y)
        return np.array(endpoints).T

    def extends_to_passage(a: list[str], i: int, b: list[str], j: int) -> bool:
        n, m, edits = (
            get_extension_endpoints(a[:i][::-1], b[:j][::-1])[:, :, None]
            + get_extension_endpoints(a[i + seed_words :], b[j + seed_words :])[:, None]
        )
        return (
            (n + seed_words >= min_words) & (5 * edits <= np.maximum(n, m) + seed_words)
        ).any()

    seed_index, matches = defaultdict(list), set()
    for doc_id, a in enumerate(texts):
        for i in range(len(a) - seed_words + 1):
            occurrences = seed_index[tuple(a[i : i + seed_words])]
            source_ids = (
                other_id
                for other_id, j in occurrences
                if other_id < doc_id and extends_to_passage(a, i, texts[other_id], j)
            )
            matches.update(
                (doc_id, i, source_id) for source_id in islice(source_ids, 1)
            )
            occurrences.append((doc_id, i))
    return matches


def test_finds_earliest_match_per_seed_regardless_of_block_size(spark, monkeypatch):
    # The repetitive and corrupted texts are synthetic test data.
    rng, texts = random.Random(7), []
    fragments = [
        ["a"] * 16,
        ["b"] * 16,
        ["c", "d"] * 8,
        ["e", "a", "f"] * 6,
        generate_text(1, 16).split(),
        generate_text(2, 16).split(),
    ]
    for _ in range(60):
        words = [
            word
            for fragment in rng.sample(fragments, 2)
            for word in fragment[: rng.randint(4, 16)]
        ]
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words)), f"x{rng.randrange(9)}")
        texts.append(words)
    expected = find_earliest_seed_matches(texts, PartnerSearch(20, 0.8).seed_words, 20)
    docs_df = create_df(
        spark, "doc_id long, text string", enumerate(map(" ".join, texts))
    )
    empty_known_df = create_df(spark, "doc_id long, known array<array<long>>", [])
    for name, value in ("_CHUNK_SEEDS", 64), ("_SHARD_SEEDS", 256), ("_ROWS", 32):
        monkeypatch.setattr(shared_seeds, name, value)
    for search in PartnerSearch(20, 0.8), PartnerSearch(20, 0.8, block_sites=4):
        with scratch_tables(spark) as materialize:
            rows = collect_records(
                search.find(docs_df, empty_known_df, sum(map(len, texts)), materialize)
            )
        seeds = (
            (row, offset)
            for row in rows
            for offset in range(row["length"] - search.seed_words + 1)
        )
        assert (
            expected
            and {
                (row["doc_id"], row["start"] + offset, row["source_id"])
                for row, offset in seeds
            }
            == expected
        )


def test_batching_seeds_and_blocks_preserves_all_matches(spark, monkeypatch):
    # The repetitive and corrupted texts are synthetic test data.
    rng = random.Random(9)
    fragments = [
        ["a"] * 16,
        ["c", "d"] * 8,
        generate_text(1, 16).split(),
        generate_text(2, 16).split(),
    ]
    texts = [[], ["alone"], generate_text(3, 900).split()]
    for idx in range(40):
        words = [
            word
            for fragment in rng.sample(fragments, 2)
            for word in fragment[: rng.randint(8, 16)]
        ]
        words.insert(rng.randrange(len(words)), f"x{idx}")
        texts.append(words)
    search = PartnerSearch(20, 0.8, block_sites=16)
    expected = find_earliest_seed_matches(texts, search.seed_words, 20)
    docs_df = create_df(
        spark, "doc_id long, text string", enumerate(map(" ".join, texts))
    )
    empty_known_df = create_df(spark, "doc_id long, known array<array<long>>", [])
    for name, value in (
        ("_CHUNK_SEEDS", 1),
        ("_SHARD_SEEDS", 256),
        ("_ROWS", 32),
        ("_ROWS_AT_ONCE", 64),
    ):
        monkeypatch.setattr(shared_seeds, name, value)
    monkeypatch.setattr(waves, "_LEAST_WORDS", 1)
    with scratch_tables(spark) as materialize:
        rows = collect_records(
            search.find(docs_df, empty_known_df, sum(map(len, texts)), materialize)
        )
    seeds = (
        (row, offset)
        for row in rows
        for offset in range(row["length"] - search.seed_words + 1)
    )
    assert (
        expected
        and {
            (row["doc_id"], row["start"] + offset, row["source_id"])
            for row, offset in seeds
        }
        == expected
    )


def test_peak_shuffle_size_is_bounded_with_many_boilerplate_phrases(spark, monkeypatch):
    # The boilerplate texts and the corrupted copy are synthetic test data.
    rng = random.Random(10)
    phrases = [generate_text(seed, 8) for seed in range(600)]
    texts = {
        n: f"{' '.join(rng.sample(phrases, 20))} {generate_text(1000 + n, 600)}"
        for n in range(300)
    }
    original = texts[7].split()[:55]
    texts[300] = " ".join(
        "changed" if pos in range(6, 49, 6) else word
        for pos, word in enumerate(original)
    )
    total_words = sum(len(text.split()) for text in texts.values())
    write_parquet = DataFrameWriter.parquet
    shuffle_sizes = []
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def write_and_record_shuffle(writer: DataFrameWriter, path: str) -> None:
        bytes_before = get_shuffle_write_bytes()
        write_parquet(writer, path)
        shuffle_sizes.append(get_shuffle_write_bytes() - bytes_before)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffle)
    monkeypatch.setattr(shared_seeds, "_SHARD_SEEDS", total_words // 9 + 1)
    monkeypatch.setattr(waves, "_LEAST_WORDS", 1)
    assert_rows_equal(
        PassageFinder().find(documents(spark, texts.items())),
        [(300, 0, 55, 7, 0, 55, 8)],
    )
    assert 0 < max(shuffle_sizes) < 7 * total_words


def test_word_codes_map_one_to_one_to_distinct_words():
    prefixes = ["a" * size for size in range(40)]
    distinct_words = sorted(
        {
            f"{prefix}{suffix}"
            for prefix in prefixes
            for suffix in ("a", "b", "\0", "\0\0", "é", "ba")
        }
    )
    texts = pa.array(
        ["skipped", " ".join(distinct_words), None, "", "\n".join(distinct_words[::-1])]
    )[1:]
    forward_codes, reversed_codes = np.split(Words.of(texts).codes(), 2)
    assert (
        len(set(forward_codes)) == len(distinct_words)
        and forward_codes.tolist() == reversed_codes[::-1].tolist()
    )
    assert Words.of(texts[1:3]).codes().tolist() == []


def test_pruning_does_not_change_match_extension(monkeypatch):
    rng, pairs = random.Random(8), []
    for _ in range(1500):
        source = rng.choices(range(rng.choice([3, 1000])), k=2 * MAX_EXTENSION_WORDS)
        words, edit_rate = [], rng.choice([0.1, 0.2, 0.4])
        for word in source:
            words += (
                rng.choice([[], [-1], [word, -1]])
                if rng.random() < edit_rate
                else [word]
            )
        pairs.append(
            ([-2, *words[:MAX_EXTENSION_WORDS]], [-2, *source[:MAX_EXTENSION_WORDS]])
        )
    pruned_alignments = [align_chain([Match(0, 0, 1)], *pair, 0.8) for pair in pairs]
    bounds = max_extension_lengths(
        *np.array(pairs, np.int32).transpose(1, 0, 2)[:, :, 1:], 0.8
    )
    monkeypatch.setattr(chaining, "_can_gain", lambda *_: True)
    assert pruned_alignments == [
        align_chain([Match(0, 0, 1)], *pair, 0.8) for pair in pairs
    ]
    assert (
        all(
            alignment.end - 1 <= bound
            for [alignment], bound in zip(pruned_alignments, bounds)
        )
        and min(bounds) == 0
    )


def test_pages_shared_by_chains_are_fetched_once(spark):
    lines = [generate_text(seed, 10) for seed in range(40)]
    texts = (
        {0: " ".join(lines)}
        | {n: " ".join(lines[::-1]) for n in range(1, 200)}
        | {200: " ".join(lines[3:9])}
    )
    rows = [
        (n, 0, 10 * idx, 390 - 10 * idx, 7) for n in range(1, 200) for idx in range(40)
    ] + [(200, 0, 20, 50, 7)]
    anchors_df = create_df(
        spark,
        "doc_id long, source_id long, start int, source_start int, length int",
        rows,
    )
    finder = PassageFinder()
    docs_df = create_df(spark, "doc_id long, text string", texts.items())
    with scratch_tables(spark) as materialize:
        chains_df = materialize(finder._chains(anchors_df))
        passages, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: finder._aligned(chains_df, docs_df)
        )
    assert [tuple(row.values()) for row in passages.to_pylist()] == [
        (200, 0, 60, 0, 30, 90, 0)
    ]
    assert 0 < shuffle_bytes < 4 * sum(len(text.split()) for text in texts.values())


def test_passages_are_independent_of_chain_batch_size(spark, monkeypatch):
    # The spliced texts and their corrupted words are synthetic test data.
    rng = random.Random(11)
    base_words = generate_text(1, 640).split()
    texts = {-(2**62): " ".join(base_words)}
    for doc_id in range(-10, 10):
        words = [
            word
            for start in rng.sample(range(0, 640, 64), 4)
            for word in base_words[start : start + 128]
        ]
        texts[doc_id] = " ".join(
            f"x{doc_id}" if rng.random() < 0.05 else word for word in words
        )
    baseline = collect_records(PassageFinder().find(documents(spark, texts.items())))
    assert_sound_and_complete(baseline, texts)
    assert {row["doc_id"] for row in baseline} == set(range(-10, 10))
    monkeypatch.setattr("snowline.llm.passages._BUNDLE_PAGES", 1)
    monkeypatch.setattr(chaining, "_PAIRS_AT_ONCE", 1)
    assert_rows_equal(
        PassageFinder().find(documents(spark, texts.items())),
        [tuple(row.values()) for row in baseline],
    )


def test_chain_splits_at_long_gap_and_preserves_offsets_in_both_texts():
    words = [*range(30), -1, *range(31, 60), *[-1] * 150, *range(60, 90)]
    source = [-2] * 5 + [*range(90)]
    chain = [Match(10, 15, 4), Match(40, 45, 4), Match(220, 75, 4)]
    assert align_chain(chain, words, source, 0.8) == [
        (0, 60, 5, 65, 1),
        (210, 240, 65, 95, 0),
    ]


def test_batched_gap_alignment_costs_match_edit_distances():
    rng = random.Random(12)
    words = []
    matches = []
    bounds = []
    expected = []
    for _ in range(500):
        gaps = [rng.choices(range(3), k=rng.randrange(25)) for _ in range(2)]
        start = len(words)
        words += [7, *gaps[0], 8, 7, *gaps[1], 8]
        source_start = start + len(gaps[0]) + 2
        matches += [(start, source_start, 1), (source_start - 1, len(words) - 1, 1)]
        bounds.append([start, source_start, source_start, len(words)])
        expected.append([*bounds[-1], levenshtein(*gaps)])
    _, alignments = chaining.align_chains(
        np.array(matches), np.full(500, 2), np.array(words), np.array(bounds).T, 0.0
    )
    assert alignments.T.tolist() == expected


def test_word_span_hashes_match_word_hashes_at_every_length():
    rng = random.Random(13)
    alphabet = [*map(chr, range(128)), "É", "\u00a0", "\u0085", "語"]
    varied_length_text = " ".join(
        "".join(rng.choices("@AZ[az", k=size))
        for size in range(1, 80)
        for _ in range(5)
    )
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(100)
    ]
    texts = pa.array(
        [
            "skipped",
            None,
            "",
            " \t",
            varied_length_text,
            *random_texts,
            *EDGE_CASE_TEXTS,
        ]
    )
    for batch in texts[1:], texts[1:2], texts[1:4], texts.cast(pa.large_string()):
        spans = WordSpans.of(batch)
        words = Words.of(batch)
        assert spans.counts.tolist() == words.counts.tolist()
        assert (
            spans.hashes().tolist() == words.hashes().tolist()
            and spans.codes().tolist() == words.codes().tolist()
        )
        starts = np.flatnonzero(spans.begins_gram(4))
        assert starts.tolist() == words.gram_starts(4).tolist()
        assert np.array_equal(
            spans.locate(starts), [words.owners[starts], words.places()[starts]]
        )


def test_remove_passages_removes_only_specified_spans(spark):
    docs_df = documents(
        spark,
        [
            (1, " a b\tc\nd  e f"),
            (2, "x y"),
            (3, None),
            (4, "p\u00a0q r"),
            (None, "a b"),
        ],
    )
    spans = [(1, 1, 3), (1, 2, 4), (1, 5, 6), (3, 0, 1), (4, 0, 1)]
    passages_df = create_df(spark, "doc_id long, start long, end long", spans)
    expected = [(1, " a e "), (2, "x y"), (3, None), (4, "r"), (None, "a b")]
    assert_rows_equal(remove_passages(docs_df, passages_df), documents(spark, expected))


def test_empty_table(spark):
    assert PassageFinder().find(documents(spark, [])).collect() == []


def test_job_returns_duplicate_passages_and_their_sources(spark):
    rows_by_is_repeat = defaultdict(list)
    for row in collect_records(
        jobs.repeated_passages(spark, get_data_folder("sf0.01"))
    ):
        rows_by_is_repeat[row["is_repeat"]].append(row)
    assert_sound_and_complete(
        rows_by_is_repeat[True],
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.01")},
    )
    sources = {
        (row["source_id"], row["source_start"], row["source_end"])
        for row in rows_by_is_repeat[True]
    }
    assert sorted(sources) == sorted(
        (row["doc_id"], row["start"], row["end"]) for row in rows_by_is_repeat[False]
    )
