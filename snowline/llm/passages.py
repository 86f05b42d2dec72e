"""Detect and remove exact and near-duplicate passages across documents."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.chaining import MAX_EXTENSION_WORDS, align_chains, chain_anchors
from snowline.llm.packing import as_blobs, from_blobs, pack_batch, unpack_batch
from snowline.llm.partners import PartnerSearch
from snowline.llm.shared_seeds import find_shared_seeds
from snowline.llm.waves import wave_count_for_corpus, run_in_waves
from snowline.llm.word_spans import WordSpans
from snowline.llm.words import (
    as_lists,
    hash_ngrams,
    ordinals,
    slices_by_size,
    split_text_batches,
)
from snowline.runtime import (
    broadcast_if_small,
    broadcast_within_limit,
    materialize,
    force_shuffle_join,
    scratch_tables,
    eager_shuffle_cleanup,
)

_Store = Callable[[DataFrame], DataFrame]
_PASSAGE_COLUMNS = [
    "doc_id",
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "edits",
]
# Words per page. Texts are split into pages for alignment so that each chain fetches only the pages around it.
_PAGE_WORDS = 128
# Target page count per bundle of chains. A bundle fetches each page once and shares it across its chains.
_BUNDLE_PAGES = 2**13
_SEEDS_PER_BATCH = 2**17
# Upper bound on the bytes that one known passage adds to a hash table keyed by document.
_SPAN_BYTES = 128


@dataclass(frozen=True)
class PassageFinder:
    """Finds passages of at least `min_words` that match an earlier document in at least `min_identity` of their words.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. The first and last words of a passage always
    match its source.

    A cheap first pass finds most passages using minimizers: in each `window` of consecutive n-grams of `seed_words`
    words, the one with the smallest hash is a seed. Each seed is joined only to its first occurrence, so a passage in
    n documents costs n pairs. If a seed occurs three or more times, every n-gram of `min_words` around it also becomes
    a seed. Seeds shared by two documents are chained, and each chain is aligned word by word.

    Words not yet covered by a passage then go through a `PartnerSearch` over all earlier occurrences. Its seeds are
    short enough (any four words, with the defaults) that every passage contains one. This guarantees that every
    passage is either found or overlaps one that is, regardless of `seed_words` and `window`.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 7
    window: int = 12

    def __post_init__(self) -> None:
        if self._window_words > self.min_words:
            raise ValueError("A passage of min_words must hold a whole window of seeds")

    @property
    def _window_words(self) -> int:
        return self.seed_words + self.window - 1

    def find(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, start, end, source_id, source_start, source_end, edits) per passage and earlier source.

        Positions are zero-based word offsets with exclusive ends. Passages in one document may overlap. An exact
        duplicate of a whole text produces one row, whose source is the first document with that text. Repeats within
        a document and rows with a null id are ignored, and a text shorter than `min_words` can only be a source. If
        several texts share an id, the first in sort order is used.
        """
        texts = _deduplicate_by_doc_id(docs)
        spark = docs.sparkSession
        with eager_shuffle_cleanup(spark), scratch_tables(spark) as store:
            with scratch_tables(spark) as store_temp:
                hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
                schema = "doc_id long, digest binary, n_words long, seeds array<long>, places array<int>"
                sketches = store_temp(hashed_texts.mapInArrow(self._sketch, schema))
                total_words = sketches.selectExpr("coalesce(sum(n_words), 0)").first()[
                    0
                ]
                sketches = sketches.filter(f"n_words >= {self.min_words:d}")
                duplicates = store(_find_exact_duplicates(sketches, store_temp))
                duplicate_ids = broadcast_if_small(duplicates.select("doc_id"))
                seeds = self._shared(
                    sketches.join(duplicate_ids, "doc_id", "left_anti"),
                    total_words,
                    store_temp,
                )
                short_anchors = store_temp(
                    _find_anchors(seeds, self.seed_words, store_temp)
                )
                long_anchors = _find_anchors(
                    store_temp(self._long_seeds(short_anchors, texts)),
                    self.min_words,
                    store_temp,
                )
                chains = store(
                    self._chains(
                        short_anchors.union(long_anchors).filter("doc_id > source_id")
                    )
                )
            known = run_in_waves(
                wave_count_for_corpus(total_words),
                lambda wave: self._aligned(wave.documents(chains), texts),
                store,
            )
            additional = self._further(
                texts.join(duplicate_ids, "doc_id", "left_anti"),
                known,
                total_words,
                store,
            )
            return materialize(known.union(additional).distinct().union(duplicates))

    def _further(
        self, texts: DataFrame, known: DataFrame, total_words: int, store: _Store
    ) -> DataFrame:
        """Find passages seeded outside the `known` passages, chaining partners to avoid fragmenting long ones."""
        search = PartnerSearch(self.min_words, self.min_identity)
        spans = broadcast_within_limit(
            _collect_known_spans(known), known.count() * _SPAN_BYTES
        )
        partners = store(search.find(texts, spans, total_words, store))
        chained = store(self._aligned(store(self._chains(partners)), texts))
        is_covered = (
            "exists(known, span -> span[0] <= start AND start + length <= span[1])"
        )
        doc_exprs = "doc_id", "start - before", "start + length + after"
        source_exprs = (
            "source_id",
            "source_start - source_before",
            "source_start + length + source_after",
        )
        joined = partners.join(
            force_shuffle_join(_collect_known_spans(chained)), "doc_id", "left"
        )
        return chained.union(
            joined.filter(f"known IS NULL OR NOT {is_covered}").selectExpr(
                *doc_exprs, *source_exprs, "edits"
            )
        )

    def _seed_of_each_window(
        self, words: WordSpans, ngram_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the minimizer position of the window starting at each word, or -1 if the window overruns its text."""
        seed_positions = np.full(len(words.starts), -1)
        if len(starts := np.flatnonzero(words.begins_gram(self._window_words))):
            seed_positions[starts] = (
                starts + _sliding_argmin(ngram_hashes, self.window)[starts]
            )
        return seed_positions

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = WordSpans.of(batch["text"])
            ngram_hashes = hash_ngrams(words.hashes(), self.seed_words)
            minimizers = self._seed_of_each_window(words, ngram_hashes)
            minimizers = minimizers[
                (minimizers >= 0) & (np.diff(minimizers, prepend=-1) != 0)
            ]
            doc_indices, positions = words.locate(minimizers)
            counts = np.bincount(doc_indices, minlength=len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_words": words.counts,
                    "seeds": as_lists(ngram_hashes[minimizers].view(np.int64), counts),
                    "places": as_lists(positions.astype(np.int32), counts),
                }
            )

    def _shared(
        self, sketches: DataFrame, total_words: int, store: _Store
    ) -> DataFrame:
        """Return (doc_id, seed, start) for seeds that appear in more than one sketch."""

        def explode_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for rows in slices_by_size(
                    input_batch["seeds"].value_lengths().to_numpy(), _SEEDS_PER_BATCH
                ):
                    batch = input_batch[rows]
                    ids = np.repeat(
                        batch["doc_id"].to_numpy(), batch["seeds"].value_lengths()
                    )
                    arrays = (
                        ids,
                        batch["seeds"].flatten(),
                        batch["places"].flatten(),
                        np.ones(len(ids), bool),
                    )
                    yield pa.record_batch(
                        list(arrays), ["doc_id", "seed", "start", "open"]
                    )

        def filter_wanted(shared_seeds: pa.Table) -> pa.Table:
            return shared_seeds.select(["doc_id", "seed", "start"]).filter(
                shared_seeds["wanted"]
            )

        # With random hashes, the expected minimizer density is 2 / (`window` + 1) per word.
        estimated_seeds = 2 * total_words // (self.window + 1)
        schema = "doc_id long, seed long, start int"
        return find_shared_seeds(
            sketches, explode_seeds, estimated_seeds, filter_wanted, schema, store
        )

    def _long_seeds(self, anchors: DataFrame, texts: DataFrame) -> DataFrame:
        """Return n-grams of `min_words` whose seeds are all shared, with at least one occurring more than twice."""

        def extract_long_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_windows = self.min_words - self._window_words + 1
            for batch in split_text_batches(batches):
                words = WordSpans.of(batch["text"])
                hashes = words.hashes()
                starts = np.flatnonzero(words.begins_gram(self.min_words))
                minimizers = self._seed_of_each_window(
                    words, hash_ngrams(hashes, self.seed_words)
                )
                for column, min_count in (("shared", num_windows), ("contested", 1)):
                    prefix_sums = np.append(
                        0, np.cumsum(_position_mask(words, batch[column])[minimizers])
                    )
                    starts = starts[
                        prefix_sums[starts + num_windows] - prefix_sums[starts]
                        >= min_count
                    ]
                doc_indices, positions = words.locate(starts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "seed": hash_ngrams(hashes, self.min_words)[starts].view(
                            np.int64
                        ),
                        "start": positions.astype(np.int32),
                    }
                )

        anchor_starts = anchors.groupBy("doc_id").agg(
            F.expr("collect_list(start) AS shared"),
            F.expr("collect_list(start) FILTER (WHERE contested) AS contested"),
        )
        has_min_span = f"array_max(shared) - array_min(shared) + {self.seed_words:d} >= {self._least_span}"
        anchor_starts = materialize(
            anchor_starts.filter(f"size(contested) > 0 AND {has_min_span}")
        )
        candidate_texts = _filter_texts_by_id(texts, anchor_starts).join(
            force_shuffle_join(anchor_starts), "doc_id"
        )
        return candidate_texts.mapInArrow(
            extract_long_seeds, "doc_id long, seed long, start int"
        )

    @property
    def _least_span(self) -> int:
        """Minimum number of words from the first to the last seed of an exactly duplicated passage."""
        return self.min_words - 2 * (self.window - 1)

    def _chains(self, anchors: DataFrame) -> DataFrame:
        """Chain anchors into numbered bundles (see `_bundle_chains`). A document has at most two anchors per word."""

        def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = batch["anchors"].value_lengths().to_numpy()
                for rows in slices_by_size(counts, _SEEDS_PER_BATCH):
                    source_ids, *fields = (
                        field.to_numpy()
                        for field in batch["anchors"][rows].flatten().flatten()
                    )
                    ids = np.array(
                        [
                            np.repeat(batch["doc_id"][rows].to_numpy(), counts[rows]),
                            source_ids,
                        ]
                    )
                    yield from _bundle_chains(
                        *chain_anchors(ids, np.column_stack(fields), self.min_words)
                    )

        anchors_by_doc = anchors.groupBy("doc_id").agg(
            F.expr(
                "collect_list(struct(source_id, start, source_start, length)) AS anchors"
            )
        )
        bundles = anchors_by_doc.mapInArrow(
            build_chains,
            "doc_id long, chains binary, pages array<struct<doc_id: long, page: long>>",
        )
        return bundles.withColumn("bundle", F.monotonically_increasing_id())

    def _aligned(self, bundles: DataFrame, texts: DataFrame) -> DataFrame:
        def align_bundle(bundle: pa.Table, pages: pa.Table) -> pa.Table:
            return self._align(unpack_batch(bundle["chains"][0].as_py()), pages)

        page_requests = bundles.selectExpr("bundle AS wanted_by", "inline(pages)")
        pages = _filter_texts_by_id(texts, page_requests).mapInArrow(
            _split_into_pages, "doc_id long, page long, words binary"
        )
        pages_by_bundle = page_requests.join(
            force_shuffle_join(pages), ["doc_id", "page"]
        ).groupBy("wanted_by")
        schema = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
        return (
            bundles.select("bundle", "chains")
            .groupBy("bundle")
            .cogroup(pages_by_bundle)
            .applyInArrow(align_bundle, schema)
        )

    def _align(self, chains: pa.RecordBatch, pages: pa.Table) -> pa.Table:
        """Align a bundle's chains into passages, concatenating its pages and remapping match offsets accordingly."""
        ids = np.array([chains[name].to_numpy() for name in ("doc_id", "source_id")])
        sizes = chains["matches"].value_lengths().to_numpy() // 3
        matches = chains["matches"].flatten().to_numpy().reshape(-1, 3).copy()
        pages = pages.sort_by([("doc_id", "ascending"), ("page", "ascending")])
        words = from_blobs(pages["words"].combine_chunks(), np.int32)
        doc_ids = pages["doc_id"].to_numpy()
        keys = np.searchsorted(doc_ids, doc_ids) << 32 | pages["page"].to_numpy()
        doc_indices = np.searchsorted(doc_ids, ids)
        page_ranges = _chain_page_ranges(sizes, matches)
        starts, ends = (
            words.offsets.to_numpy()[np.searchsorted(keys, doc_indices << 32 | page)]
            for page in page_ranges
        )
        shifts = page_ranges[0] * _PAGE_WORDS - starts
        matches[:, :2] -= np.repeat(shifts.T, sizes, axis=0)

        bounds = np.array([starts[0], ends[0], starts[1], ends[1]])
        rows, alignments = align_chains(
            matches, sizes, words.values.to_numpy(), bounds, self.min_identity
        )
        alignments[:4] += np.repeat(shifts[:, rows], 2, axis=0)
        passages = np.vstack(
            [ids[0, rows], alignments[:2], ids[1, rows], alignments[2:]]
        )
        return pa.table(
            list(passages[:, alignments[1] - alignments[0] >= self.min_words]),
            _PASSAGE_COLUMNS,
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return `docs` with the words in `passages`, and their trailing whitespace, removed from `text`.

    First occurrences are kept. Texts without passages are unchanged, and exact duplicates become blank. Rows that
    share an id have the same positions removed.
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    spans = materialize(
        passages.groupBy("doc_id").agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        )
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    affected_ids = broadcast_if_small(spans.select("doc_id"))
    cleaned = (
        rows.join(affected_ids, "doc_id", "left_semi")
        .join(force_shuffle_join(spans), "doc_id")
        .select(F.col("row").withField("text", remove_spans_udf("row.text", "spans")))
    )
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .select("row")
        .union(cleaned)
        .select("row.*")
    )


def _remove_spans(text: str | None, spans: list[list[int]]) -> str | None:
    if text is None:
        return None
    word_starts = [
        *(word.start() for word in re.finditer(r"\S+", text, re.ASCII)),
        len(text),
    ]
    segments, cursor = [], 0
    for span in sorted(spans):
        start, end = (
            word_starts[min(position, len(word_starts) - 1)] for position in span
        )
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one text per non-null id, shuffling the texts only if there are duplicate ids."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    has_duplicates = texts.groupBy("doc_id").count().filter("count > 1").count()
    return (
        texts.groupBy("doc_id").agg(F.min("text").alias("text"))
        if has_duplicates
        else texts
    )


def _filter_texts_by_id(texts: DataFrame, ids_df: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(ids_df.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _collect_known_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("known")
    )


def _find_exact_duplicates(sketches: DataFrame, store: _Store) -> DataFrame:
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("copies")
    )
    duplicates = sketches.join(store(groups.filter("copies > 1")), "digest").filter(
        "doc_id > source_id"
    )
    return duplicates.selectExpr(
        "doc_id", "0L", "n_words", "source_id", "0L", "n_words", "0L"
    ).toDF(*_PASSAGE_COLUMNS)


def _find_anchors(seeds: DataFrame, length: int, store: _Store) -> DataFrame:
    """Pair each occurrence (doc_id, start) of a seed shared across documents with that seed's first occurrence.

    First occurrences use partial aggregation, and adaptive query execution handles join skew from frequent seeds.
    """
    seed_stats = seeds.groupBy("seed").agg(
        F.expr("min(struct(doc_id AS source_id, start AS source_start)) AS first"),
        F.expr("max(doc_id) AS last_id"),
        F.expr("count(*) > 2 AS contested"),
    )
    shared_seeds = store(
        seed_stats.filter("first.source_id < last_id").select(
            "seed", "first.*", "contested"
        )
    )
    return (
        seeds.join(force_shuffle_join(shared_seeds), "seed")
        .drop("seed")
        .withColumn("length", F.lit(length))
    )


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the offset of the minimum within each sliding window, taking the first on ties."""
    minima = values[: len(values) - window + 1].copy()
    offsets = np.zeros(len(minima), np.min_scalar_type(window))
    for offset in range(1, window):
        shifted = values[offset : offset + len(minima)]
        np.maximum(
            offsets, (shifted < minima) * offsets.dtype.type(offset), out=offsets
        )
        np.minimum(minima, shifted, out=minima)
    return offsets


def _position_mask(words: WordSpans, positions: pa.ListArray) -> np.ndarray:
    """Return a boolean mask over all words that is True at each text's `positions`."""
    mask = np.zeros(len(words.starts), bool)
    mask[
        np.repeat(words.firsts(), positions.value_lengths())
        + positions.flatten().to_numpy()
    ] = True
    return mask


def _split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = WordSpans.of(batch["text"])
        page_counts = -(-words.counts // _PAGE_WORDS)
        pages = ordinals(page_counts)
        doc_indices = np.repeat(np.arange(len(batch)), page_counts)
        sizes = np.minimum(words.counts[doc_indices] - pages * _PAGE_WORDS, _PAGE_WORDS)
        blobs = as_blobs(words.codes().astype(np.int32), sizes)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(doc_indices), "page": pages, "words": blobs}
        )


def _chain_page_ranges(
    sizes: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) pages that alignment can reach, indexed by side (document or source) and chain."""
    first_matches = matches[np.cumsum(sizes) - sizes].T
    last_matches = matches[np.cumsum(sizes) - 1].T
    return (
        np.maximum(first_matches[:2] - MAX_EXTENSION_WORDS, 0) // _PAGE_WORDS,
        (last_matches[:2] + last_matches[2] + MAX_EXTENSION_WORDS - 1) // _PAGE_WORDS
        + 1,
    )


def _bundle_chains(
    ids: np.ndarray, sizes: np.ndarray, matches: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per bundle of adjacent chains: its first `doc_id`, serialized `chains` and required `pages`."""
    chains = pa.record_batch(
        {
            "doc_id": ids[0],
            "source_id": ids[1],
            "matches": as_lists(matches.ravel(), 3 * sizes),
        }
    )
    (starts, ends), order = _chain_page_ranges(sizes, matches), np.argsort(
        ids[0], kind="stable"
    )
    for rows in (
        order[bundle]
        for bundle in slices_by_size((ends - starts).sum(axis=0)[order], _BUNDLE_PAGES)
    ):
        page_counts = (ends[:, rows] - starts[:, rows]).ravel()
        doc_ids, doc_indices = np.unique(ids[:, rows].ravel(), return_inverse=True)
        keys = np.sort(
            np.repeat(doc_indices << 32 | starts[:, rows].ravel(), page_counts)
            + ordinals(page_counts)
        )
        keys = keys[np.diff(keys, prepend=-1) != 0]
        pages = pa.StructArray.from_arrays(
            [doc_ids[keys >> 32], keys & 2**32 - 1], ["doc_id", "page"]
        )
        packed = pack_batch(chains.take(rows))
        yield pa.record_batch(
            {
                "doc_id": ids[0, rows[:1]],
                "chains": [packed],
                "pages": as_lists(pages, [len(pages)]),
            }
        )
