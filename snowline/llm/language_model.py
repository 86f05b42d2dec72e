"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.bloom import (
    BLOCK_BYTES,
    LEVEL_COUNTS,
    LogFrequencyFilter,
    shard_for_keys,
)
from snowline.llm.packing import (
    pack,
    pack_batch,
    pack_sorted,
    unpack_all,
    unpack_batch,
    unpack_sorted,
)
from snowline.llm.words import (
    Words,
    hash_ngrams,
    hash_strings,
    ordinals,
    split_text_batches,
    text_slices,
)
from snowline.runtime import materialize, force_shuffle_join, scratch_tables

MODEL_BROADCAST_BYTES = 192 * 2**20

_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
# Words never contain whitespace, so the end-of-text token cannot collide with a word.
_END_TOKEN = "\n"
# Approximate input size per count shard, before dividing by the model order.
_TEXT_BYTES_PER_SHARD = 8 * 2**20
_MIN_SHARDS = 16
_COMBINER_BUFFER_KEYS = 2**21
_BATCH_BYTES = 4 * 2**20
# Unigram keys are below this value and higher-order keys are at or above it, so each shard holds one kind of key.
_FIRST_GRAM_KEY = np.uint64(2**63)
# Extra bits in a higher-order key, beyond those needed to enumerate the n-grams in the corpus.
_SPARE_BITS = 6
_MIN_KEY_BITS = 32


class _Tokens(NamedTuple):
    """A tokenized batch of texts: ASCII-lowercased words, plus one end token per text.

    Each end token also serves as the start context of the next text. `grams[n]` holds the key of the (n + 1)-gram
    ending at each token, and `places` holds each token's zero-based position within its text.
    """

    grams: list[np.ndarray]
    places: np.ndarray
    counts: np.ndarray

    def keys(self) -> np.ndarray:
        """Return the keys of all n-grams that do not extend past the start of their text."""
        return np.concatenate(
            [keys[self.places + 1 >= n] for n, keys in enumerate(self.grams)]
        )


@dataclass(frozen=True)
class KeySpace:
    """Hashes n-grams of up to `order` tokens to keys and range-partitions the keys into `shards` shards.

    Unigrams are counted exactly, so their keys use 63 hash bits. Higher-order n-grams are stored only in the Bloom
    filter. Their keys are truncated to the leading `gram_bits` bits, which compresses much better while keeping the
    collision rate far below the filter's false positive rate.
    """

    order: int
    gram_bits: int
    shards: int

    @classmethod
    def for_corpus(cls, corpus_bytes: int, order: int) -> "KeySpace":
        gram_bits = min(
            max((corpus_bytes * order).bit_length() + _SPARE_BITS, _MIN_KEY_BITS), 64
        )
        return cls(
            order,
            gram_bits,
            max(math.ceil(corpus_bytes * order / _TEXT_BYTES_PER_SHARD), _MIN_SHARDS),
        )

    def tokens(self, texts: pa.Array) -> _Tokens:
        words, padding = Words.of(texts), self.order - 1
        (end_hash,) = hash_strings(pa.array([_END_TOKEN]))
        hashes = np.concatenate(
            [
                np.full(padding, end_hash),
                np.insert(words.hashes(), np.cumsum(words.counts), end_hash),
            ]
        )
        unigrams, *higher_orders = (
            hash_ngrams(hashes, n + 1)[padding - n :] for n in range(self.order)
        )
        shift = 64 - self.gram_bits
        ngrams = [
            unigrams >> 1,
            *(keys >> shift << shift | _FIRST_GRAM_KEY for keys in higher_orders),
        ]
        return _Tokens(ngrams, ordinals(words.counts + 1), words.counts + 1)

    def by_shard(self, keys: np.ndarray, **extra_columns: np.ndarray) -> pa.RecordBatch:
        """Return one row per shard, with its packed slice of the sorted `keys` and of each of `extra_columns`."""
        shards, starts = np.unique(shard_for_keys(keys, self.shards), return_index=True)
        columns = {
            "shard": shards,
            "keys": [pack_sorted(chunk) for chunk in np.split(keys, starts[1:])],
        }
        columns |= {
            name: [pack(chunk) for chunk in np.split(values, starts[1:])]
            for name, values in extra_columns.items()
        }
        return pa.record_batch(columns)


class _Counts(NamedTuple):
    """Counts for one or more shards: quantised counts for all n-grams and exact counts for the sorted unigrams."""

    filter: LogFrequencyFilter
    tokens: np.ndarray
    token_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's quantisation level and, for unigrams, its exact count."""
        exact_counts = np.zeros(len(keys), np.int64)
        if len(self.tokens):
            unigram_idx = np.flatnonzero(keys < _FIRST_GRAM_KEY)
            vocab_idx = np.minimum(
                np.searchsorted(self.tokens, keys[unigram_idx]), len(self.tokens) - 1
            )
            exact_counts[unigram_idx] = np.where(
                self.tokens[vocab_idx] == keys[unigram_idx],
                self.token_counts[vocab_idx],
                0,
            )
        return self.filter.levels(keys), exact_counts


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities, given the training token count N (`tokens`) and `vocabulary` size V.

    A unigram has probability (c + 1) / (N + V + 1). A longer context h is interpolated with the next lower order
    as (c(h, w) + m * p_lower) / (c(h) + m). As in Witten-Bell smoothing, m is the weight of words not yet seen
    after h. It is estimated as `novelty` * sqrt(c(h)), following Heaps' law of vocabulary growth.
    """

    tokens: int
    vocabulary: int
    novelty: float

    def scores(
        self,
        doc_ids: pa.Array,
        tokens: _Tokens,
        levels: np.ndarray,
        exact_counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Compute per-document scores. `levels` and `exact_counts` have the same shape as `tokens.grams`."""
        denominator = self.tokens + self.vocabulary + 1
        ngram_levels = levels[0]
        probs = np.minimum((LEVEL_COUNTS[ngram_levels] + 1) / denominator, 1)
        for n in range(1, len(levels)):
            context_levels = np.where(
                tokens.places + 1 >= n, np.roll(ngram_levels, 1), 0
            )
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it removes most false positives.
            ngram_levels = np.minimum(
                levels[n], np.minimum(ngram_levels, context_levels)
            )
            unseen_weight = (
                self.novelty * np.sqrt(np.maximum(LEVEL_COUNTS, 1))[context_levels]
            )
            probs = (LEVEL_COUNTS[ngram_levels] + unseen_weight * probs) / (
                LEVEL_COUNTS[context_levels] + unseen_weight
            )
        starts = np.cumsum(tokens.counts) - tokens.counts
        token_metrics = (
            np.sign(exact_counts[0]),
            np.log10((exact_counts[0] + 1) / denominator),
            np.log10(probs),
        )
        sums = (np.add.reduceat(values, starts) for values in token_metrics)
        return pa.record_batch(
            [doc_ids, tokens.counts, *sums],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram model. `shards` has a row (shard, bits, tokens, token_counts) per non-empty shard of `space`."""

    shards: DataFrame
    space: KeySpace
    smoothing: Smoothing

    def score(
        self, docs: DataFrame, broadcast_bytes: int = MODEL_BROADCAST_BYTES
    ) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) for every row, even if its id is null or duplicated.

        `score` is the log10 probability of the text and its end token, using Bloom filter counts. `base_score` is the
        unigram equivalent, using exact counts, and `n_known` is the number of tokens seen in training. An empty or
        null text is scored as a single end token. Models up to `broadcast_bytes` are broadcast. For larger models,
        each document block's n-grams are shuffled to their shards instead. Both strategies give the same scores.
        """
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        size_df = self.shards.selectExpr(
            "sum(octet_length(bits) + octet_length(tokens) + octet_length(token_counts))"
        )
        return (
            self._score_everywhere(texts)
            if (size_df.first()[0] or 0) <= broadcast_bytes
            else self._score_routed(texts)
        )

    def _score_everywhere(self, texts: DataFrame) -> DataFrame:
        space, smoothing = self.space, self.smoothing
        broadcast_counts = texts.sparkSession.sparkContext.broadcast(self._gathered())

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                tokens = space.tokens(batch["text"])
                keys, inverse = np.unique(tokens.grams, return_inverse=True)
                levels, exact_counts = broadcast_counts.value.look_up(keys)
                yield smoothing.scores(
                    batch["doc_id"], tokens, levels[inverse], exact_counts[inverse]
                )

        return texts.mapInArrow(score_batches, _SCORES)

    def _gathered(self) -> _Counts:
        """Concatenate all shards on the driver, one partition at a time. An empty shard gets one zeroed block."""
        sizes = np.tile(np.array([BLOCK_BYTES, 0], np.uint64), (self.space.shards, 1))
        sizes_df = self.shards.selectExpr(
            "shard", "octet_length(bits)", "octet_length(tokens) DIV 8"
        )
        for shard, *shard_sizes in sizes_df.collect():
            sizes[shard] = shard_sizes
        filter_offsets, token_offsets = np.pad(
            np.cumsum(sizes, axis=0), ((1, 0), (0, 0))
        ).T
        merged = _Counts(
            LogFrequencyFilter(np.zeros(filter_offsets[-1], np.uint8), filter_offsets),
            np.zeros(token_offsets[-1], np.uint64),
            np.zeros(token_offsets[-1], np.min_scalar_type(self.smoothing.tokens)),
        )
        for shard, *buffers in self.shards.coalesce(_MIN_SHARDS).toLocalIterator():
            counts = _read_shard(*buffers)
            token_slice = slice(token_offsets[shard], token_offsets[shard + 1])
            merged.filter.bits[filter_offsets[shard] : filter_offsets[shard + 1]] = (
                counts.filter.bits
            )
            merged.tokens[token_slice], merged.token_counts[token_slice] = (
                counts.tokens,
                counts.token_counts,
            )
        return merged

    def _score_routed(self, texts: DataFrame) -> DataFrame:
        space, smoothing = self.space, self.smoothing

        def build_lookup_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, packed in zip(batch["block"], batch["docs"]):
                    keys_by_shard = space.by_shard(
                        np.unique(
                            space.tokens(unpack_batch(packed.as_py())["text"]).grams
                        )
                    )
                    yield keys_by_shard.append_column(
                        "block", pa.repeat(block, len(keys_by_shard))
                    )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed, results in zip(batch["docs"], batch["answers"]):
                    docs = unpack_batch(packed.as_py())
                    tokens = space.tokens(docs["text"])
                    _, inverse = np.unique(tokens.grams, return_inverse=True)
                    levels, exact_counts = (
                        unpack_all(results.values.field(name).to_pylist())
                        for name in ("levels", "exact")
                    )
                    yield smoothing.scores(
                        docs["doc_id"],
                        tokens,
                        levels[inverse],
                        exact_counts.view(np.int64)[inverse],
                    )

        with scratch_tables(texts.sparkSession) as store:
            blocks = texts.mapInArrow(_pack_document_blocks, "docs binary")
            blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
            lookup_requests = blocks.mapInArrow(
                build_lookup_requests, "shard long, keys binary, block long"
            )
            lookup_results = (
                lookup_requests.unionByName(self.shards, allowMissingColumns=True)
                .repartition(space.shards, "shard")
                .sortWithinPartitions("shard", F.asc_nulls_first("block"))
                .mapInArrow(
                    _lookup_counts,
                    "block long, shard long, levels binary, exact binary",
                )
                .groupBy("block")
                .agg(
                    F.sort_array(
                        F.collect_list(F.struct("shard", "levels", "exact"))
                    ).alias("answers")
                )
            )
            return materialize(
                blocks.join(force_shuffle_join(lookup_results), "block").mapInArrow(
                    score_batches, _SCORES
                )
            )


def train_language_model(
    docs: DataFrame, order: int = 2, bits_per_entry: float = 10, novelty: float = 16
) -> LanguageModel:
    """Train a model on every n-gram of up to `order` tokens in `docs`, including singletons and duplicate rows.

    Counts are combined map-side, so a frequent n-gram is shuffled to its shard once per task. The number and size
    of the shards scale with the corpus, keeping the false positive rate under 2% at any size. Tokens are identified
    by 63-bit hashes. A model trained on an empty corpus assigns probability 1 to every text.
    """
    texts = docs.select("text")
    space = KeySpace.for_corpus(
        texts.selectExpr("sum(octet_length(text))").first()[0] or 0, order
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _concat_in_batches(
            (
                space.tokens(batch["text"]).keys()
                for batch in split_text_batches(batches)
            ),
            _COMBINER_BUFFER_KEYS,
        ):
            unique_keys, counts = np.unique(keys, return_counts=True)
            yield space.by_shard(unique_keys, counts=counts)

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in _split_key_batches(batches):
            keys, counts = _sum_counts_by_key(
                np.concatenate([keys, *map(unpack_sorted, batch["keys"].to_pylist())]),
                np.concatenate(
                    [counts, unpack_all(batch["counts"].to_pylist()).view(np.int64)]
                ),
            )
        is_unigram = keys < _FIRST_GRAM_KEY
        yield pa.record_batch(
            {
                "shard": [group_key[0].as_py()],
                "bits": [
                    LogFrequencyFilter.build(
                        keys, counts, bits_per_entry
                    ).bits.tobytes()
                ],
                "tokens": [keys[is_unigram].tobytes()],
                "token_counts": [counts[is_unigram].tobytes()],
                "total": [counts[is_unigram].sum()],
            }
        )

    shards = materialize(
        texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
        .repartition(space.shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard long, bits binary, tokens binary, token_counts binary, total long",
        )
    )
    total_tokens, vocab_size = shards.selectExpr(
        "sum(total)", "sum(octet_length(tokens) DIV 8)"
    ).first()
    return LanguageModel(
        shards.drop("total"),
        space,
        Smoothing(total_tokens or 0, vocab_size or 0, novelty),
    )


def _concat_in_batches(
    arrays: Iterator[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= batch_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _split_key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose packed `keys` are small enough to unpack at once."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["keys"], _BATCH_BYTES)
    )


def _pack_document_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"docs": [pack_batch(docs)]})
        for docs in split_text_batches(batches, _BATCH_BYTES)
    )


def _read_shard(bits: bytes, tokens: bytes, token_counts: bytes) -> _Counts:
    bloom = LogFrequencyFilter.of_shard(np.frombuffer(bits, np.uint8))
    return _Counts(
        bloom, np.frombuffer(tokens, np.uint64), np.frombuffer(token_counts, np.int64)
    )


def _lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up counts for a stream of requests. Each shard's data row must immediately precede its requests."""
    shard_cache = {}
    empty_shard = _read_shard(bytes(BLOCK_BYTES), b"", b"")
    for batch in _split_key_batches(batches):
        for shard, group in groupby(batch.to_pylist(), itemgetter("shard")):
            rows = list(group)
            if rows[0]["block"] is None:
                shard_cache = {
                    shard: _read_shard(
                        *itemgetter("bits", "tokens", "token_counts")(rows.pop(0))
                    )
                }
            if request_keys := [unpack_sorted(row["keys"]) for row in rows]:
                results = shard_cache.get(shard, empty_shard).look_up(
                    np.concatenate(request_keys)
                )
                split_points = np.cumsum([len(keys) for keys in request_keys])[:-1]
                levels, exact_counts = (
                    [pack(chunk) for chunk in np.split(values, split_points)]
                    for values in results
                )
                blocks = [row["block"] for row in rows]
                yield pa.record_batch(
                    {
                        "block": blocks,
                        "shard": [shard] * len(rows),
                        "levels": levels,
                        "exact": exact_counts,
                    }
                )
