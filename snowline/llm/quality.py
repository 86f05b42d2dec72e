"""A text classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.words import (
    Words,
    hash_ngrams,
    hash_strings,
    mix_hash64,
    split_text_batches,
    text_slices,
)
from snowline.runtime import broadcast_if_small, materialize

# Word shapes collapse each run of capitals, other letters or digits to one character and keep all other characters.
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
# Cap the number of training tasks, because each sends a full-size state update to the driver every epoch.
_EXAMPLES_PER_TASK, _MOST_TASKS = 2500, 16


class _Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Featurizer:
    """Hashes a text's n-grams of 1 to `order` words into 2 ** `bits` slots, reserving slot 0 for the bias.

    Each n-gram is hashed twice: by its tokens and by their word shapes. A word that repeats the previous word gets a
    distinct shape. Shapes generalize to words not seen in training. Each feature value is the square root of its
    relative frequency in the text, which normalizes for text length.
    """

    order: int = 2
    bits: int = 20

    def __call__(self, texts: pa.Array) -> _Features:
        words = Words.of(texts, lower=False)
        encoded = words.strings.dictionary_encode()
        codes = encoded.indices.to_numpy()
        shapes = encoded.dictionary
        for pattern, replacement in _SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        word_hashes = hash_strings(encoded.dictionary)[codes]
        shape_hashes = hash_strings(shapes)[codes]
        repeats = 1 + np.flatnonzero(
            (codes[1:] == codes[:-1]) & (words.owners[1:] == words.owners[:-1])
        )
        shape_hashes[repeats] = mix_hash64(shape_hashes[repeats])

        keys = [np.arange(len(texts)) << self.bits]
        for length in range(1, self.order + 1):
            starts = words.gram_starts(length)
            for hashes in (word_hashes, shape_hashes):
                slots = 1 + hash_ngrams(hashes, length)[starts] % (2**self.bits - 1)
                keys.append(words.owners[starts] << self.bits | slots.astype(np.int64))
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = unique_keys >> self.bits
        slots = unique_keys & (2**self.bits - 1)
        return _Features(
            rows,
            slots,
            np.where(
                slots == 0, 1.0, np.sqrt(counts / np.maximum(words.counts, 1)[rows])
            ),
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer. State has two rows: adjusted gradient sums and squared gradient sums."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update `state` in place with one example."""
        grad_sums, squared_sums = active_state = state[:, slots]
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_squared_sums = squared_sums + gradient**2
        state[0, slots] = (
            grad_sums
            + gradient
            - (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.alpha * weights
        )
        state[1, slots] = new_squared_sums


@dataclass(frozen=True)
class Classifier:
    featurizer: Featurizer
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text has label 1. Null or empty text is scored by the bias alone."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for batch_slice in text_slices(texts):
                rows, slots, values = self.featurizer(texts[batch_slice])
                margins[batch_slice] = np.bincount(rows, self.weights[slots] * values)
            return pa.array(_sigmoid(margins))

        return probability(text)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `docs` to rows whose text scores at least `threshold`. Each row is scored independently."""
        return docs.filter(self.score(F.col("text")) >= threshold)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 5,
    featurizer: Featurizer = Featurizer(),
    optimizer: Ftrl = Ftrl(),
) -> Classifier:
    """Train a classifier on the texts in `docs` and their `labels` (doc_id, label of 0 or 1).

    Up to `max_examples` labelled documents are sampled by id hash. In each epoch, every task starts from the
    broadcast state and trains on its own partition, and the resulting updates are averaged. The model is independent
    of input partitioning, and its size is fixed by the featurizer.

    Null ids and null labels are ignored. Examples are deduplicated by id, using the mean label and the first text in
    sort order. With no training examples, every score is 0.5.
    """
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")).alias("label"))
    )
    candidates = mean_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sample = broadcast_if_small(
        candidates.orderBy("draw", "doc_id").limit(max_examples)
    )
    num_tasks = min(math.ceil(sample.count() / _EXAMPLES_PER_TASK), _MOST_TASKS)
    state = np.zeros((2, 2**featurizer.bits))
    if num_tasks:
        texts = docs.select("doc_id", "text").join(sample, "doc_id")
        examples = materialize(
            texts.groupBy("doc_id", "draw", "label")
            .agg(F.min("text").alias("text"))
            .repartitionById(num_tasks, F.pmod("draw", F.lit(num_tasks)).cast("int"))
            .sortWithinPartitions("draw", "doc_id")
        )
        for _ in range(epochs):
            state += (
                _sum_state_updates(examples, state, featurizer, optimizer) / num_tasks
            )
    return Classifier(featurizer, optimizer.weights(state))


def _sum_state_updates(
    examples: DataFrame, state: np.ndarray, featurizer: Featurizer, optimizer: Ftrl
) -> np.ndarray:
    """Train for one epoch on each partition of `examples` and return the sum of their deltas from `state`."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in split_text_batches(batches):
            rows, slots, values = featurizer(batch["text"])
            bounds = pairwise(np.searchsorted(rows, np.arange(len(batch) + 1)))
            for (start, end), label in zip(bounds, batch["label"].to_pylist()):
                optimizer.learn(local_state, slots[start:end], values[start:end], label)
        yield pa.record_batch(
            {
                "change": [
                    (local_state - broadcast_state.value).astype(np.float32).tobytes()
                ]
            }
        )

    total = np.zeros_like(state)
    for delta in (
        examples.select("text", "label")
        .mapInArrow(train_partition, "change binary")
        .toArrow()["change"]
    ):
        total += np.frombuffer(delta.as_buffer(), np.float32).reshape(state.shape)
    broadcast_state.destroy()
    return total


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
