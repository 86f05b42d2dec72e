"""Words represented as byte spans, for tasks that need word hashes without allocating a string per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snowline.llm.words import as_lists, hash_spans, ordinals, span_codes


class WordSpans(NamedTuple):
    """The same tokenization as `Words`, stored as byte spans.

    `starts` and `sizes` hold each word's byte offset and length in `data`. `counts` holds each text's word count.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordSpans":
        texts = texts.fill_null("").cast(pa.binary())
        joined = pc.binary_join(as_lists(texts, [len(texts)]), b" ")[0]
        data = np.frombuffer(joined.as_buffer(), np.uint8)
        data = data + (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))
        is_space = np.ones(len(data) + 2, bool)
        is_space[1:-1] = (data == ord(" ")) | (
            data - ord("\t") <= ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[::2].copy()
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)

    def codes(self) -> np.ndarray:
        return span_codes(self.data, self.starts, self.sizes)

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and position within that text. `word_indices` must be in ascending order."""
        counts = np.diff(
            np.searchsorted(word_indices, self.firsts()), append=len(word_indices)
        )
        return np.repeat(np.arange(len(counts)), counts), word_indices - np.repeat(
            self.firsts(), counts
        )

    def begins_gram(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram of `ngram_size` words within a single text."""
        is_start = np.ones(len(self.starts), bool)
        tail_lengths = np.minimum(self.counts, ngram_size - 1)
        is_start[
            np.repeat(np.cumsum(self.counts) - tail_lengths, tail_lengths)
            + ordinals(tail_lengths)
        ] = False
        return is_start
