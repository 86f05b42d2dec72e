"""Seed occurrences (sites) compared within a task, and an inverted index of their context words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from snowline.llm.words import ordinals, slices_by_size, mix_hash64

SITE_COLUMNS = (
    "block long, split boolean, visits boolean, asks boolean, doc_id long, start int, length int, count int, step int, "
    "before int, words binary"
)
ROW_BITS = 20

_WORD_BITS = 22
_WORDS_PER_BATCH = 2**17
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B1


def filter_candidate_sites(
    batch: pa.RecordBatch, ngram_size: int, min_matches: int
) -> pa.RecordBatch:
    """Keep sites with at least `min_matches` n-grams that occur more than once in their block.

    Sites in split blocks are always kept, because they may be compared with sites from outside this batch.
    """
    is_split = batch["split"].to_numpy(False)
    rows = np.flatnonzero(~is_split)
    word_lists = batch["words"].take(rows) if is_split.any() else batch["words"]
    words = word_lists.flatten().to_numpy().view(np.uint32)
    ngram_hashes = words.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO_MULTIPLIER
        ngram_hashes[:-offset] += words[offset:]
    keys = np.repeat(
        batch["block"].to_numpy()[rows] << ROW_BITS | rows, word_lists.value_lengths()
    )
    keys += np.left_shift(ngram_hashes, ROW_BITS, dtype=np.int64)
    keys.sort()
    is_duplicate = np.zeros(len(keys) + 1, bool)
    is_duplicate[1:-1] = (keys[1:] ^ keys[:-1]).view(np.uint64) < 2**ROW_BITS
    match_counts = np.bincount(
        keys[is_duplicate[1:] | is_duplicate[:-1]] & 2**ROW_BITS - 1,
        minlength=len(batch),
    )
    return batch.filter(is_split | (match_counts >= min_matches))


class Sites:
    """A batch of sites, each with `count` identical runs of `length` words at stride `step`, plus context words.

    A site has multiple runs only in repetitive text. Identical runs are compared within a block.
    """

    def __init__(self, batch: pa.RecordBatch, context_size: int):
        (
            self.blocks,
            self.ids,
            self.starts,
            self.lengths,
            self.counts,
            self.steps,
            self.before,
        ) = (
            batch[name].to_numpy().astype(np.int64)
            for name in (
                "block",
                "doc_id",
                "start",
                "length",
                "count",
                "step",
                "before",
            )
        )
        sizes = batch["words"].value_lengths().to_numpy()
        self.spans = self.lengths + (self.counts - 1) * self.steps
        self.reach = context_size
        padding = context_size + self.spans.max(initial=0)
        self.words = np.pad(
            batch["words"].flatten().to_numpy().view(np.uint32), padding
        )
        self.places = padding + np.cumsum(sizes) - sizes + self.before
        self.after = sizes - self.before - self.spans

    def around(
        self, rows: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
    ) -> np.ndarray:
        """Return each site's `width` words before offset `left` and `width` words starting at offset `right`.

        The result is indexed by (row, side, distance). Short contexts are padded with a per-document sentinel, so
        padding does not match across documents.
        """
        windows = sliding_window_view(self.words, width)
        positions = self.places[rows]
        words = np.stack(
            [windows[positions + left - width, ::-1], windows[positions + right]],
            axis=1,
        )
        available = np.stack(
            [self.before[rows] + left, self.after[rows] + self.spans[rows] - right],
            axis=1,
        )
        sentinels = mix_hash64(self.ids[rows].view(np.uint64)).astype(np.uint32)
        np.copyto(
            words,
            sentinels[:, None, None],
            where=np.arange(width) >= available[:, :, None],
        )
        return words

    def keys(
        self, rows: np.ndarray, block_starts: np.ndarray, inset: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Build an index key for each context word on both sides, moving outwards from `inset` words inside the site.

        The key layout, from high bits to low, is: block start, side, word hash, and bits reserved for a row index.
        Repeated words are numbered by occurrence, so matching keys give the multiset intersection of two contexts.

        Returns the keys, their side ids (2 * index in `rows` + side), their distances, and the distance of each
        word's first occurrence.
        """
        sizes = np.stack(
            [self.before[rows] + inset, self.after[rows] + inset], axis=1
        ).ravel()
        origins = np.stack(
            [
                self.places[rows] + inset - 1,
                self.places[rows] + self.spans[rows] - inset,
            ],
            axis=1,
        )
        side_ids = np.repeat(np.arange(len(sizes)), sizes)
        distances = ordinals(sizes)
        words = self.words[
            np.repeat(origins, sizes) + np.where(side_ids & 1, distances, -distances)
        ]
        packed = np.sort(
            (side_ids << _WORD_BITS | words >> 32 - _WORD_BITS) << ROW_BITS | distances
        )
        words = packed >> ROW_BITS
        distances = packed & 2**ROW_BITS - 1
        indices = np.arange(len(packed))
        first_indices = np.maximum.accumulate(
            indices * (np.diff(words, prepend=-1) != 0)
        )
        occurrence_hashes = (
            words + (indices - first_indices) * _GOLDEN_RATIO_MULTIPLIER
            & 2**_WORD_BITS - 1
        )
        keys = (
            np.repeat(2 * block_starts[:, None] + [0, 1], sizes) << _WORD_BITS
            | occurrence_hashes
        ) << ROW_BITS
        return keys, side_ids, distances, distances[first_indices]


class Probes(NamedTuple):
    """Index lookup results for context words, indexed by (site, side, distance).

    `keys` holds each word's index key, `holders` the number of earlier sites that contain it, and `firsts` the
    distance of its first occurrence on that side.
    """

    keys: np.ndarray
    holders: np.ndarray
    firsts: np.ndarray


class WordIndex:
    """Inverted index from a word to the sites in a block that contain it before or after one of their runs.

    Sites must be sorted by block and document.
    """

    def __init__(self, sites: Sites):
        self.sites = sites
        block_starts = np.searchsorted(sites.blocks, sites.blocks)
        insets = sites.spans - sites.lengths
        self._ids, ranks = np.unique(sites.ids, return_inverse=True)
        self._order = block_starts << ROW_BITS | ranks
        sizes = sites.before + sites.after + 2 * insets
        self._entries = np.empty(sizes.sum(), np.int64)
        offset = 0
        for batch in slices_by_size(sizes, _WORDS_PER_BATCH):
            keys, side_ids, *_ = sites.keys(
                np.arange(batch.start, batch.stop), block_starts[batch], insets[batch]
            )
            self._entries[offset : offset + len(keys)] = keys | batch.start + (
                side_ids >> 1
            )
            offset += len(keys)
        self._entries.sort()

    def earlier(self, sites: Sites) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each site, the range of indexed rows in the same block with a smaller document id."""
        row_starts, block_ends = (
            np.searchsorted(self.sites.blocks, sites.blocks, side)
            for side in ("left", "right")
        )
        row_ends = np.searchsorted(
            self._order, row_starts << ROW_BITS | np.searchsorted(self._ids, sites.ids)
        )
        return row_starts, np.minimum(row_ends, block_ends)

    def probe(
        self,
        sites: Sites,
        rows: np.ndarray,
        row_starts: np.ndarray,
        row_ends: np.ndarray,
    ) -> Probes:
        keys, side_ids, distances, first_distances = sites.keys(rows, row_starts, 0)
        shape = (len(rows), 2, sites.reach)
        flat_indices = side_ids * sites.reach + distances
        probes = Probes(
            np.zeros(shape, np.int64),
            np.zeros(shape, np.int32),
            np.empty(shape, np.int32),
        )
        probes.firsts[:] = np.arange(sites.reach)
        for array, values in zip(
            probes,
            (keys, self.find(keys, 0, row_ends[side_ids >> 1])[1], first_distances),
        ):
            array.ravel()[flat_indices] = values
        return probes

    def find(
        self, keys: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of each key's index entries within the row range [`starts`, `ends`)."""
        offsets = np.searchsorted(self._entries, keys | starts)
        end_keys = keys | ends
        matched = np.flatnonzero(offsets < len(self._entries))
        counts = np.zeros_like(offsets)
        matched = matched[self._entries[offsets[matched]] < end_keys[matched]]
        counts[matched] = (
            np.searchsorted(self._entries, end_keys[matched]) - offsets[matched]
        )
        return offsets, counts

    def rows(self, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (
            self._entries[np.repeat(offsets, counts) + ordinals(counts)]
            & 2**ROW_BITS - 1
        )
