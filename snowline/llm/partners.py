"""Seed-and-extend search: align each seed outside known passages with its earlier occurrences to find a passage."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.packing import as_blobs, from_blobs, pack_batch, unpack_batch
from snowline.llm.shared_seeds import find_shared_seeds
from snowline.llm.sites import (
    ROW_BITS,
    SITE_COLUMNS,
    Probes,
    Sites,
    WordIndex,
    filter_candidate_sites,
)
from snowline.llm.waves import (
    Wave,
    wave_count_for_corpus,
    run_in_waves,
    wave_count_for_shuffle,
)
from snowline.llm.word_spans import WordSpans
from snowline.llm.words import (
    hash_ngrams,
    ordinals,
    slices_by_size,
    mix_hash64,
    split_text_batches,
)
from snowline.runtime import broadcast_if_small, force_shuffle_join, scratch_tables

_SITES_PER_BATCH = 2048
_PAIRS_AT_ONCE = 256
# Alignments that exceed the edit budget are pruned after each batch of this many words.
_WORDS_PER_BATCH = 16
_HITS_PER_BATCH = 2**19
# Approximate number of index entries a site reads initially. It reads more only while it has no partner.
_INITIAL_HITS = 1024
# Approximate cost of verifying one pair of sites, measured in index entry reads.
_PAIR_COST = 128
_ROUNDING_TOLERANCE = 1e-9
_MATCH_COLUMNS = ["doc_id", "start", "source_id", "source_start", "length"]
_EXTENSION_COLUMNS = ["before", "source_before", "after", "source_after", "edits"]


@dataclass(frozen=True)
class PartnerSearch:
    """Find a partner for each open seed: an occurrence in an earlier document that extends to a passage.

    A seed is an n-gram of `seed_words` words. It is open unless known passages cover all of its words. Occurrences
    are aligned in order until one yields a passage, skipping only those with fewer nearby shared seeds or common
    words than a passage requires. To handle skew, the occurrences of a frequent seed are partitioned into blocks of
    about `block_sites`, and every block is searched.

    The number of chance seed matches grows faster than the corpus. Context words are therefore stored only once, and
    the blocks are searched in waves that each shuffle fewer words than the corpus contains.
    """

    min_words: int
    min_identity: float
    block_sites: int = 2**16

    @property
    def seed_words(self) -> int:
        """Length of the longest exact match guaranteed in every passage, however evenly its edits are spread."""
        return min(
            n // (self._most_edits(n) + 1)
            for n in range(self.min_words, self._reach + 1)
        )

    @property
    def _reach(self) -> int:
        """Maximum passage length that needs to be searched.

        A longer passage can be split at a matching word into two parts of at least `min_words`, one of which is
        itself a passage.
        """
        return math.ceil(2 * self.min_words / self.min_identity)

    def _most_edits(self, num_words: int) -> int:
        return int((1 - self.min_identity) * num_words + _ROUNDING_TOLERANCE)

    @property
    def _seed_worth(self) -> int:
        """Factor c such that a passage with k unedited seeds has at most c * (k + `seed_words` - 1) words."""
        return math.ceil(
            1 / (1 - self.seed_words * (1 - self.min_identity)) - _ROUNDING_TOLERANCE
        )

    def _least_kept(self, q: int) -> int:
        """Return the minimum number of unedited q-grams in any passage. Each edit breaks at most `q` of them."""
        return min(
            n + 1 - q * (self._most_edits(n) + 1)
            for n in range(self.min_words, self._reach + 1)
        )

    def find(
        self,
        texts_df: DataFrame,
        known_df: DataFrame,
        num_words: int,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return an exact match (doc_id, start, source_id, source_start, length) for each open seed with a partner.

        `texts_df` (doc_id, text) contains about `num_words` words. `known_df` (doc_id, known) lists the (start, end)
        spans of known passages. The passage extends the exact match by `before` and `after` words in the document
        and by `source_before` and `source_after` words in the source. `edits` is its edit count.
        """
        schema = "doc_id long, seed long, start int, open boolean, fits boolean, leads boolean, before int, after int"
        docs_df = texts_df.join(known_df, "doc_id", "left")
        waves = wave_count_for_corpus(num_words)
        with scratch_tables(texts_df.sparkSession) as stage_excerpts:
            with scratch_tables(texts_df.sparkSession) as stage:
                seeds_df = find_shared_seeds(
                    docs_df,
                    self._seeds,
                    num_words,
                    self._with_room,
                    schema,
                    stage,
                    waves,
                )
                build_excerpts = partial(
                    self._marked,
                    texts_df,
                    seeds_df.filter("fits"),
                    stage(self._patterns(seeds_df)),
                )
                excerpts = run_in_waves(waves, build_excerpts, stage_excerpts)
            load = excerpts.selectExpr("coalesce(sum(load), 0)").first()[0]
            matches_df = run_in_waves(
                wave_count_for_shuffle(load, num_words),
                partial(self._searched, excerpts),
                materialize,
            )
        earliest_df = matches_df.groupBy("doc_id", "start").agg(
            F.min(F.struct(*matches_df.columns)).alias("partner")
        )
        return earliest_df.select("partner.*")

    @staticmethod
    def _patterns(seeds_df: DataFrame) -> DataFrame:
        """Fingerprint each seed's occurrences as a `pattern` and count its sites.

        Adjacent seeds with the same pattern and consecutive origins always co-occur, so they form a single site.
        """
        origins_df = seeds_df.groupBy("seed").agg(
            F.expr("min(start) AS origin"),
            F.expr(
                "min(doc_id) FILTER (WHERE fits) < max(doc_id) FILTER (WHERE fits) AS fits_twice"
            ),
        )
        return (
            seeds_df.join(force_shuffle_join(origins_df.filter("fits_twice")), "seed")
            .groupBy("seed", "origin")
            .agg(
                F.expr("bit_xor(xxhash64(doc_id, start - origin)) AS pattern"),
                F.expr("count_if(fits AND leads) AS sites"),
            )
        )

    def _marked(
        self,
        texts_df: DataFrame,
        seeds_df: DataFrame,
        patterns_df: DataFrame,
        wave: Wave,
    ) -> DataFrame:
        """Join a wave's documents with their candidate seeds and build their `_excerpts`."""
        texts_df = wave.documents(texts_df)
        seeds_df = wave.documents(seeds_df)
        mark_expr = "struct(start, open, origin, pattern, sites, before, after)"
        marks_df = (
            seeds_df.join(force_shuffle_join(patterns_df), "seed")
            .groupBy("doc_id")
            .agg(F.expr(f"sort_array(collect_list({mark_expr})) AS marks"))
        )
        docs_df = texts_df.join(
            broadcast_if_small(seeds_df.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        schema = "sites binary, words binary, load long"
        return docs_df.join(force_shuffle_join(marks_df), "doc_id").mapInArrow(
            self._excerpts, schema
        )

    def _searched(self, excerpts: DataFrame, wave: Wave) -> DataFrame:
        """Find the first partner of each open seed run in each of a wave's blocks."""
        sites_df = excerpts.select("sites", "words").mapInArrow(
            partial(_route_sites_to_blocks, wave), SITE_COLUMNS
        )
        blocks_df = sites_df.repartition("block").sortWithinPartitions(
            "block", "visits", "doc_id", "start"
        )
        return blocks_df.mapInArrow(
            self._search,
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS + _EXTENSION_COLUMNS),
        )

    def _seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = WordSpans.of(batch["text"])
            seed_len = self.seed_words
            uncovered = np.ones(len(words.starts), bool)
            for doc_offset, spans in zip(
                words.firsts().tolist(), batch["known"].to_pylist()
            ):
                for start, end in spans or []:
                    uncovered[doc_offset + start : doc_offset + end] = False
            is_open = uncovered.copy()
            for offset in range(1, seed_len):
                is_open[:-offset] |= uncovered[offset:]
            seeds = hash_ngrams(words.codes(), seed_len)
            is_seed_start = words.begins_gram(seed_len)
            counts = np.maximum(words.counts - seed_len + 1, 0)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                    "seed": seeds[is_seed_start[: len(seeds)]].view(np.int64),
                    "start": ordinals(counts).astype(np.int32),
                    "open": is_open[is_seed_start],
                }
            )

    def _with_room(self, table: pa.Table) -> pa.Table:
        """Annotate wanted seeds with whether a passage or its source `fits`, and its limits `before` and `after`."""
        ids, seeds, starts, is_open, earlier, later, wanted = (
            table[name].to_numpy()
            for name in (
                "doc_id",
                "seed",
                "start",
                "open",
                "earlier",
                "later",
                "wanted",
            )
        )
        doc_stride = int(starts.max(initial=0)) + self._seed_worth * (
            len(table) + 2 * self.seed_words
        )
        positions = starts + doc_stride * np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)
        rows = np.flatnonzero(wanted)
        # A run is open if any of its seeds is, so adjacent seeds are kept or dropped together.
        run_ids = np.cumsum(np.diff(positions[rows], prepend=0) != 1)
        query_rows = rows[
            earlier[rows] & (np.bincount(run_ids, is_open[rows])[run_ids] > 0)
        ]
        bounds = np.zeros((2, 3, len(table)), np.int32)
        is_repeat = np.zeros(len(rows), bool)
        for role_bounds, has_seed, selected in zip(
            bounds, (earlier, later), (query_rows, rows[later[rows]])
        ):
            role_bounds[:, selected] = self._room(
                positions[has_seed], np.cumsum(has_seed)[selected] - 1
            )
        for lag in range(1, _max_repeat_step(self.seed_words) + 1):
            previous = np.maximum(rows - lag, 0)
            is_repeat |= (seeds[previous] == seeds[rows]) & (
                positions[previous] == positions[rows] - lag
            )
        fits, before, after = bounds[:, :, rows].max(axis=0)
        return pa.table(
            {
                "doc_id": ids[rows],
                "seed": seeds[rows],
                "start": starts[rows],
                "open": is_open[rows] & (bounds[0, 0, rows] > 0),
                "fits": fits > 0,
                "leads": ~is_repeat | (starts[rows] % self._reach == 0),
                "before": before,
                "after": after,
            }
        )

    def _room(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return whether a passage can contain each seed in `rows`, and how far it can extend in each direction.

        `rows` indexes `positions`, which locates the seeds that may be unedited. A passage can chain two seeds only
        if their `lags` differ by no more than `slack`.
        """
        seed_len = self.seed_words
        min_seeds = self._least_kept(self.seed_words)
        weight = self._seed_worth
        lags = positions - weight * np.arange(len(positions))
        slack = seed_len * (weight - 1)
        fits = np.zeros(len(rows), bool)
        prefix_max = np.maximum.accumulate(lags)
        suffix_min = np.minimum.accumulate(lags[::-1])[::-1]
        for offset in range(min_seeds if len(positions) >= min_seeds else 0):
            window_starts = np.clip(rows - offset, 0, len(positions) - min_seeds)
            fits |= (
                suffix_min[window_starts + min_seeds - 1] - prefix_max[window_starts]
                <= slack
            )
        start = (
            suffix_min[rows]
            + seed_len
            + weight
            * (np.searchsorted(prefix_max, suffix_min[rows] - slack) - seed_len)
        )
        end = prefix_max[rows] + weight * (
            np.searchsorted(suffix_min, prefix_max[rows] + slack, "right")
            - 1
            + seed_len
        )
        return (
            np.minimum(
                [fits, positions[rows] - start, end - positions[rows] - seed_len],
                self._reach,
            )
            * fits
        )

    def _excerpts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per text batch: seed runs packed as `sites`, their context `words` and their shuffle `load`."""
        for batch in split_text_batches(batches):
            words = WordSpans.of(batch["text"])
            ids = batch["doc_id"].to_numpy()
            marks = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["marks"].flatten().flatten()
            )
            starts, is_open, origins, patterns, site_counts, before, after = marks
            doc_idx = np.repeat(np.arange(len(batch)), batch["marks"].value_lengths())
            continues_run = (
                np.diff([doc_idx, starts, origins, patterns]) == [[0], [1], [1], [0]]
            ).all(axis=0)
            heads = np.flatnonzero(np.append(True, ~continues_run))
            num_seeds = np.diff(heads, append=len(starts))
            is_open = np.logical_or.reduceat(is_open, heads)
            keys = mix_hash64((patterns + origins)[heads].view(np.uint64)).view(
                np.int64
            )

            order = np.argsort(keys, kind="stable")
            heads = heads[order]
            num_seeds = num_seeds[order]
            is_open = is_open[order]
            keys = keys[order]
            lengths = num_seeds + self.seed_words - 1
            steps = np.diff(starts[heads], append=0)
            is_repeat = (
                ~np.diff([keys, doc_idx[heads], is_open]).any(axis=0)
                & (steps <= _max_repeat_step(lengths))[:-1]
            )
            group_sizes = np.diff(
                np.flatnonzero(np.append(True, ~is_repeat)), append=len(heads)
            )
            runs = np.flatnonzero(ordinals(group_sizes) % self._reach == 0)
            counts = np.diff(runs, append=len(heads))
            heads, tails = heads[runs], (heads + num_seeds - 1)[runs + counts - 1]

            doc_idx = doc_idx[heads]
            before = np.minimum(before, starts)[heads]
            ends = np.minimum(
                (starts + after)[tails] + self.seed_words, words.counts[doc_idx]
            )
            starts = starts[heads]
            num_blocks = site_counts[heads] // self.block_sites + 1
            offsets, sizes = (
                words.firsts()[doc_idx] + starts - before,
                ends - starts + before,
            )
            salts = (
                mix_hash64(
                    mix_hash64(ids.view(np.uint64))[doc_idx] + starts.astype(np.uint64)
                ).view(np.int64)
                % num_blocks
            )
            int_cols = {
                "start": starts,
                "length": lengths[runs],
                "count": counts,
                "step": steps[runs] * (counts > 1),
            }
            copies, hashes = np.where(
                is_open[runs], num_blocks, 1
            ), words.codes().astype(np.int32)
            opened, closed = (
                np.bincount(edges, minlength=len(hashes) + 1)
                for edges in (offsets, offsets + sizes)
            )
            covered = np.flatnonzero(np.cumsum(opened - closed))
            int_cols |= {
                "before": before,
                "place": np.searchsorted(covered, offsets),
                "size": sizes,
            }
            int_cols |= {"home": salts, "blocks": num_blocks, "copies": copies}
            sites = {"key": keys[runs], "asks": is_open[runs], "doc_id": ids[doc_idx]}
            sites |= {
                name: values.astype(np.int32) for name, values in int_cols.items()
            }
            yield pa.record_batch(
                {
                    "sites": [pack_batch(pa.record_batch(sites))],
                    "words": [pack_batch(pa.record_batch({"word": hashes[covered]}))],
                    "load": [int(copies @ sizes)],
                }
            )

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        ngram_size = max(self.seed_words - 1, 1)
        for batch in _rebatch_by_block(batches):
            batch = batch.drop_columns("words").append_column(
                "words", from_blobs(batch["words"], np.int32)
            )
            candidates = filter_candidate_sites(
                batch, ngram_size, self._least_kept(ngram_size)
            )
            sites = Sites(candidates, self._reach)
            if not batch["visits"][0].as_py():
                index = WordIndex(sites)
            if index is not None:
                yield from self._partners(
                    sites, candidates["asks"].to_numpy(False), index
                )

    def _partners(
        self, sites: Sites, is_query: np.ndarray, index: WordIndex
    ) -> Iterator[pa.RecordBatch]:
        """Yield the first indexed partner of each query run, verifying candidates in exponentially growing rounds."""
        sources, (lows, highs) = index.sites, index.earlier(sites)
        pending = sites.counts * (is_query & (lows < highs))
        is_matched = np.zeros(len(sites.words), bool)
        for queries in _chunk_rows(np.flatnonzero(pending), _SITES_PER_BATCH):
            for rows, source_rows in self._candidates(
                sites, queries, index, lows[queries], highs[queries], pending
            ):
                rounds = np.log2(3 * ordinals(np.unique_counts(rows).counts) + 1) // 2
                for round_id in np.unique(rounds):
                    active = (rounds == round_id) & (pending[rows] > 0)
                    if matches := list(
                        self._tried(
                            sites,
                            rows[active],
                            sources,
                            source_rows[active],
                            is_matched,
                        )
                    ):
                        row, offset, source_row, source_offset, *extension = np.array(
                            matches, np.int64
                        ).T
                        np.subtract.at(pending, row, 1)
                        query = sites.ids[row], sites.starts[row] + offset
                        source = (
                            sources.ids[source_row],
                            sources.starts[source_row] + source_offset,
                        )
                        yield pa.record_batch(
                            [*query, *source, sites.lengths[row], *extension],
                            _MATCH_COLUMNS + _EXTENSION_COLUMNS,
                        )

    def _candidates(
        self,
        sites: Sites,
        rows: np.ndarray,
        index: WordIndex,
        lows: np.ndarray,
        highs: np.ndarray,
        pending: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each row with the indexed rows in its range that share enough words, in order, while it is pending."""
        probes = index.probe(sites, rows, lows, highs)
        in_index = probes.holders > 0
        feasible = (
            self._spare_with(in_index, in_index, probes.firsts, sites.spans[rows]) >= 0
        )
        rows = rows[feasible]
        lows = lows[feasible]
        highs = highs[feasible]
        probes, spans = (
            Probes(*(field[feasible] for field in probes)),
            sites.spans[rows],
        )
        frequent, min_hits = self._granted(probes, spans, sites.counts[rows])
        reads = np.where(frequent, 0, probes.holders).reshape(
            len(rows), 2 * self._reach
        )
        costs = np.where(min_hits > 0, reads.sum(axis=1), (highs - lows) * _PAIR_COST)
        strides = (highs - lows) * _INITIAL_HITS // np.maximum(costs, 1) + 1

        while len(active := np.flatnonzero((lows < highs) & (pending[rows] > 0))):
            ends = np.minimum(lows + strides, highs)
            full_scan = active[min_hits[active] == 0]
            for chunk in slices_by_size(
                sizes := (ends - lows)[full_scan], _HITS_PER_BATCH
            ):
                queries = np.repeat(full_scan[chunk], sizes[chunk])
                yield rows[queries], lows[queries] + ordinals(sizes[chunk])
            active_idx, cells = np.nonzero(reads[active])
            queries = active[active_idx]
            starts, sizes = index.find(
                probes.keys.reshape(reads.shape)[queries, cells],
                lows[queries],
                ends[queries],
            )
            for chunk in slices_by_size(
                np.bincount(active_idx, sizes), _HITS_PER_BATCH
            ):
                lookups = slice(*np.searchsorted(active_idx, [chunk.start, chunk.stop]))
                # Bit layout of a hit, from high to low: query site, indexed site with the word, word position.
                hits = np.repeat(
                    queries[lookups] << 2 * ROW_BITS | cells[lookups], sizes[lookups]
                )
                hits = np.sort(
                    hits | index.rows(starts[lookups], sizes[lookups]) << ROW_BITS
                )
                pairs = self._promising(hits, frequent, min_hits, probes.firsts, spans)
                yield rows[pairs >> ROW_BITS], pairs & 2**ROW_BITS - 1
            lows = ends
            strides = np.minimum(4 * strides, highs)

    def _granted(
        self, probes: Probes, spans: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each site's frequent-word mask and the number of its other words that a partner must share.

        Frequent words are assumed to match without a lookup. Treating more words as frequent means fewer index
        reads but more pairs to verify. The threshold never affects recall.
        """
        cutoffs, min_hits = np.zeros((2, len(spans)), np.int64)
        costs = np.full(len(spans), np.inf)
        active = np.arange(len(spans))
        cutoff = 8
        while len(active):
            frequencies, layout = probes.holders[active], (
                probes.firsts[active],
                spans[active],
            )
            frequent = frequencies > cutoff
            reads = np.where(frequent, 0, frequencies).sum(axis=(1, 2))
            required = np.ceil(-self._spare_with(frequent, frequencies > 0, *layout))
            # Even if frequent words alone meet the edit budget, a passage may still need a matching word to end on.
            recheck = required < 1
            required[recheck] = (
                self._spare_with(
                    frequent[recheck], frequent[recheck], *(x[recheck] for x in layout)
                )
                < 0
            )
            cost = reads * (
                1 + _PAIR_COST * counts[active] / 8 ** np.minimum(required - 1, 8)
            )
            better = (required > 0) & (cost < costs[active])
            cutoffs[active[better]], min_hits[active[better]], costs[active[better]] = (
                cutoff,
                required[better],
                cost[better],
            )
            active = active[frequent.any(axis=(1, 2)) & (4 * reads < costs[active])]
            cutoff = 4 * cutoff
        return probes.holders > cutoffs[:, None, None], min_hits

    def _promising(
        self,
        hits: np.ndarray,
        frequent: np.ndarray,
        min_hits: np.ndarray,
        first_idx: np.ndarray,
        spans: np.ndarray,
    ) -> np.ndarray:
        """Return the site pairs that would form a passage if all their hit words and frequent words were unedited."""
        starts = np.flatnonzero(np.diff(hits >> ROW_BITS, prepend=-1))
        pairs = hits[starts] >> ROW_BITS
        sizes = np.diff(starts, append=len(hits))
        feasible = sizes >= min_hits[pairs >> ROW_BITS]
        for chunk in _chunk_rows(np.flatnonzero(feasible), _SITES_PER_BATCH):
            queries = pairs[chunk] >> ROW_BITS
            cells = hits[
                np.repeat(starts[chunk], sizes[chunk]) + ordinals(sizes[chunk])
            ]
            matched = frequent[queries]
            matched.reshape(len(chunk), -1)[
                np.repeat(np.arange(len(chunk)), sizes[chunk]), cells & 2**ROW_BITS - 1
            ] = True
            feasible[chunk] = (
                self._spare_with(matched, matched, first_idx[queries], spans[queries])
                >= 0
            )
        return pairs[feasible]

    def _tried(
        self,
        sites: Sites,
        rows: np.ndarray,
        sources: Sites,
        source_rows: np.ndarray,
        is_matched: np.ndarray,
    ) -> Iterator[tuple[int, ...]]:
        """Verify candidate pairs and yield a result for each run that finds its first partner.

        Each result is (site, word offset, source site, source word offset, *`_EXTENSION_COLUMNS`).

        Run pairs within the same exact match are represented by the first pair and the `spread` from it to the last.
        They are aligned together, backwards from the last pair and forwards from the first.
        """

        def get_contexts(matches: np.ndarray) -> tuple[np.ndarray, ...]:
            row, offset, source_row, source_offset, spread = matches.T
            lengths = sites.lengths[row]
            width = self._reach + spread.max()
            query = sites.around(row, offset + spread, offset + lengths, width)
            source = sources.around(
                source_row, source_offset + spread, source_offset + lengths, width
            )
            return query, source, lengths - spread

        def extend_matches(matches: np.ndarray) -> Iterator[tuple[int, ...]]:
            for pair, left, right in self._grown(*get_contexts(matches)):
                row, offset, source_row, source_offset, spread = matches[pair]
                deltas = np.arange(0, spread + 1, max(sites.steps[row], 1))
                deltas = deltas[~is_matched[sites.places[row] + offset + deltas]]
                to_realign = []
                for delta, *extension in (
                    self._best(left, right, sites.lengths[row], spread, deltas)
                    if len(deltas)
                    else []
                ):
                    run = row, offset + delta, source_row, source_offset + delta
                    if max(extension[:4]) > self._reach:
                        to_realign.append((*run, 0))
                    else:
                        is_matched[sites.places[row] + offset + delta] = True
                        yield *run, *extension
                if to_realign:
                    yield from extend_matches(np.array(to_realign))

        diagonals = sites.counts[rows] + sources.counts[source_rows] - 1
        for chunk in slices_by_size(diagonals, _HITS_PER_BATCH):
            row, source_row = (
                np.repeat(x[chunk], diagonals[chunk]) for x in (rows, source_rows)
            )
            shift = ordinals(diagonals[chunk]) - sites.counts[row] + 1
            first = np.maximum(-shift, 0)
            source_first = np.maximum(shift, 0)
            extra_runs = (
                np.minimum(
                    sites.counts[row] - first, sources.counts[source_row] - source_first
                )
                - 1
            )
            query, source = (row, first * sites.steps[row]), (
                source_row,
                source_first * sources.steps[source_row],
            )
            matches = np.column_stack([*query, *source, extra_runs * sites.steps[row]])
            for candidates in _chunk_rows(
                np.vstack(
                    [m[self._close(*get_contexts(m))] for m in _chunk_rows(matches)]
                )
            ):
                yield from extend_matches(candidates)

    def _close(
        self, query: np.ndarray, source: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair would form a passage if every word with a match within the band were unedited."""
        query, source = (np.ascontiguousarray(words.T) for words in (query, source))
        matched = np.stack([query == source] * 2)
        for shift in range(1, self._most_edits(self._reach) + 1):
            for selector, source_selector in (slice(shift, None), slice(-shift)), (
                slice(-shift),
                slice(shift, None),
            ):
                equal = query[selector] == source[source_selector]
                matched[0, selector] |= equal
                matched[1, source_selector] |= equal
        feasible = np.ones(len(lengths), bool)
        for selector, min_len in zip(
            matched, (self.min_words, self.min_words - self._most_edits(self.min_words))
        ):
            selector = selector.T[feasible]
            feasible[feasible] = (
                self._spare(min_len, selector, selector, lengths[feasible]) >= 0
            )
        return feasible

    def _spare_with(
        self,
        matched: np.ndarray,
        present: np.ndarray,
        first_idx: np.ndarray,
        spans: np.ndarray,
    ) -> np.ndarray:
        """Compute `_spare` for words numbered by occurrence.

        Any repeat of a word can end a passage if its first occurrence is `present`.
        """
        return self._spare(
            self.min_words,
            matched,
            np.take_along_axis(present, first_idx, axis=2),
            spans,
        )

    def _spare(
        self,
        min_len: int,
        matched: np.ndarray,
        can_end: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum remaining edit budget (see `_most_spare`), assuming the `matched` words are unedited.

        `can_end` flags the words that can end a passage. Both masks are indexed by (pair, side, distance).
        """
        budget = (1 - self.min_identity) * np.arange(1, matched.shape[2] + 1)
        slack = np.zeros((len(lengths), 2, len(budget) + 1))
        slack[:, :, 1:] = np.where(
            can_end, budget - np.cumsum(~matched, axis=2, dtype=np.int32), -np.inf
        )
        return self._most_spare(min_len, slack.transpose(1, 0, 2), lengths)

    def _most_spare(
        self, min_len: int, slack: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each pair's maximum remaining edit budget over endpoints at least `min_len` words apart.

        `slack` is the remaining budget indexed by (side, pair, extension length).
        """
        # An extension of `cap` words or more reaches `min_len` without any words from the other side.
        cap = min(max(min_len - lengths.min(initial=min_len), 0), slack.shape[2] - 1)
        slack = np.concatenate(
            [slack[:, :, :cap], slack[:, :, cap:].max(axis=2, keepdims=True)], axis=2
        )
        suffix_max = np.maximum.accumulate(slack[1, :, ::-1], axis=1)[:, ::-1]
        min_right = np.maximum(
            min_len - lengths[:, None] - np.arange(slack.shape[2]), 0
        )
        best = (slack[0] + np.take_along_axis(suffix_max, min_right, axis=1)).max(
            axis=1
        )
        return best + (1 - self.min_identity) * lengths + _ROUNDING_TOLERANCE

    def _grown(
        self, query: np.ndarray, source: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the pairs whose exact match of `lengths` words may extend to a passage, with both sides' `_ends`."""
        num_pairs, width = len(query), query.shape[2]
        ends = self._ends(query.reshape(-1, width), source.reshape(-1, width))
        side_ids, words, source_words, edits = ends
        end_slack = (1 - self.min_identity) * np.maximum(words, source_words) - edits
        slack = np.full((num_pairs, 2, width + 1), -np.inf)
        np.maximum.at(slack.ravel(), side_ids * (width + 1) + words, end_slack)
        # Prune endpoints that exceed the edit budget even with the best endpoint on the opposite side.
        opposite_slack = (
            slack.max(axis=2)[:, ::-1] + (1 - self.min_identity) * lengths[:, None]
        )
        ends = ends[
            :,
            end_slack + opposite_slack.ravel()[side_ids] + 2 * _ROUNDING_TOLERANCE >= 0,
        ]
        ends = ends[
            :,
            np.argsort(
                ends[0].astype(np.min_scalar_type(2 * num_pairs)), kind="stable"
            ),
        ]
        bounds = np.searchsorted(ends[0], np.arange(2 * num_pairs + 1)).tolist()
        for pair in np.flatnonzero(
            self._most_spare(self.min_words, slack.transpose(1, 0, 2), lengths) >= 0
        ).tolist():
            yield pair, *(
                ends[1:, start:end]
                for start, end in pairwise(bounds[2 * pair : 2 * pair + 3])
            )

    def _best(
        self,
        left: np.ndarray,
        right: np.ndarray,
        length: int,
        spread: int,
        deltas: np.ndarray,
    ) -> list[list]:
        """Return the extension with the largest remaining edit budget for each run that lies in a passage.

        `deltas` holds the word offsets of the runs within the match.
        """
        max_edit_rate = 1 - self.min_identity
        words, source_words, edits = (left - [[spread], [spread], [0]])[
            :, :, None
        ] + right[:, None, :]
        valid = words + length >= self.min_words
        valid &= (
            edits
            < max_edit_rate * (np.maximum(words, source_words) + length)
            + _ROUNDING_TOLERANCE
        )
        if not valid.any():
            return []
        scores = (
            max_edit_rate * np.minimum(words[valid], source_words[valid]) - edits[valid]
        )
        left_idx, right_idx = np.nonzero(valid)
        if not spread:
            i, j = left_idx[best := scores.argmax()], right_idx[best]
            return [[0, *left[:2, i].tolist(), *right[:2, j].tolist(), edits[i, j]]]
        before = left[:2, :, None] - (spread - deltas)
        after = right[:2, :, None] - deltas
        covers_run = [
            (side > 0).all(axis=0) | (side == 0).all(axis=0) for side in (before, after)
        ]
        covers_run = covers_run[0][left_idx] & covers_run[1][right_idx]
        runs = np.flatnonzero(covers_run.any(axis=0))
        best = np.where(covers_run[:, runs], scores[:, None], -np.inf).argmax(axis=0)
        i, j = left_idx[best], right_idx[best]
        return np.array(
            [deltas[runs], *before[:, i, runs], *after[:, j, runs], edits[i, j]]
        ).T.tolist()

    def _ends(self, query_words: np.ndarray, source_words: np.ndarray) -> np.ndarray:
        """Align prefixes using banded edit distance and return the possible endpoints.

        Each endpoint is (pair, query length, source length, edits), ordered by query length. An alignment can end on
        the last word of a run of matches, or be empty.
        """
        band = self._most_edits(self._reach)
        width = query_words.shape[1]
        query, source = query_words.T.copy(), np.pad(
            source_words.T.copy(), ((band, band), (0, 0))
        )
        shifts = np.arange(-band, band + 1)
        active = np.arange(len(query_words))
        endpoints = []
        last_row = np.where(shifts < 0, band + 1, shifts).astype(
            np.min_scalar_type(width + 3 * band + 2)
        )[:, None]
        last_equal = (shifts == 0)[:, None]
        steps = [2**power for power in range(band.bit_length())]
        for offset in range(0, width + 1, _WORDS_PER_BATCH):
            lengths = np.arange(offset, min(offset + _WORDS_PER_BATCH, width + 1))
            dp = np.empty((len(lengths) + 1, len(shifts), len(active)), last_row.dtype)
            equal = np.zeros(dp.shape, bool)
            dp[0], equal[0] = last_row, last_equal
            for i, prev_row, row, is_match in zip(
                range(width - offset), dp, dp[1:], equal[1:]
            ):
                low = max(band - offset - i, 0)
                high = min(width + band - offset - i, len(shifts))
                np.equal(source[i + low : i + high], query[i], out=is_match[low:high])
                edit_cost = prev_row + 1
                np.subtract(edit_cost, is_match.view(np.uint8), out=row)
                np.minimum(row[:-1], edit_cost[1:], out=row[:-1])
                for step in steps:
                    np.minimum(row[step:], row[:-step] + step, out=row[step:])
            cells = np.flatnonzero((dp[:-1] <= band) & (equal[:-1] > equal[1:]))
            band_idx, pair_idx = np.divmod(cells, len(active))
            query_len = np.repeat(lengths, len(shifts))[band_idx]
            source_len = (lengths[:, None] + shifts).take(band_idx)
            endpoints.append([active[pair_idx], query_len, source_len, dp.take(cells)])
            if not len(feasible := np.flatnonzero(dp[-1].min(axis=0) <= band)):
                break
            query, source = (
                x[len(lengths) :].take(feasible, axis=1) for x in (query, source)
            )
            active = active[feasible]
            last_row = dp[-1].take(feasible, axis=1)
            last_equal = equal[-1].take(feasible, axis=1)
        return np.hstack(endpoints)


def _max_repeat_step[T: (int, np.ndarray)](length: T) -> T:
    """Return the maximum step at which identical runs of `length` words count as a periodic repeat.

    Consecutive runs this close are exactly their shortest period apart, so the step is the same in every text.
    """
    return length // 2 + 1


def _chunk_rows(rows: np.ndarray, size: int = _PAIRS_AT_ONCE) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _route_sites_to_blocks(
    wave: Wave, excerpts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sites assigned to a wave's blocks.

    A salted key assigns each site to one home block. Open sites are also replicated to their seed's other blocks,
    where they are flagged by `visits`.
    """
    for blobs in (blobs for batch in excerpts for blobs in zip(*batch.columns)):
        sites, words = (unpack_batch(blob.as_py()) for blob in blobs)
        keys, salts, num_blocks, copies, offsets, sizes = (
            sites[name].to_numpy()
            for name in ("key", "home", "blocks", "copies", "place", "size")
        )
        for chunk in slices_by_size(copies, _SITES_PER_BATCH * wave.count):
            site, replica = np.repeat(
                np.arange(chunk.start, chunk.stop), copies[chunk]
            ), ordinals(copies[chunk])
            block = keys[site] + (salts[site] + replica) % num_blocks[site]
            site, replica, block = (
                x[wave.holds(block)] for x in (site, replica, block)
            )
            site_words = words["word"].to_numpy()[
                np.repeat(offsets[site], sizes[site]) + ordinals(sizes[site])
            ]
            metadata = sites.select(
                ["asks", "doc_id", "start", "length", "count", "step", "before"]
            ).take(site)
            yield pa.record_batch(
                {
                    "block": block,
                    "split": num_blocks[site] > 1,
                    "visits": replica > 0,
                    **dict(zip(metadata.column_names, metadata.columns)),
                    "words": as_blobs(site_words, sizes[site]),
                }
            )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sites so that each batch contains either only replicas or all home sites of one or more blocks.

    The input must be sorted by `block` and `visits`.
    """
    buffer = []
    for input_batch in batches:
        is_replica = input_batch["visits"].to_numpy(False)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(is_replica)) + 1, len(input_batch)]
        ):
            batch = input_batch[start:end]
            blocks = batch["block"].to_numpy()
            split_idx = (
                0 if is_replica[start] else int(np.searchsorted(blocks, blocks[-1]))
            )
            if split_idx or (
                buffer
                and (is_replica[start] or buffer[-1]["block"][-1].as_py() != blocks[0])
            ):
                completed = pa.concat_batches([*buffer, batch[:split_idx]])
                buffer = []
                yield completed
            if is_replica[start]:
                yield batch
            else:
                buffer.append(batch[split_idx:])
    if buffer:
        yield pa.concat_batches(buffer)
