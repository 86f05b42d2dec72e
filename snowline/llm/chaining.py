"""Turn seed matches between two texts into aligned passages using collinear chaining and edit-distance alignment."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snowline.llm.words import ordinals

# Maximum number of words an alignment is extended beyond its outermost matches.
MAX_EXTENSION_WORDS = 100
# Chain score penalty per word skipped in either text. A matched word scores 1.
GAP_COST = 0.05
# Stop extending an alignment after this many edits without a score improvement.
_MAX_STALLED_EDITS = 8
# A gap that needs more edits than this splits the chain into separate passages.
_MAX_BRIDGE_LENGTH = 100
_PAIRS_AT_ONCE = 2048
_WORDS_PER_BATCH = 2**20


class Match(NamedTuple):
    """An exact match of `length` words, beginning at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A pair of aligned word spans (end-exclusive) and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


def chain_anchors(
    ids: np.ndarray, anchors: np.ndarray, long_match_length: int
) -> tuple[np.ndarray, ...]:
    """Chain the anchors of multiple text pairs.

    Each anchor is a row of `Match` fields, and the corresponding column of `ids` holds its two text ids.
    Returns the ids of each chain, its match count, and the concatenated matches of all chains.
    """
    order = np.lexsort([anchors[:, 0], anchors[:, 1] - anchors[:, 0], *ids[::-1]])
    is_pair_start = np.append(True, np.diff(ids.take(order, axis=1)).any(axis=0))
    pairs, matches = _merge_anchors(np.cumsum(is_pair_start) - 1, anchors[order])
    match_counts = np.bincount(pairs)
    is_singleton = match_counts[pairs] == 1
    multi_match_pairs = np.flatnonzero(match_counts > 1)
    pending_matches, chain_pairs, chains = (
        map(Match, *matches[~is_singleton].T.tolist()),
        [],
        [],
    )
    for pair, count in zip(
        multi_match_pairs.tolist(), match_counts[multi_match_pairs].tolist()
    ):
        pair_chains = collinear_chains(
            _prune_redundant_matches(
                list(islice(pending_matches, count)), long_match_length
            )
        )
        chain_pairs += [pair] * len(pair_chains)
        chains += pair_chains
    flat_matches = np.fromiter(
        (field for chain in chains for match in chain for field in match), np.int64
    )
    return (
        ids[
            :,
            order[is_pair_start][
                np.append(pairs[is_singleton], np.array(chain_pairs, np.int64))
            ],
        ],
        np.append(
            np.ones(is_singleton.sum(), np.int64),
            np.fromiter(map(len, chains), np.int64),
        ),
        np.vstack([matches[is_singleton], flat_matches.reshape(-1, 3)]),
    )


def _merge_anchors(
    pairs: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent anchors, returning their pair indices and the merged matches.

    The input must be sorted by pair, diagonal and start.
    """
    starts, source_starts, lengths = anchors.T.astype(np.int64, order="C")
    diagonal_ids = np.cumsum(
        np.diff([pairs, source_starts - starts], prepend=-1).any(axis=0)
    )
    global_starts = diagonal_ids * ((starts + lengths).max() + 1) + starts
    max_ends = np.maximum.accumulate(global_starts + lengths)
    breaks = np.flatnonzero(global_starts[1:] > max_ends[:-1])
    first_idx = np.append(0, breaks + 1)
    ends = max_ends[np.append(breaks, -1)]
    return pairs[first_idx], np.column_stack(
        [starts[first_idx], source_starts[first_idx], ends - global_starts[first_idx]]
    )


def _prune_redundant_matches(
    matches: list[Match], long_match_length: int
) -> list[Match]:
    """Drop redundant long matches and return the remaining matches sorted by `start`.

    Repetitive text matches on every diagonal, so matches of at least `long_match_length` words are reduced to a
    subset that covers the same words of the text.
    """
    cover: list[Match] = []
    for match in sorted(
        (m for m in matches if m.length >= long_match_length),
        key=lambda m: (m.start, -m.length),
    ):
        if not cover or match.end > cover[-1].end:
            if len(cover) > 1 and match.start <= cover[-2].end:
                cover.pop()
            cover.append(match)
    return sorted(
        [*cover, *(match for match in matches if match.length < long_match_length)]
    )


class _PrefixMaximum:
    """A Fenwick tree for prefix-maximum queries over (score, match index) pairs."""

    NONE = (float("-inf"), -1)

    def __init__(self, size: int):
        self._nodes = [self.NONE] * (size + 1)

    def raise_to(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self._nodes) and self._nodes[place] < entry:
            self._nodes[place] = entry
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        best = self.NONE
        while place:
            best = max(best, self._nodes[place])
            place -= place & -place
        return best


def collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition matches, sorted by `start`, into chains that advance in both texts, highest score first.

    A sweep over the text inserts each completed match into a Fenwick tree keyed by its source end position. The gap
    cost is linear, so it splits into a term stored in the tree and a term for the querying match.
    """
    ends = [match.end for match in matches]
    source_ends = [match.source_end for match in matches]
    tree_keys = sorted(set(source_ends))
    by_end = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = _PrefixMaximum(len(tree_keys))
    scores = []
    predecessors = []
    for match in matches:
        while ends[ended_idx := by_end[-1]] <= match.start:
            adjusted_score = scores[ended_idx] + GAP_COST * (
                ends[ended_idx] + source_ends[ended_idx]
            )
            tree.raise_to(
                bisect_right(tree_keys, source_ends[ended_idx]),
                (adjusted_score, by_end.pop()),
            )
        adjusted_score, predecessor = tree.up_to(
            bisect_right(tree_keys, match.source_start)
        )
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    chains, visited = [], {-1}
    for match_idx in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while match_idx not in visited:
            visited.add(match_idx)
            chain.append(matches[match_idx])
            match_idx = predecessors[match_idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Match],
    words: Sequence[int],
    source: Sequence[int],
    min_identity: float,
) -> list[Alignment]:
    """Align a single chain. See `align_chains`."""
    matches = np.array(chain, np.int64).reshape(-1, 3) + [0, len(words), 0]
    all_words = np.array([*words, *source])
    bounds = np.array([[0], [len(words)], [len(words)], [len(all_words)]])
    _, alignments = align_chains(
        matches, np.array([len(chain)]), all_words, bounds, min_identity
    )
    alignments[2:4] -= len(words)
    return list(map(Alignment, *alignments.tolist()))


def align_chains(
    matches: np.ndarray,
    chain_sizes: np.ndarray,
    words: np.ndarray,
    bounds: np.ndarray,
    min_identity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Bridge each chain's gaps where identity stays at least `min_identity`, then extend each alignment at both ends.

    `chain_sizes` gives the number of `matches` in each chain. Both `matches` and `bounds` index into `words`. The four
    rows of `bounds` hold the start and end of each chain's text and of its source. Returns the chain index of each
    alignment, and an array with one column of `Alignment` fields per alignment.
    """
    chain_ids, alignments = _bridge_gaps(matches, chain_sizes, words, min_identity)
    windows = sliding_window_view(
        np.pad(words, MAX_EXTENSION_WORDS), MAX_EXTENSION_WORDS
    )
    for i in range(0, len(chain_ids), _PAIRS_AT_ONCE):
        batch = alignments[:, i : i + _PAIRS_AT_ONCE]
        limits = np.minimum(
            abs(batch[:4] - bounds[:, chain_ids[i : i + _PAIRS_AT_ONCE]]),
            MAX_EXTENSION_WORDS,
        ).reshape(2, -1)
        flanks = (
            np.vstack([windows[starts, ::-1], windows[ends + MAX_EXTENSION_WORDS]])
            for starts, ends in (batch[:2], batch[2:4])
        )
        left, right = np.split(
            _best_extensions(*flanks, limits, min_identity), 2, axis=1
        )
        batch += [-left[0], right[0], -left[1], right[1], left[2] + right[2]]
    return chain_ids, alignments


def max_extension_lengths(
    words: np.ndarray, source: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return an upper bound on the number of words `align_chain` adds to one end of each match.

    Each input row holds the `MAX_EXTENSION_WORDS` words flanking that end.
    """
    min_run = _min_run_to_offset_edit(1 - min_identity)
    mismatches = words != source
    prefix_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), MAX_EXTENSION_WORDS
    )
    positions = (
        np.arange(min(_MAX_STALLED_EDITS * min_run + 1, MAX_EXTENSION_WORDS))[:, None]
        + prefix_lengths
    )
    flat_idx = np.minimum(
        positions, MAX_EXTENSION_WORDS - 1
    ) + MAX_EXTENSION_WORDS * np.arange(len(words))
    return np.where(
        _can_gain(words.take(flat_idx), source.take(flat_idx), min_run),
        MAX_EXTENSION_WORDS,
        prefix_lengths,
    )


def edit_distance(words: Sequence, source: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_edits`."""
    if abs(len(source) - len(words)) <= max_edits:
        for edits, wavefront in enumerate(
            islice(_wavefronts(words, source), max_edits + 1)
        ):
            if wavefront.get(len(source) - len(words)) == len(words):
                return edits
    return None


def _bridge_gaps(
    matches: np.ndarray, chain_sizes: np.ndarray, words: np.ndarray, min_identity: float
) -> tuple[np.ndarray, ...]:
    """Merge matches across gaps, returning the chain indices and unextended alignments for `align_chains`."""
    starts = matches[:, :2].T
    chain_ids = np.repeat(np.arange(len(chain_sizes)), chain_sizes)
    ends = starts + matches[:, 2]
    gap_distances = np.full(len(matches), -1)
    gap_rows = np.flatnonzero(ordinals(chain_sizes))
    for rows in np.split(
        gap_rows, range(_PAIRS_AT_ONCE, len(gap_rows), _PAIRS_AT_ONCE)
    ):
        gap_distances[rows] = _gap_edit_distances(
            words, np.vstack([ends[:, rows - 1], starts[:, rows] - ends[:, rows - 1]])
        )
    columns = np.array(
        [
            chain_ids,
            gap_distances,
            starts[0],
            ends[0],
            starts[1],
            ends[1],
            np.zeros_like(chain_ids),
        ]
    )
    is_isolated = (gap_distances < 0) & (np.roll(gap_distances, -1) < 0)
    alignments = []
    for chain_id, gap_edits, start, end, source_start, source_end, edits in zip(
        *columns[:, ~is_isolated].tolist()
    ):
        while gap_edits >= 0:
            _, prev_gap_edits, prev_start, _, prev_source_start, _, prev_edits = (
                alignments[-1]
            )
            max_length = max(end - prev_start, source_end - prev_source_start)
            merged_edits = prev_edits + gap_edits + edits
            if (max_length - merged_edits) / max_length < min_identity:
                break
            gap_edits = prev_gap_edits
            start = prev_start
            source_start = prev_source_start
            edits = merged_edits
            alignments.pop()
        alignments.append(
            (chain_id, gap_edits, start, end, source_start, source_end, edits)
        )
    columns = np.hstack(
        [
            columns[:, is_isolated],
            np.array(alignments, np.int64).reshape(-1, len(columns)).T,
        ]
    )
    order = np.lexsort([columns[2], columns[0]])
    return columns[0, order], columns[2:].take(order, axis=1)


def _gap_edit_distances(words: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return the edit distance of each span pair, or -1 if it exceeds `_MAX_BRIDGE_LENGTH`.

    See `_advance_wavefronts` for the layout of `spans`.
    """
    end_diagonals = spans[3] - spans[2]
    distances = np.full(spans.shape[1], -1)
    wavefronts = None
    active = np.flatnonzero(abs(end_diagonals) <= _MAX_BRIDGE_LENGTH)
    for edits in range(_MAX_BRIDGE_LENGTH + 1):
        if not len(active):
            break
        wavefronts = _advance_wavefronts(wavefronts, words, words, spans[:, active])
        offsets = wavefronts[
            np.arange(len(active)), np.clip(end_diagonals[active] + edits, 0, 2 * edits)
        ]
        is_done = (abs(end_diagonals[active]) <= edits) & (offsets == spans[2, active])
        distances[active[is_done]] = edits
        active = active[~is_done]
        wavefronts = wavefronts[~is_done]
    return distances


def _best_extensions(
    words: np.ndarray, source: np.ndarray, limits: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return (length, source length, edits) of each row pair's prefix alignment with the most unused edit budget.

    Each row holds `MAX_EXTENSION_WORDS` words, of which only the first `limits` are valid.
    """
    max_lengths = max_extension_lengths(words, source, min_identity)
    best = np.zeros((3, len(words)), np.int64)
    best[:2] = np.minimum(max_lengths, limits.min(axis=0))
    starts = MAX_EXTENSION_WORDS * np.arange(len(words))
    best_scores = np.full(len(words), -1.0)
    spans = np.vstack([starts, starts, limits])
    active = np.flatnonzero(max_lengths == MAX_EXTENSION_WORDS)
    wavefronts = None
    edits = 0
    while len(active):
        wavefronts = _advance_wavefronts(
            wavefronts, words.ravel(), source.ravel(), spans[:, active]
        )
        shorter_lengths = wavefronts + np.minimum(np.arange(-edits, edits + 1), 0)
        columns = shorter_lengths.argmax(axis=1)
        scores = (1 - min_identity) * shorter_lengths[
            np.arange(len(active)), columns
        ] - edits
        improved = np.flatnonzero(scores > best_scores[active] + 1e-9)
        rows = active[improved]
        offsets = wavefronts[improved, columns[improved]]
        best[:2, rows] = offsets, offsets + columns[improved] - edits
        best[2, rows], best_scores[rows] = edits, scores[improved]
        still_active = edits - best[2, active] < _MAX_STALLED_EDITS
        active = active[still_active]
        wavefronts = wavefronts[still_active]
        edits = edits + 1
    return best


def _advance_wavefronts(
    wavefronts: np.ndarray | None,
    words: np.ndarray,
    source: np.ndarray,
    spans: np.ndarray,
) -> np.ndarray:
    """Compute one vectorized step of `_wavefronts`, or the initial step if `wavefronts` is None.

    `spans` has four rows: the start positions in `words` and `source`, then the lengths in each.
    Returns one row per span pair, with negative offsets for unreachable diagonals.
    """
    offsets = np.zeros(
        (spans.shape[1], 1 if wavefronts is None else wavefronts.shape[1] + 2), np.int64
    )
    if wavefronts is not None:
        offsets[:, 2:] = wavefronts
        for columns in offsets[:, 1:-1], offsets[:, :-2]:
            np.maximum(columns, wavefronts + 1, out=columns)
    starts, source_starts, lengths, source_lengths = spans[:, :, None]
    diagonals = np.arange(offsets.shape[1]) - offsets.shape[1] // 2
    max_offsets = np.minimum(lengths, source_lengths - diagonals)
    max_offsets[max_offsets < np.maximum(-diagonals, 0)] = -2
    np.minimum(offsets, max_offsets, out=offsets)
    positions = starts + offsets
    source_positions = source_starts + offsets + diagonals
    remaining = max_offsets - offsets
    active = np.flatnonzero(
        (remaining > 0)
        & (
            words.take(positions, mode="clip")
            == source.take(source_positions, mode="clip")
        )
    )
    scanned, width = 0, 8
    while len(active):
        steps = np.arange(scanned, scanned + width + 1)
        pos, source_pos, limits = (
            values.take(active)[:, None]
            for values in (positions, source_positions, remaining)
        )
        stops = (
            words.take(pos + steps, mode="clip")
            != source.take(source_pos + steps, mode="clip")
        ) | (steps >= limits)
        stops[:, -1] = True
        run_lengths = stops.argmax(axis=1)
        offsets.ravel()[active] += run_lengths
        active, scanned = active[run_lengths == width], scanned + width
        width = min(3 * width, _WORDS_PER_BATCH // (len(active) + 1) + 1)
    return offsets


def _min_run_to_offset_edit(max_edit_rate: float) -> int:
    """Return the minimum number of matching words needed after an edit to outweigh its cost."""
    return int(1 / max(max_edit_rate, 1 / MAX_EXTENSION_WORDS) + 1e-9)


def _can_gain(words: np.ndarray, source: np.ndarray, min_run: int) -> np.ndarray:
    """Check whether extending each pair of prefixes (one per column) could improve the score.

    False means they share no run of `min_run` words within a shift of `_MAX_STALLED_EDITS`.
    """
    num_windows = len(words) - min_run + 1
    sums, source_sums = (
        sum(tokens[i : i + num_windows] for i in range(min_run))
        for tokens in (words, source)
    )
    can_improve = (sums == source_sums).any(axis=0)
    for shift in range(1, _MAX_STALLED_EDITS + 1):
        can_improve |= (
            (sums[shift:] == source_sums[:-shift])
            | (sums[:-shift] == source_sums[shift:])
        ).any(axis=0)
    return can_improve


def _wavefronts(words: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest offset in `words` reached on each diagonal after 0, 1, 2, ... edits.

    A diagonal is the position in `source` minus the position in `words`.
    """
    reachable = {0: 0}
    while True:
        wavefront = {}
        for diagonal, offset in reachable.items():
            max_offset = min(len(words), len(source) - diagonal)
            if max_offset >= max(0, -diagonal):
                offset = min(offset, max_offset)
                while (
                    offset < max_offset and words[offset] == source[offset + diagonal]
                ):
                    offset += 1
                wavefront[diagonal] = offset
        yield wavefront
        reachable = {
            diagonal: max(
                wavefront.get(diagonal - 1, -1),
                wavefront.get(diagonal, -2) + 1,
                wavefront.get(diagonal + 1, -2) + 1,
            )
            for diagonal in range(min(wavefront) - 1, max(wavefront) + 2)
        }
