"""A log-frequency Bloom filter that stores approximate counts in a few bits per key (Talbot and Osborne, 2007).

A count c is quantised to level 1 + floor(log2 c), and the key is inserted once for every level up to that one. A
lookup probes levels from 1 until the first miss. Errors can only overestimate the level, and each additional level
of error requires another false positive.

The filter is blocked: each entry sets one bit in every word of a small block, so a probe costs one memory access
(Putze et al., 2007).
"""

from typing import NamedTuple

import numpy as np

from snowline.llm.words import mix_hash64

_BLOCK_WORDS, _WORD_BITS = 4, 64
BLOCK_BYTES = _BLOCK_WORDS * _WORD_BITS // 8
_LEVELS = 63
# Estimated count for each level: the geometric mean of the level's lowest and highest count.
LEVEL_COUNTS = np.array(
    [
        0.0,
        *(
            np.sqrt(2.0 ** (level - 1) * (2.0**level - 1))
            for level in range(1, _LEVELS + 1)
        ),
    ]
)


def shard_for_keys(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


class LogFrequencyFilter(NamedTuple):
    """One or more filter shards concatenated in `bits`. Shard i spans bytes `bounds[i]` to `bounds[i + 1]`."""

    bits: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shard(cls, bits: np.ndarray) -> "LogFrequencyFilter":
        return cls(bits, np.array([0, len(bits)], np.uint64))

    @classmethod
    def build(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: float
    ) -> "LogFrequencyFilter":
        """Build a single-shard filter sized for the given keys and counts."""
        _, levels = np.frexp(counts)
        num_blocks = 1 + int(levels.sum() * bits_per_entry) // (8 * BLOCK_BYTES)
        bitmap = np.zeros((num_blocks, _BLOCK_WORDS, _WORD_BITS), bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            blocks, bit_offsets = _bit_positions(keys, level, np.uint64(num_blocks))
            bitmap[blocks[:, None], np.arange(_BLOCK_WORDS), bit_offsets] = True
        return cls.of_shard(np.packbits(bitmap, bitorder="little"))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level, returning 0 for keys that are not found."""
        words = self.bits.view("<u8").reshape(-1, _BLOCK_WORDS)
        block_bounds = self.bounds // BLOCK_BYTES
        shard_ids = shard_for_keys(keys, len(block_bounds) - 1)
        starts = block_bounds.view(np.int64)[shard_ids]
        sizes = np.diff(block_bounds)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, _LEVELS + 1):
            blocks, bit_offsets = _bit_positions(keys, level, sizes)
            probed_words = words.take(starts + blocks, axis=0)
            probed_words >>= bit_offsets
            # View the four missing-bit flags as one uint32 to test them in a single comparison.
            hits = np.flatnonzero(
                (~probed_words.astype(np.uint8) & 1).view(np.uint32) == 0
            )
            if not len(hits):
                break
            active_indices = active_indices[hits]
            keys = keys[hits]
            starts = starts[hits]
            sizes = sizes[hits]
            levels[active_indices] = level
        return levels


def _bit_positions(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and per-word bit offsets at `level`. Shards must have fewer than 2 ** 32 blocks."""
    hashes = mix_hash64(keys, level)
    bit_offsets = hashes.astype("<u4").view(np.uint8).reshape(-1, _BLOCK_WORDS) & (
        _WORD_BITS - 1
    )
    return ((hashes >> 32) * shard_sizes >> 32).view(np.int64), bit_offsets
