"""Vectorized tokenization and n-gram hashing for batches of text within an Arrow task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Use Spark's seed so that `hash_strings` matches the SQL function xxhash64.
_SEED = 42
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_BYTES = 16
# The five XXH64 primes, and the input length at which XXH64 starts processing in stripes.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_STRIPE_BYTES = 32

SLICE_BYTES = 2**20


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices. A slice may exceed `target_size` by less than its last item's size."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about `target_bytes` to limit a task's memory usage."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], target_bytes)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh64_intdigest(value, _SEED) for value in values),
        np.uint64,
        len(values),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each (start, size) byte span of `data` as `hash_strings` would. Short spans are batched by size."""
    size_buckets = np.minimum(sizes, _STRIPE_BYTES).astype(np.uint8)
    windows = _sliding_uint64(data)
    ends = np.cumsum(np.bincount(size_buckets, minlength=_STRIPE_BYTES))
    hashes = np.empty(len(starts), np.uint64)
    *short_groups, long_rows = np.split(
        np.argsort(size_buckets, kind="stable"), ends[:_STRIPE_BYTES]
    )
    for size, rows in enumerate(short_groups):
        if len(rows):
            hashes[rows] = _short_xxh64(windows, starts[rows], size)
    spans = zip(starts[long_rows].tolist(), sizes[long_rows].tolist())
    hashes[long_rows] = np.fromiter(
        (xxhash.xxh64_intdigest(data[i : i + size], _SEED) for i, size in spans),
        np.uint64,
    )
    return hashes


def span_codes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint byte spans for equality checks only. Cheaper than `hash_spans`."""
    windows = _sliding_uint64(data)
    rows = np.flatnonzero(sizes > 8)
    codes = mix_hash64(np.arange(_SHORT_BYTES + 1, dtype=np.uint64)).take(
        sizes, mode="clip"
    )
    codes ^= windows[starts] & _BYTE_MASKS.take(sizes, mode="clip")
    codes = mix_hash64(codes)
    starts = starts[rows]
    sizes = sizes[rows]
    codes[rows] ^= windows[starts + 8] & _BYTE_MASKS.take(sizes - 8, mode="clip")
    codes = mix_hash64(codes)
    long_rows = np.flatnonzero(sizes > _SHORT_BYTES)
    codes[rows[long_rows]] = hash_spans(data, starts[long_rows], sizes[long_rows])
    return codes


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _short_xxh64(windows: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    hashes = np.uint64(_SEED + prime5 + size)
    for offset in range(0, size - 7, 8):
        hashes = (
            rotate_left(
                hashes ^ rotate_left(windows[starts + offset] * prime2, 31) * prime1, 27
            )
            * prime1
            + prime4
        )
    tail = windows[starts + size // 8 * 8]
    if size & 4:
        hashes = rotate_left(hashes ^ (tail & 2**32 - 1) * prime1, 23) * prime2 + prime3
        tail = tail >> 32
    for offset in range(size & 3):
        hashes = rotate_left(hashes ^ (tail >> 8 * offset & 255) * prime5, 11) * prime1
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32


def mix_hash64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit values. Each salt gives an unrelated permutation."""
    values = values + np.uint64((salt + 1) * int(_GOLDEN) % 2**64)
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of `ngram_size` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + count]
    return mix_hash64(ngram_hashes, ngram_size)


def ordinals(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


class Words(NamedTuple):
    """The flattened words of a batch of texts, delimited by ASCII whitespace."""

    strings: pa.Array
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Tokenize `texts`. `lower` affects only A-Z.

        `owners` holds the index of each word's source text, and `counts` holds the word count of each text.
        """
        token_lists = pc.ascii_split_whitespace(
            (pc.ascii_lower(texts) if lower else texts).fill_null("")
        )
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            tokens.filter(is_word),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        encoded = self.strings.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def codes(self) -> np.ndarray:
        """Fingerprint words for equality checks only.

        The fingerprints differ from Spark's hashes, but avoid a separate hash call for each short word.
        """
        sizes = pc.binary_length(self.strings).to_numpy()
        joined = pc.binary_join(
            as_lists(self.strings.cast(pa.binary()), [len(sizes)]), b""
        )[0]
        return span_codes(
            np.frombuffer(joined.as_buffer(), np.uint8), np.cumsum(sizes) - sizes, sizes
        )

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return ordinals(self.counts)

    def gram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start indices of the n-grams that lie within a single text."""
        return np.flatnonzero(self.places() + ngram_size <= self.counts[self.owners])
