"""Exact per-document token counts, computed without storing the tokens."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.words import slices_by_size, text_slices

# Tokenizers that pre-tokenize into words start a new word at whitespace after a visible character. Most expect that
# whitespace at the start of the next piece. Those that add a prefix space to every input need a single space dropped.
_BOUNDARIES = (
    re.compile(r"(?=[ \n])(?<=[\w!-~])"),
    re.compile(r"(?<=[\w!-~]) (?=[\w!-~])"),
)
# Synthetic text for checking that a boundary pattern preserves a tokenizer's token count before the pattern is used.
_PROBE_TEXT = "One of the 12 000 naïve users' tests\n\n  isn't in the  New York office 東京 x\n1 a b c; e.g. it is done "
_CACHE_BYTES = 48 * 2**20
_BYTES_PER_ENTRY = 100


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    piece_chars: int = 16_384,
    batch_bytes: int = 2**18,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to `docs`, counting without BOS/EOS tokens, truncation or padding.

    `tokenizer_path` is a `tokenizers` file (.json) or a SentencePiece model (.model) on the submitting machine; its
    contents are serialized with the tasks. Long texts are split into pieces of about `piece_chars`, only at
    boundaries that preserve tokenization, and pieces are encoded in batches of about `batch_bytes`. A span with no
    safe boundary is not split. Neither setting affects the counts.

    Rows are counted independently, so ids may be null or duplicated. Null and empty texts have 0 bytes and 0 tokens.
    """
    suffix = Path(tokenizer_path).suffix
    model = Path(tokenizer_path).read_bytes()
    if suffix not in _LOADERS:
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model tokenizer")

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or _LOADERS[suffix](model)
            counts = np.zeros(len(texts), np.int64)
            for rows in text_slices(texts):
                counts[rows] = counter.count(
                    texts[rows].to_pylist(), piece_chars, batch_bytes
                )
            yield pa.array(counts)

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": token_count(F.make_valid_utf8(text)),
        }
    )


class _TokenCounter:
    """Counts tokens using `count_fn`, which encodes a batch of texts and returns the token count of each.

    Texts are split at word boundaries only if `splits_on_words` is true, meaning that no token spans multiple words.
    """

    def __init__(
        self, count_fn: Callable[[list[str]], list[int]], splits_on_words: bool
    ):
        safe_patterns = (
            p
            for p in _BOUNDARIES
            if [sum(count_fn(p.split(_PROBE_TEXT)))] == count_fn([_PROBE_TEXT])
        )
        self._lengths = count_fn
        self._boundary = next(safe_patterns, None) if splits_on_words else None
        self._known: dict[str, int] = {}
        self._known_bytes = 0

    def count(self, texts: list[str], piece_chars: int, batch_bytes: int) -> np.ndarray:
        pieces_by_text = [list(self._pieces(text, piece_chars)) for text in texts]
        pieces = [piece for text_pieces in pieces_by_text for piece in text_pieces]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text_pieces) for text_pieces in pieces_by_text]
        )
        counts = np.zeros(len(texts), np.int64)
        for batch in slices_by_size(
            np.array([len(piece.encode()) for piece in pieces]), batch_bytes
        ):
            np.add.at(counts, text_indices[batch], self._batch_lengths(pieces[batch]))
        return counts

    def _pieces(self, text: str, min_chars: int) -> Iterator[str]:
        start = 0
        while self._boundary and (
            boundary := self._boundary.search(text, start + min_chars)
        ):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]

    def _batch_lengths(self, pieces: list[str]) -> list[int]:
        """Count each piece's tokens. Counts are additive across boundaries, so only uncached words are encoded."""
        if self._boundary is None:
            return self._lengths(pieces)
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words_by_piece = [self._boundary.split(piece) for piece in pieces]
        uncached = list(set().union(*words_by_piece).difference(self._known))
        self._known.update(zip(uncached, self._lengths(uncached)))
        self._known_bytes += _BYTES_PER_ENTRY * len(uncached) + sum(map(len, uncached))
        return [sum(map(self._known.__getitem__, words)) for words in words_by_piece]


def _load_json(model: bytes) -> _TokenCounter:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return _TokenCounter(
        lambda texts: [
            len(encoding)
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        tokenizer.pre_tokenizer is not None
        and not any(t.rstrip or re.search(r"\s", t.content) for t in added_tokens),
    )


def _load_sentencepiece(model: bytes) -> _TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _TokenCounter(
        lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)],
        not any(
            "▁" in piece.lstrip("▁")
            for piece in processor.id_to_piece(list(range(len(processor))))
        ),
    )


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}
