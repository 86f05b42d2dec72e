"""Large shuffles done a part at a time, so that the disk holds only one part's files."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from snowline.runtime import eager_shuffle_cleanup

# A step that shuffles every word takes up to three times the room of the texts.
_CORPUS_WAVES = 3
# Fewer words are not worth the jobs of another wave.
_LEAST_WORDS = 2**23


class Wave(NamedTuple):
    """One of `count` parts of a step. Every key belongs to exactly one."""

    number: int
    count: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.count == self.number

    def documents(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"pmod(xxhash64(doc_id), {self.count:d}) = {self.number:d}")


def wave_count_for_corpus(words: int) -> int:
    """The waves for a step over a corpus of `words` words. Each reads the texts again, so there are only a few."""
    return min(words // _LEAST_WORDS + 1, _CORPUS_WAVES)


def wave_count_for_shuffle(load: int, words: int) -> int:
    """The waves for a step that shuffles `load` words, so that each takes fewer than the `words` of the corpus."""
    return load // max(words, _LEAST_WORDS) + 1


def run_in_waves(
    count: int,
    step: Callable[[Wave], DataFrame],
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The rows of all waves of `step`. Each is stored, and its shuffle files are freed, before the next begins."""

    def stored(rows: DataFrame) -> DataFrame:
        with eager_shuffle_cleanup(rows.sparkSession):
            return store(rows)

    return reduce(
        DataFrame.union, [stored(step(Wave(number, count))) for number in range(count)]
    )
