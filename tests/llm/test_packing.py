import numpy as np
import pyarrow as pa
import pytest

from snowline.llm.packing import (
    pack,
    pack_batch,
    pack_sorted,
    unpack_all,
    unpack_batch,
    unpack_sorted,
)
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "values", [[], [0], [2**64 - 1], [0, 1, 1, 255, 256, 2**63, 2**64 - 1]]
)
def test_integer_packing_round_trip(values):
    array = np.array(values, np.uint64)
    assert unpack_sorted(pack_sorted(array)).tolist() == values
    assert unpack_all([pack(array), pack(array[::-1])]).tolist() == [
        *values,
        *reversed(values),
    ]


def test_pack_sorted_compresses_unused_and_shared_bits():
    keys = (
        np.sort(np.random.default_rng(1).integers(0, 2**32, 100_000, np.uint64)) << 32
    )
    assert len(pack_sorted(keys)) < 2.5 * len(keys)


def test_sliced_record_batch_round_trip():
    batch = pa.record_batch(
        {"doc_id": range(2 * len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS * 2}
    )[3:-2]
    assert unpack_batch(pack_batch(batch)).equals(batch)
