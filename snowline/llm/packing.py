"""Serialize arrays and record batches compactly to reduce shuffle size."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from snowline.llm.words import as_lists

_COMPRESSION_LEVEL = 1
_VALUE_BYTES = np.dtype(np.uint64).itemsize


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that unused bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(values, np.uint64)
        .view(np.uint8)
        .reshape(-1, _VALUE_BYTES)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), _COMPRESSION_LEVEL)


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _VALUE_BYTES, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), np.uint64)


def unpack_all(chunks: Iterable[bytes]) -> np.ndarray:
    """Unpack and concatenate one or more packed arrays."""
    return np.concatenate([unpack(chunk) for chunk in chunks])


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode and compress ascending unsigned keys, omitting the leading bits that adjacent keys share."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def as_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode consecutive lists of the given `lengths` as binary, which Spark copies in bulk instead of per element."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_blobs(blobs: pa.Array, dtype: type[np.integer]) -> pa.ListArray:
    """Decode the output of `as_blobs` back into lists."""
    sizes = pc.binary_length(blobs).to_numpy()
    joined = pc.binary_join(as_lists(blobs.cast(pa.binary()), [len(sizes)]), b"")[0]
    values = np.frombuffer(joined.as_buffer(), dtype)
    return as_lists(values, sizes // values.itemsize)


def pack_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_batch(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()
