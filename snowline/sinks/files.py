"""Write raw binary files from the executors."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from posixpath import dirname

import pyarrow as pa
from pyspark.sql import DataFrame

from snowline import storage
from snowline.runtime import materialize

_READ_CHUNK_BYTES = 2**20


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's `content` to `root/folder/file_name`, skipping null content and existing files.

    Returns the rows with `content` replaced by the `size_bytes` and `sha256` of the stored file. Each file is written
    to a temporary path and then renamed, so a failed task leaves no partial file at the target and is safe to retry.
    """
    root = storage.qualify_path(files.sparkSession, root)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["folder"].to_pylist(),
                batch["file_name"].to_pylist(),
                batch["content"],
            )
            file_stats = [
                _land_file(f"{root}/{_sanitize_path(f'{folder}/{name}')}", content)
                for folder, name, content in rows
            ]
            yield (
                batch.drop_columns("content")
                .append_column(
                    "size_bytes", pa.array([size for size, _ in file_stats], pa.int64())
                )
                .append_column(
                    "sha256",
                    pa.array([digest for _, digest in file_stats], pa.string()),
                )
            )

    schema_ddl = files.drop("content").schema.toNullable().toDDL()
    return materialize(
        files.mapInArrow(
            write_batches, f"{schema_ddl}, size_bytes bigint, sha256 string"
        )
    )


def _sanitize_path(path: str) -> str:
    """Make an untrusted path relative and escape `..` segments to prevent path traversal."""
    return "/".join(
        "%2E%2E" if part == ".." else part for part in path.split("/") if part
    )


def _land_file(path: str, content: pa.BinaryScalar) -> tuple[int | None, str | None]:
    file_system, target_path = storage.resolve_arrow_path(path)
    if not file_system.get_file_info(target_path).is_file:
        if not content.is_valid:
            return None, None
        file_system.create_dir(dirname(target_path))
        temp_path = f"{target_path}.{uuid.uuid4().hex}.tmp"
        with file_system.open_output_stream(temp_path) as file:
            file.write(content.as_buffer())
        file_system.move(temp_path, target_path)
    digest = hashlib.sha256()
    with file_system.open_input_file(target_path) as file:
        while chunk := file.read(_READ_CHUNK_BYTES):
            digest.update(chunk)
        return file.size(), digest.hexdigest()
