"""Python data source that implements the `warc` format for `spark.read` and `DataFrame.write`."""

import io
import operator
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snowline.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    extract_payload,
    read_records,
)
from snowline.storage import resolve_arrow_path

# Maps columns to standard WARC header fields. Any other string column maps to the header of the same name, with
# underscores replaced by hyphens.
_HEADER_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
_BLOCK_COLUMNS = {"block", "payload"}
_OTHER_COLUMNS = {"file", "headers", *_BLOCK_COLUMNS}
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 1024
_FILE_BYTES = 128 * 2**20
_PARTITION_BYTES = 16 * 2**20

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register `format("warc")` with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    """Data source with one row per WARC record. `path` is an archive file or a directory searched recursively.

    Reading: files are packed into partitions of about `partitionBytes`. Filters on header columns are applied before
    a record's block is read, and no blocks are decoded unless the schema includes `block` or `payload`. Missing
    headers are null. A corrupt archive fails the job, or is read up to the error if `ignoreCorruptFiles` is true.

    Writing: the `block` column and any header columns are written to files of about `fileBytes`. `compression` is a
    gzip level, or "none" for uncompressed files. Writes are append-only, and files appear only when the job commits.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        extra_columns = "content_length long, headers map<string, string>, file string, payload binary"
        return ", ".join(
            [*(f"{column} string" for column in _HEADER_BY_COLUMN), extra_columns]
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError('Archives are never replaced; write with mode("append")')
        return WarcWriter(self.options)


def _header_for_column(column: str) -> str:
    return _HEADER_BY_COLUMN.get(column) or column.replace("_", "-").title()


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._fields = {
            name: _header_for_column(name).lower()
            for name in schema.names
            if name not in _OTHER_COLUMNS
        }
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", _PARTITION_BYTES))
        self._forgiving = options.get("ignoreCorruptFiles", "false").lower() == "true"
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self._filters = [
            condition for condition in filters if self._is_on_header(condition)
        ]
        return [condition for condition in filters if not self._is_on_header(condition)]

    def _is_on_header(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._is_on_header(condition.child)
        is_supported = isinstance(
            condition, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
        )
        return is_supported and condition.attribute[0] in self._fields

    def partitions(self) -> list[ds.InputPartition]:
        """Pack whole files into partitions, largest first.

        Files are not splittable, because any marker for the start of a record could also appear inside a payload.
        """
        fs, root = resolve_arrow_path(self._path)
        files = [fs.get_file_info(root)]
        if not files[0].is_file:
            listing = fs.get_file_info(FileSelector(root, recursive=True))
            files = [file for file in listing if _is_archive(file, root)]
        partitions, remaining_bytes = [], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if not partitions or file.size > remaining_bytes:
                partitions.append(ds.InputPartition([]))
                remaining_bytes = self._partition_bytes
            partitions[-1].value.append(file.path)
            remaining_bytes -= file.size
        return partitions or [ds.InputPartition([])]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(row.get("block", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        fs, _ = resolve_arrow_path(self._path)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        try:
            with io.BufferedReader(fs.open_input_file(path), 2**20) as file:
                for headers, read_block in read_records(file):
                    row = {
                        column: headers.get(field)
                        for column, field in self._fields.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        headers=headers,
                        file=path,
                    )
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_block:
                            row["block"] = read_block()
                            row["payload"] = extract_payload(headers, row["block"])
                        yield row
        except CorruptArchiveError as error:
            if not self._forgiving:
                raise CorruptArchiveError(f"{path}: {error}") from error


def _is_archive(file, root: str) -> bool:
    is_hidden = any(
        part.startswith(("_", "."))
        for part in PurePosixPath(file.path).relative_to(root).parts
    )
    return file.is_file and file.base_name.endswith(_ARCHIVE_SUFFIXES) and not is_hidden


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes to a hidden per-job staging directory and commits only files from task attempts that Spark accepted."""

    def __init__(self, options: dict[str, str]):
        level = options.get("compression", "1")
        self._path = options["path"]
        self._staging = f"_staging-{uuid.uuid4().hex}"
        self._file_bytes = int(options.get("fileBytes", _FILE_BYTES))
        self._compression = None if level == "none" else int(level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, root = resolve_arrow_path(self._path)
        records, file_names = self._records(iterator), []
        for first_record in records:
            file_names.append(
                f"part-{uuid.uuid4().hex}.warc{'' if self._compression is None else '.gz'}"
            )
            fs.create_dir(f"{root}/{self._staging}")
            with fs.open_output_stream(
                f"{root}/{self._staging}/{file_names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            fields = {
                _header_for_column(name): batch[name].to_pylist()
                for name in batch.schema.names
                if name != "block"
            }
            for index, block in enumerate(batch["block"]):
                headers = {
                    field: values[index]
                    for field, values in fields.items()
                    if values[index] is not None
                }
                yield encode_record(headers, block.as_py() or b"", self._compression)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, root = resolve_arrow_path(self._path)
        fs.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(f"{root}/{self._staging}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, root = resolve_arrow_path(self._path)
        if fs.get_file_info(f"{root}/{self._staging}").type != FileType.NotFound:
            fs.delete_dir(f"{root}/{self._staging}")
