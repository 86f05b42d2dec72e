"""Writers for Parquet tables and CSV outputs."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from snowline import storage
from snowline.functions.numbers import nan_to_null
from snowline.functions.paths import encode_folder_label
from snowline.runtime import get_task_count

# Overwrite the whole output, overwrite only the partitions present in the data, or append.
Mode = Literal["replace", "replace_partitions", "append"]

# On a mounted file system Hadoop writes a checksum file beside each file, which costs as much as a small file itself.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_table(
    rows: DataFrame,
    path: str,
    by: Sequence[str] = (),
    mode: Mode = "replace",
    folders: int = 0,
    gathered: bool = False,
) -> None:
    """Write a Parquet table partitioned by the `by` columns. `folders` is the number of output partitions, if known.

    Set `gathered` to skip the shuffle when rows are already clustered so that each task writes to few partitions.
    """
    _build_writer(
        rows if gathered else _repartition_for_write(rows, by, folders), path, by, mode
    ).parquet(path)


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    together: Sequence[str] = (),
    columns: Sequence[str] = (),
    mode: Mode = "replace",
) -> None:
    """Write CSV part files with headers, partitioned by the `by` columns.

    If `order` is given, rows are sorted within and across each partition's part files. `together` is then a prefix
    of `by` + `order`: rows sharing that key, which must be few, stay in one file. `columns` selects what to write.

    Strings keep their whitespace and are quoted per RFC 4180. Missing numbers are empty and infinity is `inf`.
    """
    rows = _with_folder_labels(rows, path, by)
    if order:
        # Many output partitions need many tasks however small they are; for a single one Spark may choose the number.
        num_partitions_arg = [get_task_count(rows.sparkSession)] if by else []
        rows = rows.repartitionByRange(
            *num_partitions_arg, *(together or [*by, *order])
        ).sortWithinPartitions(*by, *order)
    else:
        rows = _repartition_for_write(rows, by)
    if columns:
        rows = rows.selectExpr(*by, *columns)
    column_exprs = (
        (
            f"replace(string({nan_to_null(name)}), 'Infinity', 'inf') AS {name}"
            if sql_type == "double"
            else name
        )
        for name, sql_type in rows.dtypes
    )
    writer = _build_writer(rows.selectExpr(*column_exprs), path, by, mode).options(
        **(_NO_CHECKSUM_FILES if by else {})
    )
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _with_folder_labels(rows: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    ascii_only = storage.takes_only_ascii_names(rows.sparkSession, path)
    string_keys = (
        name for name, sql_type in rows.dtypes if name in by and sql_type == "string"
    )
    return rows.withColumns(
        {name: F.expr(encode_folder_label(name, ascii_only)) for name in string_keys}
    )


def _build_writer(
    rows: DataFrame, path: str, by: Sequence[str], mode: Mode
) -> DataFrameWriter:
    if mode == "replace":
        storage.check_safe_to_overwrite(rows.sparkSession, path)
    overwrite_mode = "DYNAMIC" if mode == "replace_partitions" else "STATIC"
    writer = rows.write.mode("append" if mode == "append" else "overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    return writer.partitionBy(*by) if by else writer


def _repartition_for_write(
    rows: DataFrame, by: Sequence[str], num_output_partitions: int = 0
) -> DataFrame:
    """Cluster rows by output partition, splitting large partitions across several tasks.

    Adaptive execution sizes tasks by bytes, so it would leave one task to open the files of many small partitions.
    """
    if num_output_partitions > (num_tasks := get_task_count(rows.sparkSession)):
        return rows.repartitionByRange(num_tasks, *by, F.xxhash64(*rows.columns))
    return rows.hint("rebalance", *by) if by else rows
