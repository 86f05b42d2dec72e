"""Lightweight metadata operations on any file system accessible through the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path, for Python workers, which have no JVM access."""
    scheme, rest = re.fullmatch(r"(?s)(?:(\w+):)?(.*)", path).groups("file")
    if scheme == "file":
        return LocalFileSystem(), re.sub("^/+", "/", rest)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that it resolves to the same location on executors."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_status(spark: SparkSession, directory: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob pattern."""
    return sorted(
        status.getPath().toString()
        for status in _glob_status(spark, directory, pattern)
    )


def count(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the paths under `directory` that match a glob pattern."""
    return len(_glob_status(spark, directory, pattern))


def find_part_file(spark: SparkSession, directory: str) -> str | None:
    """Return one part file, searching `key=value` partition directories recursively, or None if there is none."""
    for status in _glob_status(spark, directory, "[^_.]*"):
        name = status.getPath().getName()
        path = status.getPath().toString()
        if name.startswith("part-"):
            return path
        if "=" in name and (part := find_part_file(spark, path)):
            return part
    return None


def takes_only_ascii_names(spark: SparkSession, path: str) -> bool:
    """Return True for a local file system if the JVM started without a UTF-8 locale, as is common in containers."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return (
        fs.getUri().getScheme() == "file"
        and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
    )


def check_safe_to_overwrite(spark: SparkSession, directory: str) -> None:
    """Raise unless `directory` is absent or contains only Spark output, to avoid overwriting unrelated files."""
    if is_file(spark, directory) or count(spark, directory, "[^_.]*") > count(
        spark, directory, "{part-*,*=*}"
    ):
        raise FileExistsError(
            f"{directory} holds files that are not an earlier output; choose another output folder"
        )


def rename_part_files(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the part files that Spark has just written to `directory`."""
    for part in find(spark, directory, f"part-*{old_suffix}"):
        fs, hadoop_path = _resolve_hadoop_path(spark, part)
        if not fs.rename(
            hadoop_path,
            _resolve_hadoop_path(spark, part.removesuffix(old_suffix) + new_suffix)[1],
        ):
            raise OSError(f"Could not rename {part}")


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under `parent`. It is deleted on success and kept for recovery on failure."""
    directory = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    yield directory
    fs.delete(hadoop_path, True)
