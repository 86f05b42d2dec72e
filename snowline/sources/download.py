"""Download files and documents on the executors."""

import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from snowline.runtime import materialize
from snowline.storage import resolve_arrow_path

_TIMEOUT_S = 120


def download(files: DataFrame, max_connections: int) -> DataFrame:
    """Download each `url` to its `path`, at most `max_connections` at a time. Add `error`, which is null on success."""
    return _run_requests(
        files,
        max_connections,
        "error",
        lambda row: _download_atomically(row.url, row.path),
    )


def fetch_texts(requests: DataFrame, max_connections: int) -> DataFrame:
    """Fetch each `url` and add the response `body`, which is null if the request fails."""
    return _run_requests(
        requests, max_connections, "body", lambda row: _fetch_text(row.url)
    )


def _run_requests(
    df: DataFrame,
    max_connections: int,
    output_column: str,
    request_fn: Callable[..., str | None],
) -> DataFrame:
    def send_requests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                **{output_column: [request_fn(row) for row in batch.itertuples()]}
            )

    schema = f"{df.schema.toNullable().toDDL()}, {output_column} string"
    # Materialize the result so that downstream actions do not resend the requests.
    return materialize(
        df.repartition(max_connections).mapInPandas(send_requests, schema)
    )


def _fetch_text(url: str) -> str | None:
    try:
        with urlopen(url, timeout=_TIMEOUT_S) as response:
            return response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None


def _download_atomically(url: str | None, path: str) -> str | None:
    """Download to a temporary file and rename it when complete, so a partial transfer never looks like a landed file."""
    if url is None:
        return "no address was given for this file"
    file_system, location = resolve_arrow_path(path)
    temp_path = f"{location}.{uuid.uuid4().hex}.tmp"
    try:
        with urlopen(url, timeout=_TIMEOUT_S) as source, file_system.open_output_stream(
            temp_path
        ) as target:
            shutil.copyfileobj(source, target)
            is_complete = target.tell() == int(
                source.headers.get("Content-Length", target.tell())
            )
    except (OSError, HTTPException) as error:
        return str(error)
    if not is_complete:
        file_system.delete_file(temp_path)
        return "the transfer ended early"
    file_system.move(temp_path, location)
    return None
