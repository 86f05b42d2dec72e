"""Read and write web pages as WARC archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline import storage
from snowline.llm.warc_source import register_warc
from snowline.runtime import broadcast_if_small, materialize

# The standard WARC profile URI for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base32 alphabets of Spark's `conv` and of RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per row of `pages` (page_id, url, html) to the archives in `folder`.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id becomes a response record, and the others become revisit records that
    refer to it and have no payload. The id is stored in the `Page-Id` header, and a null url becomes `about:blank`.
    Rows with a null id, and all rows tied for the smallest id, are also written as responses.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload),
    ).toDF("page_id", "url", "payload", "sha1")
    originals = (
        hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    is_revisit = F.col("page_id") > F.col("first_id")
    http_header = F.concat(
        F.lit(_HTTP_HEAD), F.octet_length("payload"), F.lit("\r\n\r\n")
    ).cast("binary")
    records = hashed_pages.join(broadcast_if_small(originals), "sha1", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD).alias("profile"),
        F.when(is_revisit, _record_id("first_id", date)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.col("page_id").cast("string"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    register_warc(spark)
    records.write.format("warc").mode("append").save(
        storage.qualify_path(spark, folder)
    )


def read_records(
    spark: SparkSession, folder: str, record_type: str, schema: str
) -> DataFrame:
    """Read the `schema` columns for records of the given type. The blocks of other records are never decoded."""
    register_warc(spark)
    records = (
        spark.read.format("warc")
        .schema(f"record_type string, {schema}")
        .load(storage.qualify_path(spark, folder))
    )
    return records.filter(F.col("record_type") == record_type)


def payload_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for each page written by `write_pages`.

    The size and base32 SHA-1 digest are computed from the stored payload. A revisit takes both from the response it
    references, and `refers_to` is that response's page id. All three are null if the response is not in `folder`.
    """
    records = read_records(
        spark, folder, "response", "page_id string, record_id string, payload binary"
    )
    payload_exprs = "bigint(octet_length(payload)) AS size", "sha1(payload) AS sha1"
    responses = materialize(
        records.selectExpr(
            "record_type", "record_id", "bigint(page_id) AS page_id", *payload_exprs
        )
    )
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original_id", "size", "sha1"
    ).distinct()
    revisits = read_records(
        spark, folder, "revisit", "page_id string, refers_to string"
    )
    resolved = revisits.withColumn("page_id", F.col("page_id").cast("long")).join(
        broadcast_if_small(originals), "refers_to", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        _base32("sha1").alias("payload_digest"),
        "record_type",
        F.col("original_id").alias("refers_to"),
    )


def _base32(sha1_col: str) -> Column:
    """Convert a hexadecimal SHA-1 digest to base32, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response and a retried task writes the same record."""
    digest = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), "sha1", F.lit(date))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
