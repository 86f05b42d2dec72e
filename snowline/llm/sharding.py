"""Range-partition documents into shards of nearly equal byte size using sampled splitters."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowline.llm.expressions import array_literal, uniform
from snowline.runtime import materialize

# A record's size is its text plus an 8-byte id.
_ID_BYTES = 8
# Hex digits per hash. The sort key is the text hash followed by the id hash.
_HASH_DIGITS = 16
# Sorts after every hexadecimal digit.
_GROUP_END_SENTINEL = "z"


class _Range(NamedTuple):
    """Statistics for the records between two adjacent splitters."""

    number: int
    size: int
    rows: int
    first_key: str
    last_key: str


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.02,
    samples_per_shard: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Return `docs` with `size` (UTF-8 bytes of the text plus 8), `shard` and `slot` (zero-based index in the shard).

    Records are ordered by text hash, which randomizes the corpus order and groups identical texts. Keys sampled in
    proportion to record size split that order into ranges, whose byte sizes are then computed exactly. An oversized
    range that contains a shard boundary is resampled and split again; a group of identical texts is split, by id,
    only if the group itself is oversized. Oversized means larger than both `tolerance` times the mean shard size and
    the largest record, and no shard deviates from the mean by more than that limit. The number of keys collected to
    the driver is proportional to `num_shards`.

    A null text has size 8, and a null id is treated like any other id. Rows with the same id and text are
    indistinguishable, so they all get consecutive slots in one shard. With few records, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    text = F.coalesce("text", F.lit(""))
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), column)), _HASH_DIGITS, "0")
        for column in (text, "doc_id")
    )
    key = F.concat(*hashes).alias("key")
    size = (F.octet_length(text).cast("long") + _ID_BYTES).alias("size")
    splitters, ranges = _choose_splitters(
        materialize(docs.select(key, size)), num_shards, tolerance, samples_per_shard
    )

    shard_ids, first_slots = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, num_shards
    )
    payload = docs.drop("size", "shard", "slot")
    aliases = [f"column_{index}" for index in range(len(payload.columns))]
    records = (
        payload.select("*", key, size)
        .toDF(*aliases, "key", "size")
        .withColumn("number", _range_number(splitters))
    )
    range_id = F.col("number")
    offset = F.row_number().over(Window.partitionBy("number").orderBy("key")) - 1
    shard = array_literal(shard_ids, "int")[range_id]
    slot = array_literal(first_slots, "long")[range_id] + offset
    return records.select(*aliases, "size", shard, slot).toDF(
        *payload.columns, "size", "shard", "slot"
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory. Within `shard=N`, file name order matches slot order."""
    ordered = (
        materialize(sharded_docs)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _choose_splitters(
    keys: DataFrame, num_shards: int, tolerance: float, samples_per_shard: int
) -> tuple[list[str], list[_Range]]:
    total_size, max_size = keys.agg(F.sum("size"), F.max("size")).first()
    splitters = []
    ranges = _collect_range_stats(keys, [])
    while ranges and (
        oversized := _find_oversized_ranges(
            ranges, num_shards, max(tolerance * total_size / num_shards, max_size)
        )
    ):
        new_splitters = _sample_splitters(
            keys,
            splitters,
            {
                key_range: samples_per_shard * boundaries
                for key_range, boundaries in oversized.items()
            },
        )
        splitters = sorted({*splitters, *new_splitters})
        ranges = _collect_range_stats(keys, splitters)
    return splitters, ranges


def _collect_range_stats(keys: DataFrame, splitters: list[str]) -> list[_Range]:
    ranges = keys.groupBy(_range_number(splitters)).agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key")
    )
    return sorted(_Range(*row) for row in ranges.collect())


def _find_oversized_ranges(
    ranges: list[_Range], num_shards: int, limit: float
) -> dict[_Range, int]:
    """Map each splittable range larger than `limit` to its number of shard boundaries, omitting ranges with none."""
    ends = list(accumulate(key_range.size for key_range in ranges))
    boundary_counts = {
        key_range: (end * num_shards - 1) // ends[-1]
        - (end - key_range.size) * num_shards // ends[-1]
        for key_range, end in zip(ranges, ends)
    }
    return {
        key_range: n
        for key_range, n in boundary_counts.items()
        if n and key_range.size > limit and key_range.first_key != key_range.last_key
    }


def _sample_splitters(
    keys: DataFrame, splitters: list[str], sample_counts: dict[_Range, int]
) -> list[str]:
    """Derive new splitters from about `sample_counts` keys per range, adding its last key to guarantee a split."""
    rates = [0.0] * (len(splitters) + 1)
    for key_range, count in sample_counts.items():
        rates[key_range.number] = count / key_range.size
    probability = F.col("size") * array_literal(rates, "double")[F.col("number")]
    sampled_keys = keys.withColumn("number", _range_number(splitters)).filter(
        uniform(F.lit(len(splitters)), "key") < probability
    )
    samples = [
        *sampled_keys.select("number", "key").distinct().collect(),
        *((key_range.number, key_range.last_key) for key_range in sample_counts),
    ]
    single_text_ranges = {
        key_range.number
        for key_range in sample_counts
        if key_range.first_key[:_HASH_DIGITS] == key_range.last_key[:_HASH_DIGITS]
    }
    return [
        splitter
        for range_id, key in samples
        for splitter in (
            [key]
            if range_id in single_text_ranges
            else [key[:_HASH_DIGITS], key[:_HASH_DIGITS] + _GROUP_END_SENTINEL]
        )
    ]


def _assign_ranges_to_shards(
    ranges: list[_Range], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard covering its byte midpoint. Return shard ids and first slots by range number."""
    shard_ids = [0] * num_ranges
    first_slots = [0] * num_ranges
    row_counts = [0] * num_shards
    ends = list(accumulate(key_range.size for key_range in ranges))
    for key_range, end in zip(ranges, ends):
        shard = (2 * end - key_range.size) * num_shards // (2 * ends[-1])
        shard_ids[key_range.number], first_slots[key_range.number] = (
            shard,
            row_counts[shard],
        )
        row_counts[shard] += key_range.rows
    return shard_ids, first_slots


def _range_number(splitters: list[str]) -> Column:
    """Count the splitters less than or equal to `key` using binary search."""
    bounds = array_literal(splitters, "string")
    steps = array_literal(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= F.col("key"), acc + step
        ).otherwise(acc),
    )
