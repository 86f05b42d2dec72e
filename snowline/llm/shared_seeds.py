"""Find seeds shared across documents without shuffling one row per seed.

Most seeds occur only once, so each chunk of documents sends one batched request per shard, and the response contains
only seeds that also occur in another document. A chunk sends each seed at most twice, regardless of its frequency.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.packing import as_blobs, from_blobs, pack_batch, unpack_batch
from snowline.llm.waves import Wave, run_in_waves
from snowline.llm.words import slices_by_size, mix_hash64
from snowline.runtime import scratch_tables

_CHUNK_SEEDS = 2**20
_SHARD_SEEDS = 2**20
# Entry bit layout, from high to low: 40 seed bits, three flags, and the seed's row index within its chunk. The
# remaining seed bits determine the shard.
_LOW_BITS = 24
_LATER = 2**23
_EARLIER = 2**22
_OPEN = 2**21
_ROWS = 2**21
_MESSAGE_SCHEMA = (
    "shard int, entries binary, ids binary, ledger binary, chunk long, offset long"
)
_DOCUMENT_SCHEMA = "doc_id long, starts binary, flags binary, seeds binary"
_FLAGS = ["open", "earlier", "later", "wanted"]
_ROWS_AT_ONCE = 2**17

_Batches = Iterator[pa.RecordBatch]


def find_shared_seeds(
    docs: DataFrame,
    extract_seeds: Callable[[_Batches], _Batches],
    total: int,
    finalize: Callable[[pa.Table], pa.Table],
    columns: str,
    store: Callable[[DataFrame], DataFrame],
    num_waves: int = 1,
) -> DataFrame:
    """Apply `finalize` to all occurrences of shared seeds and store the result with schema `columns`.

    `docs` must have one row per doc_id. `extract_seeds` converts it to about `total` rows (doc_id, seed, start, open),
    in order and without splitting a document across batches. `finalize` receives a few complete documents at a time,
    with those columns plus three flags: `earlier` (an earlier document contains the seed), `later` (a later document
    may contain it) and `wanted` (the seed is open in this or a later document, other than the first document that
    contains it). Its `seed` column holds a shorter hash where `wanted` is true, and zero otherwise.

    Shards are queried in up to `num_waves` waves, each of which rereads `docs`.
    """
    num_shards = total // _SHARD_SEEDS + 1

    def query_shards(
        wave: Wave, transform: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def build_requests(batches: _Batches) -> _Batches:
            for chunk in _chunk_wave_seeds(extract_seeds(batches), num_shards, wave):
                for offset in range(0, len(chunk), _ROWS):
                    messages = _build_shard_requests(
                        chunk[offset : offset + _ROWS], num_shards
                    )
                    for name, value in ("chunk", chunk["doc_id"][0]), (
                        "offset",
                        offset,
                    ):
                        messages = messages.append_column(
                            name, pa.repeat(value, len(messages))
                        )
                    yield messages

        # Sort so that a retried task produces the same chunk boundaries.
        requests = docs.sortWithinPartitions("doc_id").mapInArrow(
            build_requests, _MESSAGE_SCHEMA
        )
        num_partitions = len(range(wave.number, num_shards, wave.count))
        partition_id = F.expr(f"int(shard DIV {wave.count:d})")
        responses = requests.repartitionById(num_partitions, partition_id).mapInArrow(
            _build_shard_responses, _MESSAGE_SCHEMA
        )
        return responses.groupBy("chunk").applyInArrow(
            lambda messages: transform(_resolve_responses(messages)), schema
        )

    def finalize_batches(batches: _Batches) -> _Batches:
        for table in _merge_document_parts(batches):
            yield from finalize(table).to_batches()

    if (num_waves := min(num_waves, num_shards)) == 1:
        return store(query_shards(Wave(0, 1), finalize, columns))
    with scratch_tables(docs.sparkSession) as store_temp:
        parts = run_in_waves(
            num_waves,
            lambda wave: query_shards(wave, _group_by_document, _DOCUMENT_SCHEMA),
            store_temp,
        )
        parts_by_doc = parts.groupBy("doc_id").agg(
            F.expr("collect_list(struct(starts, flags, seeds)) AS parts")
        )
        return store(parts_by_doc.mapInArrow(finalize_batches, columns))


def _shard_for_hashes(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return ((hashes & 2**_LOW_BITS - 1) * num_shards >> _LOW_BITS).astype(
        np.min_scalar_type(num_shards)
    )


def _chunk_wave_seeds(batches: _Batches, num_shards: int, wave: Wave) -> _Batches:
    """Yield one chunk per roughly `_CHUNK_SEEDS` input seeds, keeping only seeds whose shard belongs to `wave`."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(
            batch.take(
                np.flatnonzero(
                    wave.holds(_shard_for_hashes(batch["seed"].to_numpy(), num_shards))
                )
            )
        )
        count += len(batch)
        if count >= _CHUNK_SEEDS:
            chunk = pa.concat_batches(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield pa.concat_batches(buffer)


def _build_shard_requests(seeds: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    """Group each seed's first occurrence and last open one by shard. One request carries the `ledger` of all rows."""
    hashes, ids, is_open = (
        seeds[name].to_numpy(False) for name in ("seed", "doc_id", "open")
    )
    entries = hashes >> _LOW_BITS << _LOW_BITS | np.arange(len(seeds))
    order = np.sort(entries) & _ROWS - 1
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0) + 1
    first_rows = order[
        np.maximum.accumulate((duplicates - 1) * (np.diff(duplicates, prepend=-1) > 1))
    ]
    duplicates = order[duplicates]
    since_first = np.zeros(len(seeds), np.int32)
    since_first[duplicates] = duplicates - first_rows

    entries |= is_open * _OPEN
    entries[first_rows[ids[duplicates] != ids[first_rows]]] |= _LATER
    should_send = since_first == 0
    is_open_duplicate = is_open[duplicates]
    should_send[
        duplicates[is_open_duplicate][
            np.diff(first_rows[is_open_duplicate], append=-1) != 0
        ]
    ] = True
    request_rows = np.flatnonzero(should_send)
    shard_ids = _shard_for_hashes(hashes[request_rows], num_shards)
    request_rows = request_rows[np.argsort(shard_ids, kind="stable")]
    sizes = np.bincount(shard_ids)
    target_shards = np.flatnonzero(sizes)

    start_deltas = np.diff(seeds["start"].to_numpy(), prepend=np.int32(0))
    ledger = pa.record_batch(
        {
            "doc_id": ids,
            "gap": start_deltas,
            "open": seeds["open"],
            "since_first": since_first,
        }
    )
    ledgers = [None] * len(target_shards)
    ledgers[mix_hash64(ids[:1].view(np.uint64))[0] % len(target_shards)] = pack_batch(
        ledger
    )
    return pa.record_batch(
        {
            "shard": target_shards.astype(np.int32),
            "entries": as_blobs(entries[request_rows], sizes[target_shards]),
            "ids": as_blobs(ids[request_rows], sizes[target_shards]),
            "ledger": pa.array(ledgers, pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated entries and ids of all messages, and the entry count per message."""
    entries, ids = (from_blobs(messages[name], np.int64) for name in ("entries", "ids"))
    return (
        entries.values.to_numpy(),
        ids.values.to_numpy(),
        entries.value_lengths().to_numpy(),
    )


def _sort_by_seed(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `entries` by seed, and the sorted seeds. Much faster if indices fit the low bits."""
    if len(entries) > 2**_LOW_BITS:
        order = np.argsort(entries)
        return order, entries[order] >> _LOW_BITS
    sorted_keys = np.sort(entries >> _LOW_BITS << _LOW_BITS | np.arange(len(entries)))
    return sorted_keys & 2**_LOW_BITS - 1, sorted_keys >> _LOW_BITS


def _build_shard_responses(batches: _Batches) -> _Batches:
    """Filter a shard's messages to shared seeds. A seed open after its first document gets the last such doc_id."""
    if not (request_batches := list(batches)):
        return
    messages = pa.concat_batches(request_batches)
    entries, ids, counts = _unpack_messages(messages)
    order, seeds = _sort_by_seed(entries)
    is_duplicate = seeds[1:] == seeds[:-1]
    order = order[
        np.append(False, is_duplicate)
        | np.append(is_duplicate, False)
        | (entries & _LATER > 0)[order]
    ]
    entries, ids = entries[order], ids[order]

    _, group_starts, group_indices = np.unique(
        entries >> _LOW_BITS, return_index=True, return_inverse=True
    )
    first_ids = np.minimum.reduceat(ids, group_starts)[group_indices]
    last_ids = np.maximum.reduceat(
        np.where(entries & _OPEN, ids, first_ids), group_starts
    )[group_indices]
    entries = entries & ~_OPEN | (first_ids < last_ids) * _OPEN
    entries |= (first_ids < ids) * _EARLIER | (
        ids < np.maximum.reduceat(ids, group_starts)[group_indices]
    ) * _LATER

    inverse_order = np.argsort(order)
    sizes = np.diff(np.searchsorted(order[inverse_order], np.cumsum(counts)), prepend=0)
    responses = {
        "entries": as_blobs(entries[inverse_order], sizes),
        "ids": as_blobs(last_ids[inverse_order], sizes),
    }
    yield pa.record_batch(
        dict(zip(messages.column_names, messages.columns)) | responses
    )


def _resolve_responses(messages: pa.Table) -> pa.Table:
    """Return the rows of a chunk's `ledger` whose seeds appear in the shard responses."""
    ledgers = (
        messages.select(["offset", "ledger"]).drop_null().sort_by("offset")["ledger"]
    )
    ledgers = [unpack_batch(ledger) for ledger in ledgers.to_pylist()]
    seeds = pa.Table.from_batches(ledgers)
    starts = np.concatenate(
        [np.cumsum(ledger["gap"].to_numpy(), dtype=np.int32) for ledger in ledgers]
    )
    entries, last_ids, counts = _unpack_messages(
        pa.concat_batches(messages.select(["entries", "ids"]).to_batches())
    )
    shard_ids, offsets = (
        np.repeat(messages[name].to_numpy(), counts) for name in ("shard", "offset")
    )

    entry_indices = np.full(len(seeds), -1, np.int32)
    entry_indices[offsets + (entries & _ROWS - 1)] = np.arange(len(entries))
    first_rows = np.arange(len(seeds)) - seeds["since_first"].to_numpy()
    ids = seeds["doc_id"].to_numpy()
    rows = np.flatnonzero(entry_indices[first_rows] >= 0)
    entry_indices = entry_indices[first_rows[rows]]
    is_wanted = (entries[entry_indices] & _OPEN > 0) & (
        ids[rows] <= last_ids[entry_indices]
    )
    return pa.table(
        {
            "doc_id": ids[rows],
            "start": starts[rows],
            "seed": (entries >> _LOW_BITS << _LOW_BITS | shard_ids)[entry_indices]
            * is_wanted,
            "open": seeds["open"].take(rows),
            "earlier": (entries[entry_indices] & _EARLIER > 0)
            | (ids[first_rows[rows]] < ids[rows]),
            "later": entries[entry_indices] & _LATER > 0,
            "wanted": is_wanted,
        }
    )


def _group_by_document(answered: pa.Table) -> pa.Table:
    """Pack a wave's seed occurrences into one row per document."""
    ids, group_starts, counts = np.unique(
        answered["doc_id"].to_numpy(), return_index=True, return_counts=True
    )
    flags = sum(
        answered[name].to_numpy().astype(np.uint8) << bit
        for bit, name in enumerate(_FLAGS)
    )
    is_wanted = answered["wanted"].to_numpy()
    return pa.table(
        {
            "doc_id": ids,
            "starts": as_blobs(answered["start"].to_numpy(), counts),
            "flags": as_blobs(flags, counts),
            "seeds": as_blobs(
                answered["seed"].to_numpy()[is_wanted],
                np.add.reduceat(is_wanted, group_starts, dtype=np.int64),
            ),
        }
    )


def _merge_document_parts(batches: _Batches) -> Iterator[pa.Table]:
    """Merge each document's `parts` from all waves and yield its seed occurrences sorted by position."""
    for batch in batches:
        ends = from_blobs(
            batch["parts"].flatten().field("flags"), np.uint8
        ).offsets.to_numpy()
        sizes = np.diff(ends[np.cumsum(batch["parts"].value_lengths())], prepend=0)
        for rows in slices_by_size(sizes, _ROWS_AT_ONCE):
            fields = zip(
                batch["parts"][rows].flatten().flatten(), (np.int32, np.uint8, np.int64)
            )
            starts, bits, hashes = (
                from_blobs(*field).values.to_numpy() for field in fields
            )
            flags = {name: bits >> bit & 1 > 0 for bit, name in enumerate(_FLAGS)}
            seeds = np.zeros(len(bits), np.int64)
            seeds[flags["wanted"]] = hashes
            doc_indices = np.repeat(np.arange(rows.start, rows.stop), sizes[rows])
            table = pa.table(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "seed": seeds,
                }
                | flags
            )
            yield table.take(np.argsort(doc_indices << 32 | starts, kind="stable"))
