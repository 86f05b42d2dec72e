"""Near-duplicate document detection using SimHash fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.gray_index import find_near_duplicate_links
from snowline.llm.words import Words, hash_strings, text_slices
from snowline.operators.components import find_component_roots
from snowline.runtime import broadcast_if_small, materialize, force_shuffle_join


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text` as a signed long.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a
    single shingle. A fingerprint bit is set if it is set in the XXH64 hash of more than half of the shingles,
    counting duplicates. A text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.uint64)
        for rows in text_slices(texts):
            fingerprints[rows] = _compute_fingerprints(
                Words.of(texts[rows]), shingle_words
            )
        return pa.array(fingerprints.view(np.int64))

    return simhash(text)


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    positions = words.places()
    remaining = words.counts[words.owners] - positions
    starts = np.flatnonzero((remaining >= shingle_words) | (positions == 0))
    parts = [
        words.strings.take(pa.array(starts + n, mask=remaining[starts] <= n))
        for n in range(shingle_words)
    ]
    space = pa.scalar(" ", words.strings.type)
    hashes = hash_strings(
        pc.binary_join_element_wise(*parts, space, null_handling="skip")
    )
    text_indices, offsets, shingle_counts = np.unique(
        words.owners[starts], return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(words.counts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[text_indices] |= (2 * bit_counts > shingle_counts).astype(
            np.uint64
        ) << bit
    return fingerprints


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, fingerprint, component_id) for every row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the smallest
    id in the connected component. Fingerprints are deduplicated before the search, so exact duplicates share one
    index entry. Texts with no words have fingerprint 0 and are linked like any others.

    Rows with the same id each produce an output row, and their components are merged. A row with a null id creates
    no links and has a null `component_id`.
    """
    hashed = materialize(
        docs.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    with_id = hashed.filter("doc_id IS NOT NULL")
    by_fingerprint = with_id.groupBy("fingerprint")
    entries = materialize(
        by_fingerprint.agg(
            F.min("doc_id").cast("long").alias("id"), F.count("*").alias("copies")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_links(entries, max_distance, block_size).union(
            _shared_id_links(with_id, entries)
        )
    )
    groups = (
        entries.join(
            force_shuffle_join(roots.withColumnRenamed("node", "id")), "id", "left"
        )
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, id) AS root")
    )
    return hashed.join(broadcast_if_small(groups), "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "IF(root < doc_id, root, doc_id) AS component_id"
    )


def _shared_id_links(fingerprints: DataFrame, entries: DataFrame) -> DataFrame:
    """Link each id that has multiple fingerprints to the smallest id of each of those fingerprints."""
    id_flags = fingerprints.groupBy("doc_id").agg(
        F.expr("min(fingerprint) < max(fingerprint) AS is_shared")
    )
    shared = fingerprints.join(
        broadcast_if_small(id_flags.filter("is_shared")), "doc_id"
    ).distinct()
    return (
        entries.join(broadcast_if_small(shared), "fingerprint")
        .filter("doc_id > id")
        .select("doc_id", "id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`, with all its columns.

    If several rows have that id, a content hash breaks the tie. Rows with a null id belong to no group and are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("any(component_id < doc_id) AS goes"), F.count("*").alias("rows")
    )
    id_stats = materialize(id_stats.filter("goes OR rows > 1"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_small(id_stats.select("doc_id")), "doc_id", "left_anti"
    )
    tied_ids = id_stats.filter("NOT goes").select("doc_id")
    if not tied_ids.isEmpty():
        candidates = rows.join(broadcast_if_small(tied_ids), "doc_id")
        deduped = deduped.union(
            candidates.groupBy("doc_id").agg(
                F.min_by("row", F.xxhash64(F.to_json("row")))
            )
        )
    return deduped.select("row.*")
