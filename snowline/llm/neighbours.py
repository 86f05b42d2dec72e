"""Approximate nearest neighbour search by inner product, using windows along several shifted Hilbert curves."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.hilbert import ShiftedCurves
from snowline.llm.ordering import with_position
from snowline.llm.words import as_lists, ordinals
from snowline.runtime import materialize, force_shuffle_join, get_task_count

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_WANTED_BLOCKS = 32
_SMALLEST_BLOCK = 16
_LARGEST_BLOCK = 2048
# Relative to the vector norms, and well above the rounding error of a matrix product.
_DOT_PRODUCT_TOLERANCE = 1e-11


class Neighbours(NamedTuple):
    """Search results in `rows` (query_id, rank, vec_id, score), with search statistics.

    `reach` is the search radius in blocks on either side of a query's block, and `blocks` is the number of blocks
    per curve. `sample_recall` is the recall at that radius, measured on the sampled queries.
    """

    rows: DataFrame
    reach: int
    blocks: int
    sample_recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_curves: int = 6,
    curve_dimensions: int = 12,
    target_recall: float = 0.95,
    sample_queries: int = 256,
    seed: int = 0,
) -> Neighbours:
    """Find each query's top `k` `vectors` by inner product, excluding itself. Both inputs have (vec_id, embedding).

    An extra coordinate reduces maximum inner product search to nearest neighbour search on a sphere. Vectors are
    sorted along each curve and split into equal-sized blocks, so duplicates spread across tasks without skew. Each
    query is joined to its nearby blocks, which contain at least `k` other vectors if the table does. Hits from all
    curves are merged and ranked by exact double-precision inner product, with ties broken by the smaller id.

    The search radius is calibrated on the data: up to `sample_queries` queries are evaluated by brute force, and the
    smallest radius that achieves `target_recall` is used. Clustered embeddings need only a few blocks. Unstructured
    vectors need much of the table, making the search no cheaper than brute force.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Ids are deduplicated by keeping the first vector in sort order.
    """
    entries = materialize(
        _prepare_vectors(vectors, False).union(_prepare_vectors(queries, True))
    )
    agg_exprs = (
        "count_if(NOT is_query)",
        "max(size(vector))",
        "max(IF(is_query, 0, norm))",
    )
    num_vectors, dim, max_norm = entries.selectExpr(*agg_exprs).first()
    if not num_vectors:
        return Neighbours(
            _top_k_hits(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), k),
            0,
            0,
            1.0,
        )

    block_size = max(
        min(math.ceil(num_vectors / _WANTED_BLOCKS), _LARGEST_BLOCK),
        _SMALLEST_BLOCK,
        k + 1,
    )
    curves = ShiftedCurves.random(num_curves, dim + 1, curve_dimensions, seed)
    assignments = _assign_blocks(entries, num_vectors, curves, max_norm, block_size)
    blocks = materialize(
        assignments.selectExpr(
            "is_query", "struct(id, vector) AS member", "inline(places)"
        )
        .groupBy("curve", "block", "is_query", "lane")
        .agg(F.collect_list("member").alias("pack"))
    )
    num_blocks = math.ceil(num_vectors / block_size)
    radius, recall = _calibrate_search_radius(
        assignments, blocks, k, dim, target_recall, sample_queries
    )

    window = F.expr(
        f"explode(sequence(greatest(block - {radius}, 0), least(block + {radius}, {num_blocks - 1}))) AS block"
    )
    query_blocks = blocks.filter("is_query").select(
        "curve", window, F.col("pack").alias("queries")
    )
    block_pairs = query_blocks.repartition(
        get_task_count(vectors.sparkSession), "curve", "block"
    ).join(force_shuffle_join(blocks.filter("NOT is_query")), ["curve", "block"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(batch["queries"], batch["pack"]):
                yield _top_k_in_block(
                    _Pack.of(query_block.values, dim),
                    _Pack.of(candidate_block.values, dim),
                    k,
                )

    return Neighbours(
        _top_k_hits(
            block_pairs.select("queries", "pack").mapInArrow(
                score_batches, _HITS_SCHEMA
            ),
            k,
        ),
        radius,
        num_blocks,
        recall,
    )


def _prepare_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    deduped_df = valid_df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )
    return deduped_df.withColumns(
        {
            "norm": F.aggregate("vector", F.lit(0.0), F.hypot),
            "is_query": F.lit(is_query),
        }
    )


def _assign_blocks(
    entries: DataFrame,
    num_vectors: int,
    curves: ShiftedCurves,
    max_norm: float,
    block_size: int,
) -> DataFrame:
    """Add a `places` array of (curve, block, lane) assignments to `entries`. Only keys and ids are sorted.

    A block can receive any number of queries, so they are split into sub-buckets (`lane`) of at most `block_size`.
    """
    num_curves, augmented_dim, _ = curves.projections.shape

    @F.arrow_udf("array<long>")
    def compute_curve_keys(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, augmented_dim) / scales.to_numpy()[:, None]
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return as_lists(curves.keys(points).ravel(), np.full(len(points), num_curves))

    scale = F.when(F.col("is_query"), F.col("norm")).otherwise(max_norm)
    keyed = entries.select(
        "id", "is_query", compute_curve_keys("vector", scale).alias("keys")
    )
    keys = materialize(keyed).select(
        "id", "is_query", F.posexplode("keys").alias("curve", "key")
    )
    # Sort queries first among equal keys, so they are adjacent to the lowest-id vectors, which win ties.
    sort_cols = "curve", "key", "is_indexed", "id"
    positions = with_position(
        keys.withColumn("is_indexed", ~F.col("is_query")),
        *sort_cols,
        counted="is_indexed",
    )
    block_expr = f"least(position - curve * {num_vectors}L, {num_vectors - 1}) DIV {block_size} AS block"
    lane_expr = f"IF(is_query, serial DIV {block_size}, 0) AS lane"
    assignments = positions.groupBy("id", "is_query").agg(
        F.expr(
            f"sort_array(collect_list(struct(curve, {block_expr}, {lane_expr}))) AS places"
        )
    )
    return materialize(
        entries.join(force_shuffle_join(assignments), ["id", "is_query"])
    )


def _calibrate_search_radius(
    assignments: DataFrame,
    blocks: DataFrame,
    k: int,
    dim: int,
    target_recall: float,
    sample_queries: int,
) -> tuple[int, float]:
    """Return the smallest radius (at least one block) that achieves `target_recall` on a sample, and its recall."""
    sample = materialize(
        assignments.filter("is_query")
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_queries)
    )
    query_structs = sample.select(F.struct("id", "vector")).toArrow().column(0)
    if not len(query_structs):
        return 1, 1.0
    queries = _Pack.of(query_structs.combine_chunks(), dim)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _top_k_in_block(queries, _Pack.of(block.values, dim), k)
            for batch in batches
            for block in batch["pack"]
        )

    candidate_blocks = (
        blocks.filter("curve = 0 AND NOT is_query")
        .select("pack")
        .repartition(get_task_count(blocks.sparkSession))
    )
    ground_truth = _top_k_hits(
        candidate_blocks.mapInArrow(score_batches, _HITS_SCHEMA), k
    )
    expected_hits = ground_truth.join(
        F.broadcast(sample.selectExpr("id AS query_id", "places.block AS own")),
        "query_id",
    )
    neighbour_pairs = assignments.filter("NOT is_query").join(
        F.broadcast(expected_hits), F.col("id") == F.col("vec_id")
    )
    block_distances = (
        neighbour_pairs.selectExpr(
            "array_min(zip_with(places.block, own, (a, b) -> abs(a - b)))"
        )
        .toArrow()
        .column(0)
    )
    if not len(block_distances):
        return 1, 1.0
    radius = max(int(np.quantile(block_distances, target_recall, method="higher")), 1)
    return radius, float(np.mean(block_distances.to_numpy() <= radius))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct hits per query. Spark also applies the limit before the shuffle."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        hits.selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k:d}")
        .distinct()
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class _Pack(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, structs: pa.StructArray, dim: int) -> "_Pack":
        return cls(
            structs.field("id").to_numpy(), _to_matrix(structs.field("vector"), dim)
        )


def _top_k_in_block(queries: _Pack, block: _Pack, k: int) -> pa.RecordBatch:
    """Return each query's top `k` hits in `block`.

    Candidates are selected with a matrix product, then rescored in a fixed summation order so that identical
    vectors tie exactly.
    """
    is_not_self = queries.ids[:, None] != block.ids
    approx_scores = np.where(is_not_self, queries.vectors @ block.vectors.T, -np.inf)
    kth = max(len(block.ids) - k, 0)
    error_bound = (
        _DOT_PRODUCT_TOLERANCE
        * np.abs(queries.vectors).sum(axis=1)
        * np.abs(block.vectors).max()
    )
    query_idx, candidate_idx = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= (np.partition(approx_scores, kth)[:, kth] - error_bound)[:, None]
        )
    )
    scores = np.zeros(len(candidate_idx))
    for query_coords, candidate_coords in zip(queries.vectors.T, block.vectors.T):
        scores += query_coords[query_idx] * candidate_coords[candidate_idx]
    top_k_idx = np.lexsort((block.ids[candidate_idx], -scores, query_idx))[
        ordinals(np.bincount(query_idx)) < k
    ]
    return pa.record_batch(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": block.ids[candidate_idx],
            "score": scores,
        }
    ).take(top_k_idx)
