"""A hierarchical index for finding all pairs of 64-bit fingerprints within a given Hamming distance.

Fingerprints that are adjacent in Gray code order share most of their leading bits. Each index node covers a
contiguous range of fingerprints and stores their common bits as masks: `ones` where all have 1 and `zeros` where all
have 0. Bits where one node has `ones` and another has `zeros` give a lower bound on their distance. The bound never
decreases down the tree, so a node pair over the threshold is pruned with all its descendants (Tang et al., 2015).

Levels above a block of fingerprints are DataFrames, and levels within a block are NumPy arrays local to a task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.ordering import with_position
from snowline.operators.components import union_edges
from snowline.runtime import materialize, force_shuffle_join, get_task_count

_TABLE_FAN_OUT = 32
_ARRAY_FAN_OUT = 4
_PAIRS_AT_ONCE = 4096
# Each block is shuffled once per candidate pair, so block size scales with the table, capped to fit in a task.
_WANTED_BLOCKS = 16
_SMALLEST_BLOCK = 256
_LARGEST_BLOCK = 2**19


def gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's rank in reflected Gray code order, as a signed integer with wraparound."""
    shifts = F.array(*(F.lit(2**power) for power in range(6)))
    return F.aggregate(
        shifts,
        fingerprint,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_size: int | None = None
) -> DataFrame:
    """Return (node, parent) edges between ids, with the same connected components as the near-duplicate graph.

    `fingerprints` holds distinct `fingerprint` values, each with an `id`, and should be cheap to read. Each task
    reduces its pairs to a spanning forest, so the edge count of a dense cluster is linear in its size.
    """
    count = fingerprints.count()
    block_size = block_size or min(
        max(math.ceil(count / _WANTED_BLOCKS), _SMALLEST_BLOCK), _LARGEST_BLOCK
    )
    ordered = with_position(
        fingerprints.select(
            "id", "fingerprint", gray_rank(F.col("fingerprint")).alias("rank")
        ),
        "rank",
    )
    blocks = materialize(
        ordered.groupBy(F.expr(f"position DIV {block_size}").alias("node"))
        .agg(
            F.bit_and("fingerprint").alias("ones"),
            F.expr("bit_and(~fingerprint)").alias("zeros"),
            F.sort_array(
                F.collect_list(F.struct("position", "fingerprint", "id"))
            ).alias("members"),
        )
        .selectExpr(
            "node",
            "ones",
            "zeros",
            "struct(members.fingerprint AS fingerprints, members.id AS ids) AS block",
        )
    )
    candidate_pairs = _candidate_node_pairs(
        blocks.drop("block"), math.ceil(count / block_size), max_distance
    )
    return (
        _join_node_contents(candidate_pairs, blocks.select("node", "block"))
        .select("left", "right")
        .mapInArrow(
            lambda batches: _link_blocks(batches, max_distance),
            "node long, parent long",
        )
    )


def _join_node_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join `contents` to both sides of each (left_node, right_node) pair, as columns `left` and `right`."""
    num_partitions = get_task_count(pairs.sparkSession)
    for side in ("left", "right"):
        join_key = f"{side}_node"
        pairs = pairs.repartition(num_partitions, join_key).join(
            force_shuffle_join(contents.toDF(join_key, side)), join_key
        )
    return pairs


def _candidate_node_pairs(
    nodes: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Return the node pairs at one level that are not pruned by their own bit masks or those of their ancestors."""
    if num_nodes <= 1:
        return nodes.selectExpr("node AS left_node", "node AS right_node")
    parents = materialize(
        nodes.groupBy(F.expr(f"node DIV {_TABLE_FAN_OUT}").alias("parent"))
        .agg(
            F.bit_and("ones"),
            F.bit_and("zeros"),
            F.collect_list(F.struct("node", "ones", "zeros")),
        )
        .toDF("node", "ones", "zeros", "children")
    )
    parent_pairs = _candidate_node_pairs(
        parents.drop("children"), math.ceil(num_nodes / _TABLE_FAN_OUT), max_distance
    )
    return (
        _join_node_contents(parent_pairs, parents.select("node", "children"))
        .select(F.explode("left").alias("a"), "right")
        .select("a", F.explode("right").alias("b"))
        .filter(
            f"a.node <= b.node AND bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance}"
        )
        .selectExpr("a.node AS left_node", "b.node AS right_node")
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (
                block["fingerprints"].values.to_numpy().view(np.uint64)
                for block in pair
            )
            ids, nodes = np.unique(
                np.concatenate([block["ids"].values for block in pair]),
                return_inverse=True,
            )
            roots = np.arange(len(ids))
            for left_idx, right_idx in find_near_pairs(left, right, max_distance):
                union_edges(roots, nodes[left_idx], nodes[len(left) + right_idx])
            has_parent = roots != np.arange(len(ids))
            yield pa.record_batch(
                {"node": ids[has_parent], "parent": ids[roots[has_parent]]}
            )


def _build_tree_levels(fingerprints: np.ndarray, height: int) -> list[np.ndarray]:
    """Build the tree levels bottom-up, each indexed by [ones or zeros, child, parent].

    Each level is padded to a multiple of the fan-out by repeating its last node.
    """
    nodes = np.stack([fingerprints, ~fingerprints])
    levels = []
    for _ in range(height):
        padded = np.pad(
            nodes, ((0, 0), (0, -nodes.shape[1] % _ARRAY_FAN_OUT)), mode="edge"
        )
        levels.append(
            np.ascontiguousarray(
                padded.reshape(2, -1, _ARRAY_FAN_OUT).transpose(0, 2, 1)
            )
        )
        nodes = np.bitwise_and.reduce(levels[-1], axis=1)
    return levels


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (left, right) indices of all fingerprint pairs within `max_distance`, in batches of bounded size."""
    height = 1
    while _ARRAY_FAN_OUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        a_ones, a_zeros = left_levels[level].take(a, axis=2)[:, :, None]
        b_ones, b_zeros = right_levels[level].take(b, axis=2)[:, None]
        is_candidate = (
            np.bitwise_count((a_ones & b_zeros) | (a_zeros & b_ones)) <= max_distance
        )
        a_child, b_child, pair = np.unravel_index(
            np.flatnonzero(is_candidate), is_candidate.shape
        )
        a, b = a[pair] * _ARRAY_FAN_OUT + a_child, b[pair] * _ARRAY_FAN_OUT + b_child
        in_bounds = (a * _ARRAY_FAN_OUT**level < len(left)) & (
            b * _ARRAY_FAN_OUT**level < len(right)
        )
        a, b = a[in_bounds], b[in_bounds]
        if level == 0:
            yield a, b
        else:
            batch_starts = range(0, len(a), _PAIRS_AT_ONCE)
            stack += [
                (level - 1, a[i : i + _PAIRS_AT_ONCE], b[i : i + _PAIRS_AT_ONCE])
                for i in batch_starts
            ]
