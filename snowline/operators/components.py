"""Local and distributed connected components for graphs with integer node IDs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.runtime import (
    broadcast_if_small,
    materialize,
    force_shuffle_join,
    scratch_tables,
)


def connected_components(edges_df: DataFrame, block_m: float) -> DataFrame:
    """Label each `node` in the spatial edge list (a, b, x, y) with the smallest node ID in its `component`.

    Edges are sorted by square spatial block and each Arrow batch is labelled independently, so a dense block just
    spans more batches. Only labels that conflict across batch boundaries are passed to `find_component_roots`.
    """
    sort_keys = [F.floor(F.col(axis) / block_m) for axis in "yx"] + ["a", "b"]
    sorted_df = (
        materialize(edges_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    local_roots_df = materialize(
        sorted_df.select("a", "b").mapInArrow(
            _label_local_components, "node long, root long"
        )
    )
    labels_df = materialize(
        local_roots_df.groupBy("node").agg(F.min("root").alias("label"))
    )
    conflicts_df = local_roots_df.join(force_shuffle_join(labels_df), "node").filter(
        "root != label"
    )
    merged_df = find_component_roots(
        conflicts_df.selectExpr("root AS node", "label AS parent")
    ).toDF("label", "merged")
    relabelled_df = labels_df.join(broadcast_if_small(merged_df), "label", "left")
    return relabelled_df.selectExpr("node", "coalesce(merged, label) AS component")


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        union_edges(roots, *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into a union-find forest where `roots[i]` is the smallest node connected to node i."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node. `edges_df` must hold (node, parent) with parent < node.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., 2014), which in
    practice takes a logarithmic number of iterations. Each step is a partial aggregation plus a join that adaptive
    query execution can split, so no single task needs all edges of a high-degree node.
    """
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        edges_df = checkpoint(edges_df.select("node", "parent").distinct())
        while not _is_star_forest(edges_df):
            edges_df = checkpoint(_small_star(_large_star(edges_df)).distinct())
        return materialize(edges_df.withColumnRenamed("parent", "root"))


def _get_min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    return force_shuffle_join(
        materialize(
            edges_df.groupBy(F.col("node").alias(join_key)).agg(
                F.min("parent").alias("lowest")
            )
        )
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined_df = edges_df.join(_get_min_parents(edges_df, "parent"), "parent", "left")
    return materialize(
        joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    return edges_df.join(_get_min_parents(edges_df, "node"), "node").selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees_df.filter("parents > 0 AND links > 1").count() == 0
