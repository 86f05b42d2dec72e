"""Simplify polygon rings within a distance tolerance."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snowline.functions import exprs
from snowline.functions.geometry import UTM33, close_ring, geometry
from snowline.runtime import get_task_count

TOLERANCE_M = 100

_MIN_VERTICES = 4
_INITIAL_SCAN_SIZE = 64


def simplify_rings(
    layer: DataFrame, key: str, tolerance_m: float = TOLERANCE_M
) -> DataFrame:
    """Return one row per closed ring with its `vertex_count`, the 1-based indices `kept`, and the simplified `ring`.

    Every dropped vertex lies within the tolerance of the segment that replaces it. The data is partitioned by
    ring, so a shape with many islands is distributed across many tasks.
    """
    ring_key = [key, "polygon_number", "ring_number"]
    rings = (
        layer.selectExpr(key, "posexplode(geom.polygons) AS (p, rings)")
        .selectExpr(key, "p", "posexplode(rings) AS (r, ring)")
        .selectExpr(
            key,
            "p + 1 AS polygon_number",
            "r + 1 AS ring_number",
            f"{close_ring('ring')} AS ring",
        )
        .repartition(get_task_count(layer.sparkSession), *ring_key)
    )
    with_indices = rings.mapInArrow(
        partial(_simplify_batches, tolerance_m),
        f"{rings.schema.toNullable().toDDL()}, kept array<int>",
    )
    simplified_ring = "transform(kept, position -> element_at(ring, position)) AS ring"
    return with_indices.selectExpr(
        *ring_key, "size(ring) AS vertex_count", "kept", simplified_ring
    )


def assemble_shapes(rings: DataFrame, key: str) -> DataFrame:
    """Reassemble numbered rings, with coordinates in metres, into one `geom` per key."""
    polygons = rings.groupBy(key, "polygon_number").agg(
        *exprs("sort_array(collect_list(struct(ring_number, ring))).ring AS rings")
    )
    sorted_polygons = "sort_array(collect_list(struct(polygon_number, rings))).rings"
    return polygons.groupBy(key).agg(
        *exprs(f"{geometry(sorted_polygons, UTM33)} AS geom")
    )


def _simplify_batches(
    tolerance_m: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rings = (
            ring.values.field("x").to_numpy() + 1j * ring.values.field("y").to_numpy()
            for ring in batch["ring"]
        )
        retained_indices = [
            [index + 1 for index in simplify_ring(ring, tolerance_m)] for ring in rings
        ]
        yield batch.append_column(
            "kept", pa.array(retained_indices, pa.list_(pa.int32()))
        )


def simplify_ring(points: np.ndarray, tolerance_m: float) -> list[int]:
    """Return the indices to retain from a closed ring of complex points, at most twice the optimal number.

    The optimum is a shortest path over all valid shortcuts (Imai and Iri, 1988), but a ring has O(n^2) of them.
    A beam search therefore expands only the farthest few vertices at each level. The beam is widened until the
    path is within twice a lower bound, or is found without pruning any vertex.
    """
    if len(points) <= _MIN_VERTICES:
        return list(range(len(points)))
    max_vertices = 2 * _vertex_count_lower_bound(points, tolerance_m)
    beam_width = 1
    while True:
        path, is_shortest = _search(points, tolerance_m, beam_width)
        if is_shortest or len(path) <= max_vertices:
            return path
        beam_width *= 4


def _search(
    points: np.ndarray, tolerance_m: float, beam_width: int
) -> tuple[list[int], bool]:
    last = len(points) - 1
    levels = [{0: None}]
    is_exhaustive = True
    while last not in levels[-1]:
        # Until the path has the minimum vertex count, reserve room for the remaining vertices and allow revisits.
        if (remaining := _MIN_VERTICES - 1 - len(levels)) >= 0:
            is_eligible = np.arange(len(points)) <= last - remaining
        predecessors = {}
        for start in levels[-1]:
            for end in islice(
                _find_shortcuts(points, start, is_eligible, tolerance_m), beam_width + 1
            ):
                predecessors[end], is_eligible[end] = start, False
        is_exhaustive &= len(predecessors) <= beam_width or last in predecessors
        levels.append(
            {
                end: predecessors[end]
                for end in sorted(predecessors, reverse=True)[:beam_width]
            }
        )
    path = [last]
    for level in levels[:0:-1]:
        path.append(level[path[-1]])
    return path[::-1], is_exhaustive


def _find_shortcuts(
    points: np.ndarray, start: int, is_eligible: np.ndarray, tolerance_m: float
) -> Iterator[int]:
    """Yield the indices of eligible vertices reachable from `start` by a valid shortcut, in descending order.

    Each vertex constrains later segments to a wedge of directions, and the scan stops when the intersection of the
    wedges is empty. The wedges are a slightly padded prefilter; candidates that pass get an exact distance check.
    """
    padded_tolerance = tolerance_m * (1 + 1e-6)
    scan_size = _INITIAL_SCAN_SIZE
    while True:
        offsets = points[start + 1 : start + 1 + scan_size] - points[start]
        distances = np.abs(offsets)
        is_constraining = distances > padded_tolerance
        angles = np.angle(offsets * offsets[is_constraining.argmax()].conjugate())
        half_angles = np.where(
            is_constraining,
            np.arcsin(padded_tolerance / np.maximum(distances, padded_tolerance or 1)),
            np.inf,
        )
        min_angles = np.maximum.accumulate(angles - half_angles)
        max_angles = np.minimum.accumulate(angles + half_angles)
        if min_angles[-1] > max_angles[-1] or len(offsets) < scan_size:
            break
        scan_size *= 4
    is_candidate = (
        (min_angles <= angles)
        & (angles <= max_angles)
        & (distances + padded_tolerance >= np.maximum.accumulate(distances))
    )
    for index in np.flatnonzero(
        is_candidate & is_eligible[start + 1 : start + 1 + scan_size]
    )[::-1].tolist():
        if _max_distance_from_segment(offsets[: index + 1]) <= tolerance_m:
            yield start + 1 + index


def _max_distance_from_segment(offsets: np.ndarray) -> float:
    """Return the maximum distance from any point to the segment between the origin and the last point."""
    projections = (offsets / offsets[-1]).real.clip(0, 1) if offsets[-1] else 0
    return np.abs(offsets - projections * offsets[-1]).max()


def _vertex_count_lower_bound(points: np.ndarray, tolerance_m: float) -> int:
    """Return a lower bound on the simplified vertex count.

    Counts both endpoints, plus one vertex for each consecutive run of points that no single segment can span.
    """
    count, start = 2, 0
    while True:
        low, high = 2, 4
        while not _exceeds_tolerance_band(points[start : start + high], tolerance_m):
            if start + high >= len(points):
                return max(count, _MIN_VERTICES)
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            low, high = (
                (low, mid)
                if _exceeds_tolerance_band(points[start : start + mid], tolerance_m)
                else (mid, high)
            )
        count, start = count + 1, start + high - 1


def _exceeds_tolerance_band(points: np.ndarray, tolerance_m: float) -> bool:
    """Return True only if three of the points form a triangle whose altitudes all exceed twice the tolerance."""
    offsets = points - points[np.abs(points - points[0]).argmax()]
    base = offsets[np.abs(offsets).argmax()]
    doubled_areas = np.abs((offsets * base.conjugate()).imag)
    return (
        doubled_areas
        > 2 * tolerance_m * (1 + 1e-9) * np.maximum(abs(base), np.abs(offsets - base))
    ).any()
