"""Hilbert curve keys for randomly projected and shifted vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62
# Projected coordinates are clipped at this many standard deviations.
_SPREAD = 4.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below 2 ** `bits` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class ShiftedCurves:
    """Randomly shifted Hilbert curves for ordering unit vectors.

    Nearby points separated by a cell boundary on one curve are likely to be close on another.
    """

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def random(
        cls, num_curves: int, dimensions: int, curve_dimensions: int, seed: int
    ) -> "ShiftedCurves":
        rng = np.random.default_rng(seed)
        projected_dimensions = min(curve_dimensions, dimensions, _KEY_BITS // 2)
        bases = np.linalg.qr(
            rng.standard_normal((num_curves, dimensions, projected_dimensions))
        ).Q
        return cls(
            bases * np.sqrt(dimensions), rng.random((num_curves, projected_dimensions))
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return Hilbert keys indexed by [point, curve]. Points span half of each axis, offset by the curve's shift."""
        bits = min(_KEY_BITS // self.shifts.shape[1], 16)
        scaled_coords = (
            np.clip(points @ projection / (2 * _SPREAD) + 0.5, 0, 1)
            for projection in self.projections
        )
        cells_by_curve = (
            (coords + shift) * 2 ** (bits - 1)
            for coords, shift in zip(scaled_coords, self.shifts)
        )
        return np.stack([hilbert_keys(cells, bits) for cells in cells_by_curve], axis=1)
