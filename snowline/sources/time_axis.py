"""NumPy time axis helpers for tasks that process slabs before they become Spark rows."""

import re
from datetime import timedelta

import numpy as np

from snowline.functions.packing import SECONDS_PER_UNIT, TIME_UNITS

_LENIENT_UNITS_PATTERN = re.compile(
    r"(days|hours|minutes|seconds) since (\d+)-(\d+)-(\d+)(?:[ T](\d+):(\d+)(?::(\d+)(?:\.0*)?)?)? ?(?:Z|UTC|\+0+:?0*)?"
)
_NAT = np.datetime64("NaT", "s")

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_SECONDS = 2**63 // 10**6


def decode_times(offsets: np.ndarray, units: str) -> np.ndarray:
    """Decode offsets to timestamps like `packing.decode_time`, returning NaT instead of null."""
    match = re.fullmatch(TIME_UNITS, units, re.ASCII)
    try:
        epoch = np.datetime64(match[2], "s")
        step = SECONDS_PER_UNIT[match[1]]
    except (TypeError, ValueError):
        return np.full(len(offsets), _NAT)
    return np.where(
        np.abs(offsets.astype(float)) * step < _MAX_SECONDS,
        epoch + offsets * step,
        _NAT,
    )


def normalize_time_axis(offsets: np.ndarray, units: str) -> tuple[np.ndarray, str]:
    """Normalize a file's time axis to the slab format: integer offsets and a full, zero-padded epoch timestamp.

    Source files use looser formats, such as "hours since 1900-1-1 0:0:0 +00:00". Minutes and fractional offsets,
    such as 0.5 days, are converted to seconds. Unparseable units are returned unchanged.
    """
    match = _LENIENT_UNITS_PATTERN.fullmatch(units.strip())
    if not match:
        return offsets.astype(np.int64), units
    unit, *fields = match.groups("0")
    epoch = "{:04d}-{:02d}-{:02d} {:02d}:{:02d}:{:02d}".format(*map(int, fields))
    if unit not in SECONDS_PER_UNIT or (offsets % 1).any():
        offsets = np.rint(
            offsets.astype(float) * timedelta(**{unit: 1}).total_seconds()
        )
        unit = "seconds"
    return offsets.astype(np.int64), f"{unit} since {epoch}"
