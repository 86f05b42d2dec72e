"""Decode NetCDF time coordinates and packed values according to the CF conventions."""

SECONDS_PER_UNIT = {"days": 86400, "hours": 3600, "seconds": 1}
TIME_UNITS = (
    rf"({'|'.join(SECONDS_PER_UNIT)}) since (\d{{4}}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?)"
)


def decode_time(offset: str = "time_offset", units: str = "time_units") -> str:
    """Convert an offset from the epoch in `units` to TIMESTAMP_NTZ, or null if `units` cannot be parsed."""
    epoch = (
        rf"try_cast(regexp_extract({units}, r'\A{TIME_UNITS}\z', 2) AS TIMESTAMP_NTZ)"
    )
    cases = " ".join(
        f"WHEN '{unit}' THEN INTERVAL '{seconds}' SECOND"
        for unit, seconds in SECONDS_PER_UNIT.items()
    )
    return f"try_add({epoch}, try_multiply(CASE substring_index({units}, ' ', 1) {cases} END, {offset}))"


def unpack_value(
    raw: str,
    fill: str = "fill_value",
    scale: str = "scale_factor",
    offset: str = "add_offset",
) -> str:
    """Apply the scale and offset to a packed value. NaN and the fill value (compared before scaling) become null."""
    return f"if(isnan({raw}) OR {raw} <=> {fill}, NULL, {raw} * coalesce({scale}, 1) + coalesce({offset}, 0))"
