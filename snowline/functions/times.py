"""Calendar periods and timestamp conversions that are independent of the session time zone."""


def decade(date: str) -> str:
    """Return the first year of the date's decade."""
    return f"(year({date}) - year({date}) % 10)"


def year_month(date: str) -> str:
    """Return the year and month as a yyyyMM integer, such as 202406."""
    return f"(year({date}) * 100 + month({date}))"


def winter(date: str) -> str:
    """Return the end year of the date's winter season, which runs from July to June."""
    return f"(year({date}) + if(month({date}) > 6, 1, 0))"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
