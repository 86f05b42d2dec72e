"""Missing value handling, rounding, change metrics and strict number parsing."""

INFINITY = "double('inf')"
PUBLISHED_DECIMALS = 4

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def round_half_even(value: str, decimals: int = PUBLISHED_DECIMALS) -> str:
    """Scale, round half to even and scale back, as NumPy does. Never returns negative zero."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"


def change_columns(baseline: str, latest: str) -> list[str]:
    """Return the `diff_abs` (signed difference) and `diff_rel` (ratio of latest to baseline) columns.

    If the baseline is zero, the ratio is infinite with the sign of `latest`, or null if `latest` is also zero.
    """
    ratio = f"if({baseline} = 0, nullif(signum({latest}), 0) * {INFINITY}, try_divide({latest}, {baseline}))"
    return [
        f"{round_half_even(f'{latest} - {baseline}')} AS diff_abs",
        f"{round_half_even(ratio)} AS diff_rel",
    ]


def parse_decimal(text: str) -> str:
    """Parse a decimal number, returning null if invalid. A plain cast would also accept 'NaN', '1d' and '0x1p3'."""
    return rf"if({text} RLIKE r'\A{_DECIMAL}\z', try_cast({text} AS DOUBLE), NULL)"


def parse_integer(text: str, sql_type: str = "INT") -> str:
    """Parse an integer, returning null if it is invalid or overflows `sql_type`."""
    return rf"if({text} RLIKE r'\A[+-]?\d+\z', try_cast({text} AS {sql_type}), NULL)"
