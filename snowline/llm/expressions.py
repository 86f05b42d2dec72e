"""SQL expressions shared by the corpus operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from `values`, which must not contain spaces.

    The values are passed as a single string that Spark constant-folds, avoiding one expression per element.
    """
    elements = F.split(F.lit(" ".join(map(str, values))), " ") if values else F.array()
    return elements.cast(f"array<{element_type}>")


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Pure ASCII text uses the much faster `lower`."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern` in `text`, or an empty array if `text` is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
