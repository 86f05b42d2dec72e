"""Codes, names and labels for zones, areas and periods."""

from collections.abc import Iterable, Mapping

from snowline.climate import Period
from snowline.functions import sql_string_list


def zone_code(number: str, width: int = 4) -> str:
    """Zero-pad a zone number to `width` without truncating longer numbers."""
    return f"lpad(string({number}), greatest({width}, length(string({number}))), '0')"


def preferred_name(names: str, languages: str, language: str = "nor") -> str:
    """Return the second name if it is in `language` and the first is not; otherwise return the first."""
    first_matches, second_matches = (
        f"get({languages}, {index}) <=> {sql_string_list(language)}" for index in (0, 1)
    )
    return f"get({names}, if({second_matches} AND NOT {first_matches}, 1, 0))"


def slugify(name: str) -> str:
    """Lowercase `name` and replace each run of characters other than Unicode letters, digits and '_' with '-'."""
    hyphenated = rf"regexp_replace({name}, r'[^\p{{L}}\p{{N}}_]+', '-')"
    # Under the default collation `lower` uses the system locale, and a Turkish locale maps 'I' to 'ı'.
    return f"CAST(lower(collate({hyphenated}, 'UNICODE')) AS STRING)"


def area_file_key(code: str, name: str) -> str:
    """Build an area's file key: `county-<code>` for counties, otherwise the slugified name."""
    return f"if(length({code}) > 0, concat('county-', {code}), {slugify(name)})"


def recode(value: str, mapping: Mapping[str, str]) -> str:
    """Replace labels using `mapping`; unmapped labels become null."""
    cases = " ".join(
        f"WHEN {sql_string_list(old)} THEN {sql_string_list(new)}"
        for old, new in mapping.items()
    )
    return f"CASE {value} {cases} END"


def period_labels(year: str, periods: Iterable[Period]) -> str:
    """Return an array of labels for the periods that contain `year`."""
    labels = ", ".join(
        f"if({period.holds(year)}, '{period.label}', NULL)" for period in periods
    )
    return f"array_compact(array({labels}))"
