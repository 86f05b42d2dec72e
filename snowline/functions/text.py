"""Parse lines, CSV fields and JSON documents from string columns."""

from snowline.functions import let, sql_string_list

_SENTINEL = "end_of_the_wrapped_body"
_STRICT_JSON = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'broken')"""


def split_lines(text: str) -> str:
    """Split text on LF or CRLF line endings, keeping blank lines."""
    return rf"split({text}, r'\r?\n')"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|\s+\z', '')"


def parse_csv_fields(line: str) -> str:
    """Split a CSV line with any number of columns into unquoted, whitespace-stripped fields."""
    fields = rf"""regexp_extract_all(concat({line}, ','), r'(\s*"(?:[^"]++|"")*+"\s*|[^,]*),', 1)"""
    unquoted = (
        r"""replace(regexp_replace(field, r'(?s)\A\s*"(.*)"\s*\z', '$1'), '""', '"')"""
    )
    return f"transform({fields}, field -> {strip_whitespace(unquoted)})"


def parse_json_value(text: str, schema: str) -> str:
    """Parse valid JSON of any size using `schema`.

    A type mismatch nulls only the affected field, and a field declared as a string keeps its JSON text. For
    duplicate keys, the last value is used.
    """
    return f"from_json({text}, {sql_string_list(schema)})"


def parse_json_document(body: str, schema: str) -> str:
    """Parse like `parse_json_value`, but return null unless the entire text is a single valid JSON object.

    Spark returns partial results for malformed JSON and stops reading after the first value. The body is therefore
    validated first with a sentinel appended, which parses only if the body is well-formed with no trailing content.
    """
    wrapped = f"""concat('{{"parts":[', {body}, ',{{"{_SENTINEL}":true}}]}}')"""
    parsed = f"from_json({wrapped}, 'parts array<struct<{_SENTINEL}: boolean>>, broken string', {_STRICT_JSON})"
    is_valid = f"skimmed.broken IS NULL AND size(skimmed.parts) = 2 AND get(skimmed.parts, 1).{_SENTINEL}"
    return f"if({let('skimmed', parsed, is_valid)}, {parse_json_value(body, schema)}, NULL)"
