"""Extract metadata from file paths: directory, stem, year and expected cube variables."""

import re


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def folder(path: str) -> str:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return f"left({path}, length({path}) - length({file_name(path)}) - 1)"


def stem(path: str) -> str:
    """Return the file name without its last extension."""
    return rf"regexp_replace({file_name(path)}, r'\.[^.]*\z', '')"


def extract_trailing_year(text: str, suffix: str = "") -> str:
    """Extract the four-digit year preceding `suffix` at the end of `text`, or null if there is no match."""
    tail = f"right({text}, {4 + len(suffix)})"
    return (
        rf"int(nullif(regexp_extract({tail}, r'(\d{{4}}){re.escape(suffix)}', 1), ''))"
    )


def classify_cube_path(path: str) -> str:
    """Classify a path as a 'snow' or 'weather' cube, or 'ignored' for other files and manually corrected copies."""
    name = file_name(path)
    return f"""CASE WHEN NOT endswith({name}, '.nc') OR contains({name}, '_fixed') THEN 'ignored'
                    WHEN startswith({name}, 'sd_') THEN 'snow'
                    ELSE 'weather' END"""


def cube_variables(path: str) -> str:
    """Return the variables to convert from a cube file, all of which it must contain."""
    variables_by_family = "map('snow', array('snow_depth'), 'weather', array('tg', 'rr'), 'ignored', array())"
    return f"{variables_by_family}[{classify_cube_path(path)}]"


def output_name(path: str, variable: str) -> str:
    """Build the yearly CSV output name for one variable of a cube file."""
    return f"concat({variable}, '_', {stem(path)}, '.csv')"


def encode_folder_label(text: str, ascii_only: bool) -> str:
    """Convert `text` to an output directory label, URL-encoding it with a '~' prefix only when needed."""
    needs_encoding = f"startswith({text}, '~') OR ({ascii_only} AND octet_length({text}) > length({text}))"
    return f"if({needs_encoding}, concat('~', url_encode({text})), {text})"


def decode_folder_label(label: str) -> str:
    return f"if(startswith({label}, '~'), url_decode(substring({label}, 2)), {label})"
