"""Infer the schema of GML pages whose layers and fields are not known in advance, then load typed tables."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snowline.functions import exprs, sql_string_list
from snowline.functions.geometry import GEOMETRY_TYPE
from snowline.functions.numbers import parse_decimal, parse_integer
from snowline.runtime import broadcast_if_small

_OCCURRENCE_TYPE = f"struct<text: string, is_geometry: boolean, geom: {GEOMETRY_TYPE}>"
_PAGE_SCHEMA = f"path string, features array<struct<layer: string, fields: map<string, array<{_OCCURRENCE_TYPE}>>>>"

# SQL expressions that convert an occurrence `o` to each field type.
_VALUE_EXPRS = {
    "geometry": "o.geom",
    "text": "o.text",
    "integer": parse_integer("o.text", "BIGINT"),
    "decimal": parse_decimal("o.text"),
}


def parse_generic_pages(files: DataFrame) -> DataFrame:
    """Parse each ".gml" file (path, body) into `features`, which is null if the file is not well-formed.

    A feature is a child of a `gml:featureMember`, with its `layer` and the occurrences of each of its `fields`.
    Namespace prefixes are stripped. Spark's XML reader needs the names in advance, so parsing uses `mapInArrow`.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [{"path": page["path"], "features": _features(page["body"])}], schema
            )

    return files.where("endswith(path, '.gml')").mapInArrow(parse_batches, _PAGE_SCHEMA)


def explode_page_features(pages: DataFrame) -> DataFrame:
    """Return (path, position, layer, fields) for every feature. `position` is 1-based within each page."""
    features = pages.selectExpr("path", "posexplode(features) AS (offset, feature)")
    return features.selectExpr("path", "offset + 1 AS position", "feature.*")


def infer_field_types(features: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each layer's fields, and count how often each field occurs."""

    def all_parse_as(field_type: str) -> str:
        return f"every(forall(occurrences, o -> o.text IS NULL OR {_VALUE_EXPRS[field_type]} IS NOT NULL))"

    field_type_expr = f"""CASE WHEN any(exists(occurrences, o -> o.is_geometry)) THEN 'geometry'
                          WHEN every(forall(occurrences, o -> o.text IS NULL)) THEN 'text'
                          WHEN {all_parse_as('integer')} THEN 'integer' WHEN {all_parse_as('decimal')} THEN 'decimal'
                          ELSE 'text' END AS field_type"""
    return (
        features.selectExpr("layer", "explode(fields) AS (field, occurrences)")
        .groupBy("layer", "field")
        .agg(
            *exprs(
                field_type_expr,
                "count(*) AS present_count",
                "max(size(occurrences)) AS max_repeats",
            )
        )
        .join(
            broadcast_if_small(
                features.groupBy("layer").agg(*exprs("count(*) AS feature_count"))
            ),
            "layer",
        )
        .select(
            "layer",
            "field",
            "field_type",
            "feature_count",
            "present_count",
            "max_repeats",
        )
    )


def build_typed_layer(
    features: DataFrame, layer: str, fields: Sequence[Row], renames: Mapping[str, str]
) -> DataFrame:
    """Return a layer's features with `path`, `position` and one typed column per field; an array if it ever repeats.

    Column names are case-insensitive, and name collisions are resolved by appending underscores.
    """
    column_names = ["path", "position"]
    column_exprs = ["path", "position"]
    for field in sorted(fields):
        name = renames.get(field.field, field.field)
        while name.lower() in map(str.lower, column_names):
            name += "_"
        array_expr = f"transform(fields[{sql_string_list(field.field)}], o -> {_VALUE_EXPRS[field.field_type]})"
        column_names.append(name)
        column_exprs.append(
            array_expr if field.max_repeats > 1 else f"get({array_expr}, 0)"
        )
    return (
        features.where(f"layer = {sql_string_list(layer)}")
        .selectExpr(*column_exprs)
        .toDF(*column_names)
    )


def _features(body: str) -> list[dict] | None:
    try:
        root = _parse_xml(body)
    except expat.ExpatError:
        return None
    return [
        {"layer": _local_name(feature), "fields": _fields(feature)}
        for member in root.iter("gml:featureMember")
        for feature in member
    ]


def _parse_xml(body: str) -> Element:
    """Parse XML, keeping tags as "prefix:name" since services bind `gml` to different namespace URIs."""

    def to_prefixed_name(expanded_name: str) -> str:
        return ":".join(reversed(expanded_name.split("\x01")[1:])) or expanded_name

    builder = TreeBuilder()
    parser = expat.ParserCreate(namespace_separator="\x01")
    parser.namespace_prefixes = True
    parser.StartElementHandler = lambda name, attributes: builder.start(
        to_prefixed_name(name), attributes
    )
    parser.EndElementHandler = lambda name: builder.end(to_prefixed_name(name))
    parser.CharacterDataHandler = builder.data
    parser.Parse(body, True)
    return builder.close()


def _local_name(element: Element) -> str:
    return element.tag.rpartition(":")[2]


def _fields(feature: Element) -> dict[str, list[dict]]:
    fields = {}
    for field in feature:
        is_geometry = any(child.tag.startswith("gml:") for child in field)
        value = (
            {"geom": _parse_geometry(field)}
            if is_geometry
            else {"text": "".join(field.itertext()).strip() or None}
        )
        fields.setdefault(_local_name(field), []).append(
            value | {"is_geometry": is_geometry}
        )
    return fields


def _parse_geometry(field: Element) -> dict | None:
    """Parse polygons into rings, and points and lines into single rings. Return None if any coordinates are malformed."""
    parts = [
        element
        for element in field.iter()
        if element.tag in ("gml:Polygon", "gml:LineString", "gml:Point")
    ]
    try:
        polygons = [
            [
                _parse_vertices(ring)
                for ring in list(part.iter("gml:LinearRing")) or [part]
            ]
            for part in parts
        ]
    except ValueError:
        return None
    srid_matches = (
        re.search(r"(?<!\d)\d{1,9}\Z", element.get("srsName", ""), re.ASCII)
        for element in field.iter()
    )
    return (
        {
            "polygons": polygons,
            "srid": next((int(m[0]) for m in srid_matches if m), None),
        }
        if polygons
        else None
    )


def _parse_vertices(ring: Element) -> list[dict]:
    coordinates = [
        float(token) for token in " ".join(ring.itertext()).replace(",", " ").split()
    ]
    return [
        {"x": x, "y": y}
        for x, y in zip(coordinates[::2], coordinates[1::2], strict=True)
    ]
