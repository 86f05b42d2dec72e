"""Parse population cells and boundaries from pages of a GML feature collection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from snowline.functions import let, sql_string_list
from snowline.functions.geometry import geometry, point
from snowline.functions.numbers import parse_decimal, parse_integer
from snowline.functions.text import strip_whitespace

_RING = "struct<`gml:LinearRing`: struct<`gml:posList`: string>>"
_POLYGON = f"struct<_srsName: string, `gml:exterior`: array<{_RING}>, `gml:interior`: array<{_RING}>>"
_SURFACE = f"struct<_srsName: string, `gml:surfaceMember`: array<struct<`gml:Polygon`: {_POLYGON}>>>"

# Spark stops reading at the end of the root element, which only comments and processing instructions may follow.
# Strip those and the text of CDATA sections first, since they can contain arbitrary text.
_MARKUP = (
    r"regexp_replace(body, r'(?s)<!--.*?-->|<\?.*?\?>|(<)!\[CDATA\[.*?\]\]>', '$1')"
)
_HAS_TRAILING_CONTENT = rf"{_MARKUP} RLIKE r'</wfs:FeatureCollection\s*>\s*\S'"


@dataclass(frozen=True)
class GmlNames:
    """Element names of a service's three layers and their fields, with the namespace prefixes used in its pages."""

    cell: str = "app:cell"
    zone: str = "app:zone"
    county: str = "app:county"
    cell_id: str = "app:cell_id"
    population: str = "app:pop_tot"
    average_age: str = "app:pop_ave2"
    population_male: str = "app:pop_mal"
    population_female: str = "app:pop_fem"
    cell_geometry: str = "app:geometry"
    zone_number: str = "app:number"
    county_number: str = "app:number"
    name: str = "app:name"
    language: str = "app:language"
    boundary_geometry: str = "app:geometry"

    def members_type(self) -> str:
        """Return the members' DDL type. Leaves are strings, so an invalid number nulls one field, not the whole page."""
        geometry_type = (
            f"struct<`gml:Polygon`: {_POLYGON}, `gml:MultiSurface`: {_SURFACE}>"
        )
        numeric_fields = (
            self.cell_id,
            self.population,
            self.average_age,
            self.population_male,
            self.population_female,
        )
        cell_fields = (
            "".join(f"`{name}`: string, " for name in numeric_fields)
            + f"`{self.cell_geometry}`: {geometry_type}"
        )
        boundary_fields = f"`{self.name}`: array<string>, `{self.language}`: array<string>, `{self.boundary_geometry}`: {geometry_type}"
        return f"""array<struct<`{self.cell}`: struct<{cell_fields}>,
                                `{self.zone}`: struct<`{self.zone_number}`: string, {boundary_fields}>,
                                `{self.county}`: struct<`{self.county_number}`: string, {boundary_fields}>>>"""


def parse_pages(files: DataFrame, names: GmlNames = GmlNames()) -> DataFrame:
    """Parse each ".gml" file (path, body) into `members` under the default names. `is_broken` flags malformed files."""
    schema = f"`gml:featureMember` {names.members_type()}, broken string"
    options = (
        "map('columnNameOfCorruptRecord', 'broken', 'ignoreSurroundingSpaces', 'false')"
    )
    members = f"CAST(page.`gml:featureMember` AS {GmlNames().members_type()})"
    return (
        files.filter("endswith(path, '.gml')")
        .selectExpr(
            "path",
            "body",
            f"from_xml(body, {sql_string_list(schema)}, {options}) AS page",
        )
        .selectExpr(
            "path",
            "page",
            f"page IS NULL OR page.broken IS NOT NULL OR {_HAS_TRAILING_CONTENT} AS is_broken",
        )
        .selectExpr("path", "is_broken", f"if(is_broken, NULL, {members}) AS members")
    )


def get_malformed_pages(pages: DataFrame) -> DataFrame:
    return pages.filter("is_broken").selectExpr("path", "'not_well_formed' AS reason")


def get_pages_without_layers(pages: DataFrame) -> DataFrame:
    """Return well-formed pages with no feature from any configured layer, which usually means the names are wrong."""
    is_known_layer = " OR ".join(
        f"m.`app:{layer}` IS NOT NULL" for layer in ("cell", "zone", "county")
    )
    unmatched_pages = pages.filter(
        f"NOT is_broken AND NOT coalesce(exists(members, m -> {is_known_layer}), false)"
    )
    return unmatched_pages.selectExpr("path", "'no_named_layer' AS reason")


def _parse_ring(element: str) -> str:
    """Build SQL that parses a ring element into vertices; null unless its `posList` consists of numeric pairs."""
    tokens = rf"regexp_extract_all({element}.`gml:LinearRing`.`gml:posList`, r'\S+', 0)"
    xs, ys = (f"filter(numbers, (n, i) -> i % 2 = {parity})" for parity in (0, 1))
    pairs = f"zip_with({xs}, {ys}, (x, y) -> {point('x', 'y')})"
    is_valid = "size(numbers) > 0 AND size(numbers) % 2 = 0 AND forall(numbers, n -> n IS NOT NULL)"
    return let(
        "numbers",
        f"transform({tokens}, token -> {parse_decimal('token')})",
        f"if({is_valid}, {pairs}, NULL)",
    )


def _parse_geometry(feature: str) -> str:
    """Build SQL that parses a feature's polygon or surface as a multipolygon; null if absent or any ring is malformed."""
    polygon = f"{feature}.`app:geometry`.`gml:Polygon`"
    surface = f"{feature}.`app:geometry`.`gml:MultiSurface`"
    elements = f"array_compact(coalesce({surface}.`gml:surfaceMember`.`gml:Polygon`, array({polygon})))"
    rings = "flatten(array_compact(array(part.`gml:exterior`, part.`gml:interior`)))"
    polygons = f"transform({elements}, part -> transform({rings}, element -> {_parse_ring('element')}))"
    srs_name = f"coalesce({surface}._srsName, get({elements}, 0)._srsName)"
    srid = rf"try_cast(regexp_extract({srs_name}, r'(\d+)\z', 1) AS INT)"
    is_valid = "size(polygons) > 0 AND forall(polygons, rings -> forall(rings, ring -> ring IS NOT NULL))"
    return let(
        "polygons", polygons, f"if({is_valid}, {geometry('polygons', srid)}, NULL)"
    )


def _extract_field(name: str) -> str:
    return strip_whitespace(f"feature.`app:{name}`")


def extract_population_cells(pages: DataFrame) -> DataFrame:
    """Return one row per cell element, with its `position` among the page's cells. Unparseable fields are null."""
    return pages.selectExpr(
        "path", "posexplode(array_compact(members.`app:cell`)) AS (offset, feature)"
    ).selectExpr(
        "path",
        "offset + 1 AS position",
        f"{parse_integer(_extract_field('cell_id'), 'BIGINT')} AS cell_id",
        f"{parse_integer(_extract_field('pop_tot'))} AS population",
        f"{parse_decimal(_extract_field('pop_ave2'))} AS average_age",
        f"{parse_integer(_extract_field('pop_mal'))} AS population_male",
        f"{parse_integer(_extract_field('pop_fem'))} AS population_female",
        f"{_parse_geometry('feature')} AS geom",
    )


def extract_boundaries(pages: DataFrame) -> DataFrame:
    """Return one row per zone or county element. `is_sound` means it has polygons whose rings all have 4+ vertices."""
    members = (
        "filter(members, m -> m.`app:zone` IS NOT NULL OR m.`app:county` IS NOT NULL)"
    )
    return (
        pages.selectExpr("path", f"posexplode({members}) AS (offset, member)")
        .selectExpr("*", "coalesce(member.`app:zone`, member.`app:county`) AS feature")
        .selectExpr(
            "path",
            "offset + 1 AS position",
            "if(member.`app:zone` IS NULL, 'county', 'zone') AS layer",
            f"{parse_integer(_extract_field('number'), 'BIGINT')} AS number",
            "coalesce(feature.`app:name`, array()) AS names",
            "coalesce(feature.`app:language`, array()) AS languages",
            f"{_parse_geometry('feature')} AS geom",
        )
        .selectExpr(
            "*",
            "coalesce(forall(flatten(geom.polygons), ring -> size(ring) >= 4), false) AS is_sound",
        )
    )
