"""Check GML and GeoJSON handling against Python's parsers. All inline files, valid or malformed, are synthetic."""

import json
import re
from collections import Counter
from xml.etree import ElementTree

import pytest

from snowline.functions import sql_string_list
from snowline.plans import layers, population
from snowline.sources import geojson
from snowline.sources.schemas import InvalidInput
from snowline.statements import build_query, with_dependencies
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    box,
    get_data_folder,
    geom,
    read_feature_collections,
    read_parquet,
    collect_records,
    table,
    write_inputs,
)


def page(*features):
    members = "".join(
        f"\n <gml:featureMember>{feature}</gml:featureMember>" for feature in features
    )
    namespaces = 'xmlns:wfs="urn:w" xmlns:gml="urn:g" xmlns:app="urn:a"'
    return f'<?xml version="1.0"?>\n<wfs:FeatureCollection {namespaces}>{members}\n</wfs:FeatureCollection>\n'


def polygon(exterior, *holes, srs=' srsName="EPSG:25833"'):
    format_ring = "<gml:{0}><gml:LinearRing><gml:posList>{1}</gml:posList></gml:LinearRing></gml:{0}>".format
    rings = format_ring("exterior", exterior) + "".join(
        format_ring("interior", hole) for hole in holes
    )
    return f"<gml:Polygon{srs}>{rings}</gml:Polygon>"


def feature(feature_type, shape=None, **fields):
    properties = (
        f"<app:{name}>{value}</app:{name}>"
        for name, values in fields.items()
        for value in values
    )
    return f"<app:{feature_type}>{''.join(properties)}{f'<app:geometry>{shape}</app:geometry>' if shape else ''}</app:{feature_type}>"


def make_feature_collection(*features, **members):
    return json.dumps({"features": features, **members}, indent=1)


SQUARE = "0 0 9000 0\n\t9e3 9000 0 9000.0 0 0 "
SURFACE_MEMBERS = "".join(
    f"<gml:surfaceMember>{polygon(*[SQUARE] * ring_count, srs='')}</gml:surfaceMember>"
    for ring_count in (2, 1)
)
CELL = feature(
    "cell",
    polygon("1 1 2 1 2 2 1 1"),
    cell_id=[" 1\n"],
    pop_tot=["+7"],
    pop_ave2=["41.5"],
)
POINT = {
    "properties": {"zone_code": "0301", "name": 'ø"\n'},
    "geometry": {"coordinates": [1, 2.5, 9], "type": "Point"},
}
EDGE_CASE_FILES = {
    "cells.gml": page(
        CELL,
        feature(
            "zone",
            polygon(SQUARE),
            number=["301"],
            name=[" A &amp; B ", "", "<![CDATA[<c>]]>&#248;"],
        ),
        feature("cell"),
        "",
        feature(
            "cell",
            polygon("1 2 3"),
            cell_id=["2"],
            pop_tot=["1.5"],
            pop_ave2=["NaN"],
            pop_mal=["3000000000"],
        ),
        feature("cell", polygon("5 5 6 5 6 6", "1 x"), cell_id=["3"], pop_tot=[""]),
        feature(
            "cell",
            polygon("5 5 6 5 6 6", srs=' srsName="urn:x::32633"'),
            cell_id=["4"],
            pop_tot=["0"],
        ),
    ),
    "zones.gml": page(
        feature("zone", polygon("0 0 1 1 0 1"), number=["1"]),
        feature(
            "county",
            f'<gml:MultiSurface srsName="EPSG:4326">{SURFACE_MEMBERS}</gml:MultiSurface>',
            number=["x"],
        ),
        feature("zone", '<gml:MultiSurface srsName="EPSG:25833"/>'),
        feature("zone", polygon(SQUARE, "")),
        feature("zone", polygon(SQUARE, srs=""), language=["nor", "sme"]),
    )
    + "<!-- the end -->",
    "comment.gml": page(
        "<!-- </wfs:FeatureCollection> -->",
        "<![CDATA[</wfs:FeatureCollection>]]>",
        feature("cell"),
    ),
    "empty.gml": page(),
    "cut.gml": page(CELL)[:-9],
    "trailing.gml": page(CELL) + "junk",
    "twice.gml": page(CELL) * 2,
    "entity.gml": page(CELL, feature("cell", pop_tot=["&nope;"])),
    "blank.gml": "",
    "upper.GML": page(CELL),
    "sites.geojson": make_feature_collection(
        POINT,
        {"properties": None, "geometry": None},
        {
            "properties": {"population": 3},
            "geometry": {"type": "LineString", "coordinates": [[0, 0], [1, 1]]},
        },
        {
            "geometry": {
                "type": "Polygon",
                "coordinates": [box(0, 0, 4, 4), box(1, 1, 2, 2)],
            }
        },
        {"geometry": {"type": "MultiPolygon", "coordinates": []}},
        crs={"properties": {"name": "urn:ogc:def:crs:EPSG::25833"}},
    ),
    "plain.geojson": make_feature_collection(POINT, POINT),
    "unknown.geojson": make_feature_collection(
        POINT, crs={"properties": {"name": "EPSG:25833"}}
    ),
    "repeated key.geojson": make_feature_collection(POINT).replace(
        '"zone_code"', '"note": 1, "note": 2, "zone_code"'
    ),
    "none.geojson": make_feature_collection(),
    "cut.geojson": make_feature_collection(POINT)[:-1],
    "trailing.geojson": make_feature_collection(POINT) + "}",
    "single.geojson": json.dumps(POINT),
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return get_data_folder("sf0.01")
    shape = geom([box(0, 0, 5, 5)])
    cells = [(1, 7), (1, 3), (2, 8), (4, None), (9, 1)]
    return write_inputs(
        tmp_path_factory.mktemp("odd"),
        layer_files=EDGE_CASE_FILES.items(),
        pop_cells=[(*cell, None, None, None, shape) for cell in cells],
        zones=[(1, 1, None, None, None), (2, 1, None, None, shape)],
        land=[(1, shape)],
    )


def parse_files(folder, suffix, parser):
    """Return parsed documents keyed by path, with None for files that fail to parse."""

    def try_parse(body):
        try:
            return parser(body)
        except (ValueError, ElementTree.ParseError):
            return None

    rows = read_parquet(f"{folder}/layer_files.parquet")
    return {
        row["path"]: try_parse(row["body"])
        for row in rows
        if row["path"].endswith(suffix)
    }


def elements(folder, *tags):
    for path, root in parse_files(folder, ".gml", ElementTree.fromstring).items():
        matches = (
            []
            if root is None
            else [e for e in root.iter() if e.tag.split("}")[1] in tags]
        )
        yield from (
            (path, position, element) for position, element in enumerate(matches, 1)
        )


def number(element, name, dtype=int, limit=2**31):
    text = (element.findtext(f"{{*}}{name}") or "").strip()
    is_valid = (
        re.fullmatch(r"[+-]?\d+" if dtype is int else r"[-+.\d]+", text)
        and abs(dtype(text)) < limit
    )
    return dtype(text) if is_valid else None


def parse_geometry(element):
    """Return a feature's polygons and SRID. The polygon list is empty if the geometry is missing or malformed."""

    def parse_ring(pos_list):
        values = [float(value) for value in (pos_list.text or "x").split()]
        return list(zip(values[::2], values[1::2], strict=True))

    srs_names = [e.get("srsName") for e in element.iter() if e.get("srsName")]
    try:
        polygons = [
            list(map(parse_ring, part.findall(".//{*}posList")))
            for part in element.findall(".//{*}Polygon")
        ]
    except ValueError:
        return [], None
    return polygons, int(srs_names[0].split(":")[-1]) if srs_names else None


def bounds(points):
    return [
        agg((point[axis] for point in points), default=None)
        for agg in (min, max)
        for axis in (0, 1)
    ]


def read_cells(folder):
    for path, position, e in elements(folder, "cell"):
        demographics = (
            number(e, "pop_tot"),
            number(e, "pop_ave2", float),
            number(e, "pop_mal"),
            number(e, "pop_fem"),
        )
        yield path, position, (
            number(e, "cell_id", limit=2**63),
            *demographics,
        ), *parse_geometry(e)


def read_boundaries(folder):
    for path, position, e in elements(folder, "zone", "county"):
        polygons, srid = parse_geometry(e)
        if polygons and all(len(ring) >= 4 for rings in polygons for ring in rings):
            array_fields = (
                [item.text or "" for item in e.findall(f"{{*}}{name}")]
                for name in ("name", "language")
            )
            yield path, position, e.tag.split("}")[1], (
                number(e, "number"),
                *array_fields,
            ), polygons, srid


def test_load_population_gml(spark, folder, tmp_path):
    expected = [
        (path, position, *fields, srid, *bounds(sum(sum(polygons, []), [])))
        for path, position, fields, polygons, srid in read_cells(folder)
    ]
    assert_rows_equal(
        layers.load_population_gml(spark, folder, str(tmp_path)), expected
    )
    malformed_paths = {
        path
        for path, root in parse_files(folder, ".gml", ElementTree.fromstring).items()
        if root is None
    }
    assert {
        row["path"] for row in read_parquet(tmp_path / "rejected/gml_pages.parquet")
    } == malformed_paths


def test_load_boundary_gml(spark, folder, tmp_path):
    expected = [
        (
            path,
            position,
            feature_type,
            *fields,
            srid,
            len(polygons),
            len(sum(polygons, [])),
            len(sum(sum(polygons, []), [])),
        )
        for path, position, feature_type, fields, polygons, srid in read_boundaries(
            folder
        )
    ]
    assert_rows_equal(layers.load_boundary_gml(spark, folder, str(tmp_path)), expected)
    rejected_rows = read_parquet(tmp_path / "rejected/boundary_features.parquet")
    assert len(rejected_rows) + len(expected) == len(
        list(elements(folder, "zone", "county"))
    )


def test_infers_schema_and_loads_unknown_layers(spark, tmp_path):
    first_lake = feature(
        "Lake",
        polygon(SQUARE),
        id=[" +7 "],
        depth=["1"],
        big=[str(2**63)],
        tag=["a&amp;b", ""],
        no=[""],
    )
    second_lake = feature("Lake", id=["", "-8"], depth=["2.5e1"], Tag=["١"])
    pages = {
        "a.gml": page(first_lake, "<app:road/>"),
        "b.gml": page(second_lake),
        "c.gml": page("<app:road/>"),
        "d.gml": "<",
    }
    folder = write_inputs(tmp_path / "in", layer_files=pages.items())
    fields_df = layers.infer_gml_layers(
        spark, folder, str(tmp_path), layers=["Lake"], renames={"depth": "depth.m"}
    )
    expected = [
        ("id", "integer", 2, 2),
        ("depth", "decimal", 2, 1),
        ("big", "decimal", 1, 1),
        ("tag", "text", 1, 2),
    ]
    expected += [
        ("Tag", "text", 1, 1),
        ("no", "text", 1, 1),
        ("geometry", "geometry", 1, 1),
    ]
    assert_rows_equal(
        fields_df,
        [
            ("Lake", name, field_type, 2, *counts)
            for name, field_type, *counts in expected
        ],
    )
    lakes = sorted(
        read_parquet(tmp_path / "gml_layers/Lake.parquet"), key=lambda row: row["path"]
    )
    loaded = [
        (row["id"], row["depth.m"], row["Tag"], row["tag_"], row["geometry"])
        for row in lakes
    ]
    assert loaded == [
        ([7], 1, None, ["a&b", None], geom([box(0, 0, 9000, 9000)])),
        ([None, -8], 25, "١", None, None),
    ]
    for name, path in (("gml_pages", "d.gml"), ("unused_gml_pages", "c.gml")):
        assert [
            row["path"] for row in read_parquet(tmp_path / f"rejected/{name}.parquet")
        ] == [path]


def test_schema_inference_counts_features_in_known_layers(spark, folder):
    expected_counts = Counter(
        element.tag.split("}")[1]
        for *_, element in elements(folder, "cell", "zone", "county")
    )
    geometry_fields_df = layers.infer_gml_layers(spark, folder).filter(
        "field_type = 'geometry'"
    )
    assert_rows_equal(
        geometry_fields_df.select("layer", "feature_count"), expected_counts.items()
    )


def test_gml_ranking_matches_sql_over_parsed_features(spark, folder, tmp_path):
    cells = [
        (*fields, geom(*polygons, srid=srid))
        for _, _, fields, polygons, srid in read_cells(folder)
        if fields[0]
    ]
    zone_features = (row[3:] for row in read_boundaries(folder) if row[2] == "zone")
    zones = [
        (i, *fields, geom(*polygons, srid=srid))
        for i, (fields, polygons, srid) in enumerate(zone_features)
    ]
    sql = f"SELECT cell_id, zone_code, zone_name, rank, population FROM ({build_query('rank_zone_cells')})"
    ranked_df = population.rank_cells_from_gml(spark, folder, str(tmp_path))
    assert_matches_sql(
        ranked_df,
        sql,
        folder,
        pop_cells=table("pop_cells", cells),
        zones=table("zones", zones),
    )
    assert len(list((tmp_path / "geo").iterdir())) == 7
    assert (
        len(read_feature_collections(tmp_path / "geo/zone_cells_utm33")[0]["features"])
        == ranked_df.count()
        > 0
    )


def test_population_edition_merge_is_idempotent(spark, folder, tmp_path):
    incoming_cells = table(
        "pop_cells",
        [(*fields, None) for _, _, fields, _, _ in read_cells(folder) if fields[0]],
    )
    sql = """SELECT cell_id, old AS old_population, coalesce(new, old) AS population,
                    CASE WHEN is_old IS NULL THEN 'inserted' WHEN population IS DISTINCT FROM old THEN 'updated'
                         ELSE 'kept' END AS action
             FROM (SELECT cell_id, max(population) AS old, true AS is_old FROM pop_cells GROUP BY cell_id)
             FULL JOIN (SELECT cell_id, max(population) AS new FROM delivered GROUP BY cell_id) USING (cell_id)"""
    merged_df = population.population_edition_merge(spark, folder, str(tmp_path))
    assert_matches_sql(merged_df, sql, folder, delivered=incoming_cells)
    rerun_df = population.population_edition_merge(spark, folder, str(tmp_path))
    assert_rows_equal(
        rerun_df,
        merged_df.selectExpr(
            "cell_id", "population AS old_population", "population", "'kept' AS action"
        ),
    )
    ids_with_geom_before, ids_with_geom_after = (
        {row["cell_id"] for row in read_parquet(path) if row["geom"]}
        for path in (f"{folder}/pop_cells.parquet", tmp_path / "current_cells.parquet")
    )
    assert ids_with_geom_before <= ids_with_geom_after


def read_sites(folder):
    def flatten_coordinates(coords):
        is_position = coords and not isinstance(coords[0], list)
        return (
            [coords]
            if is_position
            else [p for part in coords for p in flatten_coordinates(part)]
        )

    for path, document in parse_files(folder, ".geojson", json.loads).items():
        for position, site in enumerate((document or {}).get("features", []), 1):
            crs = document.get("crs", {"properties": {"name": "CRS84"}})["properties"][
                "name"
            ]
            srid = (
                4326
                if crs.endswith("CRS84")
                else int(crs.split("::")[1]) if "EPSG::" in crs else None
            )
            properties = site.get("properties") or {}
            geometry = site["geometry"]
            summary = [None] * 6
            if geometry and geometry["type"] in ("Point", "Polygon", "MultiPolygon"):
                points = flatten_coordinates(geometry["coordinates"])
                summary = [geometry["type"], len(points), *bounds(points)]
            yield path, position, srid, *map(
                properties.get, ("zone_code", "name", "population")
            ), *summary


def test_load_geojson_features(spark, folder, tmp_path):
    assert_rows_equal(
        layers.load_geojson_features(spark, folder, str(tmp_path)), read_sites(folder)
    )
    documents = parse_files(folder, ".geojson", json.loads)
    malformed_paths = {
        path
        for path, document in documents.items()
        if "features" not in (document or {})
    }
    assert {
        row["path"] for row in read_parquet(tmp_path / "rejected/geojson_files.parquet")
    } == malformed_paths


def test_parses_all_features_in_140_mb_collection(spark):
    feature_json = json.dumps(POINT | {"remark": "x" * 1000})
    body_expr = f"""concat('{{"features": [', repeat({sql_string_list(f"{feature_json},")}, int(id)), {sql_string_list(feature_json)}, ']}}') AS body"""
    files_df = spark.range(140_000, 140_001).selectExpr(
        "'large.geojson' AS path", body_expr
    )
    assert (
        geojson.features(geojson.parse_collections(files_df))
        .filter("zone_code = '0301'")
        .count()
        == 140_001
    )


def test_layer_crs_check(spark, folder):
    sites = table(
        "layer string, srid int", [(site[0], site[2]) for site in read_sites(folder)]
    )
    union_sql = "".join(
        f" UNION ALL SELECT '{name}', geom.srid FROM {name}"
        for name in ("pop_cells", "zones", "land")
    )
    sql = f"""SELECT layer, code AS srid, count(*) AS feature_count,
                     coalesce(MAP {{25833: 'ok', 32633: 'relabel', 4326: 'reproject'}}[code], 'reject') AS verdict,
                     bool_and(code = 25833) OVER (PARTITION BY layer) AS layer_passes
              FROM (SELECT layer, coalesce(srid, -1) AS code FROM (FROM sites{union_sql})) GROUP BY layer, code"""
    assert_matches_sql(layers.layer_crs_check(spark, folder), sql, folder, sites=sites)
    with pytest.raises(InvalidInput, match=r"Layer \S+\.geojson is not in EPSG:25833"):
        layers.layer_crs_check(spark, folder, strict=True)


EXPORTED_BOUNDS_IN_METRES_SQL = """
-- uses: ranked_rows, shape_edges, load_zones, zone_sample_points
WITH bounds AS (
    SELECT layer, id, [min(x1), min(y1), max(x1), max(y1)] AS box FROM shape_edges GROUP BY ALL
), features AS (
    SELECT unnest(if(rank = 1, ['zone_cells_utm33', 'top_cells_utm33'], ['zone_cells_utm33'])) AS layer,
           zone_code, cell_id::VARCHAR AS feature, box
    FROM ranked_rows JOIN bounds ON bounds.layer = 'cell' AND id = row_id
    UNION ALL
    SELECT 'zones_utm33', zone_code, feature_id, box
    FROM load_zones JOIN bounds ON layer = 'zone' AND id = feature_id AND status = 'ok'
    UNION ALL
    SELECT 'sample_points_utm33', zone_code, point_type, [x, y, x, y] FROM zone_sample_points
)
SELECT layer, zone_code, feature, round(box[1], 5) AS min_x, round(box[2], 5) AS min_y,
       round(box[3], 5) AS max_x, round(box[4], 5) AS max_y
FROM features
"""


def test_export_geo_layers(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    population.export_geo_layers(spark, get_data_folder("sf0.001"), str(tmp_path))
    exported_df = population.export_geo_layers(spark, folder, str(tmp_path))
    assert_matches_sql(
        exported_df.filter("layer LIKE '%utm33'"),
        with_dependencies(EXPORTED_BOUNDS_IN_METRES_SQL),
        folder,
    )
    top_layer_df = exported_df.filter("layer = 'top_points_4326'")
    top_points_df = top_layer_df.selectExpr(
        "bigint(feature) cell_id", "min_x lon", "max_y lat"
    )
    assert_matches_sql(
        top_points_df,
        f"SELECT cell_id, lon, lat FROM ({build_query('top_cell_points')})",
        folder,
    )
    assert all(
        0 < row["min_x"] < 15 and 55 < row["max_y"] < 65
        for row in collect_records(exported_df.filter("layer LIKE '%4326'"))
    )

    collections_by_layer = {
        path.name: read_feature_collections(path)[0]
        for path in (tmp_path / "geo").iterdir()
    }
    cell_properties = {"population", "cell_id", "zone_code", "zone_name"}
    expected_properties = {
        "top_cells": cell_properties,
        "zone_cells": cell_properties | {"rank"},
        "top_points": cell_properties | {"rank"},
        "zones": {"zone_code", "names"},
        "sample_points": {
            "zone_code",
            "zone_name",
            "point_type",
            "distance",
            "bearing",
        },
    }
    for name, collection in collections_by_layer.items():
        layer_type, crs = name.rsplit("_", 1)
        assert collection["type"] == "FeatureCollection"
        assert collection["crs"]["properties"]["name"].endswith(
            "CRS84" if crs == "4326" else "EPSG::25833"
        )
        assert all(
            set(item["properties"]) == expected_properties[layer_type]
            for item in collection["features"]
        )
    for layer_type in ("top_cells", "sample_points"):
        utm_features, wgs84_features = (
            collections_by_layer[f"{layer_type}_{crs}"]["features"]
            for crs in ("utm33", "4326")
        )
        assert {item["id"] for item in utm_features} == {
            item["id"] for item in wgs84_features
        }
