"""Read a prebuilt layer of cells or sites from GeoJSON or Parquet, to overlay on the grid without transformation."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from snowline.functions import sql_string_list
from snowline.functions.geometry import UTM33, is_usable
from snowline.runtime import materialize, get_task_count
from snowline.sources import geojson
from snowline.sources.files import read_texts
from snowline.sources.schemas import require_no_violations, require_columns

_PROPERTIES = {
    "zone_code": "string",
    "zone_name": "string",
    "cell_id": "bigint",
    "population": "int",
    "rank": "int",
}
_OPTIONAL_PROPERTIES = ("population", "rank")


class CellLayer(NamedTuple):
    """The valid `cells`, plus the `refused_files` and the `skipped_features` of accepted files, with their reasons.

    Cells have `path`, `position`, `zone_code`, `zone_name`, `cell_id` and `geom`, plus `population` and `rank` unless
    entirely null. A file whose CRS differs from the grid's is rejected, not reprojected.
    """

    cells: DataFrame
    refused_files: DataFrame
    skipped_features: DataFrame

    def checked(self) -> "CellLayer":
        """Return this layer, or raise if any file was rejected."""
        require_no_violations(
            self.refused_files.orderBy("reason", "path"), "Layer {path} {reason}"
        )
        return self


def read_cell_layer(spark: SparkSession, path: str) -> CellLayer:
    """Read a Parquet table if `path` ends in ".parquet", otherwise a GeoJSON file or a folder of them."""
    if not path.rstrip("/").endswith(".parquet"):
        return cell_layer_from_collections(
            geojson.parse_collections(
                read_texts(spark, path).repartition(get_task_count(spark))
            )
        )
    df = spark.read.parquet(path)
    require_columns(df, ["zone_code", "geom"], path)
    defaults = {"path": sql_string_list(path), "position": "int(NULL)"} | {
        name: f"{t}(NULL)" for name, t in _PROPERTIES.items()
    }
    column_exprs = (
        name if name in df.columns else f"{value} AS {name}"
        for name, value in defaults.items()
    )
    features = df.selectExpr(
        *column_exprs, "geom", f"if(geom IS NULL, {UTM33}, geom.srid) AS srid"
    )
    return _build_cell_layer(features, _find_crs_mismatches(features).distinct())


def cell_layer_from_collections(collections: DataFrame) -> CellLayer:
    collections = materialize(collections)
    malformed_files = collections.filter("features IS NULL").selectExpr(
        "path", "'is not readable GeoJSON' AS reason"
    )
    rejected_files = _find_crs_mismatches(
        collections.filter("features IS NOT NULL")
    ).union(malformed_files)
    return _build_cell_layer(
        geojson.features(collections.filter(f"srid = {UTM33}"), _PROPERTIES),
        rejected_files,
    )


def _find_crs_mismatches(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT srid <=> {UTM33}").selectExpr(
        "path", f"'is not in EPSG:{UTM33}' AS reason"
    )


def _build_cell_layer(features: DataFrame, rejected_files: DataFrame) -> CellLayer:
    skip_reason = f"CASE WHEN zone_code IS NULL THEN 'no_zone_code' WHEN NOT {is_usable('geom')} THEN 'no_polygon' END"
    column_exprs = "path", "position", *_PROPERTIES, "geom", f"{skip_reason} AS reason"
    validated_df = materialize(
        features.filter(f"srid = {UTM33}").selectExpr(*column_exprs)
    )
    cells = validated_df.filter("reason IS NULL").drop("reason")
    non_null_counts = cells.selectExpr(
        *(f"count({name})" for name in _OPTIONAL_PROPERTIES)
    ).first()
    skipped = validated_df.filter("reason IS NOT NULL").select(
        "path", "position", "reason"
    )
    return CellLayer(
        cells.drop(
            *(
                name
                for name, count in zip(_OPTIONAL_PROPERTIES, non_null_counts)
                if not count
            )
        ),
        rejected_files,
        skipped,
    )
