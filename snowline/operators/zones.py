"""Operators for the zone layer (feature_id, zone_number, names, languages, geom) and CRS checks for vector layers."""

from pyspark.sql import DataFrame

from snowline.functions import exprs, labels
from snowline.functions.geometry import (
    LON_LAT,
    UTM33,
    WGS84_UTM33,
    clean_geometry,
    is_usable,
)
from snowline.functions.projection import geometry_to_utm

_IS_USABLE_ZONE = f"zone_number IS NOT NULL AND {is_usable('geom')}"
_IDENTITY_COLUMNS = (
    "feature_id",
    f"{labels.zone_code('zone_number')} AS zone_code",
    f"{labels.preferred_name('names', 'languages')} AS zone_name",
)


def get_usable_zones(zones: DataFrame) -> DataFrame:
    """Return features with a zone number and usable geometry, projected to UTM, with their code and preferred name."""
    return zones.filter(_IS_USABLE_ZONE).selectExpr(
        *_IDENTITY_COLUMNS, "names", f"{geometry_to_utm('geom')} AS geom"
    )


def clean_zones(zones: DataFrame) -> DataFrame:
    """Return usable zones with rings closed and repeated vertices removed, as other tools expect."""
    return get_usable_zones(zones).selectExpr(
        "* EXCEPT (geom)", f"{clean_geometry('geom')} AS geom"
    )


def get_rejected_zones(zones: DataFrame) -> DataFrame:
    """Return features that lack a zone number or usable geometry, with the rejection reason in `status`."""
    status_expr = "if(zone_number IS NULL, 'no_number', 'bad_geometry') AS status"
    return zones.filter(f"NOT ({_IS_USABLE_ZONE})").selectExpr(
        *_IDENTITY_COLUMNS, status_expr, "geom"
    )


def get_zone_names(zones: DataFrame) -> DataFrame:
    """Return one name per zone code, taken from the lowest `feature_id` even if its geometry is unusable."""
    named_zones = zones.filter("zone_number IS NOT NULL").selectExpr(*_IDENTITY_COLUMNS)
    return named_zones.groupBy("zone_code").agg(
        *exprs("min_by(zone_name, feature_id) AS zone_name")
    )


def check_crs_compatibility(features: DataFrame) -> DataFrame:
    """Count features per (layer, srid) and report the action needed to match the grid's CRS."""
    verdict_expr = f"""CASE srid WHEN {UTM33} THEN 'ok' WHEN {WGS84_UTM33} THEN 'relabel' WHEN {LON_LAT} THEN 'reproject'
                            ELSE 'reject' END"""
    return (
        features.groupBy(*exprs("layer", "coalesce(srid, -1) AS srid"))
        .agg(*exprs("count(*) AS feature_count"))
        .selectExpr(
            "*",
            f"{verdict_expr} AS verdict",
            f"min(srid = {UTM33}) OVER (PARTITION BY layer) AS layer_passes",
        )
    )
