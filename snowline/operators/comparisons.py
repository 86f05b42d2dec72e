"""Compare national with global climate series, and historical observations with projections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowline.climate import LATE_CENTURY, MID_CENTURY, OLD_NORMAL, Period
from snowline.functions import exprs, labels, evaluate_once, sql_string_list
from snowline.functions.text import parse_json_document, parse_json_value
from snowline.operators.groups import with_group_totals
from snowline.operators.trends import compute_anomalies

# Variables requested from the projection service for every area, mapped to their metric names.
PROJECTED_METRICS = {
    "precipitation_amount": "precipitation",
    "air_temperature": "temperature",
}
SCENARIOS = ("RCP45", "RCP85")
REQUEST_FORMAT = "climateIndex=%s&period=Annual&area=%s&scenario=%s"

# Each response array, mapped to the numeric fields that follow the year in its entries.
RESPONSE_ARRAYS = {
    "minMaxModelValues": ("min", "max"),
    "modelValues": ("model",),
    "obsValues": ("obs",),
}

REQUEST_KEY = ["area_id", "variable", "scenario"]

_KNOWN_VARIABLE = f"variable IN ({sql_string_list(*PROJECTED_METRICS)})"


def with_file_keys(areas_df: DataFrame) -> DataFrame:
    return areas_df.selectExpr(
        "*", f"{labels.area_file_key('area_code', 'area')} AS file_key"
    )


def count_file_key_collisions(areas_df: DataFrame) -> DataFrame:
    """Return each area's output file key and the number of areas that share it."""
    keys_df = with_file_keys(areas_df).selectExpr(
        "area_id", f"{labels.slugify('area')} AS slug", "file_key"
    )
    return with_group_totals(keys_df, ["file_key"], "count(*) AS sharing_count").select(
        *keys_df.columns, "sharing_count"
    )


def parse_responses(documents_df: DataFrame) -> DataFrame:
    """Parse `body` into a `data` column, which is null unless the body is valid JSON with all three arrays."""
    # Parse entries as strings first so that one malformed entry does not invalidate the whole response.
    fields_ddl = ", ".join(f"{name}: array<string>" for name in RESPONSE_ARRAYS)
    entry_expr = (
        f"try_cast({parse_json_value('entry', 'array<string>')} AS array<double>)"
    )
    arrays_sql = ", ".join(
        f"transform(data.{name}, entry -> {entry_expr}) AS {name}"
        for name in RESPONSE_ARRAYS
    )
    is_complete = " AND ".join(f"data.{name} IS NOT NULL" for name in RESPONSE_ARRAYS)
    parsed_df = documents_df.selectExpr(
        "*",
        f"inline(array({parse_json_document('body', f'struct<data: struct<{fields_ddl}>>')}))",
    )
    return parsed_df.selectExpr(
        *documents_df.columns,
        evaluate_once(f"if({is_complete}, struct({arrays_sql}), NULL)") + " AS data",
    )


def get_rejected_responses(responses_df: DataFrame) -> DataFrame:
    """Return responses that failed to parse or have an unknown variable, with the rejection `reason`."""
    reason_expr = "if(data IS NULL, 'unreadable_body', 'unknown_variable') AS reason"
    return responses_df.filter(f"data IS NULL OR NOT {_KNOWN_VARIABLE}").selectExpr(
        "* EXCEPT (data)", reason_expr
    )


def get_request_status(responses_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Return the status of every expected or fetched request."""
    expected_df = areas_df.selectExpr(
        "area_id", f"explode(array({sql_string_list(*PROJECTED_METRICS)})) AS variable"
    ).selectExpr(
        "*",
        f"explode(array({sql_string_list(*SCENARIOS)})) AS scenario",
        "true AS is_expected",
    )
    fetched_df = responses_df.groupBy(*REQUEST_KEY).agg(
        *exprs(
            "count(DISTINCT fetched_at) AS fetches",
            "max(if(data IS NULL, NULL, fetched_at)) AS used_fetch",
        )
    )
    status_expr = """CASE WHEN is_expected IS NULL THEN 'unexpected' WHEN fetches IS NULL THEN 'missing'
                     WHEN used_fetch IS NULL THEN 'unreadable' ELSE 'ok' END"""
    return expected_df.join(fetched_df, REQUEST_KEY, "full").selectExpr(
        *REQUEST_KEY,
        f"format_string('{REQUEST_FORMAT}', variable, area_id, scenario) AS request",
        f"{status_expr} AS status",
        "coalesce(fetches, 0) AS fetch_count",
        "used_fetch",
    )


def build_projection_series(responses_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Extract yearly band, model and observed values from the latest valid response to each expected request.

    A single aggregation aligns the three response arrays by year. This is equivalent to two full outer joins: a
    year in any array produces a row, and duplicate years produce the Cartesian product of their entries.
    """
    stack_args = ", ".join(f"'{name}', data.{name}" for name in RESPONSE_ARRAYS)
    yearly_df = (
        responses_df.filter(
            f"data IS NOT NULL AND {_KNOWN_VARIABLE} AND scenario IN ({sql_string_list(*SCENARIOS)})"
        )
        .groupBy(*REQUEST_KEY)
        .agg(*exprs("max_by(data, fetched_at) AS data"))
        .selectExpr(
            *REQUEST_KEY,
            f"stack({len(RESPONSE_ARRAYS)}, {stack_args}) AS (source, entries)",
        )
        .selectExpr(*REQUEST_KEY, "source", "explode(entries) AS entry")
        .selectExpr("*", "try_cast(get(entry, 0) AS INT) AS year")
        .filter("year = get(entry, 0)")
        .groupBy(*REQUEST_KEY, "year")
        .agg(
            *exprs(
                *(
                    f"collect_list(if(source = '{name}', entry, NULL)) AS {name}"
                    for name in RESPONSE_ARRAYS
                )
            )
        )
    )
    for name in RESPONSE_ARRAYS:
        yearly_df = yearly_df.selectExpr(
            f"* EXCEPT ({name})", f"explode_outer({name}) AS {name}"
        )
    value_exprs = (
        f"get({name}, {position}) AS {column}"
        for name, columns in RESPONSE_ARRAYS.items()
        for position, column in enumerate(columns, 1)
    )
    metric_expr = f"{labels.recode('variable', PROJECTED_METRICS)} AS type"
    return yearly_df.join(with_file_keys(areas_df), "area_id").selectExpr(
        "file_key",
        "area_id",
        "area",
        "area_code",
        metric_expr,
        "scenario",
        "year",
        *value_exprs,
    )


def compare_scenarios(
    projections_df: DataFrame, periods: Sequence[Period] = (MID_CENTURY, LATE_CENTURY)
) -> DataFrame:
    """Compute the model mean under each scenario, and their difference, per area, metric and period."""
    series_keys = ["area_id", "area", "type"]
    return (
        projections_df.filter("model IS NOT NULL")
        .groupBy(*series_keys, "scenario", "year")
        .agg(*exprs("avg(model) AS model"))
        .selectExpr("*", f"explode({labels.period_labels('year', periods)}) AS period")
        .groupBy(*series_keys, "period")
        .agg(
            *exprs(
                *(
                    f"avg(if(scenario = '{name}', model, NULL)) AS {name.lower()}"
                    for name in SCENARIOS
                )
            )
        )
        .selectExpr("*", "rcp85 - rcp45 AS gap")
    )


def compute_band_agreement(projections_df: DataFrame) -> DataFrame:
    """Count observations below, within and above the projected band, and compute bias and mean absolute error."""
    return (
        projections_df.filter(
            "min IS NOT NULL AND max IS NOT NULL AND model IS NOT NULL AND obs IS NOT NULL"
        )
        .groupBy("area_id", "type", "scenario")
        .agg(
            *exprs(
                "count(*) AS compared_count",
                "min(year) AS first_year",
                "max(year) AS last_year",
                "count_if(obs < min) AS below_count",
                "count_if(obs BETWEEN min AND max) AS inside_count",
                "count_if(obs >= min AND obs > max) AS above_count",
                "avg(obs - model) AS bias",
                "avg(abs(obs - model)) AS mean_abs_error",
            )
        )
    )


def compare_national_to_world(
    national_df: DataFrame, world_df: DataFrame, baseline: Period = OLD_NORMAL
) -> DataFrame:
    """Compare national and global anomalies against the same baseline period, in degrees Celsius or millimetres."""
    editions_df = (
        world_df.filter("value IS NOT NULL")
        .groupBy("type", "year", "edition_id")
        .agg(*exprs("avg(value) AS value"))
    )
    latest_edition_df = (
        editions_df.groupBy("type", "year")
        .agg(
            *exprs(
                "max(edition_id) AS edition_id", "max_by(value, edition_id) AS value"
            )
        )
        .selectExpr("*", "max(edition_id) OVER (PARTITION BY type) AS newest")
        .filter("edition_id = newest")
        .selectExpr(
            "type", "year", "if(type = 'temperature', value * 5 / 9, value) AS value"
        )
    )
    comparable_df = national_df.filter(
        "type IN ('temperature', 'precipitation') AND value IS NOT NULL"
    )
    national_anomaly_df, global_anomaly_df = (
        compute_anomalies(series_df, ["type"], baseline).selectExpr(
            "type", "year", f"anomaly AS {name}_anomaly"
        )
        for name, series_df in (
            ("national", comparable_df),
            ("global", latest_edition_df),
        )
    )
    return national_anomaly_df.join(
        global_anomaly_df, ["type", "year"], "full"
    ).selectExpr("*", "national_anomaly - global_anomaly AS gap")
