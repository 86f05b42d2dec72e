"""Track expected and landed cube files in landing folders, and route them for conversion."""

from pyspark.sql import DataFrame

from snowline.climate import ARCHIVE_YEARS, FIRST_SNOW_YEAR, Period
from snowline.functions import exprs, paths, sql_string_list
from snowline.functions.labels import recode
from snowline.operators.groups import first_per_group
from snowline.runtime import broadcast_if_small, materialize, force_shuffle_join

# File name prefix for each family. Yearly files are named "<prefix><year>.nc".
FILE_PREFIXES = {"weather": "grid2020_", "snow": "sd_"}

# Maps each supported variable to the file family that contains it.
FAMILY_OF_VARIABLE = {"tg": "weather", "rr": "weather", "sd": "snow"}


def _is_published(family: str, year: str) -> str:
    return f"({family} = 'weather' OR {year} >= {FIRST_SNOW_YEAR})"


def get_expected_files(
    listings: DataFrame, years: Period = ARCHIVE_YEARS, variable: str | None = None
) -> DataFrame:
    """Return the yearly files expected in each listed folder, optionally limited to one variable."""
    if variable is not None and variable not in FAMILY_OF_VARIABLE:
        raise ValueError(
            f"Unknown variable {variable!r}; choose from {', '.join(FAMILY_OF_VARIABLE)}"
        )
    families = [FAMILY_OF_VARIABLE[variable]] if variable else FILE_PREFIXES
    file_name = f"concat({recode('family', FILE_PREFIXES)}, string(year), '.nc')"
    return (
        listings.selectExpr(f"{paths.folder('path')} AS folder")
        .distinct()
        .selectExpr("*", f"explode(array({sql_string_list(*families)})) AS family")
        .selectExpr("*", f"explode(sequence({years.first:d}, {years.last:d})) AS year")
        .filter(f"{years.holds()} AND {_is_published('family', 'year')}")
        .selectExpr("folder", f"{file_name} AS file_name", "family", "year")
    )


def get_cube_listings(listings: DataFrame, years: Period = ARCHIVE_YEARS) -> DataFrame:
    """Filter listings to expected files and add their `folder`, `family` and `year`."""
    file_name = paths.file_name("path")
    prefix_expr = f"left({file_name}, length({file_name}) - length('YYYY.nc'))"
    family = recode(
        prefix_expr, {prefix: family for family, prefix in FILE_PREFIXES.items()}
    )
    return listings.selectExpr(
        "*",
        f"{paths.folder('path')} AS folder",
        f"{family} AS family",
        f"{paths.extract_trailing_year(file_name, '.nc')} AS year",
    ).filter(
        f"family IS NOT NULL AND {years.holds()} AND {_is_published('family', 'year')}"
    )


def get_pending_files(
    listings: DataFrame, years: Period = ARCHIVE_YEARS, variable: str | None = None
) -> DataFrame:
    """Return the expected files that have not landed yet."""
    expected = get_expected_files(listings, years, variable)
    return expected.join(
        get_cube_listings(listings, years), ["folder", "family", "year"], "anti"
    ).select(expected.columns)


def get_first_complete_transfers(
    planned_files: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return each planned file with the `content` of its first complete transfer, if any, and its `attempt_count`.

    A transfer is complete if it succeeded, is not empty, and matches the announced length and SHA-256 where provided.
    Attempts are counted up to and including that transfer, with `content` dropped before counting.
    """
    join_keys = ["folder", "file_name"]
    is_complete = """status = 200 AND length(content) > 0 AND coalesce(length(content) = announced_bytes, true)
                  AND coalesce(sha2(content, 256) = lower(announced_sha256), true)"""
    matched_transfers = transfers.join(
        broadcast_if_small(planned_files.select(*join_keys)), join_keys, "semi"
    )
    first_complete = first_per_group(
        matched_transfers.filter(is_complete),
        join_keys,
        ["attempt"],
        ["attempt", "content"],
    )
    first_complete = materialize(
        first_complete.withColumnRenamed("attempt", "whole_attempt")
    )
    attempt_counts = (
        matched_transfers.select(*join_keys, "attempt")
        .distinct()
        .join(first_complete.drop("content"), join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            *exprs(
                "int(count_if(attempt <= coalesce(whole_attempt, attempt))) AS attempt_count"
            )
        )
    )
    files = planned_files.join(attempt_counts, join_keys, "left").join(
        force_shuffle_join(first_complete), join_keys, "left"
    )
    return files.selectExpr(
        *join_keys, "coalesce(attempt_count, 0) AS attempt_count", "content"
    )


def summarise_arrivals(listings: DataFrame, years: Period = ARCHIVE_YEARS) -> DataFrame:
    """Summarise expected files, landed files and landed bytes per folder and variable, including an "all" total."""
    landed = (
        get_cube_listings(listings, years)
        .groupBy("folder", "family", "year")
        .agg(
            *exprs(
                "max(struct(modified_at, coalesce(size_bytes, 0) AS size)).size AS size"
            )
        )
    )
    variable_exprs = ", ".join(
        f"if(family = '{family}', '{name}', NULL)"
        for name, family in FAMILY_OF_VARIABLE.items()
    )
    return (
        get_expected_files(listings, years)
        .join(landed, ["folder", "family", "year"], "left")
        .selectExpr(
            "*", f"explode(array_compact(array({variable_exprs}, 'all'))) AS variable"
        )
        .groupBy("folder", "variable")
        .agg(
            *exprs(
                "count(*) AS expected_count",
                "count(size) AS landed_count",
                "coalesce(sum(size), 0) AS landed_bytes",
                "min(year) FILTER (WHERE size IS NULL) AS first_pending_year",
            )
        )
    )


def route_files(listings: DataFrame) -> DataFrame:
    """Parse each distinct path into its components, route and variables to convert."""
    return (
        listings.select("path")
        .distinct()
        .selectExpr(
            "path",
            f"{paths.folder('path')} AS folder",
            f"{paths.file_name('path')} AS file_name",
            f"{paths.stem('path')} AS stem",
            f"{paths.extract_trailing_year(paths.stem('path'))} AS year",
            f"{paths.classify_cube_path('path')} AS route",
            f"{paths.cube_variables('path')} AS variables",
        )
    )


def build_conversion_tasks(listings: DataFrame) -> DataFrame:
    """Build one task per distinct convertible path and variable."""
    return (
        route_files(listings.filter(f"{paths.classify_cube_path('path')} != 'ignored'"))
        .selectExpr("path", "year", "explode(variables) AS variable")
        .selectExpr(
            "path",
            "variable",
            f"{paths.output_name('path', 'variable')} AS output_name",
            "year",
        )
    )


def get_complete_years(listings: DataFrame, years: Period = ARCHIVE_YEARS) -> DataFrame:
    """Return the years in each folder whose files have all landed, with the time each first became complete."""
    first_arrivals = (
        f"min(if(family = '{family}', modified_at, NULL)) AS {family}_at"
        for family in FILE_PREFIXES
    )
    return (
        get_cube_listings(listings, years)
        .groupBy("folder", "year")
        .agg(*exprs(*first_arrivals))
        .filter(
            f"weather_at IS NOT NULL AND (snow_at IS NOT NULL OR year < {FIRST_SNOW_YEAR})"
        )
        .selectExpr("*", "greatest(weather_at, snow_at) AS ready_at")
    )
