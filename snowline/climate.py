"""Climate variables, metrics, thresholds and periods shared by all jobs."""

from typing import NamedTuple

# Daily variables: mean temperature (°C), precipitation (mm) and snow depth (cm).
VARIABLES = ("tg", "rr", "snow_depth")

# Yearly metrics, as they appear in the `type` column.
METRICS = ("temperature", "precipitation", "snow_depth", "ski_days", "snow_days")

# A day counts when its snow depth is strictly above the threshold.
SNOW_DAY_CM = 5
SKI_DAY_CM = 25
DAY_THRESHOLDS_CM = {"ski_days": SKI_DAY_CM, "snow_days": SNOW_DAY_CM}

# Distance between neighbouring points of the yearly grid.
GRID_SPACING_M = 1500


class Period(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int

    @property
    def label(self) -> str:
        return f"{self.first}-{self.last}"

    @property
    def years(self) -> range:
        return range(self.first, self.last + 1)

    def holds(self, year: str = "year") -> str:
        """Return a SQL predicate that checks whether `year` is within the period."""
        return f"({year} BETWEEN {self.first:d} AND {self.last:d})"

    def holds_date(self, date: str) -> str:
        """Return a SQL date range predicate for the period that can be pushed down to the Parquet scan."""
        return f"({date} BETWEEN DATE '{self.first:04d}-01-01' AND DATE '{self.last:04d}-12-31')"


# Complete years for which cubes are published. The snow series starts a year later.
ARCHIVE_YEARS = Period(1957, 2023)
FIRST_SNOW_YEAR = 1958

BASELINE_DECADE = Period(1960, 1969)
LATEST_DECADE = Period(2013, 2022)

OLD_NORMAL = Period(1961, 1990)
NEW_NORMAL = Period(1991, 2020)

MID_CENTURY = Period(2031, 2060)
LATE_CENTURY = Period(2071, 2100)
