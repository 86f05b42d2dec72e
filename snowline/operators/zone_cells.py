"""Select each zone's representative grid value: the first non-null value in cell rank order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowline.functions.geometry import UTM33
from snowline.operators.groups import first_per_group
from snowline.operators.long_tables import one_per_key
from snowline.operators.spatial import ShapeIndex
from snowline.runtime import broadcast_if_small

BY_RANK = ["rank IS NULL", "rank"]

_CHECKED_GEOM = f"""if(geom.srid = {UTM33}, geom, raise_error(
    concat('Ranked cells must be in EPSG:{UTM33}, not EPSG:', coalesce(string(geom.srid), 'null')))) AS geom"""


class ZoneCells:
    """Spatial index over the cells of all zones, with their `zone_code` and any additional `columns`.

    A zone's cells are prioritised by the SQL expressions in `order`, ascending. The default is `rank` if it is in
    `columns`; otherwise all cells have equal priority.
    """

    def __init__(
        self,
        cells: DataFrame,
        columns: Sequence[str],
        order: Sequence[str] | None = None,
    ):
        self._columns = columns
        self._by_rank = order or (BY_RANK if "rank" in columns else [])
        self._shapes = ShapeIndex(
            cells.selectExpr("zone_code", *columns, _CHECKED_GEOM)
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Join each row to every cell that covers its point."""
        return self._shapes.covering(df)

    def match_long_table(self, df: DataFrame) -> DataFrame:
        """Join each row to the best-ranked cell per zone that covers its point.

        Intended for tables with many rows per point: the spatial join runs on distinct points, then an equi-join.
        """
        matches = self.match(df.select("x", "y").distinct())
        best_matches = first_per_group(
            matches, ["zone_code", "x", "y"], self._by_rank, self._columns
        )
        return df.join(broadcast_if_small(best_matches), ["x", "y"])

    def best(
        self,
        matches: DataFrame,
        keys: Sequence[str],
        value_column: str = "value",
        tiebreaker: str = "value",
        *,
        gathered: bool = False,
    ) -> DataFrame:
        """Select one match per zone and `keys`. Its `value_column` is null only if it is null in every match.

        Matches are ordered by cell rank, then by point from the south-west, then by the SQL expression `tiebreaker`.
        If the first key is a date, set `gathered` to cluster the result by it, which shuffles far less data.
        """
        group_keys = ["zone_code", *keys]
        order = [f"{value_column} IS NULL", *self._by_rank, "y", "x", tiebreaker]
        columns = [name for name in matches.columns if name not in group_keys]
        if gathered:
            sort_exprs = list(dict.fromkeys([*order, *columns]))
            return one_per_key(
                matches.select(*group_keys, *columns), [*keys, "zone_code"], sort_exprs
            )
        return first_per_group(matches, group_keys, order, columns)
