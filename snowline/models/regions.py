"""Cluster points into climate regions with k-means over standardised climate normals."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession

from snowline.functions import exprs
from snowline.sinks.tables import write_table

NORMALS = ("temperature", "precipitation", "snow_depth")

_SEED = 1


def _sql_double_array(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


@dataclass(frozen=True)
class RegionModel:
    """Scaling parameters for each climate normal, and the scaled cluster centres ordered from coldest to warmest."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(cls, points_df: DataFrame, region_count: int = 6) -> "RegionModel":
        """Fit `region_count` non-empty clusters, or one per distinct feature vector if there are fewer."""
        means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in NORMALS)
        scales_sql = ", ".join(
            f"if(min({name}) < max({name}), stddev_pop({name}), 1)" for name in NORMALS
        )
        count, means, scales = points_df.selectExpr(
            "count(*)", f"array({means_sql})", f"array({scales_sql})"
        ).first()
        model = cls(means, scales)
        if not count:
            return replace(model, centres=[means])
        features_df = points_df.selectExpr(model._features).select(
            array_to_vector("features").alias("features")
        )
        kmeans_model = KMeans(k=region_count, seed=_SEED, maxIter=100, tol=0.01).fit(
            features_df
        )
        model = replace(
            model, centres=[centre.tolist() for centre in kmeans_model.clusterCenters()]
        )
        return model._without_empty_regions(points_df, region_count)

    def assign(self, points_df: DataFrame) -> DataFrame:
        """Add a `region` column with the one-based index of the nearest cluster centre."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow(features[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
            for centre in self.centres
        )
        return (
            points_df.selectExpr("*", self._features)
            .selectExpr("*", f"array({distances_sql}) AS distances")
            .selectExpr(
                *points_df.columns,
                "int(array_position(distances, array_min(distances))) AS region",
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        centres_sql = ", ".join(map(_sql_double_array, self.centres))
        query = f"SELECT {_sql_double_array(self.means)} AS means, {_sql_double_array(self.scales)} AS scales, array({centres_sql}) AS centres"
        write_table(spark.sql(query), f"{model_dir}/centres.parquet")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RegionModel":
        return cls(
            **spark.read.parquet(f"{model_dir}/centres.parquet").first().asDict()
        )

    @property
    def _features(self) -> str:
        scaled = (
            f"({name} - {mean!r}D) / {scale!r}D"
            for name, mean, scale in zip(NORMALS, self.means, self.scales)
        )
        return f"array({', '.join(scaled)}) AS features"

    def _occupied(self, points_df: DataFrame) -> list[Row]:
        """Return one row per non-empty region, coldest first, with its minimum and maximum feature vectors.

        The two vectors are equal only if all points in the region have the same features.
        """
        agg_exprs = (
            "avg(temperature) AS temperature",
            "min(features) AS low",
            "max(features) AS high",
        )
        regions_df = (
            self.assign(points_df)
            .selectExpr("*", self._features)
            .groupBy("region")
            .agg(*exprs(*agg_exprs))
        )
        return sorted(regions_df.collect(), key=lambda row: (row.temperature, row.low))

    def _without_empty_regions(
        self, points_df: DataFrame, region_count: int
    ) -> "RegionModel":
        """Drop empty clusters and split others, since k-means may return fewer than `region_count`.

        Each split replaces a centre with two distinct members, until there are enough clusters or none can be split.
        """
        regions = self._occupied(points_df)
        to_split = next(
            (
                row
                for row in regions
                if row.low != row.high and len(regions) < region_count
            ),
            None,
        )
        other_centres = [
            self.centres[row.region - 1] for row in regions if row is not to_split
        ]
        if to_split is None:
            return replace(self, centres=other_centres)
        return replace(
            self, centres=[*other_centres, to_split.low, to_split.high]
        )._without_empty_regions(points_df, region_count)
