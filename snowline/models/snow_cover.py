"""Predict the probability of snow cover from a reading's location, season and weather."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snowline.functions import exprs
from snowline.models.logit import Logit
from snowline.operators.long_tables import join_lookup
from snowline.runtime import materialize
from snowline.sinks.tables import write_table

_LOCATION_SEASON_COLUMNS = ["x", "y", "month"]


@dataclass(frozen=True)
class SnowCoverModel:
    """Adjusts each point's baseline monthly log-odds for the daily temperature anomaly and the long-term trend."""

    climatology: DataFrame
    logit: Logit

    @classmethod
    def fit(cls, readings_df: DataFrame) -> "SnowCoverModel":
        """Fit the model on rows with `time`, `x`, `y`, a finite `tg` and a non-null `is_snow_day`."""
        # Add 0.5 to both counts to keep the log-odds finite where snow cover is always or never present.
        log_odds_expr = "ln((count_if(is_snow_day) + 0.5D) / (count_if(NOT is_snow_day) + 0.5D)) AS usual_odds"
        by_point_month = readings_df.selectExpr("*", "month(time) AS month").groupBy(
            *_LOCATION_SEASON_COLUMNS
        )
        climatology_df = materialize(
            by_point_month.agg(*exprs(log_odds_expr, "avg(tg) AS usual_tg"))
        )
        bin_widths = {"odds": 1 / 4, "warmth": 1, "decades": 1 / 2}
        return cls(
            climatology_df,
            Logit.fit(
                _features(readings_df, climatology_df),
                "double(is_snow_day)",
                bin_widths,
            ),
        )

    def predict(self, readings_df: DataFrame) -> DataFrame:
        """Add the `probability` of snow cover. Locations without history use baseline log-odds of zero."""
        return _features(readings_df, self.climatology).selectExpr(
            *readings_df.columns, f"{self.logit.share} AS probability"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_table(self.climatology, f"{model_dir}/climatology.parquet")
        self.logit.save(spark, f"{model_dir}/weights.parquet")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SnowCoverModel":
        return cls(
            spark.read.parquet(f"{model_dir}/climatology.parquet"),
            Logit.load(spark, f"{model_dir}/weights.parquet"),
        )


def _features(readings_df: DataFrame, climatology_df: DataFrame) -> DataFrame:
    return join_lookup(
        readings_df.selectExpr("*", "month(time) AS month"),
        climatology_df,
        ["month", "x", "y"],
    ).selectExpr(
        "*",
        "coalesce(usual_odds, 0) AS odds",
        "tg - coalesce(usual_tg, 0) AS warmth",
        "(year(time) - 1990) / 10 AS decades",
    )
