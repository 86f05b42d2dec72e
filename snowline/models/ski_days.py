"""Predict annual ski days from annual temperature and precipitation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snowline.models.logit import Logit

_DAYS = 366
_LOG_PRECIPITATION_SQL = "ln(1 + greatest(precipitation, 0)) AS wetness"


@dataclass(frozen=True)
class SkiDaysModel:
    """Models the skiable fraction of the year, so predictions stay bounded when extrapolating to warmer climates."""

    logit: Logit

    @classmethod
    def fit(cls, training_df: DataFrame) -> "SkiDaysModel":
        """Fit the model on rows with `temperature`, `precipitation` and `ski_days`."""
        features_df = training_df.selectExpr(
            "ski_days", "temperature AS warmth", _LOG_PRECIPITATION_SQL
        )
        label_expr = f"least(greatest(ski_days / {_DAYS}, 0), 1)"
        return cls(
            Logit.fit(features_df, label_expr, {"warmth": 1 / 16, "wetness": 1 / 32})
        )

    def predict(self, df: DataFrame, output_col: str, warming: float = 0) -> DataFrame:
        """Add predicted ski days as `output_col`, with temperatures raised by `warming` degrees."""
        features_df = df.selectExpr(
            "*", f"temperature + {warming!r}D AS warmth", _LOG_PRECIPITATION_SQL
        )
        return features_df.selectExpr(
            *df.columns, f"{_DAYS} * {self.logit.share} AS {output_col}"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.logit.save(spark, f"{model_dir}/weights.parquet")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SkiDaysModel":
        return cls(Logit.load(spark, f"{model_dir}/weights.parquet"))
