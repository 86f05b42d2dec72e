"""Logistic regression over binned features, for fractional labels between 0 and 1."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from snowline.functions import exprs
from snowline.runtime import materialize
from snowline.sinks.tables import write_table

# Minimal L2 regularization to keep coefficients finite when a feature is constant or perfectly separates the labels.
_RIDGE = 1e-6


@dataclass(frozen=True)
class Logit:
    """Models the log-odds of the label as a linear function of named feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, training_df: DataFrame, label_expr: str, bin_widths: Mapping[str, float]
    ) -> "Logit":
        """Fit a model that predicts the SQL expression `label_expr` from the columns named in `bin_widths`.

        Rows are aggregated into weighted bins in one pass. The solver iterates over the bins, whose number depends
        on the feature ranges rather than the row count. With no training rows, every prediction is 0.5.
        """
        feature_cols = list(bin_widths)
        bin_exprs = (
            f"rint({name} / {width!r}D) * {width!r}D AS {name}"
            for name, width in bin_widths.items()
        )
        agg_exprs = exprs(f"avg({label_expr}) AS label", "count(*) AS weight")
        bins_df = materialize(training_df.groupBy(*exprs(*bin_exprs)).agg(*agg_exprs))
        if bins_df.isEmpty():
            return cls(0.0, dict.fromkeys(feature_cols, 0.0))
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=_RIDGE
        )
        model = estimator.fit(
            VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
                bins_df
            )
        )
        return cls(
            model.intercept, dict(zip(feature_cols, model.coefficients.tolist()))
        )

    @property
    def share(self) -> str:
        """The predicted proportion as a SQL expression over the feature columns."""
        terms = "".join(
            f" + {weight!r}D * {name}" for name, weight in self.weights.items()
        )
        return f"(1 / (1 + exp(-({self.intercept!r}D{terms}))))"

    def save(self, spark: SparkSession, path: str) -> None:
        columns = (
            f"{value!r}D AS {name}"
            for name, value in {"intercept": self.intercept, **self.weights}.items()
        )
        write_table(spark.sql(f"SELECT {', '.join(columns)}"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Logit":
        weights = spark.read.parquet(path).first().asDict()
        return cls(weights.pop("intercept"), weights)
