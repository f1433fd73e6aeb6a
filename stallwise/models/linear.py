"""Generalised linear models, fitted with MLlib and stored as one human-readable row of weights.

Scoring is a native column expression, so it supports code generation and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions.money import ratio
from stallwise.sources.scratch import cached

# A small ridge penalty keeps the weights finite when features are collinear or a class is absent.
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM with the default link for its `family` ('gaussian', 'binomial' or 'poisson')."""

    family: str
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        family: str,
        features: Sequence[str],
        label: Column,
        weight: Column | float = 1.0,
    ) -> LinearModel:
        """Fit the model in a few passes over `train_df`. Empty input yields all-zero weights."""
        assembled = (
            VectorAssembler(inputCols=list(features), outputCol="features")
            .transform(train_df)
            .select(
                "features",
                label.cast("double").alias("label"),
                F.lit(weight).alias("weight"),
            )
        )
        with cached(assembled):
            if assembled.isEmpty():
                return cls(family, 0.0, dict.fromkeys(features, 0.0))
            estimator = GeneralizedLinearRegression(
                family=family, regParam=_L2_PENALTY, weightCol="weight"
            )
            model = estimator.fit(assembled)
        # Round for reproducibility: the last digits depend on task completion order.
        intercept, *weights = (
            round(float(x), 8) for x in (model.intercept, *model.coefficients)
        )
        return cls(family, intercept, dict(zip(features, weights)))

    def prediction(self) -> Column:
        """Return an expression that computes the expected label from the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        linear_predictor = sum(terms, F.lit(self.intercept))
        if self.family == "binomial":
            return 1 / (1 + F.exp(-linear_predictor))
        return F.exp(linear_predictor) if self.family == "poisson" else linear_predictor

    def to_table(self, spark: SparkSession) -> DataFrame:
        weights = F.struct(
            *(F.lit(weight).alias(name) for name, weight in self.weights.items())
        )
        return spark.range(1, numPartitions=1).select(
            F.lit(self.family).alias("family"),
            F.lit(self.intercept).alias("intercept"),
            weights.alias("weights"),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        return cls(**table.first().asDict(recursive=True))


def evaluate_probabilities(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the row count, ROC AUC, and predicted and actual positive rates.

    Probabilities are binned to four decimal places, so the curve has at most 10,001 points.
    """
    bins = predictions.groupBy(F.round(probability_col, 4).alias("step")).agg(
        F.count_if(F.col(label_col)).alias("yes"),
        F.count_if(~F.col(label_col)).alias("no"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
    row_count = F.sum("yes") + F.sum("no")
    pair_count = F.sum("yes").cast("double") * F.sum("no")
    return bins.withColumn("ordered_pairs", F.col("yes") * negatives_below).agg(
        row_count.alias("held_out_rows"),
        ratio(F.sum("ordered_pairs"), pair_count).alias("auc"),
        ratio(F.sum("expected"), row_count).alias("predicted_rate"),
        ratio(F.sum("yes"), row_count).alias("actual_rate"),
    )
