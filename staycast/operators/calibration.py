"""Evaluate and correct the probability calibration of model scores.

A model fitted on balanced classes ranks well but overestimates churn. Functions take a scored
table as described in :mod:`staycast.operators.metrics`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.sources.workspace import materialize

# Keeps log loss finite when the true class is assigned zero probability.
PROBABILITY_FLOOR = 1e-15


def build_calibration_table(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean score, observed churn rate, Brier score and log loss per equal-width bin."""
    score = F.col("probability")
    churned = F.col("churned")
    score_bin = F.least(F.floor(score * num_bins), F.lit(num_bins - 1)).cast("int")
    true_class_prob = F.when(churned == 1, score).otherwise(1 - score)
    return scored.groupBy(score_bin.alias("band")).agg(
        F.count("*").alias("customers"),
        F.avg(score).alias("mean_score"),
        F.avg(churned).alias("churn_rate"),
        F.avg((score - churned) ** 2).alias("brier"),
        F.avg(-F.log(F.greatest(true_class_prob, F.lit(PROBABILITY_FLOOR)))).alias(
            "log_loss"
        ),
    )


@dataclass(frozen=True)
class Calibrator:
    """Isotonic calibrator: the best-fit non-decreasing mapping from score to churn rate."""

    mapping: IsotonicRegressionModel

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibrator:
        """Fit an isotonic regression on one weighted point per distinct score."""
        points = scored.groupBy("probability").agg(
            F.avg("churned").alias("churn_rate"), F.count("*").alias("customers")
        )
        regression = IsotonicRegression(
            featuresCol="probability",
            labelCol="churn_rate",
            weightCol="customers",
            predictionCol="calibrated",
        )
        return cls(regression.fit(materialize(points)))

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add a ``calibrated`` column, interpolating between the scores seen during fitting."""
        return self.mapping.transform(scores)

    def save(self, path: str) -> None:
        self.mapping.save(path)

    @classmethod
    def load(cls, path: str) -> Calibrator:
        return cls(IsotonicRegressionModel.load(path))
