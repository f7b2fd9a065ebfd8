"""Feature profiling: summary statistics, association with churn, and drift.

Functions take rows with ``features`` and, where the label is needed, ``churned``. Exact order
statistics come from counts per distinct value, so flags and counts aggregate to a few rows before
the first shuffle and no feature is ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.feature_schema import FeatureSchema
from staycast.operators.metrics import compute_ranking_metrics
from staycast.operators.ordering import add_running_totals
from staycast.sources.tables import create_small_table
from staycast.sources.workspace import materialize

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def explode_features(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode feature vectors to long format: ``feature_no``, ``value`` and ``extra_cols``."""
    return df.select(F.posexplode("features").alias("feature_no", "value"), *extra_cols)


def profile_features(matrix: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact median per feature and class."""
    value, frequency = F.col("value"), F.col("rows")
    counts = (
        explode_features(matrix, "churned")
        .groupBy("feature_no", "churned", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("mass", value * frequency)
    )
    cumulative = add_running_totals(
        materialize(counts), ["rows", "mass"], ["value"], ["feature_no", "churned"]
    )
    total_count = F.col("total_rows")
    running_count = F.col("running_rows")
    mean = F.col("total_mass") / total_count

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(running_count >= rank, value))

    variance = F.try_divide(
        F.sum(frequency * (value - mean) ** 2), F.sum(frequency) - 1
    )
    return cumulative.groupBy("feature_no", "churned", schema.name_of()).agg(
        F.sum(frequency).alias("customers"),
        F.sum(F.when(value != 0, frequency).otherwise(0)).alias("nonzero"),
        F.max(mean).alias("mean_value"),
        F.sqrt(variance).alias("stddev_value"),
        F.min(value).alias("min_value"),
        (
            get_value_at(total_count / 2) / 2 + get_value_at((total_count + 1) / 2) / 2
        ).alias("median_value"),
        F.max(value).alias("max_value"),
    )


def estimate_feature_quantiles(
    matrix: DataFrame,
    schema: FeatureSchema,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
) -> DataFrame:
    """Estimate percentiles using one mergeable sketch per feature."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        explode_features(matrix)
        .groupBy("feature_no")
        .agg(
            F.percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias(
                "estimates"
            )
        )
        .select("feature_no", F.posexplode("estimates").alias("position", "estimate"))
        .select(
            "feature_no",
            F.lit(list(percentiles))[F.col("position")].alias("pct"),
            schema.name_of(),
            "estimate",
        )
    )


def compute_feature_auc(matrix: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Compute each feature's univariate ROC AUC. Below 0.5, lower values indicate churn."""
    metrics = compute_ranking_metrics(
        explode_features(matrix, "churned"), ["feature_no"], score="value"
    )
    return metrics.select(
        "feature_no",
        schema.name_of(),
        F.col("distinct_scores").alias("distinct_values"),
        "roc_auc",
    )


def compute_feature_correlation(matrix: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Compute pairwise Pearson correlations of features and label; null for constant columns."""
    names = [*schema.names, "churned"]
    variables = materialize(
        matrix.select(
            F.array_append("features", F.col("churned").cast("double")).alias("values")
        )
    )
    ranges, correlations = [0.0] * len(names), np.zeros((len(names), len(names)))
    if variables.count() > 1:
        min_max = Summarizer.metrics("min", "max").summary(array_to_vector("values"))
        mins, maxs = (
            vector.toArray().tolist() for vector in variables.select(min_max).first()[0]
        )
        ranges = [max_value - min_value for min_value, max_value in zip(mins, maxs)]
        # Min-max scaling to [0, 1] preserves correlations and prevents underflow or
        # overflow when very small or very large values are squared.
        scaled = [
            (F.col("values")[i] - min_value) / (value_range or 1.0)
            for i, (min_value, value_range) in enumerate(zip(mins, ranges))
        ]
        vectors = variables.select(array_to_vector(F.array(*scaled)).alias("vector"))
        correlations = (
            Correlation.corr(vectors, "vector").first()[0].toArray().clip(-1, 1)
        )
    is_constant = np.array(ranges) == 0
    correlations[is_constant, :] = correlations[:, is_constant] = np.nan
    correlation_rows = create_small_table(
        matrix.sparkSession,
        zip(range(len(names)), names, correlations),
        "a int, feature_a string, line array<double>",
    )
    return (
        correlation_rows.select(
            "a", "feature_a", F.posexplode("line").alias("b", "value")
        )
        .filter("a < b")
        .select(
            "feature_a",
            F.lit(names)[F.col("b")].alias("feature_b"),
            F.expr("nanvl(value, NULL) AS correlation"),
        )
    )


def compute_feature_drift(
    training: DataFrame, scoring: DataFrame, schema: FeatureSchema, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature.

    Bin edges are exact quantiles of ``training``. Duplicate edges are merged, so low-cardinality
    features have fewer bins. A pseudocount of 0.5 is added to every bin to keep the index finite.
    As a rule of thumb, a PSI above 0.25 calls for retraining.
    """
    feature_values = explode_features(training, F.lit(True).alias("in_training")).union(
        explode_features(scoring, F.lit(False).alias("in_training"))
    )
    counts = feature_values.groupBy("feature_no", "value").agg(
        F.count_if("in_training").alias("train"),
        F.count_if(~F.col("in_training")).alias("score"),
    )
    # The fraction of training rows strictly below a value determines its bin index.
    count_below = F.col("running_train") - F.col("train")
    total_count = F.col("total_train")
    bin_index = F.when(
        count_below < total_count,
        F.call_function("div", count_below * num_bins, total_count),
    )
    binned = add_running_totals(
        materialize(counts), ["train"], ["value"], ["feature_no"]
    ).withColumn("bin", bin_index.otherwise(num_bins - 1))
    # Only the top bin can be empty, because all other bins contain their own edge value.
    top_bins = create_small_table(
        training.sparkSession,
        [
            (feature_no, num_bins - 1, 0, 0)
            for feature_no in range(len(schema.features))
        ],
        "feature_no int, bin bigint, train bigint, score bigint",
    )
    datasets = ("train", "score")
    histogram = (
        binned.unionByName(top_bins, allowMissingColumns=True)
        .groupBy("feature_no", "bin")
        .agg(
            *[F.sum(name).alias(name) for name in datasets],
            *[
                F.sum(F.col(name) * F.col("value")).alias(f"{name}_mass")
                for name in datasets
            ],
        )
    )
    feature_window = Window.partitionBy("feature_no")
    train_share, score_share = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(feature_window)
        for name in datasets
    )
    return (
        histogram.withColumn(
            "term", (score_share - train_share) * F.log(score_share / train_share)
        )
        .groupBy("feature_no", schema.name_of())
        .agg(
            F.count("*").cast("int").alias("bins"),
            *[
                F.try_divide(F.sum(f"{name}_mass"), F.sum(name)).alias(f"{name}_mean")
                for name in datasets
            ],
            F.sum("term").alias("psi"),
        )
    )
