"""Model-free exploratory analysis of the features and churn in the labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import profiling, segments
from staycast.operators.features import (
    build_features,
    validate_for_scoring,
    validate_labelled,
)
from staycast.plans.inputs import (
    load_training_data,
    read_labelled_tables,
    read_scoring_tables,
)
from staycast.sources.tables import read_table


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation, range and median by churn label."""
    data = load_training_data(spark, data_dir)
    return profiling.profile_features(data.matrix, data.schema)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles to show which features dominate unscaled distances."""
    data = load_training_data(spark, data_dir)
    return profiling.estimate_feature_quantiles(data.matrix, data.schema)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to detect redundancy or leakage."""
    data = load_training_data(spark, data_dir)
    return profiling.compute_feature_correlation(data.matrix, data.schema)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC against the churn label."""
    data = load_training_data(spark, data_dir)
    return profiling.compute_feature_auc(data.matrix, data.schema)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring data."""
    data = load_training_data(spark, data_dir)
    customers, tickets = read_scoring_tables(spark, data_dir)
    scoring_features = build_features(
        validate_for_scoring(customers).usable, tickets, data.schema
    )
    return profiling.compute_feature_drift(data.matrix, scoring_features, data.schema)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by contract, plan change, bundle and recent-ticket flag, with subtotals."""
    customers, tickets = read_labelled_tables(spark, data_dir)
    return segments.compute_churn_by_segment(
        validate_labelled(customers).usable, tickets
    )


def churn_by_ticket_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates of customers with and without a ticket in each category."""
    return segments.compute_churn_by_ticket_category(
        *read_labelled_tables(spark, data_dir)
    )


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve over customer tenure for each contract type."""
    return segments.compute_tenure_survival(read_table(spark, data_dir, "crm"))
