"""Queries that build model features from customers and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.jobs.features import (
    conform_batch,
    write_category_table,
    write_feature_table,
)
from staycast.operators.feature_schema import FeatureSchema
from staycast.operators.features import REJECTION_COLUMNS, pack_levels
from staycast.operators.tickets import summarise_tickets
from staycast.plans.inputs import (
    load_training_data,
    read_labelled_tables,
    read_scoring_tables,
)
from staycast.sources.tables import read_table, write_quarantine
from staycast.sources.workspace import new_run_folder


def ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, reopened and recent ticket counts and mean resolution time per customer."""
    return summarise_tickets(read_table(spark, data_dir, "tickets"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per customer and category, including zero counts.

    The counts are written in wide format and returned in long format.
    """
    counts, categories = write_category_table(
        read_table(spark, data_dir, "tickets"), new_run_folder(spark, "category_counts")
    )
    names = F.lit([f"count_{level}" for level in categories.values()]).cast(
        "array<string>"
    )
    count_map = F.map_from_arrays(names, F.array(*categories).cast("array<bigint>"))
    return counts.select(
        "customerid", F.explode(count_map).alias("feature", "ticket_rows")
    )


def feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered training feature list and save it with its levels for scoring."""
    schema = FeatureSchema.learn(*read_labelled_tables(spark, data_dir))
    schema.save(spark, new_run_folder(spark, "feature_schema"))
    return schema.describe(spark)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from labelled customers' attributes and support history."""
    features, schema = write_feature_table(
        *read_labelled_tables(spark, data_dir),
        new_run_folder(spark, "customer_features"),
    )
    return pack_levels(features, schema, ["row_id", "customerid"])


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete feature vectors and labels for training, and quarantine rejected rows."""
    data = load_training_data(spark, data_dir)
    write_quarantine(
        data.rejected, new_run_folder(spark, "training_matrix"), REJECTION_COLUMNS
    )
    return data.matrix


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for new customers, conformed to the training feature schema."""
    schema = FeatureSchema.learn(*read_labelled_tables(spark, data_dir))
    output_dir = new_run_folder(spark, "scoring_features")
    features = conform_batch(*read_scoring_tables(spark, data_dir), schema, output_dir)
    return features.select("row_id", "customerid", "features")
