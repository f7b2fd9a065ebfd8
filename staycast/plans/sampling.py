"""Train/test splits, cross-validation folds and class balancing for the labelled customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.jobs.features import write_training_set
from staycast.operators import oversampling, splits
from staycast.operators.features import validate_for_training
from staycast.operators.neighbours import APPROXIMATE, EXACT, Search
from staycast.plans.inputs import load_training_data, read_labelled_tables
from staycast.sources.tables import read_table, write_table
from staycast.sources.workspace import materialize, new_run_folder


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout, synthetic row and neighbour counts that training would use per class."""
    return oversampling.compute_class_balance(_load_valid_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic train/test split with exact class proportions."""
    return splits.stratified_split(_load_valid_labels(spark, data_dir)).drop(
        "customerid"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to three deterministic cross-validation folds with equal class proportions."""
    return splits.stratified_folds(_load_valid_labels(spark, data_dir)).drop(
        "customerid"
    )


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by customer so that train/test assignments stay stable as the table grows."""
    return splits.stable_split(_load_valid_labels(spark, data_dir))


def minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of each minority-class row within that class."""
    return oversampling.find_minority_neighbours(
        _load_training_matrix(spark, data_dir), EXACT
    )


def minority_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours within the minority class at constant cost per row."""
    return oversampling.find_minority_neighbours(
        _load_training_matrix(spark, data_dir), APPROXIMATE
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes with SMOTE, write the full dataset and return the synthetic rows."""
    return _build_synthetic_rows(spark, data_dir, EXACT)


def smote_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SMOTE rows from approximate neighbours; the classes still balance exactly."""
    return _build_synthetic_rows(spark, data_dir, APPROXIMATE)


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split, oversampled dataset with fold assignments for reuse across model fits."""
    training_set = write_training_set(
        *read_labelled_tables(spark, data_dir), new_run_folder(spark, "training_set")
    )
    return training_set.select(
        "row_id",
        "subset",
        "fold",
        "base_row_id",
        "neighbour_row_id",
        "features",
        "churned",
    )


def _load_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_customers = validate_for_training(read_table(spark, data_dir, "crm")).usable
    return valid_customers.select("row_id", "customerid", F.col("churned").cast("int"))


def _load_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_training_data(spark, data_dir).matrix)


def _build_synthetic_rows(
    spark: SparkSession, data_dir: str, search: Search
) -> DataFrame:
    balanced = write_table(
        oversampling.oversample(_load_training_matrix(spark, data_dir), search),
        new_run_folder(spark, "balanced"),
    )
    return balanced.filter(F.isnotnull("synthetic_no")).select(
        "synthetic_no", "base_row_id", "neighbour_row_id", "gap", "features", "churned"
    )
