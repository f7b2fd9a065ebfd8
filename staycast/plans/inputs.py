"""Input data and models shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.learning.learners import BoostedTrees, Learner, fit_classifiers
from staycast.learning.model import ChurnModel
from staycast.learning.training import Holdout, train_untuned
from staycast.operators.feature_schema import FeatureSchema
from staycast.operators.features import TrainingData, build_training_data
from staycast.sources.tables import read_table
from staycast.sources.workspace import materialize, new_run_folder

# Model used by the scoring queries. A few trees with a high learning rate rank customers almost
# as well as a hundred with a low one, and need an eighth of the passes over the data.
SCORING_LEARNER = BoostedTrees(trees=12, max_depth=3, learning_rate=0.4)

# Candidate model for the rollout queries: more, shallower trees with fewer feature interactions.
CANDIDATE_LEARNER = BoostedTrees(trees=18, max_depth=2, learning_rate=0.4)


def read_labelled_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the customer and ticket tables used for training."""
    return read_table(spark, data_dir, "crm"), read_table(spark, data_dir, "tickets")


def read_scoring_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the customer and ticket tables used for scoring."""
    return read_table(spark, data_dir, "crm_new"), read_table(
        spark, data_dir, "tickets_new"
    )


def load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return build_training_data(*read_labelled_tables(spark, data_dir))


def build_labelled_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[Holdout, FeatureSchema]:
    data = load_training_data(spark, data_dir)
    return Holdout.of(data.matrix), data.schema


def publish_scoring_model(
    spark: SparkSession, data_dir: str, learner: Learner = SCORING_LEARNER
) -> str:
    """Train a model on all labelled customers, save it, and return its path."""
    model_path = new_run_folder(spark, "model")
    train_untuned(*read_labelled_tables(spark, data_dir), learner).save(
        spark, model_path
    )
    return model_path


def train_current_and_candidate(spark: SparkSession, data_dir: str) -> list[ChurnModel]:
    """Train the current scoring model and the candidate model on all labelled customers."""
    data = load_training_data(spark, data_dir)
    classifiers = fit_classifiers(
        materialize(data.matrix), [SCORING_LEARNER, CANDIDATE_LEARNER]
    )
    return [ChurnModel(data.schema, classifier) for classifier in classifiers]
