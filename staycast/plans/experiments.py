"""Model comparison and explainability queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.learning import experiments, explanations
from staycast.learning.learners import BoostedTrees, RandomForest, fit, fit_classifiers
from staycast.learning.model import ChurnModel
from staycast.plans.inputs import (
    SCORING_LEARNER,
    load_training_data,
    build_labelled_holdout,
    read_scoring_tables,
)
from staycast.sources.workspace import materialize

_QUALITY_METRICS = ("positives", "negatives", "tp", "fp", "f1", "roc_auc")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled customer with a model that was not trained on that row."""
    scored = experiments.out_of_fold_scores(
        load_training_data(spark, data_dir).matrix, BoostedTrees()
    )
    return scored.select("row_id", "churned", "fold", "prediction", "probability")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees with a random forest on the same test set."""
    holdout, _ = build_labelled_holdout(spark, data_dir)
    comparison = experiments.compare_model_types(
        holdout, [BoostedTrees(), RandomForest()]
    )
    return comparison.select("model_type", *_QUALITY_METRICS, "only_right", "is_best")


def rebalancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost and test metrics of oversampling, class weights and no rebalancing."""
    holdout, _ = build_labelled_holdout(spark, data_dir)
    comparison = experiments.compare_rebalancing(holdout, BoostedTrees())
    return comparison.select("strategy", "fitted_rows", *_QUALITY_METRICS)


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test log loss after each of 200 trees, to tune the number of trees."""
    holdout, _ = build_labelled_holdout(spark, data_dir)
    return experiments.boosting_curve(holdout, BoostedTrees(trees=200))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics by training set size, to show whether more labelled data would help."""
    holdout, _ = build_labelled_holdout(spark, data_dir)
    curve = experiments.learning_curve(holdout, BoostedTrees())
    return curve.select("share", "fitted_rows", *_QUALITY_METRICS)


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics while recursively eliminating the less important half of features."""
    return experiments.eliminate_features(
        *build_labelled_holdout(spark, data_dir), BoostedTrees()
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's share of the total split gain for both model types."""
    holdout, schema = build_labelled_holdout(spark, data_dir)
    boosted_importance, forest_importance = (
        explanations.split_importance(spark, ChurnModel(schema, classifier))
        for classifier in fit_classifiers(
            holdout.train, [BoostedTrees(), RandomForest()]
        )
    )
    return boosted_importance.union(forest_importance)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in test AUC when each feature is permuted across customers."""
    holdout, schema = build_labelled_holdout(spark, data_dir)
    model = ChurnModel(schema, fit(holdout.train, BoostedTrees()))
    return explanations.permutation_importance(model, holdout.test)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean predicted churn with each feature fixed at each of its typical values."""
    return explanations.partial_dependence(*_fit_scoring_model(spark, data_dir))


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each new customer's churn probability."""
    model, background = _fit_scoring_model(spark, data_dir)
    scored = model.score(*read_scoring_tables(spark, data_dir))
    return explanations.prediction_reasons(model, scored, background)


def _fit_scoring_model(
    spark: SparkSession, data_dir: str
) -> tuple[ChurnModel, DataFrame]:
    data = load_training_data(spark, data_dir)
    train_df = materialize(data.rows.drop(*data.schema.columns))
    return ChurnModel(data.schema, fit(train_df, SCORING_LEARNER)), train_df
