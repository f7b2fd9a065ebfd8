"""Modelling experiments evaluated on held-out data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.draws import random_fraction
from staycast.functions.vectors import pick
from staycast.learning.learners import (
    BoostedTrees,
    Classifier,
    Learner,
    TrainingSet,
    fit,
    fit_classifiers,
    run_fits_concurrently,
)
from staycast.learning.training import Holdout
from staycast.operators.feature_schema import FeatureSchema
from staycast.operators.metrics import (
    churn_f1,
    confusion_counts,
    predicts_churn,
    compute_ranking_metrics,
)
from staycast.operators.oversampling import oversample, with_class_weights
from staycast.operators.splits import DEFAULT_FOLDS, stratified_folds
from staycast.sources.tables import create_small_table
from staycast.sources.workspace import materialize

REBALANCING_STRATEGIES = {
    "none": lambda train: train,
    "smote": lambda train: materialize(oversample(train)),
    "weights": with_class_weights,
}

TRAINING_FRACTIONS = (0.125, 0.25, 0.5, 1.0)


def out_of_fold_scores(
    feature_matrix: DataFrame, learner: Learner, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Score every row with a model fitted on the other folds.

    Oversampling runs after the fold is held out to prevent leakage: no row is scored by a model
    trained on synthetic rows derived from it.
    """
    with_folds = stratified_folds(materialize(feature_matrix), num_folds)

    def score_fold(fold: int) -> DataFrame:
        balanced = materialize(
            oversample(with_folds.filter(F.col("fold") != fold).drop("fold"))
        )
        return fit(balanced, learner).score(with_folds.filter(F.col("fold") == fold))

    fold_scores = run_fits_concurrently(
        feature_matrix.sparkSession,
        [partial(score_fold, fold) for fold in range(num_folds)],
    )
    return reduce(DataFrame.unionByName, fold_scores)


def compare_classifiers(
    test: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Compute confusion counts, F1 and ranking metrics per classifier ``name`` on one test set.

    ``only_right`` counts the rows that only this classifier predicts correctly.
    """
    probability_columns = {
        name: f"probability_{index}" for index, name in enumerate(classifiers)
    }
    for name, classifier in classifiers.items():
        scored = classifier.score(test).drop("prediction")
        test = scored.withColumnRenamed("probability", probability_columns[name])
    is_correct = {
        name: predicts_churn(column) == (F.col("churned") == 1)
        for name, column in probability_columns.items()
    }
    num_correct = reduce(add, [flag.cast("int") for flag in is_correct.values()])
    result_structs = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(column).alias("probability"),
            (is_correct[name] & (num_correct == 1)).alias("only_right"),
        )
        for name, column in probability_columns.items()
    ]
    scored = materialize(test.select(F.inline(F.array(*result_structs)), "churned"))
    counts = scored.groupBy("name").agg(
        *confusion_counts(), F.count_if("only_right").alias("only_right")
    )
    return counts.withColumn("f1", churn_f1()).join(
        compute_ranking_metrics(scored, ["name"]), "name"
    )


def compare_model_types(holdout: Holdout, learners: Sequence[Learner]) -> DataFrame:
    """Fit each model type on the same oversampled rows and flag the one with the highest F1.

    Ties are broken by the order of ``learners``.
    """
    fitted = fit_classifiers(materialize(oversample(holdout.train)), learners)
    classifiers = {classifier.learner.model_type: classifier for classifier in fitted}
    tie_breaker = F.array_position(F.lit(list(classifiers)), F.col("model_type"))
    return (
        compare_classifiers(holdout.test, classifiers)
        .withColumnRenamed("name", "model_type")
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1"), tie_breaker)) == 1,
        )
    )


def compare_training_sets(
    holdout: Holdout,
    learner: Learner,
    variants: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Compare the same learner across named training set variants, reporting ``fitted_rows``."""
    spark = holdout.rows.sparkSession

    def fit_variant(name: str) -> tuple[Classifier, int]:
        train = variants[name](holdout.train)
        return fit(train, learner), train.count()

    classifiers, row_counts = zip(
        *run_fits_concurrently(spark, [partial(fit_variant, name) for name in variants])
    )
    metrics = compare_classifiers(holdout.test, dict(zip(variants, classifiers)))
    train_sizes = create_small_table(
        spark, zip(variants, row_counts), "name string, fitted_rows bigint"
    )
    return train_sizes.join(metrics, "name")


def compare_rebalancing(holdout: Holdout, learner: Learner) -> DataFrame:
    """Compare the same learner without rebalancing, with oversampling and with class weights."""
    comparison = compare_training_sets(holdout, learner, REBALANCING_STRATEGIES)
    return comparison.withColumnRenamed("name", "strategy")


def learning_curve(
    holdout: Holdout, learner: Learner, shares: Sequence[float] = TRAINING_FRACTIONS
) -> DataFrame:
    """Fit on random training samples of increasing size and evaluate each on the full test set.

    Each sample contains the smaller ones. A curve that is still rising at the end suggests that
    more labelled customers would help; a plateau suggests that better features are needed.
    """
    random_value = random_fraction(learner.seed, "learning-curve", "row_id")

    def sample(fraction: float, train: DataFrame) -> DataFrame:
        return train.filter(random_value < fraction)

    variants = {str(fraction): partial(sample, fraction) for fraction in shares}
    curve = compare_training_sets(holdout, learner, variants)
    return curve.select(
        F.col("name").cast("double").alias("share"), *curve.drop("name").columns
    )


def boosting_curve(holdout: Holdout, learner: BoostedTrees) -> DataFrame:
    """Compute train and test log loss per tree, flagging the lowest test loss for early stopping."""
    train, test = (
        TrainingSet.of(split, learner) for split in (holdout.train, holdout.test)
    )
    ensemble = train.fit(learner).ensemble
    # MLlib defines its logistic loss as twice the log loss.
    train_losses, test_losses = (
        [loss / 2 for loss in ensemble.evaluateEachIteration(split.rows)]
        for split in (train, test)
    )
    row_counts = (train.rows.count(), test.rows.count())
    best_iteration = test_losses.index(min(test_losses))
    return create_small_table(
        holdout.rows.sparkSession,
        [
            (iteration + 1, *row_counts, *losses, iteration == best_iteration)
            for iteration, losses in enumerate(zip(train_losses, test_losses))
        ],
        "trees int, train_rows bigint, test_rows bigint, train_log_loss double, "
        "test_log_loss double, is_best boolean",
    )


def eliminate_features(
    holdout: Holdout, schema: FeatureSchema, learner: Learner, stop_at: int = 4
) -> DataFrame:
    """Run recursive feature elimination until at most ``stop_at`` features remain.

    Each round refits on the more important half of the features. The test set is used only to
    evaluate each round, never to select features.
    """
    selected_indices, rounds = list(range(len(schema.features))), []
    while True:
        train, test = (
            split.withColumn("features", pick("features", selected_indices))
            for split in (holdout.train, holdout.test)
        )
        classifier = fit(train, learner)
        importances = dict(zip(selected_indices, classifier.importances(), strict=True))
        ranked_indices = sorted(
            selected_indices, key=lambda index: (-importances[index], index)
        )
        rounds.append(
            (
                len(rounds),
                len(ranked_indices),
                [schema.features[index].name for index in ranked_indices],
                [importances[index] for index in ranked_indices],
                compute_ranking_metrics(classifier.score(test)).first()["roc_auc"],
            )
        )
        if len(selected_indices) <= max(stop_at, 1):
            break
        selected_indices = sorted(ranked_indices[: math.ceil(len(ranked_indices) / 2)])
    return create_small_table(
        holdout.rows.sparkSession,
        rounds,
        "round_no int, feature_count int, feature_names array<string>, "
        "importances array<double>, roc_auc double",
    )
