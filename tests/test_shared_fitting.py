"""Shared fitting produces the same models, with a Spark job count set only by the tree levels."""

import gc
import uuid
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from staycast import BoostedTrees, RandomForest
from staycast.learning import boosting, learners
from staycast.learning.learners import TrainingSet
from staycast.operators.metrics import compute_confusion_matrix
from staycast.operators.oversampling import with_class_weights
from staycast.operators.splits import stratified_folds
from staycast.sources.workspace import materialize
from tests.builders import get_executed_plan, make_matrix_table


@pytest.fixture(scope="module")
def folded(spark):
    """Continuous, count, binary and constant features, with more rows than the binning sample."""
    rng, num_rows = np.random.default_rng(11), 16_000
    columns = [
        rng.normal(size=(num_rows, 2)),
        rng.poisson(2, num_rows),
        rng.random(num_rows) < 0.3,
    ]
    features = np.column_stack([*columns, np.ones(num_rows)])
    risk = features @ [1, -0.5, 0.4, 1, -2] + rng.logistic(size=num_rows)
    return stratified_folds(materialize(make_matrix_table(spark, features, risk > 0)))


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def probabilities(classifier, df):
    return classifier.score(df).toArrow().sort_by("row_id")["probability"].to_numpy()


def assert_same_model(actual, expected, df):
    assert actual.learner == expected.learner
    assert probabilities(actual, df) == pytest.approx(
        probabilities(expected, df), abs=1e-8
    )
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-8)


def test_jointly_boosted_models_match_mllib(folded):
    shallow_learner = BoostedTrees(22, 1, 0.1)
    deep_learner = BoostedTrees(2, 4, 0.3)
    training_set = TrainingSet.of(folded, shallow_learner)
    fitted = training_set.boost_together([shallow_learner, deep_learner], [1, None])
    for learner, fold in ((shallow_learner, 1), (deep_learner, None)):
        expected = training_set.without_fold(fold).fit(learner)
        assert_same_model(fitted.classifier(learner, fold), expected, folded)
        truncated = expected.first_trees(1)
        scores = fitted.probabilities([learner, truncated.learner], fold)
        actual = np.array(
            [row[1] for row in sorted(folded.select("row_id", scores).collect())]
        )
        for column, model in zip(actual.T, (expected, truncated), strict=True):
            assert column == pytest.approx(probabilities(model, folded), abs=1e-8)


def test_joint_boosting_handles_data_with_no_valid_split(spark):
    learner = BoostedTrees(2, 2)
    df = make_matrix_table(spark, [[0.0], [0.0], [0.0]], [0, 0, 1])
    training_set = TrainingSet.of(df, learner)
    joint_model = training_set.boost_together([learner], [None]).classifier(learner)
    assert_same_model(joint_model, training_set.fit(learner), df)


def test_packed_forest_approximates_mllib_and_supports_deep_trees(folded):
    learner = RandomForest(trees=25, max_depth=6)
    training_set = TrainingSet.of(folded, learner)
    packed = training_set.fit_packed(learner)
    expected = training_set.fit(learner)
    assert (
        np.abs(probabilities(packed, folded) - probabilities(expected, folded)).mean()
        < 0.06
    )
    assert packed.importances() == pytest.approx(expected.importances(), abs=0.1)
    deep_model = training_set.fit_packed(
        RandomForest(trees=2, max_depth=20)
    ).first_trees(1)
    (tree,) = deep_model.ensemble.trees
    assert len(tree.left) > 2**11


def forbid_separate_fits(monkeypatch):
    for estimator in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(
            estimator, "fit", lambda *_: pytest.fail("MLlib was asked to fit.")
        )


def test_large_input_uses_block_boosting_and_matches_mllib(folded, monkeypatch):
    learner = BoostedTrees(trees=3)
    df = folded.drop("fold")
    expected = learners.fit(df, learner)
    forbid_separate_fits(monkeypatch)
    monkeypatch.setattr(learners, "_BLOCK_BOOSTING_ROWS", 10_000)
    single_task_model = learners.fit(df, learner)
    assert_same_model(single_task_model, expected, df)
    train_df = TrainingSet.of(df, learner).rows
    losses = [
        m.ensemble.evaluateEachIteration(train_df)
        for m in (single_task_model, expected)
    ]
    assert list(losses[0]) == pytest.approx(list(losses[1]))
    monkeypatch.setattr(boosting, "_TASK_START", 1000)
    monkeypatch.setattr(boosting, "_DIRECT_TASKS", 1)
    multi_task_model = learners.fit(df, learner)
    assert np.array_equal(
        probabilities(multi_task_model, df), probabilities(single_task_model, df)
    )


def test_block_boosting_honours_class_weights(folded, monkeypatch):
    weighted_df = with_class_weights(
        folded.filter("churned = 0 OR fold = 0").drop("fold")
    )
    expected = learners.fit(weighted_df, BoostedTrees(trees=3))
    forbid_separate_fits(monkeypatch)
    monkeypatch.setattr(learners, "_BLOCK_BOOSTING_ROWS", 1000)
    assert_same_model(
        learners.fit(weighted_df, expected.learner), expected, weighted_df
    )


def test_workers_exclude_library_objects_from_gc_between_tree_levels(spark):
    def check_gc_tracking(blocks):
        list(boosting._compute_partition_histograms({}, True, 1.0, blocks))
        yield any(obj is boosting.boost for obj in gc.get_objects())

    assert spark.sparkContext.parallelize([], 1).mapPartitions(
        check_gc_tracking
    ).collect() == [False]


@pytest.mark.parametrize(
    "partitions, parts, shuffled", [(12, 4, 0), (5, 3, 0), (2, 4, 1)]
)
def test_boosting_shuffles_only_input_with_too_few_partitions(
    spark, partitions, parts, shuffled
):
    partitioned_df = boosting._deal(spark.range(120, numPartitions=partitions), 4)
    assert sorted(row.id for row in partitioned_df.collect()) == list(range(120))
    assert partitioned_df.rdd.getNumPartitions() == parts
    assert ("Exchange" in get_executed_plan(partitioned_df)) == shuffled
