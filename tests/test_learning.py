from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from staycast import BoostedTrees, ChurnModel, ModelNotFoundError, RandomForest
from staycast.learning import experiments
from staycast.learning.learners import fit
from staycast.learning.training import Holdout, retrain_with_outcomes
from staycast.operators.splits import stratified_folds
from staycast.plans.inputs import read_labelled_tables, read_scoring_tables
from staycast.sources.tables import read_table
from staycast.sources.versions import VersionedFolder
from tests import brute_force
from tests.builders import collect_by_key, make_matrix_table
from tests.comparison import assert_same_frames, run_sql

SMALL_GBT = BoostedTrees(trees=3, max_depth=2, learning_rate=0.5)


@pytest.fixture(scope="module")
def rule_holdout(spark):
    """Return a holdout split with six random features; only the third determines the label."""
    vectors = np.random.default_rng(5).integers(0, 10, size=(400, 6))
    return Holdout.of(make_matrix_table(spark, vectors, vectors[:, 2] >= 8))


def test_both_model_types_exceed_auc_threshold_on_test_set(holdout, model):
    for classifier in (model.classifier, fit(holdout.train, RandomForest(trees=30))):
        rows = classifier.score(holdout.test).collect()
        assert brute_force.scored_auc(rows) > 0.78
        assert all(row.prediction == (row.probability > 0.5) for row in rows)
        assert sum(classifier.importances()) == pytest.approx(1)


def test_truncated_gbt_matches_model_trained_with_fewer_trees(holdout, model):
    smaller = fit(holdout.train, replace(model.classifier.learner, trees=2))
    assert_same_frames(
        model.classifier.first_trees(2).score(holdout.test), smaller.score(holdout.test)
    )


def test_forest_is_independent_of_input_order(holdout):
    first, second = (
        fit(train_df, RandomForest(trees=4, max_depth=4)).first_trees(3)
        for train_df in (holdout.train, holdout.train.repartition(5))
    )
    assert first.ensemble._java_obj.getNumTrees() == 3
    assert_same_frames(first.score(holdout.test), second.score(holdout.test))


def test_truncated_forest_matches_model_trained_with_fewer_trees(holdout):
    larger, smaller = (
        fit(holdout.train, RandomForest(num_trees, max_depth=3))
        for num_trees in (60, 50)
    )
    assert_same_frames(
        larger.first_trees(50).score(holdout.test), smaller.score(holdout.test)
    )
    splits = [tree.toDebugString.split("\n", 1)[1] for tree in larger.ensemble.trees]
    assert len(splits) == 60 and splits[:25] != splits[25:50]


def test_forest_probability_is_weighted_mean_of_subforests(holdout):
    forest = RandomForest(trees=26, max_depth=3)
    forest_probs, first_probs, last_probs = (
        np.array(sorted(scored_df.select("row_id", "probability").collect()))[:, 1]
        for learner in (forest, *forest.groves())
        for scored_df in [fit(holdout.train, learner).score(holdout.test)]
    )
    assert forest_probs == pytest.approx((25 * first_probs + last_probs) / 26)


def test_fit_handles_single_class_and_rejects_empty_input(spark):
    single_class_df = make_matrix_table(spark, [[1.0], [2.0]], [0, 0])
    assert (
        fit(single_class_df, RandomForest(2, 2))
        .score(single_class_df)
        .first()
        .probability
        == 0
    )
    with pytest.raises(ValueError, match="no usable rows"):
        fit(make_matrix_table(spark, []), SMALL_GBT)


def test_model_versions_round_trip_through_save_and_load(
    spark, small_dir, model, holdout, tmp_path
):
    forest = replace(
        model, classifier=fit(holdout.train, RandomForest(trees=28, max_depth=3))
    )
    batch = read_scoring_tables(spark, small_dir)
    for expected_version, original in enumerate((model, forest), start=1):
        assert original.save(spark, str(tmp_path)).version == expected_version
    for original, version in ((model, 1), (forest, None)):
        restored = ChurnModel.load(spark, str(tmp_path), version)
        assert (restored.schema, restored.parameters) == (
            original.schema,
            original.parameters,
        )
        assert_same_frames(restored.score(*batch), original.score(*batch))


def test_load_raises_for_missing_or_incomplete_model(spark, model, tmp_path):
    with pytest.raises(ModelNotFoundError, match="no trained model"):
        ChurnModel.load(spark, str(tmp_path))
    with VersionedFolder(spark, str(tmp_path)).commit() as version:
        model.schema.save(spark, version.path)
    with pytest.raises(ModelNotFoundError, match="incomplete"):
        ChurnModel.load(spark, str(tmp_path))


def test_out_of_fold_scores_cannot_predict_random_labels(spark):
    rng = np.random.default_rng(7)
    matrix = make_matrix_table(spark, rng.normal(size=(600, 12)), rng.random(600) < 0.2)
    rows = collect_by_key(
        experiments.out_of_fold_scores(matrix, RandomForest(10, 10)), "row_id"
    )
    assert sorted(rows) == list(range(600))
    assert brute_force.scored_auc(rows.values()) < 0.62


def test_model_comparison_counts_are_consistent(holdout):
    learners = [SMALL_GBT, RandomForest(trees=5, max_depth=4)]
    rows = collect_by_key(
        experiments.compare_model_types(holdout, learners), "model_type"
    )
    boosted, forest = rows["boosted"], rows["forest"]
    assert (
        boosted.tp - boosted.fp - boosted.only_right
        == forest.tp - forest.fp - forest.only_right
    )
    assert boosted.positives + boosted.negatives == holdout.test.count()
    assert (boosted.is_best, forest.is_best) == (
        boosted.f1 >= forest.f1,
        boosted.f1 < forest.f1,
    )


def test_rebalancing_improves_recall(holdout):
    rows = collect_by_key(
        experiments.compare_rebalancing(holdout, SMALL_GBT), "strategy"
    )
    assert (
        rows["none"].fitted_rows == rows["weights"].fitted_rows == holdout.train.count()
    )
    assert rows["smote"].fitted_rows == 2 * holdout.train.filter("churned = 0").count()
    assert min(rows["weights"].tp, rows["smote"].tp) > rows["none"].tp


def test_boosting_curve_reports_log_loss_per_iteration(holdout, model):
    curve = collect_by_key(
        experiments.boosting_curve(holdout, model.classifier.learner), "trees"
    )
    assert sorted(curve) == list(range(1, 9))
    for num_trees in (1, 8):
        rows = model.classifier.first_trees(num_trees).score(holdout.test).collect()
        true_class_probs = [
            row.probability if row.churned else 1 - row.probability for row in rows
        ]
        assert curve[num_trees].test_log_loss == pytest.approx(
            -np.log(true_class_probs).mean()
        )
    best = min(curve.values(), key=lambda row: row.test_log_loss)
    assert [row for row in curve.values() if row.is_best] == [best]


def test_feature_elimination_keeps_informative_feature(rule_holdout, model):
    empty_levels = dict.fromkeys(model.schema.levels, ())
    schema = replace(model.schema, attributes=("a", "b"), levels=empty_levels)
    steps = sorted(
        experiments.eliminate_features(
            rule_holdout, schema, SMALL_GBT, stop_at=3
        ).collect()
    )
    assert [step.feature_count for step in steps] == [6, 3]
    assert set(steps[1].feature_names) == set(steps[0].feature_names[:3])
    assert {(step.feature_names[0], step.roc_auc) for step in steps} == {
        ("total_tickets", 1)
    }


def test_retraining_adds_newly_labelled_customers_and_their_levels(
    spark, medium_dir, labelled
):
    retrained, scored_df = retrain_with_outcomes(
        read_labelled_tables(spark, medium_dir),
        read_scoring_tables(spark, medium_dir),
        read_table(spark, medium_dir, "churn_outcomes"),
        SMALL_GBT,
    )
    assert {*labelled.schema.names, "count_Roaming"} <= set(retrained.schema.names)
    _, new_labels = run_sql(
        "SELECT row_id, max(churned)::INT FROM crm_new JOIN churn_outcomes USING (customerid) "
        "WHERE has_bundled_services NOTNULL AND churned NOTNULL GROUP BY row_id",
        medium_dir,
    )
    labels_by_source = {
        "crm": labelled.matrix.drop("features").collect(),
        "crm_new": new_labels,
    }
    for source, expected in labels_by_source.items():
        source_df = scored_df.filter(F.col("source") == source).select(
            "row_id", "churned"
        )
        assert sorted(source_df.collect()) == sorted(expected)
    assert brute_force.scored_auc(scored_df.filter("subset = 'test'").collect()) > 0.75


def test_learning_curve_trains_on_nested_samples_and_uses_full_test_set(holdout):
    curve = sorted(
        experiments.learning_curve(holdout, SMALL_GBT, shares=(0.03, 1)).collect()
    )
    assert [row.share for row in curve] == [0.03, 1]
    assert curve[1].fitted_rows == holdout.train.count()
    assert curve[0].fitted_rows == pytest.approx(0.03 * curve[1].fitted_rows, rel=0.4)
    assert {row.positives + row.negatives for row in curve} == {holdout.test.count()}
    full_data_auc = brute_force.scored_auc(
        fit(holdout.train, SMALL_GBT).score(holdout.test).collect()
    )
    assert curve[0].roc_auc < curve[1].roc_auc == pytest.approx(full_data_auc)


def test_deep_forest_node_count_is_comparable_to_mllib(spark):
    rng = np.random.default_rng(8)
    noise_df = make_matrix_table(
        spark, rng.normal(size=(20_000, 4)), rng.random(20_000) < 0.5
    )
    mllib_model = RandomForestClassifier(
        numTrees=2, maxDepth=20, labelCol="churned", seed=1
    ).fit(noise_df.withColumn("features", array_to_vector("features")))
    full_node_count, sampled_node_count = (
        fit(
            noise_df, RandomForest(trees=2, max_depth=20, **params)
        ).ensemble.totalNumNodes
        for params in ({}, {"max_rows": 1000})
    )
    assert full_node_count == pytest.approx(mllib_model.totalNumNodes, rel=0.25)
    assert sampled_node_count < 2 * 1000 < full_node_count
