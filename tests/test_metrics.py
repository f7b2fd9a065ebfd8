import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.operators import metrics
from staycast.operators.calibration import Calibrator, build_calibration_table
from staycast.sources.tables import create_small_table
from tests import brute_force
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows


def make_predictions_df(spark, labels, scores):
    rows = [
        (n, int(label), float(score))
        for n, (label, score) in enumerate(zip(labels, scores))
    ]
    return create_small_table(
        spark, rows, "row_id bigint, churned int, probability double"
    )


@pytest.fixture(scope="module")
def sample():
    """Return labels and scores covering threshold boundaries, 0 and 1, with a third tied."""
    rng = np.random.default_rng(3)
    thresholds = rng.integers(1, 1000, 120) / 1000
    scores = np.concatenate(
        [
            thresholds,
            np.nextafter(thresholds, 1),
            np.nextafter(thresholds, 0),
            [0, 0, 1, 1],
            [0.5] * 180,
        ]
    )
    labels = (rng.random(len(scores)) < 0.1 + 0.7 * scores).astype(int)
    labels[360:364] = [0, 1, 0, 1]
    return labels, scores


@pytest.fixture
def scored(spark, sample, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return make_predictions_df(spark, *sample)


def test_classification_report_matches_known_confusion_matrix(spark):
    predictions_df = make_predictions_df(
        spark, [1] * 4 + [0] * 6, [0.9, 0.8, 0.5, 0.1, 0.7] + [0.2] * 5
    )
    assert_same_rows(
        metrics.classification_report(predictions_df).collect(),
        [
            ("0", 5 / 7, 5 / 6, 10 / 13, 6, 0.7),
            ("1", 2 / 3, 1 / 2, 4 / 7, 4, 0.7),
            ("macro avg", 29 / 42, 2 / 3, 61 / 91, 10, 0.7),
            ("weighted avg", 73 / 105, 0.7, 314 / 455, 10, 0.7),
        ],
    )


def test_reports_handle_empty_input(spark):
    empty_df = make_predictions_df(spark, [], [])
    assert [row[1:] for row in metrics.classification_report(empty_df).collect()] == [
        (0,) * 5
    ] * 4
    assert metrics.compute_ranking_metrics(empty_df).collect() == [
        (0, 0, None, None, None, 0)
    ]
    assert metrics.sweep_thresholds(empty_df).filter("is_best").first().permille == 0
    assert metrics.compute_segment_f1(empty_df, ["row_id"]).collect() == [
        ("all", None, 0, 0, 0, 0, 0)
    ]
    assert metrics.compute_gains_deciles(empty_df).collect() == []
    assert Calibrator.fit(empty_df).apply(empty_df).collect() == []


def test_reports_handle_single_class(spark):
    retained_df = make_predictions_df(spark, [0, 0, 0], [0.2, 0.6, 0.6])
    assert metrics.compute_ranking_metrics(retained_df).first()[:5] == (
        0,
        3,
        None,
        None,
        None,
    )
    deciles_df = metrics.compute_gains_deciles(retained_df).select(
        "decile", "lift", "cumulative_gain"
    )
    assert sorted(deciles_df.collect()) == [
        (1, None, None),
        (4, None, None),
        (7, None, None),
    ]


def test_ranking_metrics_match_brute_force(scored, sample):
    labels, scores = sample
    labels_by_threshold = [labels[scores >= score] for score in scores]
    positives = labels.sum()
    negatives = (1 - labels).sum()
    actual = metrics.compute_ranking_metrics(scored).first()
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
    assert actual.average_precision == pytest.approx(
        np.mean(
            [above.mean() for above, label in zip(labels_by_threshold, labels) if label]
        )
    )
    assert actual.ks == pytest.approx(
        max(
            abs(above.sum() / positives - (1 - above).sum() / negatives)
            for above in labels_by_threshold
        )
    )


def test_threshold_sweep_matches_brute_force(scored, sample):
    labels, scores = sample
    sweep = collect_by_key(metrics.sweep_thresholds(scored), "permille")
    assert sorted(sweep) == list(range(1001))
    for permille, row in sweep.items():
        above = labels[scores > permille / 1000]
        below = labels[scores <= permille / 1000]
        assert row[1:5] == (
            above.sum(),
            (1 - above).sum(),
            below.sum(),
            (1 - below).sum(),
        )
    best = max(sweep.values(), key=lambda row: (row.f1, -row.permille))
    assert [row for row in sweep.values() if row.is_best] == [best]


def test_gains_deciles_match_brute_force(scored, sample):
    labels, scores = sample
    order = np.argsort(-scores, kind="stable")
    deciles = 1 + 10 * np.arange(len(order)) // len(order)
    expected = [
        (
            decile,
            len(indices := order[deciles == decile]),
            labels[indices].sum(),
            scores[indices].min(),
            labels[indices].mean() / labels.mean(),
            labels[order[deciles <= decile]].sum() / labels.sum(),
        )
        for decile in range(1, 11)
    ]
    assert_same_rows(metrics.compute_gains_deciles(scored).collect(), expected)


def test_segment_counts_sum_to_overall_counts(scored):
    region = F.when(F.col("row_id") % 3 > 0, F.col("row_id") % 3)
    rows = metrics.compute_segment_f1(
        scored.withColumn("region", region), ["region"]
    ).collect()
    (overall,) = [row for row in rows if row.dimension == "all"]
    segments = [row for row in rows if row.dimension == "region"]
    assert {row.segment for row in segments} == {None, "1", "2"}
    assert tuple(np.sum([row[2:6] for row in segments], axis=0)) == overall[2:6]
    assert overall[2:] == metrics.compute_confusion_matrix(scored).first()


def test_calibration_table_matches_brute_force(scored, sample):
    labels, scores = sample
    bins = np.minimum(np.floor(scores * 10), 9)
    log_losses = -np.log(np.maximum(np.where(labels == 1, scores, 1 - scores), 1e-15))
    measures = (scores, labels, (scores - labels) ** 2, log_losses)
    expected = [
        (
            bin_id,
            (bins == bin_id).sum(),
            *[values[bins == bin_id].mean() for values in measures],
        )
        for bin_id in range(10)
    ]
    assert_same_rows(build_calibration_table(scored).collect(), expected)


def test_reloaded_calibrator_matches_isotonic_regression(scored, sample, tmp_path):
    Calibrator.fit(scored).save(f"{tmp_path}/calibrator")
    expected = brute_force.isotonic(*sample)
    for row in Calibrator.load(f"{tmp_path}/calibrator").apply(scored).collect():
        assert row.calibrated == pytest.approx(expected[row.probability])
