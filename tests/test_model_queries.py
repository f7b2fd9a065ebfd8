"""Compare the built-in queries that fit models with plain Python on the edge-case tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from staycast.plans import experiments, features, requests, sampling, scoring
from staycast.sources.tables import read_table
from tests import brute_force
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def scores(spark, odd_dir):
    return collect_by_key(scoring.batch_score(spark, odd_dir), "row_id")


@pytest.fixture(scope="module")
def customers(spark, odd_dir):
    return collect_by_key(read_table(spark, odd_dir, "crm_new"), "row_id")


def group_scores_by(scores, customers, column):
    groups = defaultdict(list)
    for row in scores:
        groups[customers[row.row_id][column]].append(row)
    return groups


def test_scores_all_rows_with_non_null_bundle_flag(scores, customers):
    expected_ids = {
        key for key, row in customers.items() if row.has_bundled_services is not None
    }
    assert scores.keys() == expected_ids
    assert all(0 < row.probability < 1 for row in scores.values())
    assert {(row.prediction, row.probability > 0.5) for row in scores.values()} == {
        (0, 0),
        (1, 1),
    }


def test_top_risk_customers_uses_first_row_per_customer(
    spark, odd_dir, scores, customers
):
    first_rows = {row.customerid: row for row in sorted(scores.values(), reverse=True)}
    del first_rows[None]
    expected = [
        (contract, rank, row.row_id, row.customerid, row.probability)
        for contract, rows in group_scores_by(
            first_rows.values(), customers, "contract_type"
        ).items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r.probability, r.row_id))[:100], 1
        )
    ]
    assert_same_rows(scoring.top_risk_customers(spark, odd_dir).collect(), expected)


def test_expected_churn_by_postcode_ignores_non_finite_charges(
    spark, odd_dir, scores, customers
):
    expected = []
    for postcode, rows in group_scores_by(
        scores.values(), customers, "customer_location_postcode"
    ).items():
        probabilities = np.array([row.probability for row in rows])
        charges = np.array(
            [customers[row.row_id].monthly_charge for row in rows], dtype=float
        )
        charges[~np.isfinite(charges)] = 0
        sums = (
            (probabilities > 0.5).sum(),
            probabilities.sum(),
            charges.sum(),
            probabilities @ charges,
        )
        expected.append((postcode, len(rows), *sums))
    assert_same_rows(
        scoring.expected_churn_by_postcode(spark, odd_dir).collect(), expected
    )


def test_duplicate_outcomes_do_not_fan_out_backtest_rows(
    spark, odd_dir, scores, customers
):
    outcomes_df = (
        read_table(spark, odd_dir, "churn_outcomes")
        .select("customerid", "churned")
        .dropna()
    )
    outcomes = dict(sorted(outcomes_df.collect()))
    report = collect_by_key(scoring.outcome_backtest(spark, odd_dir), "contract_type")
    groups = group_scores_by(scores.values(), customers, "contract_type")
    assert report.keys() == groups.keys()
    for contract, rows in groups.items():
        matched = [
            (r.prediction, outcomes[r.customerid])
            for r in rows
            if r.customerid in outcomes
        ]
        tp, fp, fn = (matched.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
        assert report[contract][1:6] == (len(rows), len(matched), tp + fn, tp, fp)


@pytest.mark.parametrize(
    "query", [scoring.score_table_upsert, experiments.prediction_reasons]
)
def test_other_scoring_queries_match_batch_scores(spark, odd_dir, scores, query):
    assert_same_rows(
        query(spark, odd_dir).select("row_id", "probability").collect(),
        [(row.row_id, row.probability) for row in scores.values()],
    )


def test_save_and_load_preserves_scores_for_edge_case_categories(
    spark, odd_dir, scores
):
    rows = scoring.model_save_load(spark, odd_dir).collect()
    assert len(rows) == 2 * len(scores)
    assert all(row.probability_before == row.probability_after for row in rows)


def test_each_request_gets_one_response(spark, odd_dir):
    responses = collect_by_key(requests.score_requests(spark, odd_dir), "request_id")
    errors = dict(requests.request_errors(spark, odd_dir).collect())
    customer_counts_df = (
        requests.request_decode_customers(spark, odd_dir).groupBy("request_id").count()
    )
    outcomes = {
        key: row.error or len(row.probabilities) for key, row in responses.items()
    }
    assert outcomes == {**errors, **dict(customer_counts_df.collect())}


@pytest.mark.usefixtures("large_table_plans")
def test_oversamples_retained_customers_when_minority_class(spark, odd_dir):
    matrix = features.training_matrix(spark, odd_dir).collect()
    retained = {row.row_id: np.array(row.features) for row in matrix if not row.churned}
    exact_neighbours = brute_force.find_neighbours(
        list(retained), list(retained.values()), 5
    )
    kth_distances = {row_id: distance for row_id, _, _, distance in exact_neighbours}
    synthetic = sampling.smote_oversample(spark, odd_dir).collect()
    assert len(synthetic) == len(matrix) - 2 * len(retained) > 0
    for row in synthetic:
        base = retained[row.base_row_id]
        neighbour = retained[row.neighbour_row_id]
        assert math.dist(base, neighbour) <= kth_distances[row.base_row_id] * (
            1 + 1e-12
        )
        assert (row.churned, row.features) == (
            0,
            list(base + row.gap * (neighbour - base)),
        )
