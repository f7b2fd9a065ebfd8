"""Test reports on small edge-case tables and check the error bounds of approximate reports."""

import math
from datetime import date

import numpy as np
import pytest

from staycast import FeatureSchema
from staycast.functions.timeframe import monthly_dates
from staycast.jobs.features import write_orphan_tickets
from staycast.operators import history, profiling, retention
from staycast.plans import history as history_queries
from staycast.plans import profiling as profiling_queries
from staycast.sources.tables import create_small_table
from tests import brute_force
from tests.builders import (
    collect_by_key,
    make_customer,
    make_customers_table,
    get_executed_plan,
    make_matrix_table,
    make_ticket,
    make_tickets_table,
)
from tests.comparison import assert_same_rows, run_sql

FOUR_FEATURE_SCHEMA = FeatureSchema(
    (), dict.fromkeys(["ticket_category", "contract_type", "recent_plan_change"], ())
)


@pytest.fixture(scope="module")
def scores(spark):
    return create_small_table(
        spark,
        [
            (1, 10, "Monthly", "0800", 50.0, 0, 0.2),
            (2, 10, "OneYear", "0800", math.nan, 1, 0.9),
            (3, 11, "Monthly", "", 20.0, 1, 0.8),
            (4, 12, "Monthly", "", None, 1, 0.8),
            (5, None, "Monthly", None, 10.0, 1, 1.0),
            (6, 13, None, None, 10.0, 0, 0.5),
        ],
        "row_id bigint, customerid bigint, contract_type string, "
        "customer_location_postcode string, monthly_charge double, prediction int, "
        "probability double",
    )


def test_top_risk_customers_deduplicates_and_limits_before_shuffle(scores):
    top_risk_df = retention.get_top_risk_customers(scores, count=2)
    assert_same_rows(
        top_risk_df.collect(),
        [("Monthly", 1, 3, 11, 0.8), ("Monthly", 2, 4, 12, 0.8), (None, 1, 6, 13, 0.5)],
    )
    assert get_executed_plan(top_risk_df).count(", Partial") == 2


def test_expected_churn_groups_null_and_empty_postcodes_separately(scores):
    assert_same_rows(
        retention.compute_expected_churn(scores).collect(),
        [
            ("0800", 2, 1, 1.1, 50.0, 10.0),
            ("", 2, 2, 1.6, 20.0, 16.0),
            (None, 2, 1, 1.5, 20.0, 15.0),
        ],
    )


def test_backtest_labels_customer_churned_if_any_outcome_is_true(spark, scores):
    outcomes = [(10, False), (10, True), (10, True), (11, False), (11, None)]
    outcomes += [(12, None), (None, True)]
    scored_df = retention.with_outcomes(
        scores,
        create_small_table(spark, outcomes, "customerid bigint, churned boolean"),
    )
    assert_same_rows(
        retention.backtest(scored_df).collect(),
        [
            ("Monthly", 4, 2, 1, 0, 1, 0.0, 0.5),
            ("OneYear", 1, 1, 1, 1, 0, 1.0, 0.9),
            (None, 1, 0, 0, 0, 0, 0.0, None),
        ],
    )


def test_orphan_tickets_are_written_unchanged(spark, tmp_path):
    orphans = [make_ticket(2, 99), make_ticket(2, 99), make_ticket(3, None, None)]
    customers_df = make_customers_table(
        spark, make_customer(1, 1), make_customer(2, None)
    )
    summary_df = write_orphan_tickets(
        customers_df,
        make_tickets_table(spark, make_ticket(1, 1), *orphans),
        str(tmp_path),
    )
    assert dict(summary_df.select("customerid", "ticket_rows").collect()) == {
        99: 2,
        None: 1,
    }
    assert_same_rows(spark.read.parquet(f"{tmp_path}/tickets").collect(), orphans)


def test_snapshots_only_include_tickets_created_and_loaded_before_cutoff(spark):
    tickets_df = make_tickets_table(
        spark,
        make_ticket(1, 1, "2025-01-15", hours=2.0, loaded="2025-01-16"),
        make_ticket(2, 1, "2025-01-20", hours=4.0, loaded="2025-01-25"),
        make_ticket(3, 1, "2025-02-25", hours=9.0, loaded="2025-01-01"),
        make_ticket(None, 2, None, hours=None, loaded="2025-02-24"),
    )
    january = date(2025, 1, 25)
    february = date(2025, 2, 25)
    assert_same_rows(
        history.build_summary_snapshots(
            tickets_df, [february, january], days=10
        ).collect(),
        [
            (january, 1, 1, 2.0, 0, 1),
            (february, 1, 2, 3.0, 0, 0),
            (february, 2, 0, None, 0, 0),
        ],
    )


def test_monthly_dates_handles_year_boundaries_and_short_months():
    assert monthly_dates(date(2025, 3, 31), 4) == [
        date(2024, 12, 31),
        date(2025, 1, 31),
        date(2025, 2, 28),
        date(2025, 3, 31),
    ]


def test_profile_handles_even_sized_and_single_row_classes(spark):
    matrix_df = make_matrix_table(
        spark, [[value] * 4 for value in (0, -0.0, 3, 9, 5)], [0, 0, 0, 0, 1]
    )
    rows = (
        profiling.profile_features(matrix_df, FOUR_FEATURE_SCHEMA)
        .filter("feature_no = 0")
        .collect()
    )
    assert_same_rows(
        [row[3:] for row in rows],
        [(4, 2, 3.0, 18**0.5, 0.0, 1.5, 9.0), (1, 1, 5.0, None, 5, 5, 5)],
    )


def test_correlation_handles_constant_and_extreme_scale_features(spark):
    base = np.array([1.0, 2.0, 4.0, 8.0])
    vectors = np.column_stack(
        [base * 1e-200, base * -1e200, base + 1e12, np.full(4, 0.1)]
    )
    correlation_df = profiling.compute_feature_correlation(
        make_matrix_table(spark, vectors, [0, 0, 1, 1]), FOUR_FEATURE_SCHEMA
    )
    by_feature = collect_by_key(
        correlation_df.filter("feature_a = 'total_tickets'"), "feature_b"
    )
    assert by_feature["avg_res_time"].correlation == pytest.approx(-1)
    assert by_feature["reopened_tkt_count"].correlation == pytest.approx(1)
    assert by_feature["tickets_last_90_days"].correlation is None
    assert by_feature["churned"].correlation == pytest.approx(
        np.corrcoef(base, [0, 0, 1, 1])[0, 1]
    )


def test_drift_is_zero_for_identical_or_empty_baseline(spark):
    matrix_df = make_matrix_table(spark, [[n, n % 2, 0, 0] for n in range(20)])
    empty_df = make_matrix_table(spark, [])
    self_drift = sorted(
        profiling.compute_feature_drift(
            matrix_df, matrix_df, FOUR_FEATURE_SCHEMA
        ).collect()
    )
    assert [(row.bins, row.psi) for row in self_drift] == [
        (10, 0),
        (3, 0),
        (2, 0),
        (2, 0),
    ]
    empty_baseline_drift = profiling.compute_feature_drift(
        empty_df, matrix_df, FOUR_FEATURE_SCHEMA
    ).collect()
    assert [(row.bins, row.train_mean, row.psi) for row in empty_baseline_drift] == [
        (1, None, 0)
    ] * 4


def test_feature_quantile_rank_error_is_within_tolerance(spark, medium_dir, labelled):
    sorted_features = np.sort(
        [row.features for row in labelled.matrix.collect()], axis=0
    )
    rows = profiling_queries.feature_quantiles_approx(spark, medium_dir).collect()
    assert len(rows) == 7 * sorted_features.shape[1]
    for row in rows:
        error = brute_force.rank_error(
            sorted_features[:, row.feature_no], row.estimate, row.pct / 100
        )
        assert error <= 0.001 * len(sorted_features) + 1


def test_resolution_quantile_rank_error_is_within_tolerance(spark, medium_dir):
    _, groups = run_sql(
        "SELECT date_trunc('month', date_created)::DATE, ticket_category, "
        "list_sort(list(resolution_time_hours)) FROM tickets "
        "WHERE date_created NOTNULL AND isfinite(resolution_time_hours) GROUP BY ALL",
        medium_dir,
    )
    hours = {
        (month, category): sorted_hours for month, category, sorted_hours in groups
    }
    rows = history_queries.resolution_quantiles_approx(spark, medium_dir).collect()
    assert {row[:2]: row.ticket_rows for row in rows} == {
        k: len(v) for k, v in hours.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            error = brute_force.rank_error(hours[row[:2]], estimate, quantile)
            assert error <= 0.005 * row.ticket_rows + 1


def test_active_customer_estimates_are_within_five_percent(spark, medium_dir):
    _, exact_counts = run_sql(
        "WITH t AS (SELECT customerid, date_created::DATE AS day FROM tickets "
        "WHERE customerid NOTNULL) SELECT d.day, count(*), count(DISTINCT customerid) "
        "FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day BETWEEN d.day - 90 AND d.day "
        "GROUP BY d.day",
        medium_dir,
    )
    rows = collect_by_key(
        history_queries.active_customers_approx(spark, medium_dir), "ticket_day"
    )
    assert len(rows) == len(exact_counts)
    for day, ticket_count, customer_count in exact_counts:
        assert rows[day].window_tickets == ticket_count
        assert rows[day].window_customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )
