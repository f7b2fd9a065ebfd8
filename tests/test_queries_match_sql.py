"""Check each built-in query that has a SQL equivalent against that SQL run in DuckDB."""

import re

import pytest

from staycast.plans import (
    features,
    features_sql,
    history,
    history_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    requests,
    requests_sql,
    sampling,
    sampling_sql,
    steps,
    steps_sql,
)
from tests.builders import get_executed_plan
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    features.ticket_summary: features_sql.TICKET_SUMMARY_SQL,
    features.category_counts: features_sql.CATEGORY_COUNTS_SQL,
    features.feature_schema: features_sql.FEATURE_SCHEMA_SQL,
    features.customer_features: features_sql.CUSTOMER_FEATURES_SQL,
    features.training_matrix: features_sql.TRAINING_MATRIX_SQL,
    features.scoring_features: features_sql.SCORING_FEATURES_SQL,
    steps.recent_filter: steps_sql.RECENT_FILTER_SQL,
    steps.join_customers: steps_sql.JOIN_CUSTOMERS_SQL,
    sampling.class_balance: sampling_sql.CLASS_BALANCE_SQL,
    sampling.minority_knn: sampling_sql.MINORITY_KNN_SQL,
    requests.request_errors: requests_sql.REQUEST_ERRORS_SQL,
    requests.request_decode_customers: requests_sql.REQUEST_DECODE_CUSTOMERS_SQL,
    requests.request_decode_tickets: requests_sql.REQUEST_DECODE_TICKETS_SQL,
    requests.request_features: requests_sql.REQUEST_FEATURES_SQL,
    quality.input_quality_report: quality_sql.INPUT_QUALITY_REPORT_SQL,
    quality.orphan_tickets: quality_sql.ORPHAN_TICKETS_SQL,
    quality.repeated_customers: quality_sql.REPEATED_CUSTOMERS_SQL,
    quality.resent_ticket_impact: quality_sql.RESENT_TICKET_IMPACT_SQL,
    quality.schema_alignment_report: quality_sql.SCHEMA_ALIGNMENT_REPORT_SQL,
    quality.csv_rejects: quality_sql.CSV_REJECTS_SQL,
    quality.csv_schema_inference: quality_sql.CSV_SCHEMA_INFERENCE_SQL,
    profiling.feature_profile: profiling_sql.FEATURE_PROFILE_SQL,
    profiling.feature_correlation: profiling_sql.FEATURE_CORRELATION_SQL,
    profiling.feature_auc: profiling_sql.FEATURE_AUC_SQL,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT_SQL,
    profiling.churn_by_segment: profiling_sql.CHURN_BY_SEGMENT_SQL,
    profiling.churn_by_ticket_category: profiling_sql.CHURN_BY_TICKET_CATEGORY_SQL,
    profiling.tenure_survival: profiling_sql.TENURE_SURVIVAL_SQL,
    history.lookback_counts: history_sql.LOOKBACK_COUNTS_SQL,
    history.rolling_90_day_counts: history_sql.ROLLING_90_DAY_COUNTS_SQL,
    history.feature_backfill: history_sql.FEATURE_BACKFILL_SQL,
    history.ticket_summary_merge: history_sql.TICKET_SUMMARY_MERGE_SQL,
}

parametrize_queries = pytest.mark.parametrize("query", SQL_BY_QUERY)


@parametrize_queries
def test_matches_sql_on_typical_data(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)


@parametrize_queries
@pytest.mark.usefixtures("large_table_plans")
def test_matches_sql_on_edge_cases_without_cross_joins_or_broadcasts(
    spark, odd_dir, configure, query
):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], odd_dir)
    assert not re.search(
        "Cartesian|Broadcast|BatchEvalPython", get_executed_plan(result_df)
    )
