import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from staycast import FeatureSchema, Lookback, build_features
from staycast.functions.names import safe_column_names
from staycast.jobs.features import write_feature_table
from staycast.operators.feature_schema import learn_levels
from staycast.operators.features import pack_levels, validate_for_training, with_row_ids
from staycast.operators.tickets import summarise_tickets, cast_ticket_columns
from staycast.plans import features, steps
from staycast.plans.inputs import read_scoring_tables
from tests.builders import (
    collect_by_key,
    make_customer,
    make_customers_table,
    get_executed_plan,
    make_ticket,
    make_tickets_table,
)
from tests.comparison import assert_same_frames, assert_same_rows


@pytest.fixture(scope="module")
def customers(spark):
    return make_customers_table(
        spark,
        make_customer(1, 1, "Monthly", "Downgrade", True, 10.5, churned=True),
        make_customer(2, 2, "OneYear", "Upgrade", False, 20.0),
        make_customer(3, 3, "TwoYear", None, True, 30.0),
        make_customer(4, 4, "Monthly", "Same", False, math.nan, churned=True),
        make_customer(5, None, None, "Same", False, math.inf),
        make_customer(6, 1, "Monthly", "Downgrade", None, None),
    )


@pytest.fixture(scope="module")
def tickets(spark):
    return make_tickets_table(
        spark,
        make_ticket(101, 1, "2025-05-27 00:00:00", "Billing", 2.0, reopened=True),
        make_ticket(102, 1, "2025-05-26 23:59:59", "Technical", 4.0, reopened=False),
        make_ticket(103, 1, "2025-09-01", "Billing", math.nan, reopened=True),
        make_ticket(None, 2, "2025-08-01", None, 6.0),
        make_ticket(105, 3, None, "Technical", None),
        make_ticket(106, 99, "2025-08-01", "Outage"),
        make_ticket(107, None, "2025-08-01", "Billing"),
    )


@pytest.fixture(scope="module")
def schema(customers, tickets):
    return FeatureSchema.learn(customers, tickets)


def test_feature_order_includes_levels_of_unmatched_tickets(schema):
    assert schema.names == [
        "has_bundled_services",
        "monthly_charge",
        "total_tickets",
        "avg_res_time",
        "reopened_tkt_count",
        "tickets_last_90_days",
        "count_Billing",
        "count_Outage",
        "count_Technical",
        "contract_type_OneYear",
        "contract_type_TwoYear",
        "recent_plan_change_Same",
        "recent_plan_change_Upgrade",
    ]


def test_feature_values_for_edge_cases(customers, tickets, schema):
    rows = collect_by_key(build_features(customers, tickets, schema), "row_id")
    assert {row_id: row.features for row_id, row in rows.items()} == {
        1: [1, 10.5, 3, 3.0, 2, 2, 2, 0, 1, 0, 0, 0, 0],
        2: [0, 20.0, 0, 6.0, 0, 1, 0, 0, 0, 1, 0, 0, 1],
        3: [1, 30.0, 1, 0.0, 0, 0, 0, 0, 1, 0, 1, 0, 0],
        4: [0, 0.0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 1, 0],
        5: [0, 0.0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 1, 0],
        6: [0, 0.0, 3, 3.0, 2, 2, 2, 0, 1, 0, 0, 0, 0],
    }
    assert [rows[1][column] for column in schema.columns] == rows[1].features
    assert (rows[4].monthly_charge, rows[5].monthly_charge) == (None, math.inf)


def test_one_hot_encoding_is_preserved_for_single_customer_batch(
    customers, tickets, schema
):
    row = build_features(customers.filter("row_id = 2"), tickets, schema).first()
    assert (row.contract_type_oneyear, row.recent_plan_change_upgrade) == (1, 1)


def test_batch_is_aligned_to_training_schema(spark, schema):
    batch = make_customers_table(spark, make_customer(1, 1, "oneyear", "Paused", True))
    batch = batch.drop("monthly_charge", "churned").withColumn(
        "total_tickets", F.lit(50)
    )
    roaming_tickets = make_tickets_table(spark, make_ticket(1, 1, category="Roaming"))
    assert (
        build_features(batch, roaming_tickets, schema).first().features
        == [1, 0, 1, 1, 0, 1] + [0] * 7
    )


def test_lookback_is_configurable_and_ignores_session_time_zone(tickets, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    summary = collect_by_key(
        summarise_tickets(tickets, Lookback(date(2025, 5, 28), 1)), "customerid"
    )
    assert summary[1].tickets_last_1_days == 2
    assert summary[3].avg_res_time is None
    assert None not in summary


def test_date_strings_are_parsed_with_given_format(tickets):
    raw_df = tickets.withColumns(
        {"date_created": F.lit("27/05/2025"), "was_reopened": F.lit(1)}
    )
    row = cast_ticket_columns(raw_df, "dd/MM/yyyy").first()
    assert (row.date_created, row.was_reopened) == (datetime(2025, 5, 27), True)


def test_invalid_rows_are_rejected_with_first_validation_error(customers):
    valid_df, rejected_df = validate_for_training(customers)
    assert sorted(collect_by_key(valid_df, "row_id")) == [1, 2, 3]
    assert sorted(rejected_df.select("row_id", "reason", "column_name").collect()) == [
        (4, "not_finite", "monthly_charge"),
        (5, "not_finite", "monthly_charge"),
        (6, "null_value", "has_bundled_services"),
    ]


def test_feature_table_is_written_with_schema_and_quarantine(
    spark, customers, tickets, tmp_path
):
    table, schema = write_feature_table(customers, tickets, str(tmp_path))
    assert table.columns == ["row_id", "customerid", *schema.columns, "churned"]
    assert table.count() + spark.read.parquet(f"{tmp_path}/quarantine").count() == 6
    assert FeatureSchema.load(spark, str(tmp_path)) == schema


def test_handles_tables_without_levels_or_tickets(spark):
    customers = make_customers_table(spark, make_customer(1, 1, None, "Same"))
    tickets = make_tickets_table(spark)
    schema = FeatureSchema.learn(customers, tickets)
    row = pack_levels(
        build_features(customers, tickets, schema), schema, ["row_id"]
    ).first()
    assert (
        row.total_tickets,
        row.category_counts,
        row.contract_flags,
        row.plan_flags,
    ) == (
        0,
        [],
        [],
        [],
    )


def test_levels_are_verbatim_and_in_code_point_order(spark):
    levels = [
        "",
        "Add.Ons",
        "Billing",
        "Billing ",
        "billing",
        "o'`{x}\\",
        "Ａ",
        "\U0001f4de",
    ]
    tickets = make_tickets_table(
        spark, *[make_ticket(1, 1, category=level) for level in reversed(levels)]
    )
    customers = make_customers_table(spark, make_customer(1, 1))
    schema = FeatureSchema.learn(customers, tickets)
    assert list(schema.levels["ticket_category"]) == levels
    assert build_features(customers, tickets, schema).first().features[6:] == [1] * len(
        levels
    )


def test_level_column_names_are_sanitized_and_unique():
    names = [
        "count_Billing",
        "count_billing",
        "count_billing_2",
        "count_Add.Ons",
        "churned",
    ]
    assert safe_column_names(names, reserved=["churned"]) == [
        "count_billing",
        "count_billing_2",
        "count_billing_2_2",
        "count_add_ons",
        "churned_2",
    ]


def test_invalid_input_raises_descriptive_error(customers, tickets):
    with pytest.raises(
        ValueError, match="ticket table lacks required columns: was_reopened"
    ):
        FeatureSchema.learn(customers, tickets.drop("was_reopened"))
    with pytest.raises(ValueError, match="numeric or boolean.*nickname"):
        FeatureSchema.learn(customers.withColumn("nickname", F.lit("x")), tickets)
    with pytest.raises(ValueError, match="over 2 levels"):
        learn_levels((tickets, ["ticket_category"]), max_levels=2)


def test_row_ids_are_independent_of_input_order(customers):
    df = customers.drop("row_id")
    df = df.union(df)
    original_df = with_row_ids(df)
    shuffled_df = with_row_ids(df.repartition(5, "monthly_charge"))
    assert sorted(collect_by_key(original_df, "row_id")) == list(range(12))
    assert_same_rows(original_df.collect(), shuffled_df.collect())


def test_feature_plan_has_one_pruned_ticket_scan_and_no_python_udfs(labelled):
    plan = get_executed_plan(labelled.matrix)
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert "notes" not in plan and "Python" not in plan


def test_filtering_on_score_does_not_cause_plan_explosion(spark, small_dir, model):
    scores = model.score(*read_scoring_tables(spark, small_dir))
    assert all(
        row.prediction == 1 for row in scores.filter("probability > 0.5").collect()
    )


def test_step_outputs_match_feature_vectors(spark, small_dir):
    vectors = collect_by_key(features.scoring_features(spark, small_dir), "row_id")
    for row in steps.align_features(spark, small_dir).collect():
        assert [value or 0 for value in row[2:]] == vectors[row.row_id].features
    for row in steps.category_indicators(spark, small_dir).collect():
        assert sum(row[3:]) == (row.ticket_category is not None)
        assert row.count_outage == (row.ticket_category == "Outage")
    encoded_df = steps.one_hot_drop_first(spark, small_dir)
    assert "recent_plan_change_downgrade" not in encoded_df.columns
    for row in encoded_df.collect():
        assert row.contract_type_twoyear == (row.contract_type == "TwoYear")


def test_high_cardinality_counts_use_equivalent_two_stage_aggregation(tickets):
    few_levels = {"count_billing": "Billing", "count_odd": "o'`${x}\\"}
    many_levels = few_levels | {f"count_{i}": str(i) for i in range(500)}
    tickets = tickets.replace("Outage", few_levels["count_odd"])
    expected_df, wide_df = (
        summarise_tickets(tickets, categories=levels)
        for levels in (few_levels, many_levels)
    )
    assert_same_frames(wide_df.select(expected_df.columns), expected_df)
    assert get_executed_plan(wide_df).count("partial_count") < 10


def test_feature_plans_have_no_cardinality_limit(spark, customers, tmp_path):
    rows = [make_ticket(i, i % 2, category=f"c{i}") for i in range(5001)]
    customers.write.parquet(f"{tmp_path}/crm.parquet")
    make_tickets_table(spark, *rows).write.parquet(f"{tmp_path}/tickets.parquet")
    assert features.feature_schema(spark, str(tmp_path)).count() == 5001 + 10
    counts = features.category_counts(spark, str(tmp_path)).collect()
    assert len(counts) == 2 * 5001
    assert all(
        count == (int(name[7:]) % 2 == customer_id)
        for customer_id, name, count in counts
    )
