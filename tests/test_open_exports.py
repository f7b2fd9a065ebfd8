"""Test exports with varying schemas, from ingestion to serving. All records are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from staycast import BoostedTrees, FeatureSchema, train_untuned
from staycast.functions.parsing import ANY_DATE, parse_text
from staycast.jobs.features import build_features_from_flexible_exports
from staycast.jobs.ingest import ingest_flexible_exports
from staycast.jobs.requests import (
    decode_requests_for_schema,
    request_features,
    compare_batch_and_serving_scores,
)
from staycast.operators.tickets import cast_ticket_columns
from staycast.sources.tables import create_small_table
from tests import builders

FILES = {
    "crm/a.csv": "CustomerID,Contract_Type,Recent_Plan_Change,Has_Bundled_Services,"
    "Is_Senior,Churned\n"
    "C-1,Monthly,None,TRUE,true,1\n007,OneYear,,False,0,0\nC-3,Flexi,,1,,0\nC-4,Flexi,,1,maybe,0\n",
    "crm/b.csv": '\N{BOM}Churned,"Is_Senior",CustomerID,Has_Bundled_Services,Contract_Type,'
    "Recent_Plan_Change\r\n\r\n0,false,7,1,Monthly\r\n",
    "tickets/a.csv": "Notes,TicketID,CustomerID,Date_Created,Ticket_Category,Resolution_Time_Hours,"
    'Was_Reopened\n"two\nlines",T-1,C-1,05/27/2025 08:30,Billing,1.5e1,True\n'
    ",T-2,C-1,2025-05-26T23:59:59.999999,Outage,5,0\n,T-3,007,last week,Roaming,1,0\n",
}


@pytest.fixture(scope="module")
def locations(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for name, content in FILES.items():
        (export_dir / name).parent.mkdir(exist_ok=True)
        (export_dir / name).write_bytes(content.encode())
    return f"{export_dir}/crm", f"{export_dir}/tickets"


def test_feature_columns_are_resolved_from_each_file_header(spark, locations, tmp_path):
    features_df, schema = build_features_from_flexible_exports(
        spark, *locations, str(tmp_path)
    )
    assert schema.names[:2] == ["has_bundled_services", "is_senior"]
    assert schema.names[6:] == [
        "count_Billing",
        "count_Outage",
        "contract_type_OneYear",
    ]
    assert [row[1:] for row in sorted(features_df.collect())] == [
        (1, "C-1", [1, 1, 2, 10, 1, 1, 1, 1, 0], datetime(2025, 5, 27, 8, 30), 1),
        (2, "007", [0, 0, 0, 0, 0, 0, 0, 0, 1], None, 0),
        (1, "7", [1, 0, 0, 0, 0, 0, 0, 0, 0], None, 0),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/input/*/quarantine")
    assert sorted(
        rejected_df.select("record_no", "reason", "field_name").collect()
    ) == [
        (3, "bad_value", "Date_Created"),
        (3, "null_value", "Is_Senior"),
        (4, "bad_value", "Is_Senior"),
    ]


def test_error_names_missing_column(spark, locations, tmp_path):
    with pytest.raises(
        ValueError, match="ticket export lacks required columns: TicketID"
    ):
        ingest_flexible_exports(spark, locations[0], locations[0], str(tmp_path))


def test_serving_accepts_same_input_formats_as_training(spark, locations, tmp_path):
    customers_df, tickets_df = ingest_flexible_exports(
        spark, *locations, f"{tmp_path}/input"
    )
    train_untuned(customers_df, tickets_df, BoostedTrees(2, 2)).save(
        spark, f"{tmp_path}/model"
    )
    overrides = {
        "CustomerID": "C-1",
        "Contract_Type": "Monthly",
        "Has_Bundled_Services": True,
    }
    ticket_columns = {
        "TicketID": ["T-1", 2],
        "CustomerID": ["C-1"] * 2,
        "Date_Created": ["05/27/2025 08:30", "2025-05-26T23:59:59.999999"],
        "Ticket_Category": ["Billing", "Outage"],
        "Resolution_Time_Hours": [15, 5],
        "Was_Reopened": [True, 0],
    }
    body = {
        "crm": [builders.make_customer_record(**overrides, Is_Senior=True)],
        "tickets": ticket_columns,
    }
    requests_df = create_small_table(
        spark, [("C-1", json.dumps(body))], "key string, payload string"
    )
    customers_df = customers_df.withColumn("key", F.col("customerid"))
    comparison_df = compare_batch_and_serving_scores(
        f"{tmp_path}/model", customers_df, tickets_df, requests_df, ["key"]
    )
    row = builders.collect_by_key(comparison_df, "key")["C-1"]
    assert (row.error, row.request_features) == (None, row.features)
    assert row.request_probability == row.batch_probability > 0.5


def test_requests_use_flags_and_date_format_from_typed_tables(spark):
    customers_df = builders.make_customers_table(spark, builders.make_customer(1, 7))
    tickets_df = builders.make_tickets_table(spark, builders.make_ticket(1, 7))
    tickets_df = cast_ticket_columns(
        tickets_df.withColumn("date_created", F.lit("27.05.2025")), "dd.MM.yyyy"
    )
    schema = FeatureSchema.learn(
        customers_df.withColumn("Is_Senior", F.lit(False)), tickets_df
    )
    bodies = [
        {
            "crm": [builders.make_customer_record(Is_Senior=True)],
            "tickets": [builders.make_ticket_record(Date_Created=date_str)],
        }
        for date_str in ("27.05.2025", "26.05.2025", "2025-05-27", "last week")
    ]
    requests_df = builders.make_requests_table(
        spark, *[builders.make_request(*pair) for pair in enumerate(bodies)]
    )
    rows = sorted(
        request_features(
            decode_requests_for_schema(requests_df, schema), schema
        ).collect()
    )
    assert [row.error for row in rows] == [None, None, None, "bad_value"]
    assert [(row.features[2], row.features[6]) for row in rows[:3]] == [
        (1, 1),
        (1, 0),
        (1, 1),
    ]


def test_alternative_date_formats_are_parsed_strictly(spark):
    cases = {
        " 2025/05/27 ": datetime(2025, 5, 27),
        "02/29/2024T08:30": datetime(2024, 2, 29, 8, 30),
        "2025-05-27 08:30:00.25": datetime(2025, 5, 27, 8, 30, 0, 250_000),
        **dict.fromkeys(
            ["27/05/2025", "2025/05-27", "2025-05-27 08", "2025-05-27 08:30.5"]
        ),
        **dict.fromkeys(
            ["2025-05-27 08:30:00.1234567", "05/27/0000", "2025-05-27 24:00"]
        ),
    }
    input_df = create_small_table(spark, zip(cases), "text string")
    assert (
        dict(input_df.selectExpr("text", parse_text("text", ANY_DATE)).collect())
        == cases
    )
