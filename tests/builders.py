"""Builders for small test tables. All customers, tickets and requests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from staycast.sources.tables import REQUESTS_SCHEMA, TICKETS_SCHEMA, create_small_table

CUSTOMERS_SCHEMA = (
    "row_id bigint, customerid bigint, customer_location_postcode string, contract_type string, "
    "recent_plan_change string, has_bundled_services boolean, monthly_charge double, "
    "churned boolean"
)


def make_customer(
    row_id,
    customer_id,
    contract_type="Monthly",
    plan_change="Same",
    bundled=True,
    charge=10.0,
    *,
    postcode="0800",
    churned=False,
):
    return (
        row_id,
        customer_id,
        postcode,
        contract_type,
        plan_change,
        bundled,
        charge,
        churned,
    )


def make_ticket(
    ticket_id,
    customer_id,
    created="2025-08-01",
    category="Billing",
    hours=1.0,
    *,
    reopened=None,
    loaded="2025-08-02",
):
    created, loaded = (
        text and datetime.fromisoformat(text) for text in (created, loaded)
    )
    return (ticket_id, customer_id, created, category, hours, reopened, "note", loaded)


def make_request(request_id, payload, received_at="2025-08-26", caller="desk"):
    raw_payload = json.dumps(payload) if isinstance(payload, dict | list) else payload
    return (request_id, datetime.fromisoformat(received_at), caller, raw_payload)


def make_customer_record(**overrides):
    return {
        "CustomerID": 7,
        "Contract_Type": "OneYear",
        "Recent_Plan_Change": "Upgrade",
        "Has_Bundled_Services": False,
        "Tenure_Months": 3,
        "Monthly_Charge": 80.5,
        **overrides,
    }


def make_ticket_record(**overrides):
    return {
        "TicketID": 1,
        "CustomerID": 7,
        "Date_Created": "2025-08-01",
        "Ticket_Category": "Billing",
        "Resolution_Time_Hours": 60.25,
        "Was_Reopened": True,
        **overrides,
    }


def make_customers_table(spark, *rows):
    return create_small_table(spark, rows, CUSTOMERS_SCHEMA)


def make_tickets_table(spark, *rows):
    return create_small_table(spark, rows, TICKETS_SCHEMA)


def make_requests_table(spark, *rows):
    return create_small_table(spark, rows, REQUESTS_SCHEMA)


def make_matrix_table(spark, vectors, labels=None, row_ids=None):
    labels = [1] * len(vectors) if labels is None else labels
    row_ids = range(len(vectors)) if row_ids is None else row_ids
    rows = [
        (int(row_id), [float(value) for value in vector], int(label))
        for row_id, vector, label in zip(row_ids, vectors, labels, strict=True)
    ]
    return create_small_table(
        spark, rows, "row_id bigint, features array<double>, churned int"
    )


def collect_by_key(df, key):
    """Collect a DataFrame into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
