"""Test request decoding and scoring. Payloads are synthetic and many are deliberately malformed."""

import json
import random
import re
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from staycast.jobs.requests import (
    score_request_log,
    compare_models_on_requests,
    decode_requests_for_schema,
    build_responses,
)
from staycast.sources.requests import (
    decode_requests,
    get_measure_keys,
    explode_request_rows,
)
from staycast.sources.tables import read_table, create_small_table
from tests import brute_force
from tests.builders import (
    collect_by_key,
    make_customer_record,
    get_executed_plan,
    make_request,
    make_requests_table,
    make_ticket,
    make_ticket_record,
    make_tickets_table,
)


def payload(crm=None, tickets=None):
    return {
        "crm": [make_customer_record()] if crm is None else crm,
        "tickets": [make_ticket_record()] if tickets is None else tickets,
    }


def to_columnar(records):
    return {key: [record[key] for record in records] for key in records[0]}


def drop_key(record, key):
    return {name: value for name, value in record.items() if name != key}


VALID_PAYLOAD = json.dumps(payload())

CASES = {
    None: [
        VALID_PAYLOAD,
        f"\n {VALID_PAYLOAD}\t",
        payload(tickets=[]),
        payload(tickets={}),
        payload(tickets={"TicketID": []}),
        payload(
            to_columnar([make_customer_record()]),
            to_columnar([make_ticket_record()] * 2),
        ),
        payload(
            [
                make_customer_record(
                    CustomerID=None, Contract_Type=None, Has_Bundled_Services=1
                )
            ]
        ),
        payload(
            [make_customer_record(), drop_key(make_customer_record(), "Contract_Type")]
        ),
        payload(
            [make_customer_record(Churned="?", Extra={"deep": [1]}, monthly_charge="x")]
        ),
        payload([make_customer_record(CustomerID=-(2**63), Monthly_Charge=10**40)]),
        payload(tickets=[dict.fromkeys(make_ticket_record()), {}]),
        VALID_PAYLOAD.replace('"CustomerID": 7', '"CustomerID": "x", "CustomerID": 7'),
        VALID_PAYLOAD.replace('{"crm"', '{"crm": 5, "crm"'),
    ],
    "bad_json": [
        None,
        "",
        "null",
        "[]",
        json.dumps(VALID_PAYLOAD),
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + " x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + ",1]",
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("80.5", "NaN"),
        VALID_PAYLOAD.replace("80.5", "080"),
        VALID_PAYLOAD.replace("80.5", "80.5,"),
    ],
    "bad_table": [
        {},
        {"CRM": [make_customer_record()], "tickets": []},
        {"crm": [make_customer_record()]},
        {"crm": [make_customer_record()], "tickets": None},
        payload([]),
        payload({}),
        payload(make_customer_record()),
        payload([make_customer_record(), None]),
        payload(tickets=[[1]]),
        payload(tickets="[]"),
        payload(tickets={**to_columnar([make_ticket_record()]), "TicketID": [1, 2]}),
        payload(tickets={**to_columnar([make_ticket_record()]), "Extra": None}),
        payload([drop_key(make_customer_record(), "CustomerID")], 3),
    ],
    "missing_column": [
        payload(
            [drop_key(make_customer_record(Monthly_Charge="x"), "Recent_Plan_Change")]
        ),
        payload(
            to_columnar([drop_key(make_customer_record(), "Has_Bundled_Services")])
        ),
        payload(tickets=[{}]),
        payload(tickets={"Extra": [1]}),
        payload(
            tickets=[{**drop_key(make_ticket_record(), "TicketID"), "ticketid": 1}]
        ),
    ],
    "bad_value": [
        *[
            payload([make_customer_record(**overrides)])
            for overrides in (
                {"Has_Bundled_Services": None},
                {"Has_Bundled_Services": 2},
                {"Has_Bundled_Services": "true"},
                {"CustomerID": "7"},
                {"CustomerID": 7.5},
                {"CustomerID": True},
                {"CustomerID": 2**63},
                {"Monthly_Charge": "80"},
                {"Tenure_Months": False},
                {"Contract_Type": 1},
                {"Recent_Plan_Change": ["Same"]},
            )
        ],
        payload(
            [
                make_customer_record(),
                drop_key(make_customer_record(), "Has_Bundled_Services"),
            ]
        ),
        payload(
            tickets=[
                make_ticket_record(),
                make_ticket_record(Date_Created="2025-02-30"),
            ]
        ),
        payload(tickets=to_columnar([make_ticket_record(Date_Created=20250801)])),
        VALID_PAYLOAD.replace('"CustomerID": 7', '"CustomerID": 7, "CustomerID": "x"'),
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reports_first_validation_error_per_payload(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = [(error, body) for error, bodies in CASES.items() for body in bodies]
    requests_df = make_requests_table(
        spark,
        *[make_request(request_id, body) for request_id, (_, body) in enumerate(cases)],
    )
    decoded = collect_by_key(decode_requests(requests_df), "request_id")
    for request_id, (error, body) in enumerate(cases):
        assert decoded[request_id].error == error, body
        assert (decoded[request_id].crm is None) == (error is not None)


def test_fuzzed_payload_decoding_matches_python_json(spark):
    rng = random.Random(9)
    numbers = "0 1 -0 2 1.0 1e0 1E5 1e999 1e-999 0.1234567890123456789 4294967297 01 +1 .5 NaN"
    boundary_values = [2**63 - 1, 2**63, -(2**63), 2**53 + 1, 10**38, 0.1 + 0.2]
    strings = [
        "",
        "1",
        "true",
        "NaN",
        "📞\x00",
        " 2025-05-27 ",
        "2025-05-27T08:30:00",
        "2025-5-27",
    ]
    wide_object = {f"é{number}": [number] for number in range(40)}
    values = [*boundary_values, *strings, None, True, [], {}, [None], wide_object]
    values += ["crm", "tickets", *make_customer_record(), *make_ticket_record()]
    replacement_tokens = [
        *numbers.split(),
        *map(json.dumps, values),
        *'[]{},:"\\\t\ufeff',
        "",
    ]
    records = payload([make_customer_record()] * 2, [make_ticket_record()] * 2)
    bodies = [
        payload(),
        records,
        {name: to_columnar(table) for name, table in records.items()},
    ]

    def make_fuzzed_payload():
        tokens = re.findall(r'"[^"]*"|[\w.]+|\S', json.dumps(rng.choice(bodies)))
        for _ in range(rng.choice([1, 1, 2])):
            tokens[rng.randrange(len(tokens))] = rng.choice(replacement_tokens)
        return "".join(tokens)

    requests_df = make_requests_table(
        spark,
        *[
            make_request(request_id, make_fuzzed_payload())
            for request_id in range(20_000)
        ],
    )
    decoded = decode_requests(requests_df).collect()
    assert {row.error for row in decoded} == set(CASES)
    for row in decoded:
        assert (row.error, row.crm, row.tickets) == brute_force.decode_request(
            row.payload
        ), row


def test_record_and_columnar_formats_decode_to_same_rows(spark):
    tickets = [
        make_ticket_record(
            Ticket_Category='Ré\n"seau', Date_Created="2025-08-01T08:30:00"
        ),
        make_ticket_record(
            TicketID=2**63 - 1, Ticket_Category="None", Was_Reopened=None
        ),
    ]
    requests_df = make_requests_table(
        spark,
        make_request(1, payload(tickets=tickets)),
        make_request(2, payload(tickets=to_columnar(tickets))),
    )
    expected = [
        (0, 1, 7, datetime(2025, 8, 1, 8, 30), 'Ré\n"seau', 60.25, 1),
        (1, 2**63 - 1, 7, datetime(2025, 8, 1), "None", 60.25, None),
    ]
    assert sorted(
        explode_request_rows(decode_requests(requests_df), "tickets").collect()
    ) == [(request_id, *row) for request_id in (1, 2) for row in expected]


def test_measure_keys_preserve_case_of_custom_attributes():
    attributes = ["has_bundled_services", "data_usage_gb", "App_Logins"]
    assert get_measure_keys(attributes) == ["Data_Usage_GB", "App_Logins"]


def test_requests_are_scored_independently_and_preserve_row_order(
    spark, model, model_location, tmp_path
):
    loyal_customer = make_customer_record(
        CustomerID=8, Contract_Type="TwoYear", Tenure_Months=90
    )
    multi_row_body = payload(
        [loyal_customer, make_customer_record(), loyal_customer],
        [make_ticket_record()] * 9,
    )
    requests_df = make_requests_table(
        spark,
        make_request(1, multi_row_body),
        make_request(1, multi_row_body),
        make_request(2, payload(tickets=[])),
        make_request(3, "{"),
    )
    responses = collect_by_key(
        score_request_log(requests_df, model_location, str(tmp_path)), "request_id"
    )

    customers_df = create_small_table(
        spark,
        [(8, "TwoYear", "Upgrade", False, 90, 80.5)]
        + [(customerid, "OneYear", "Upgrade", False, 3, 80.5) for customerid in (7, 0)],
        "customerid bigint, contract_type string, recent_plan_change string, "
        "has_bundled_services boolean, tenure_months int, monthly_charge double",
    )
    tickets_df = make_tickets_table(
        spark, *[make_ticket(1, 7, hours=60.25, reopened=True)] * 9
    )
    batch_scores = dict(
        model.score(customers_df, tickets_df)
        .select("customerid", "probability")
        .collect()
    )
    assert len(set(batch_scores.values())) == 3
    assert responses[1].probabilities == [
        batch_scores[8],
        batch_scores[7],
        batch_scores[8],
    ]
    assert responses[2].probabilities == [batch_scores[0]]
    assert json.loads(responses[1].response) == {
        "predictions": [
            int(probability > 0.5) for probability in responses[1].probabilities
        ],
        "probabilities": responses[1].probabilities,
    }
    assert responses[3][1:5] == ("bad_json", None, None, None)
    assert list(json.loads(responses[3].response)) == ["error"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine_df.select("request_id", "payload").collect() == [(3, "{")]


def test_model_comparison_matches_responses_from_both_models(spark, model, odd_dir):
    candidate = replace(model, classifier=model.classifier.first_trees(2))
    requests_df = read_table(spark, odd_dir, "api_requests")
    decoded_df = decode_requests_for_schema(requests_df.distinct(), model.schema)
    old_responses, new_responses = (
        collect_by_key(build_responses(m, decoded_df), "request_id")
        for m in (model, candidate)
    )
    score_pairs = {}
    for key, caller in (
        decoded_df.filter("error IS NULL").select("request_id", "caller").collect()
    ):
        score_pairs.setdefault(caller, []).extend(
            zip(old_responses[key].probabilities, new_responses[key].probabilities)
        )

    comparison = collect_by_key(
        compare_models_on_requests(requests_df, model, candidate), "caller"
    )
    assert comparison.keys() == score_pairs.keys()
    for caller, row in comparison.items():
        old_scores, new_scores = np.array(score_pairs[caller]).T
        old_flags = old_scores > 0.5
        new_flags = new_scores > 0.5
        delta = new_scores - old_scores
        assert row[1:5] == (
            len(old_flags),
            old_flags.sum(),
            (new_flags & ~old_flags).sum(),
            (old_flags & ~new_flags).sum(),
        )
        assert row[5:] == pytest.approx((delta.mean(), abs(delta).max()))
    assert (
        sum(row.newly_flagged + row.no_longer_flagged for row in comparison.values())
        > 0
    )


def test_request_scoring_uses_single_shuffle(spark, model, large_table_plans):
    requests_df = make_requests_table(
        spark,
        make_request(1, VALID_PAYLOAD),
        make_request(1, VALID_PAYLOAD),
        make_request(2, "{"),
    )
    assert (
        get_executed_plan(
            build_responses(
                model, decode_requests_for_schema(requests_df, model.schema)
            )
        ).count("Exchange")
        == 1
    )


def test_decoding_requires_duplicate_keys_config_and_job_restores_it(
    spark, configure, model_location, tmp_path
):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    configure({config_key: "false"})
    requests_df = make_requests_table(
        spark, make_request(1, VALID_PAYLOAD.replace('{"crm"', '{"crm": 5, "crm"'))
    )
    with pytest.raises(ValueError, match=config_key):
        decode_requests(requests_df)
    assert (
        score_request_log(requests_df, model_location, str(tmp_path)).first().customers
        == 1
    )
    assert spark.conf.get(config_key) == "false"
