"""Generate a small, complete set of input tables with edge-case values for each data type.

All rows are synthetic, and many CSV lines and payloads are deliberately malformed. The data is
skewed: a third of the customer and ticket rows belong to one customer.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staycast.sources.csv_exports import CRM_EXPORT, TICKETS_EXPORT, Layout
from tests.builders import make_customer_record, make_ticket_record

SKEWED_CUSTOMER_ID = 77

_IDS = (None, None, 0, -1, 2**63 - 1, -(2**63))
_NUMBERS = (None, math.nan, math.inf, -math.inf, -0.0, 0.0, -2.5, 2.0**-20, 2.0**30)
_TEXTS = (None, "", " ", "a", "A", "a.b", "`a`", "o'\\", "${a}", "é", "é", "Ａ", "📞")
_TIMES = (
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 5, 26, 23, 59, 59, 999_999),
    datetime(2025, 5, 27),
    datetime(2025, 7, 1),
    datetime(2025, 8, 25),
    datetime(2025, 9, 1),
    datetime(9999, 12, 31, 23, 59, 59),
)
_CSV_FIELDS = {
    "bigint": (
        ("1", "2", "77"),
        ("", "NA", " +07 ", "1.0", "9223372036854775808", '"3"'),
    ),
    "int": (("0", "12", "40"), ("", "nan", "-1", "2147483648", "x")),
    "double": (
        ("1.5", "20", "-3e1"),
        ("", "N/A", "inf", "1e999", '"59,90"', ".5", " 5. "),
    ),
    "boolean": (("True", "0", "FALSE"), ("", "None", "yes", " 1 ", "2")),
    "string": (
        ("a", "b"),
        ("", "null", "none", " a", '"a,""b"""', "a\\", "📞", '"open'),
    ),
    "timestamp_ntz": (
        ("2025-05-27", "2025-03-30T02:30:00", "2025-05-26 23:59:59"),
        ("", "2025-02-30", "0001-01-01", "2025-05-27 24:00:00", "last week"),
    ),
}


def write_edge_case_tables(folder: Path, num_customers: int = 300) -> str:
    """Write every table to ``folder`` as Parquet, scaled by the number of customer rows."""
    generator = _EdgeCaseTableGenerator(num_customers)
    tables = {
        "crm": generator.customers(),
        "tickets": generator.tickets(),
        "crm_new": generator.customers().drop_columns(["data_usage_gb", "churned"]),
        "tickets_new": generator.tickets(),
        "churn_outcomes": generator.outcomes(),
        "crm_csv": generator.export(CRM_EXPORT),
        "tickets_csv": generator.export(TICKETS_EXPORT),
        "api_requests": generator.requests(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class _EdgeCaseTableGenerator:
    def __init__(self, size: int) -> None:
        self.size = size
        self.chance = random.Random(11)
        self.days = [
            datetime(2024, 8, 1, 9) + timedelta(days=day) for day in range(420)
        ]

    def pick(self, typical_values, edge_cases, edge_case_rate=0.15):
        return self.chance.choice(
            edge_cases if self.chance.random() < edge_case_rate else typical_values
        )

    def column(self, num_rows, data_type, typical_values, edge_cases=(None,)):
        return pa.array(
            [self.pick(typical_values, edge_cases) for _ in range(num_rows)], data_type
        )

    def customer_ids(self, num_rows):
        typical_ids = [*range(self.size), *[SKEWED_CUSTOMER_ID] * (self.size * 2 // 3)]
        return self.column(num_rows, pa.int64(), typical_ids, _IDS)

    def customers(self) -> pa.Table:
        num_rows = self.size
        amounts = [quarter / 4 for quarter in range(0, 400, 7)]
        return pa.table(
            {
                "row_id": pa.array(
                    self.chance.sample(range(-(2**61), 2**61), num_rows), pa.int64()
                ),
                "customerid": self.customer_ids(num_rows),
                "customer_location_postcode": self.column(
                    num_rows, pa.string(), ["0800"], _TEXTS
                ),
                "contract_type": self.column(
                    num_rows, pa.string(), ["Monthly", "OneYear"], _TEXTS
                ),
                "recent_plan_change": self.column(num_rows, pa.string(), ["Same"]),
                "has_bundled_services": self.column(
                    num_rows, pa.bool_(), [True, False]
                ),
                "tenure_months": self.column(
                    num_rows, pa.int32(), range(30), [None, -1, 2**31 - 1]
                ),
                "monthly_charge": self.column(
                    num_rows, pa.float64(), amounts, _NUMBERS
                ),
                "data_usage_gb": self.column(num_rows, pa.float64(), [0.1], [math.nan]),
                "account_balance": self.column(
                    num_rows, pa.float64(), amounts, _NUMBERS
                ),
                "churned": self.column(num_rows, pa.bool_(), [True, True, False]),
            }
        )

    def tickets(self) -> pa.Table:
        num_rows = 4 * self.size
        return pa.table(
            {
                "ticketid": self.column(num_rows, pa.int64(), range(num_rows), _IDS),
                "customerid": self.customer_ids(num_rows),
                "date_created": self.column(
                    num_rows, pa.timestamp("us"), self.days, [None, *_TIMES]
                ),
                "ticket_category": self.column(
                    num_rows, pa.string(), ["Billing", "Outage"], _TEXTS
                ),
                "resolution_time_hours": self.column(
                    num_rows, pa.float64(), [0.25, 3, 48], _NUMBERS
                ),
                "was_reopened": self.column(num_rows, pa.bool_(), [True, False]),
                "notes": self.column(num_rows, pa.string(), ["note"], _TEXTS),
                "loaded_at": self.column(
                    num_rows, pa.timestamp("us"), self.days, _TIMES
                ),
            }
        )

    def outcomes(self) -> pa.Table:
        return pa.table(
            {
                "customerid": self.customer_ids(self.size),
                "observed_at": self.column(
                    self.size, pa.timestamp("us"), self.days, _TIMES
                ),
                "churned": self.column(self.size, pa.bool_(), [True, False]),
            }
        )

    def export(self, layout: Layout) -> pa.Table:
        def make_line() -> str:
            fields = [
                self.pick(*_CSV_FIELDS[field.data_type], 0.08)
                for field in layout.fields
            ]
            malformed_lines = [
                ",".join(fields[:3]),
                ",".join([*fields, ""]),
                "",
                "  ",
                layout.header,
            ]
            return self.pick([",".join(fields)], malformed_lines)

        edge_case_names = ["", "_hidden", ".dot", "a/b c%2F*.csv", "📞" * 100]
        return pa.table(
            {
                "line_id": pa.array(range(self.size, 0, -1), pa.int64()),
                "file_name": self.column(
                    self.size, pa.string(), ["a.csv", "A.csv"], edge_case_names
                ),
                "raw_line": pa.array(
                    [make_line() for _ in range(self.size)], pa.string()
                ),
            }
        )

    def requests(self) -> pa.Table:
        def make_record(template: dict) -> dict:
            edge_cases = [
                None,
                None,
                None,
                1,
                0,
                2.5,
                "x",
                "📞",
                "2025-05-27",
                [],
                True,
            ]
            included_keys = [key for key in template if self.chance.random() > 0.03]
            return {
                key: self.pick([template[key]], edge_cases, 0.05)
                for key in included_keys
            }

        def make_table(template: dict, max_records: int) -> list | dict:
            records = [
                make_record(template)
                for _ in range(self.chance.randint(0, max_records))
            ]
            return self.pick(
                [records], [{key: [r.get(key) for r in records] for key in template}]
            )

        def make_payload() -> str | None:
            body = {
                "crm": make_table(make_customer_record(), 4),
                "tickets": make_table(make_ticket_record(), 3),
            }
            return self.pick(
                [json.dumps(body)], [None, "", "[]", json.dumps(body)[:-1]]
            )

        num_rows = self.size // 2
        requests = pa.table(
            {
                "request_id": pa.array(range(-5, num_rows - 5), pa.int64()),
                "received_at": self.column(
                    num_rows, pa.timestamp("us"), self.days[-40:], _TIMES
                ),
                "caller": self.column(num_rows, pa.string(), ["desk"], _TEXTS),
                "payload": pa.array(
                    [make_payload() for _ in range(num_rows)], pa.string()
                ),
            }
        )
        return pa.concat_tables(
            [requests, requests[:20], *[requests[3:4]] * (num_rows // 2)]
        )
