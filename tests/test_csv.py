"""Tests for CSV parsing and ingestion. The lines are synthetic and often deliberately malformed."""

import csv
import io
import random
from datetime import datetime

import pytest

from staycast.functions.parsing import NULL_TEXTS
from staycast.jobs.ingest import ingest_export
from staycast.sources.csv_exports import (
    CRM_EXPORT,
    TICKETS_EXPORT,
    Field,
    Layout,
    infer_field_types,
    parse_lines,
    stream_lines,
)
from staycast.sources.csv_scan import read_text_table, scan_csv
from staycast.sources.tables import create_small_table
from staycast.streaming.exports import TicketExportStream
from tests.builders import collect_by_key

MALFORMED = object()


def parse_csv_lines(spark, lines, layout):
    lines_df = create_small_table(spark, enumerate(lines), "n int, raw_line string")
    rows = collect_by_key(parse_lines(lines_df, layout), "n")
    return [rows.get(line_no) for line_no in range(len(lines))]


def test_field_splitting_matches_python_csv_module(spark):
    rng = random.Random(4)
    tokens = ['"', '"', '""', ",", ",", "a", " ", "\\", "é", "#", " ", "\t"]
    lines = [
        "x," + "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)
    ]
    lines.append('x,"' + 'long, ""note"" ' * 20_000 + '"')
    layout = Layout("text", tuple(Field(name, "string") for name in "abcd"))
    for line, row in zip(lines, parse_csv_lines(spark, lines, layout)):
        csv.field_size_limit(len(line) + 131_072)
        fields = [field or None for field in next(csv.reader([line]))]
        if len(fields) > 4:
            assert row.reason == "surplus_fields", line
        else:
            assert [row.a, row.b, row.c, row.d, row.reason] == fields + [None] * (
                5 - len(fields)
            )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                " +07 ": 7,
                "-2147483648": -(2**31),
                "2147483648": MALFORMED,
                "1.0": MALFORMED,
                "٣": MALFORMED,
            },
        ),
        (
            "bigint",
            {"0" * 30 + "5": 5, "9223372036854775808": MALFORMED, "1L": MALFORMED},
        ),
        ("bigint", {" ": MALFORMED, "\t1": MALFORMED}),
        (
            "double",
            {
                "1e3": 1e3,
                ".5": 0.5,
                "5.": 5.0,
                '"59,90"': MALFORMED,
                "1e999": MALFORMED,
                "1d": MALFORMED,
            },
        ),
        (
            "double",
            {
                "inf": MALFORMED,
                "0x10": MALFORMED,
                " nan": MALFORMED,
                ".": MALFORMED,
                '" -1.5E-2 "': -0.015,
            },
        ),
        (
            "boolean",
            {
                "tRuE": True,
                " 0 ": False,
                "yes": MALFORMED,
                "t": MALFORMED,
                "01": MALFORMED,
                "falſe": MALFORMED,
            },
        ),
        (
            "string",
            {" x ": " x ", "007": "007", "none": "none", " NA": " NA", '"NA"': None},
        ),
        ("string", dict.fromkeys(NULL_TEXTS)),
        (
            "timestamp_ntz",
            {
                " 2024-02-29 ": datetime(2024, 2, 29),
                "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
                "2025-05-27 23:59:59": datetime(2025, 5, 27, 23, 59, 59),
                "0001-01-01": datetime(1, 1, 1),
                "0000-01-01": MALFORMED,
                "2025-02-29": MALFORMED,
                "2025-5-27": MALFORMED,
                "2025-05-27 24:00:00": MALFORMED,
                "2025-05-27 23:59:60": MALFORMED,
                "2025-05-27t08:30:00": MALFORMED,
                "2025-05-27 08:30": MALFORMED,
                "2025-05-27T08:30:00Z": MALFORMED,
            },
        ),
    ],
)
def test_values_are_parsed_strictly(spark, data_type, cases):
    layout = Layout("values", (Field("Id", "int"), Field("Value", data_type)))
    rows = parse_csv_lines(spark, [f"1,{text}" for text in cases], layout)
    for (text, expected), row in zip(cases.items(), rows):
        expected_row = (
            (None, "bad_value", "Value")
            if expected is MALFORMED
            else (expected, None, None)
        )
        assert (row.value, row.reason, row.field_name) == expected_row, text


def test_reports_errors_by_priority_and_skips_header_and_blank_lines(spark):
    cases = {
        CRM_EXPORT.header: None,
        "": None,
        "   ": None,
        "1,0800,Monthly,None,True,,,,,0": (None, None),
        "x,0800,Monthly,Same,,5,1,1,1,0,": ("surplus_fields", None),
        "1,0800,Monthly,Same,,five,1,x,1,0": ("bad_value", "Tenure_Months"),
        "1,0800,Monthly,Same,N/A,5": ("null_flag", "Has_Bundled_Services"),
        "1,0800,Monthly,Same,1,5": ("null_flag", "Churned"),
    }
    rows = parse_csv_lines(spark, list(cases), CRM_EXPORT)
    assert [row and (row.reason, row.field_name) for row in rows] == list(
        cases.values()
    )


def test_ingest_reads_windows_files_and_quarantines_bad_lines(spark, tmp_path):
    lines = [
        TICKETS_EXPORT.header,
        '1,2,2025-05-27,Réseau,0.5,1,"a ""b"", c\\"',
        "1,2,last week",
    ]
    (tmp_path / "tickets.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    parsed_df = ingest_export(
        spark, f"{tmp_path}/tickets.csv", TICKETS_EXPORT, f"{tmp_path}/out"
    )
    assert parsed_df.collect() == [
        (1, 2, datetime(2025, 5, 27), "Réseau", 0.5, True, 'a "b", c\\')
    ]
    (rejected,) = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert rejected.file_name.endswith("/tickets.csv")
    assert rejected[1:] == (lines[2], "bad_value", "Date_Created")


def test_ingest_maps_reordered_header_and_quarantines_mixed_headers(
    spark, tmp_path, caplog
):
    swapped_header = CRM_EXPORT.header.replace(
        "Monthly_Charge,Data_Usage_GB", 'Data_Usage_GB,"Monthly_Charge"'
    )
    line = "{},0800,Monthly,Same,1,5,500,59.9,0,0"
    lines_by_file = {
        "usual": [CRM_EXPORT.header, line.format(1), line.format("x")],
        "swapped": [swapped_header, line.format(2), line.format(3) + ",surplus"],
        "mixed": [swapped_header, line.format(4), CRM_EXPORT.header, line.format(5)],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    with caplog.at_level("INFO", "staycast"):
        parsed_df = ingest_export(
            spark, f"{tmp_path}/*.csv", CRM_EXPORT, f"{tmp_path}/out"
        )
    measures = parsed_df.select("customerid", "monthly_charge", "data_usage_gb")
    assert sorted(measures.collect()) == [(1, 500, 59.9), (2, 59.9, 500)]
    assert "quarantine: 1 rows with bad_value in CustomerID" in caplog.text
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    reasons = dict(quarantine.select("raw_line", "reason").collect())
    assert reasons[line.format(3) + ",surplus"] == "surplus_fields"
    assert reasons[line.format(4)] == reasons[line.format(5)] == "mixed_headers"


def test_stream_maps_reordered_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = "CustomerID,TicketID,Ticket_Category,Was_Reopened"
    (tmp_path / "in/a.csv").write_text(f"{header}\n7,1,Outage,1")
    job = TicketExportStream(spark, f"{tmp_path}/job")
    job.catch_up(stream_lines(spark, f"{tmp_path}/in"))
    assert job.tickets.read().collect() == [(1, 7, None, "Outage", None, True, None)]


def test_types_are_inferred_per_file_from_all_values(spark):
    layout = Layout("mixed", tuple(Field(name, "string") for name in "ABCDE"))
    lines = [
        ("one", "007,1,TRUE,true,NA"),
        ("one", " -2 ,99999999999999999999,false,1"),
        ("one", "x,x,x,x,x,x"),
        ("header only", layout.header),
    ]
    types_df = infer_field_types(
        create_small_table(spark, lines, "file_name string, raw_line string"), layout
    )
    assert sorted(types_df.collect()) == [
        ("header only", name, "double", 0, 0) for name in "ABCDE"
    ] + [
        ("one", "A", "bigint", 0, 2),
        ("one", "B", "double", 0, 2),
        ("one", "C", "boolean", 0, 2),
        ("one", "D", "string", 0, 2),
        ("one", "E", "double", 2, 0),
    ]


def test_scan_csv_infers_schema(spark, tmp_path):
    records = (
        '1,0800,N/A,True,"two\nlines, ""quoted"""\n2,0900,2.5,FALSE,None\n3,1,59,90,1,x'
    )
    (tmp_path / "any.csv").write_text(f"Id,Zip,Price.Net,Flag,Note\n{records}")
    valid_df, rejected_df = scan_csv(spark, str(tmp_path), text_columns=["zip"])
    assert [row[1:] for row in rejected_df.collect()] == [
        (3, "3,1,59,90,1,x", "surplus_fields")
    ]
    assert valid_df.dtypes == [
        ("Id", "bigint"),
        ("Zip", "string"),
        ("Price.Net", "double"),
        ("Flag", "boolean"),
        ("Note", "string"),
    ]
    assert sorted(valid_df.collect()) == [
        (1, "0800", None, True, 'two\nlines, "quoted"'),
        (2, "0900", 2.5, False, None),
    ]


def test_multiline_records_across_input_splits_match_python_csv_module(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    tokens = ['"', '""', ',"', '",', ",", "a", "é", "\n", "\n", "\r\n"]
    content = "A,B,C\r\n" + "".join(random.Random(2).choices(tokens, k=6000))
    records = [
        fields
        for fields in csv.reader(io.StringIO(content + "x\nx", newline=""))
        if fields
    ]
    (tmp_path / "any.csv").write_bytes(f"{content}x\nx".encode("utf-8-sig"))
    actual = {
        row.record_no: row
        for row in read_text_table(spark, str(tmp_path)).records.collect()
    }
    assert sorted(actual) == list(range(1, len(records)))
    for record_no, fields in enumerate(records[1:-1], 1):
        if len(fields) > 3:
            assert actual[record_no].reason == "surplus_fields"
        else:
            assert list(actual[record_no][3:]) == [
                None,
                *[f or None for f in fields + [""] * 3][:3],
            ]


def test_record_with_unclosed_quote_is_quarantined_line_by_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Id,Note\n1,fine\n2,"open\n3,swallowed\n')
    (tmp_path / "b.csv").write_text("note,Extra,ID\nother,x,4\n")
    valid_df, rejected_df = scan_csv(spark, str(tmp_path))
    assert sorted(valid_df.collect()) == [(1, "fine", None), (4, "other", "x")]
    assert sorted(row[1:] for row in rejected_df.collect()) == [
        (2, '2,"open', "unclosed_quote"),
        (2, "3,swallowed", "unclosed_quote"),
    ]
