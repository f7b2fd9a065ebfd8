"""Ingest CSV exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.sources import open_exports
from staycast.sources.csv_exports import (
    CRM_EXPORT,
    TICKETS_EXPORT,
    Field,
    Layout,
    get_accepted_rows,
    parsed_files,
    read_lines,
    get_rejected_lines,
)
from staycast.sources.csv_scan import TextTable, read_text_table
from staycast.sources.tables import write_quarantine, write_table
from staycast.sources.workspace import cached

_REJECTION_REASON_COLUMNS = ("reason", "field_name")


def ingest_export(
    spark: SparkSession, location: str, layout: Layout, output: str
) -> DataFrame:
    """Write an export's valid rows to ``typed`` and its rejected lines to ``quarantine``."""
    with parsed_files(read_lines(spark, location), layout) as parsed:
        write_quarantine(
            get_rejected_lines(parsed, layout), output, _REJECTION_REASON_COLUMNS
        )
        return write_table(get_accepted_rows(parsed, layout), f"{output}/typed")


def ingest_exports(
    spark: SparkSession,
    customers_csv: str,
    tickets_csv: str,
    output: str,
    customer_layout: Layout = CRM_EXPORT,
) -> tuple[DataFrame, DataFrame]:
    """Ingest the customer and ticket exports into ``crm`` and ``tickets``."""
    return (
        ingest_export(spark, customers_csv, customer_layout, f"{output}/crm"),
        ingest_export(spark, tickets_csv, TICKETS_EXPORT, f"{output}/tickets"),
    )


def ingest_flexible_exports(
    spark: SparkSession,
    customers_csv: str,
    tickets_csv: str,
    output: str,
    for_training: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`ingest_exports`, for files of any layout; see ``open_exports``."""
    customers = read_text_table(spark, customers_csv)
    tickets = read_text_table(spark, tickets_csv)
    customer_fields = open_exports.get_customer_fields(customers, for_training)
    ticket_fields = open_exports.get_ticket_fields(tickets)
    return (
        _ingest_records(customers, customer_fields, f"{output}/crm"),
        _ingest_records(tickets, ticket_fields, f"{output}/tickets"),
    )


def _ingest_records(
    table: TextTable, fields: dict[str, Field], output: str
) -> DataFrame:
    with cached(open_exports.parse_records(table, fields)) as parsed:
        write_quarantine(
            open_exports.get_rejected_records(parsed), output, _REJECTION_REASON_COLUMNS
        )
        return write_table(
            open_exports.get_accepted_records(parsed, fields), f"{output}/typed"
        )
