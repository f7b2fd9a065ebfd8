"""Data quality checks to run on the input before training or scoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.jobs.features import write_orphan_tickets
from staycast.operators import quality
from staycast.plans.inputs import read_labelled_tables, read_scoring_tables
from staycast.sources.csv_exports import (
    CRM_EXPORT,
    TICKETS_EXPORT,
    Layout,
    infer_field_types,
    parse_lines,
    get_rejected_lines,
)
from staycast.sources.tables import read_table
from staycast.sources.workspace import new_run_folder


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows that would be rejected or dropped, or would silently distort features."""
    labelled_report = quality.build_quality_report(
        *read_labelled_tables(spark, data_dir), names=("crm", "tickets")
    )
    scoring_report = quality.build_quality_report(
        *read_scoring_tables(spark, data_dir), names=("crm_new", "tickets_new")
    )
    return labelled_report.union(scoring_report)


def orphan_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tickets with no matching customer to a side table and summarise them by customer ID."""
    return write_orphan_tickets(
        *read_labelled_tables(spark, data_dir), new_run_folder(spark, "orphans")
    )


def repeated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers in the export and list their conflicting columns."""
    return quality.find_duplicate_customers(read_table(spark, data_dir, "crm"))


def resent_ticket_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose features are inflated by duplicate tickets, with corrected values."""
    return quality.compute_duplicate_ticket_impact(
        read_table(spark, data_dir, "tickets")
    )


def schema_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and categorical levels that scoring would silently fill or drop."""
    return quality.build_alignment_report(
        read_labelled_tables(spark, data_dir), read_scoring_tables(spark, data_dir)
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line of the two CSV exports, with its location and rejection reason."""

    def build_rejects_report(lines: DataFrame, layout: Layout) -> DataFrame:
        rejected = get_rejected_lines(parse_lines(lines, layout), layout)
        return rejected.select("line_id", "file_name", "reason", "field_name")

    return _report_on_exports(spark, data_dir, build_rejects_report)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column types to detect mismatches with the expected layout."""
    return _report_on_exports(spark, data_dir, infer_field_types)


def _report_on_exports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    customer_report, ticket_report = (
        report(read_table(spark, data_dir, f"{layout.name}_csv"), layout).select(
            F.lit(layout.name).alias("source"), "*"
        )
        for layout in (CRM_EXPORT, TICKETS_EXPORT)
    )
    return customer_report.union(ticket_report)
