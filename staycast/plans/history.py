"""Queries for ticket activity over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.timeframe import DEFAULT_AS_OF, timestamp_literal, monthly_dates
from staycast.jobs.incremental import TicketSummaryTable, backfill_summaries
from staycast.operators import history
from staycast.plans.inputs import read_labelled_tables
from staycast.sources.tables import read_table
from staycast.sources.workspace import new_run_folder

# Start dates of the monthly incremental loads; earlier tickets form a single initial load.
LOAD_BOUNDARIES = (date(2025, 7, 1), date(2025, 8, 1), date(2025, 9, 1))


def lookback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's tickets over five lookback windows, for comparison with 90 days."""
    customers, tickets = read_labelled_tables(spark, data_dir)
    return history.add_lookback_counts(
        customers.select("row_id", "customerid"), tickets
    )


def rolling_90_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling 90-day ticket count for every day they raised a ticket."""
    return history.compute_rolling_counts(read_table(spark, data_dir, "tickets"))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily count of distinct customers with a ticket in the trailing 90 days."""
    return history.estimate_active_customers(read_table(spark, data_dir, "tickets"))


def resolution_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of resolution time per month and category."""
    return history.estimate_resolution_quantiles(read_table(spark, data_dir, "tickets"))


def feature_backfill(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Backfill monthly point-in-time snapshots of the ticket summary, stored by date."""
    tickets = read_table(spark, data_dir, "tickets")
    dates = monthly_dates(DEFAULT_AS_OF, months)
    return backfill_summaries(tickets, dates, new_run_folder(spark, "snapshots"))


def ticket_summary_merge(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = LOAD_BOUNDARIES
) -> DataFrame:
    """Incrementally merge each ticket load into the summary table and return the result."""
    pending = read_table(spark, data_dir, "tickets")
    summary = TicketSummaryTable(spark, new_run_folder(spark, "ticket_summary"))
    for load_no, boundary in enumerate(boundaries, start=1):
        summary.merge(
            pending.filter(F.col("loaded_at") < timestamp_literal(boundary)), load_no
        )
        pending = pending.filter(F.col("loaded_at") >= timestamp_literal(boundary))
    summary.merge(pending, len(boundaries) + 1)
    return summary.read()
