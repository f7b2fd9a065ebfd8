"""Per-customer aggregation of support tickets.

Every metric is a conditional aggregate, so any combination takes one scan and one shuffle, and
partial aggregation reduces skewed customer keys before that shuffle. Categories are counted in a
separate step only when their cardinality is high, to avoid testing each ticket against them all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.names import literal
from staycast.functions.numeric import finite_or_null
from staycast.functions.parsing import DATE_PATTERN, PARSE_FORMAT_KEY
from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback
from staycast.sources.tables import require_columns

TICKET_COLUMNS = (
    "ticketid",
    "customerid",
    "date_created",
    "ticket_category",
    "resolution_time_hours",
    "was_reopened",
)

# Output columns of :func:`partial_totals`, which are additive across loads.
PARTIAL_TOTALS = ("total_tickets", "hours_sum", "hours_count", "reopened_tkt_count")

# Up to about this many categories, conditional aggregation is cheaper than a second shuffle.
_LOW_CARDINALITY_THRESHOLD = 24

_TYPES = {
    "date_created": "timestamp_ntz",
    "ticket_category": "string",
    "was_reopened": "boolean",
}


def cast_ticket_columns(
    tickets: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Validate required columns and cast types, accepting string dates and a 0/1 reopened flag.

    Dates are parsed as ISO 8601 unless a Spark ``date_format`` pattern is given. Malformed dates
    fail the job; to quarantine those rows instead, ingest the export first.
    """
    require_columns(tickets, TICKET_COLUMNS, "ticket")
    if date_format:
        created = F.to_timestamp_ntz(
            F.col("date_created").cast("string"), F.lit(date_format)
        )
        metadata = {PARSE_FORMAT_KEY: DATE_PATTERN + date_format}
        tickets = tickets.withColumn("date_created", created).withMetadata(
            "date_created", metadata
        )
    types = dict(tickets.dtypes)
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in _TYPES.items()
        if types.get(name) != dtype
    }
    return tickets.withColumns(casts) if casts else tickets


def summarise_tickets(
    tickets: DataFrame,
    lookback: Lookback = DEFAULT_LOOKBACK,
    categories: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate tickets to one row per customer. Supports batch and streaming DataFrames.

    ``total_tickets`` counts non-null ticket IDs, whereas the recent count and the ``categories``
    (column name to category) count rows, so either can exceed it. ``avg_res_time`` is null for a
    customer without a finite resolution time. Tickets with a null customer ID are dropped.
    """
    categories = categories or {}
    if len(categories) > _LOW_CARDINALITY_THRESHOLD and not tickets.isStreaming:
        return compute_category_totals(tickets, lookback).selectExpr(
            "customerid",
            "total_tickets",
            "try_divide(hours_sum, hours_count) AS avg_res_time",
            "reopened_tkt_count",
            lookback.column,
            *[
                f"coalesce(category_rows[{literal(category)}], 0) AS {column}"
                for column, category in categories.items()
            ],
        )
    category_counts = [
        F.count_if(F.equal_null("ticket_category", F.lit(category))).alias(column)
        for column, category in categories.items()
    ]
    return (
        cast_ticket_columns(tickets)
        .filter(F.isnotnull("customerid"))
        .groupBy("customerid")
        .agg(
            F.count("ticketid").alias("total_tickets"),
            F.avg(finite_or_null("resolution_time_hours")).alias("avg_res_time"),
            F.count_if("was_reopened").alias("reopened_tkt_count"),
            recent_count(lookback),
            *category_counts,
        )
    )


def compute_category_totals(tickets: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute :func:`partial_totals`, the recent count and a ``category_rows`` map per customer."""
    entry = F.when(
        F.isnotnull("ticket_category"), F.struct("ticket_category", "ticket_rows")
    )
    return (
        cast_ticket_columns(tickets)
        .filter(F.isnotnull("customerid"))
        .groupBy("customerid", "ticket_category")
        .agg(
            *partial_totals(), recent_count(lookback), F.count("*").alias("ticket_rows")
        )
        .groupBy("customerid")
        .agg(
            *[F.sum(name).alias(name) for name in (*PARTIAL_TOTALS, lookback.column)],
            F.map_from_entries(F.collect_list(entry)).alias("category_rows"),
        )
    )


def build_ticket_summary_sql(
    tickets: str, lookback: Lookback, categories: Mapping[str, str]
) -> str:
    """Build SQL that computes a struct of :func:`summarise_tickets` metrics from a ticket array."""

    def build_count_sql(condition: str) -> str:
        return f"bigint(array_size(filter({tickets}, ticket -> {condition})))"

    cutoff = f"timestamp_ntz '{lookback.cutoff.isoformat()}'"
    hours = (
        f"filter({tickets}.resolution_time_hours, spent -> abs(spent) < double('inf'))"
    )
    hours_sum = f"aggregate({hours}, 0D, (so_far, spent) -> so_far + spent)"
    metrics = {
        "total_tickets": build_count_sql("ticket.ticketid IS NOT NULL"),
        "avg_res_time": f"try_divide({hours_sum}, array_size({hours}))",
        "reopened_tkt_count": build_count_sql("boolean(ticket.was_reopened)"),
        lookback.column: build_count_sql(f"ticket.date_created >= {cutoff}"),
    }
    for column, category in categories.items():
        metrics[column] = build_count_sql(
            f"ticket.ticket_category = {literal(category)}"
        )
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in metrics.items())})"
    )


def recent_count(lookback: Lookback) -> Column:
    """Return an aggregate expression that counts ticket rows in the lookback window."""
    return F.count_if(lookback.covers("date_created")).alias(lookback.column)


def partial_totals() -> list[Column]:
    """Return mergeable ticket aggregates, with the mean represented as a sum and a count."""
    hours = finite_or_null("resolution_time_hours")
    aggregates = [
        F.count("ticketid"),
        F.sum(hours),
        F.count(hours),
        F.count_if("was_reopened"),
    ]
    return [
        value.alias(name)
        for value, name in zip(aggregates, PARTIAL_TOTALS, strict=True)
    ]


def merged_totals() -> list[Column]:
    """Return aggregates that merge :func:`partial_totals` into the summary's lifetime metrics."""
    return [
        F.sum("total_tickets").alias("total_tickets"),
        F.try_divide(F.sum("hours_sum"), F.sum("hours_count")).alias("avg_res_time"),
        F.sum("reopened_tkt_count").alias("reopened_tkt_count"),
    ]
