"""Ticket activity over time: lookback counts, rolling windows and point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numeric import finite_or_null, is_finite
from staycast.functions.timeframe import (
    DEFAULT_AS_OF,
    DEFAULT_LOOKBACK_DAYS,
    Lookback,
    timestamp_literal,
)
from staycast.operators.joins import lookup_join
from staycast.operators.tickets import (
    merged_totals,
    partial_totals,
    recent_count,
    cast_ticket_columns,
)

LOOKBACK_LENGTHS = (7, 30, 90, 180, 365)

# 2**14 registers give a standard error of 0.8%; counts of up to about a thousand are exact.
_SKETCH_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def add_lookback_counts(
    customers: DataFrame,
    tickets: DataFrame,
    lookback_days: Sequence[int] = LOOKBACK_LENGTHS,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Add a ticket count for each lookback window, and the date of the latest ticket."""
    lookbacks = [Lookback(as_of, days) for days in lookback_days]
    counts = (
        cast_ticket_columns(tickets)
        .filter(F.isnotnull("customerid"))
        .groupBy("customerid")
        .agg(*map(recent_count, lookbacks), F.max("date_created").alias("last_created"))
    )
    joined = lookup_join(customers, counts, ["customerid"])
    return joined.fillna(0, subset=[lookback.column for lookback in lookbacks])


def compute_daily_volume(tickets: DataFrame) -> DataFrame:
    """Compute ticket count, reopened count and mean resolution time per day and category.

    Also supports streaming DataFrames.
    """
    return (
        _filter_dated_tickets(tickets)
        .groupBy("ticket_day", "ticket_category")
        .agg(
            F.count("*").alias("ticket_rows"),
            F.count_if("was_reopened").alias("reopened"),
            F.avg(finite_or_null("resolution_time_hours")).alias("avg_res_time"),
        )
    )


def compute_rolling_counts(
    tickets: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Count tickets per customer and active day, over that day and the preceding ``days`` days.

    Tickets are pre-aggregated by day, so even a high-volume customer contributes only one row per
    calendar day to the window.
    """
    daily = (
        _filter_dated_tickets(tickets)
        .filter(F.isnotnull("customerid"))
        .groupBy("customerid", "ticket_day")
        .agg(
            F.count("*").alias("day_tickets"),
            F.count_if("was_reopened").alias("day_reopened"),
        )
    )
    window = (
        Window.partitionBy("customerid")
        .orderBy(F.unix_date("ticket_day"))
        .rangeBetween(-days, 0)
    )
    return daily.select(
        "customerid",
        "ticket_day",
        "day_tickets",
        F.sum("day_tickets").over(window).alias("window_tickets"),
        F.sum("day_reopened").over(window).alias("window_reopened"),
    )


def estimate_active_customers(
    tickets: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Compute rolling ticket counts and approximate distinct customers for each day with tickets.

    Each window covers that day and the preceding ``days`` days. Each day is aggregated to one
    HyperLogLog sketch, and only the sketches are exploded into the windows that include them.
    """
    daily = (
        _filter_dated_tickets(tickets)
        .filter(F.isnotnull("customerid"))
        .groupBy("ticket_day")
        .agg(
            F.count("*").alias("tickets"),
            F.hll_sketch_agg("customerid", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(F.date_add("ticket_day", "age").alias("ticket_day"))
        .agg(
            F.sum("tickets").alias("window_tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("window_customers"),
            (F.min("age") == 0).alias("has_tickets"),
        )
        .filter("has_tickets")
        .drop("has_tickets")
    )


def estimate_resolution_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 resolution time per month and category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    hours = F.col("resolution_time_hours").cast("double")
    estimates = F.percentile_approx(hours, list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        _filter_dated_tickets(tickets)
        .filter(is_finite("resolution_time_hours"))
        .groupBy(
            F.trunc("ticket_day", "month").alias("ticket_month"), "ticket_category"
        )
        .agg(
            F.count("*").alias("ticket_rows"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def build_summary_snapshots(
    tickets: DataFrame, dates: Sequence[date], days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Build a point-in-time ticket summary for the start of each ``as_of`` date.

    A ticket is visible once it has been both created and loaded, so late-arriving data never leaks
    into earlier snapshots. All dates share one scan: tickets are pre-aggregated by the range of
    snapshots in which they are visible and recent, and exploded only after the last shuffle.
    """
    lookbacks = [Lookback(day, days) for day in sorted(set(dates))]
    if not lookbacks:
        raise ValueError("At least one as-of date is needed.")

    def bucketize(timestamp: Column, bounds: Sequence[date]) -> Column:
        return sum(
            F.when(timestamp >= timestamp_literal(bound), 1).otherwise(0)
            for bound in bounds
        )

    as_of_dates = [lookback.as_of for lookback in lookbacks]
    cutoffs = [lookback.cutoff for lookback in lookbacks]
    created = F.col("date_created")
    latest_as_of = timestamp_literal(as_of_dates[-1])
    partial_aggregates = (
        cast_ticket_columns(tickets)
        .filter(F.isnotnull("customerid") & (F.col("loaded_at") < latest_as_of))
        .filter(created.isNull() | (created < latest_as_of))
        .groupBy(
            "customerid",
            bucketize(F.greatest("loaded_at", created), as_of_dates).alias(
                "known_from"
            ),
            bucketize(created, cutoffs).alias("old_from"),
        )
        .agg(*partial_totals(), F.count("*").alias("ticket_rows"))
    )
    snapshot = F.col("snapshot")
    recent_rows = F.when(snapshot < F.col("old_from"), F.col("ticket_rows")).otherwise(
        0
    )
    return (
        partial_aggregates.repartition("customerid")
        .withColumn(
            "snapshot", F.explode(F.sequence("known_from", F.lit(len(lookbacks) - 1)))
        )
        .groupBy(F.lit(as_of_dates)[snapshot].alias("as_of"), "customerid")
        .agg(*merged_totals(), F.sum(recent_rows).alias(lookbacks[0].column))
    )


def _filter_dated_tickets(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a non-null ``date_created`` and add its calendar day as ``ticket_day``."""
    dated = cast_ticket_columns(tickets).filter(F.isnotnull("date_created"))
    return dated.withColumn("ticket_day", F.col("date_created").cast("date"))
