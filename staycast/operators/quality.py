"""Data quality reports on what feature engineering would silently reject, drop or impute."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.names import quote_identifier
from staycast.functions.numeric import finite_or_null, is_finite, total
from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback, timestamp_literal
from staycast.operators.feature_schema import CATEGORICAL_COLUMNS, unpivot_levels
from staycast.operators.joins import lookup_join
from staycast.operators.tickets import (
    TICKET_COLUMNS,
    recent_count,
    summarise_tickets,
    cast_ticket_columns,
)
from staycast.sources.tables import create_small_table

MEASURES = ("tenure_months", "monthly_charge", "data_usage_gb", "account_balance")


def build_quality_report(
    customers: DataFrame,
    tickets: DataFrame,
    names: tuple[str, str] = ("crm", "tickets"),
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return ``(table_name, check_name, failed_rows, total_rows)`` for each data quality check.

    The customer and ticket tables are pre-aggregated by customer, so the join key is unique on
    both sides. A row may fail several checks.
    """
    tickets = cast_ticket_columns(tickets)
    customer_columns = [name.lower() for name in customers.columns]
    invalid_measures = [
        ~is_finite(name) for name in MEASURES if name in customer_columns
    ]
    customer_checks = {
        "null_bundle_flag": F.isnull("has_bundled_services"),
        "bad_measure": reduce(or_, invalid_measures, F.lit(False)),
    }
    if "churned" in customer_columns:
        customer_checks["null_label"] = F.isnull("churned")
    ticket_checks = {
        "null_ticketid": F.isnull("ticketid"),
        "null_date": F.isnull("date_created"),
        "future_date": F.col("date_created") > timestamp_literal(lookback.as_of),
        "null_category": F.isnull("ticket_category"),
        "missing_hours": ~is_finite("resolution_time_hours"),
        "negative_hours": finite_or_null("resolution_time_hours") < 0,
    }

    def count_by_customer(
        df: DataFrame, count_col: str, checks: Mapping[str, Column]
    ) -> DataFrame:
        failure_counts = [
            F.count_if(condition).alias(name) for name, condition in checks.items()
        ]
        return df.groupBy("customerid").agg(
            F.count("*").alias(count_col), *failure_counts
        )

    joined = count_by_customer(customers, "customer_rows", customer_checks).join(
        count_by_customer(tickets, "ticket_rows", ticket_checks), "customerid", "full"
    )
    customer_rows = F.col("customer_rows")
    ticket_rows = F.col("ticket_rows")
    has_id = F.isnotnull("customerid")
    customer_failures = {
        "null_customerid": total(F.when(~has_id, customer_rows)),
        "repeated_customerid": total(F.when(has_id, customer_rows - 1)),
        "no_tickets": total(F.when(ticket_rows.isNull(), customer_rows)),
        **{name: total(name) for name in customer_checks},
    }
    ticket_failures = {
        "null_customerid": total(F.when(~has_id, ticket_rows)),
        "unknown_customer": total(F.when(has_id & customer_rows.isNull(), ticket_rows)),
        **{name: total(name) for name in ticket_checks},
    }
    check_results = F.concat(
        _build_check_results(names[0], customer_failures, total(customer_rows)),
        _build_check_results(names[1], ticket_failures, total(ticket_rows)),
    )
    duplicate_counts = {
        "repeated_ticketid": F.count("ticketid") - F.count_distinct("ticketid")
    }
    return (
        joined.agg(check_results.alias("lines"))
        .union(
            tickets.agg(_build_check_results(names[1], duplicate_counts, F.count("*")))
        )
        .select(F.inline("lines"))
    )


def _build_check_results(
    table: str, failures: Mapping[str, Column], total_rows: Column
) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(check).alias("check_name"),
                failed_rows.alias("failed_rows"),
                total_rows.alias("total_rows"),
            )
            for check, failed_rows in failures.items()
        ]
    )


def find_orphan_customer_ids(
    customers: DataFrame, tickets: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return ticket statistics per customer ID missing from ``customers``, including null."""
    ticket_stats = (
        cast_ticket_columns(tickets)
        .groupBy("customerid")
        .agg(
            F.count("*").alias("ticket_rows"),
            recent_count(lookback).alias("recent_rows"),
            F.min("date_created").alias("first_created"),
            F.max("date_created").alias("last_created"),
        )
    )
    # Use an outer join to avoid skew: the optimizer may push an anti join below the aggregation,
    # which would shuffle all raw tickets for a hot key to one task.
    known = customers.select("customerid", F.lit(True).alias("is_known")).distinct()
    return (
        ticket_stats.join(known, "customerid", "left")
        .filter(F.isnull("is_known"))
        .drop("is_known")
    )


def get_tickets_for_customers(tickets: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Return the raw tickets for the given IDs, e.g. from :func:`find_orphan_customer_ids`."""
    return lookup_join(
        tickets, customer_ids.select("customerid"), ["customerid"], "left_semi"
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return duplicate customer IDs, listing conflicting columns in ``differing_columns``.

    Training and scoring treat each row separately, so a duplicated customer can appear on both
    sides of a split, or have two labels or two scores. Null is treated as a distinct value.
    """
    value_cols = [
        name
        for name in customers.columns
        if name.lower() not in ("row_id", "customerid")
    ]
    # Hashes are fixed-width and never null, which avoids sort-based aggregation on string columns.
    hashes = {name: F.xxhash64(quote_identifier(name)) for name in value_cols}
    differing_cols = [
        F.when(F.min(value) != F.max(value), name) for name, value in hashes.items()
    ]
    return (
        customers.filter(F.isnotnull("customerid"))
        .groupBy("customerid")
        .agg(
            F.count("*").alias("customer_rows"),
            F.array_compact(F.array(*differing_cols)).alias("differing_columns"),
        )
        .filter(F.col("customer_rows") > 1)
    )


def get_latest_tickets(tickets: DataFrame) -> DataFrame:
    """Deduplicate tickets by ID, keeping the most recently loaded row and all rows with a null ID.

    Ties on ``loaded_at`` are broken by column values, so the result is deterministic. Spark also
    applies the rank limit before the shuffle, so heavily duplicated tickets do not cause skew.
    """
    newest_first = [F.desc(name) for name in ("loaded_at", *TICKET_COLUMNS)]
    row_num = F.row_number().over(Window.partitionBy("ticketid").orderBy(*newest_first))
    latest = (
        tickets.filter(F.isnotnull("ticketid"))
        .withColumn("_age", row_num)
        .filter("_age = 1")
    )
    return latest.drop("_age").unionByName(tickets.filter(F.isnull("ticketid")))


def compute_duplicate_ticket_impact(
    tickets: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the customers whose features are affected by duplicate tickets.

    Each ticket summary metric has a matching ``corrected_`` column computed from
    :func:`get_latest_tickets`. Train on the deduplicated tickets if the differences matter.
    """
    raw_summary = summarise_tickets(tickets, lookback)
    renames = {
        name: f"corrected_{name}"
        for name in raw_summary.columns
        if name != "customerid"
    }
    corrected = summarise_tickets(
        get_latest_tickets(tickets), lookback
    ).withColumnsRenamed(renames)
    return (
        raw_summary.join(corrected, "customerid", "left")
        .fillna(
            0,
            subset=[alias for name, alias in renames.items() if name != "avg_res_time"],
        )
        .filter(F.col("corrected_total_tickets") < F.col("total_tickets"))
    )


def build_alignment_report(
    training: tuple[DataFrame, DataFrame], scoring: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Compare the columns and categorical levels of a scoring batch with the training data.

    Both inputs are ``(customers, tickets)`` pairs. A ``missing_column`` is filled with 0 and an
    ``extra_column`` is dropped. An ``unseen_level`` gets no feature, and the feature for an
    ``absent_level`` is 0 in every row.
    """

    def get_levels(
        customers: DataFrame, tickets: DataFrame, in_training: bool
    ) -> DataFrame:
        return (
            unpivot_levels(customers, CATEGORICAL_COLUMNS)
            .union(unpivot_levels(tickets, ["ticket_category"]))
            .withColumn("in_training", F.lit(in_training))
        )

    finding = F.when(F.bool_and("in_training"), "absent_level").when(
        ~F.bool_or("in_training"), "unseen_level"
    )
    level_findings = (
        get_levels(*training, in_training=True)
        .union(get_levels(*scoring, in_training=False))
        .groupBy("column_name", "level_value")
        .agg(finding.alias("finding"), F.count("*").alias("affected_rows"))
        .filter(F.isnotnull("finding"))
    )

    batch = scoring[0]
    train_cols, batch_cols = (
        {name.lower() for name in tables[0].columns} for tables in (training, scoring)
    )
    differences = [
        ("missing_column", name)
        for name in sorted(train_cols - batch_cols - {"churned"})
    ]
    differences += [("extra_column", name) for name in sorted(batch_cols - train_cols)]
    batch_size = batch.count()
    column_findings = create_small_table(
        batch.sparkSession,
        [(kind, name, None, batch_size) for kind, name in differences],
        "finding string, column_name string, level_value string, affected_rows bigint",
    )
    return column_findings.unionByName(level_findings)
