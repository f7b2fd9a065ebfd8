"""Observed churn by customer segment and ticket category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numeric import total
from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback
from staycast.operators.joins import lookup_join
from staycast.operators.tickets import summarise_tickets

SEGMENT_DIMENSIONS = (
    "contract_type",
    "recent_plan_change",
    "has_bundled_services",
    "has_recent_ticket",
)


def compute_churn_by_segment(
    customers: DataFrame, tickets: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute churn rate and mean ticket count per segment of labelled customers, with subtotals.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up dimension, and distinguishes
    subtotals from null values. Customers are pre-aggregated to the finest grain before the cube.
    """
    segment_counts = (
        lookup_join(customers, summarise_tickets(tickets, lookback), ["customerid"])
        .withColumn(
            "has_recent_ticket", F.coalesce(F.col(lookback.column) > 0, F.lit(False))
        )
        .groupBy(*SEGMENT_DIMENSIONS)
        .agg(*_churn_counts(), total("total_tickets").alias("tickets"))
    )
    return (
        segment_counts.cube(*SEGMENT_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in ("customers", "churners", "tickets")],
        )
        .select(
            "rolled_up",
            *SEGMENT_DIMENSIONS,
            "customers",
            "churners",
            (F.col("churners") / F.col("customers")).alias("churn_rate"),
            (F.col("tickets") / F.col("customers")).alias("mean_tickets"),
        )
    )


def compute_churn_by_ticket_category(
    customers: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compare churn rates of labelled customers with and without a ticket in each category."""
    labelled = customers.filter(F.isnotnull("churned"))
    n_customers, n_churners = labelled.agg(*_churn_counts()).first()
    customer_counts = labelled.groupBy("customerid").agg(*_churn_counts())
    customer_categories = tickets.filter(F.isnotnull("ticket_category")).select(
        "customerid", "ticket_category"
    )
    other_rate = F.try_divide(
        n_churners - F.col("churners"), n_customers - F.col("customers")
    )
    return (
        customer_categories.distinct()
        .join(customer_counts, "customerid", "left")
        .groupBy("ticket_category")
        .agg(total("customers").alias("customers"), total("churners").alias("churners"))
        .withColumn("churn_rate", F.try_divide("churners", "customers"))
        .withColumn("other_churn_rate", other_rate)
        .withColumn("relative_risk", F.try_divide("churn_rate", "other_churn_rate"))
    )


def compute_tenure_survival(
    customers: DataFrame, group_col: str = "contract_type"
) -> DataFrame:
    """Estimate each group's survival curve by month of tenure (Kaplan and Meier, 1958).

    Tenure is the event time for churned customers and the right-censoring time for all others.
    Customers are pre-aggregated by month, so the windows process one row per group and month.
    """
    monthly_counts = (
        customers.filter(F.isnotnull("churned") & (F.col("tenure_months") >= 0))
        .groupBy(group_col, "tenure_months")
        .agg(*_churn_counts())
    )
    survival_window = Window.partitionBy(group_col).orderBy("tenure_months")
    at_risk_window = Window.partitionBy(group_col).orderBy(F.desc("tenure_months"))
    return (
        monthly_counts.withColumn("at_risk", F.sum("customers").over(at_risk_window))
        .withColumn("hazard", F.col("churners") / F.col("at_risk"))
        .withColumn("survival", F.product(1 - F.col("hazard")).over(survival_window))
    )


def _churn_counts() -> list[Column]:
    churned = F.col("churned").cast("boolean")
    return [F.count("*").alias("customers"), F.count_if(churned).alias("churners")]
