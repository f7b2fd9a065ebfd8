"""Retention reports built from churn scores: call lists, revenue at risk and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numeric import finite_or_zero
from staycast.operators.joins import lookup_join
from staycast.operators.metrics import churn_f1, confusion_counts


def get_top_risk_customers(
    scores: DataFrame, group_col: str = "contract_type", count: int = 100
) -> DataFrame:
    """Return the ``count`` customers with the highest churn probability in each group.

    Customers are deduplicated by keeping the lowest ``row_id``. Spark also applies both rank
    limits before their shuffles, so a task receives at most ``count`` rows per group from each
    upstream task, regardless of group size.
    """
    row_num = F.row_number().over(Window.partitionBy("customerid").orderBy("row_id"))
    risk_window = Window.partitionBy(group_col).orderBy(F.desc("probability"), "row_id")
    risk_rank = F.row_number().over(risk_window)
    return (
        scores.filter(F.isnotnull("customerid"))
        .withColumn("copy_no", row_num)
        .filter(F.col("copy_no") == 1)
        .select(
            group_col,
            risk_rank.alias("risk_rank"),
            "row_id",
            "customerid",
            "probability",
        )
        .filter(F.col("risk_rank") <= count)
    )


def compute_expected_churn(
    scores: DataFrame, group_col: str = "customer_location_postcode"
) -> DataFrame:
    """Compute the expected number of churners and the monthly revenue at risk per group."""
    charge = finite_or_zero("monthly_charge")
    return scores.groupBy(group_col).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("prediction") == 1).alias("predicted_churners"),
        F.sum("probability").alias("expected_churners"),
        F.sum(charge).alias("total_charge"),
        F.sum(F.col("probability") * charge).alias("charge_at_risk"),
    )


def with_outcomes(customers: DataFrame, status_checks: DataFrame) -> DataFrame:
    """Set ``churned`` from later status checks: 1 if any recorded churn, null if unknown."""
    outcomes = (
        status_checks.filter(F.isnotnull("customerid"))
        .groupBy("customerid")
        .agg(F.max(F.col("churned").cast("int")).alias("churned"))
    )
    return lookup_join(customers.drop("churned"), outcomes, ["customerid"])


def backtest(scored: DataFrame, group_col: str = "contract_type") -> DataFrame:
    """Evaluate historical scores per group against the labels added by :func:`with_outcomes`."""
    counts = scored.groupBy(group_col).agg(
        F.count("*").alias("scored"),
        F.count("churned").alias("observed"),
        F.count_if(F.col("churned") == 1).alias("churners"),
        *confusion_counts(),
        F.avg(F.when(F.isnotnull("churned"), F.col("probability"))).alias(
            "mean_probability"
        ),
    )
    return counts.withColumn("f1", churn_f1()).select(
        group_col,
        "scored",
        "observed",
        "churners",
        "tp",
        "fp",
        "f1",
        "mean_probability",
    )
