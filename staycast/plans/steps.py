"""Individual feature engineering steps, for tracing how a customer's features are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.timeframe import DEFAULT_LOOKBACK
from staycast.operators.feature_schema import (
    CATEGORICAL_COLUMNS,
    FeatureSchema,
    get_category_columns,
    learn_levels,
)
from staycast.operators.features import build_features, has_level, validate_for_scoring
from staycast.operators.joins import lookup_join
from staycast.operators.tickets import TICKET_COLUMNS, summarise_tickets
from staycast.plans.inputs import read_labelled_tables, read_scoring_tables
from staycast.sources.tables import read_table


def recent_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets created within the default lookback window."""
    tickets = read_table(spark, data_dir, "tickets")
    return tickets.filter(DEFAULT_LOOKBACK.covers("date_created")).select(
        *TICKET_COLUMNS
    )


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each ticket's category to show which category count it contributes to."""
    tickets = read_table(spark, data_dir, "tickets")
    indicators = [
        has_level("ticket_category", level).cast("int").alias(column)
        for column, level in get_category_columns(tickets).items()
    ]
    return tickets.select("ticketid", "customerid", "ticket_category", *indicators)


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to their ticket summaries, leaving nulls for those without tickets."""
    customers, tickets = read_labelled_tables(spark, data_dir)
    return lookup_join(customers, summarise_tickets(tickets), ["customerid"])


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract type and plan change with one-hot columns, dropping each first level."""
    customers = read_table(spark, data_dir, "crm")
    levels = learn_levels((customers, CATEGORICAL_COLUMNS))
    schema = FeatureSchema((), {**levels, "ticket_category": ()})
    indicators = [
        has_level(source_column, level).cast("int").alias(column)
        for source_column in CATEGORICAL_COLUMNS
        for column, level in schema.level_columns(source_column).items()
    ]
    return customers.select("row_id", *CATEGORICAL_COLUMNS, *indicators)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for new customers, matching the training schema's columns and their order."""
    schema = FeatureSchema.learn(*read_labelled_tables(spark, data_dir))
    customers, tickets = read_scoring_tables(spark, data_dir)
    features = build_features(validate_for_scoring(customers).usable, tickets, schema)
    return features.select("row_id", "customerid", *schema.columns)
