"""Jobs that write feature tables and training sets, each with its ``features.json`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback
from staycast.jobs.ingest import ingest_flexible_exports
from staycast.learning.training import DEFAULT_OPTIONS, Holdout, TrainingOptions
from staycast.operators.feature_schema import (
    ROW_ID_COLUMNS,
    FeatureSchema,
    get_category_columns,
)
from staycast.operators.features import (
    REJECTION_COLUMNS,
    build_features,
    validate_for_scoring,
    validate_labelled,
    build_training_data,
)
from staycast.operators.joins import lookup_join
from staycast.operators.oversampling import oversample_and_assign_folds
from staycast.operators.quality import (
    find_orphan_customer_ids,
    get_tickets_for_customers,
)
from staycast.operators.tickets import summarise_tickets
from staycast.sources import files
from staycast.sources.csv_scan import POSITION_COLUMNS
from staycast.sources.tables import write_quarantine, write_table


def write_feature_table(
    customers: DataFrame,
    tickets: DataFrame,
    output: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> tuple[DataFrame, FeatureSchema]:
    """Write ``features``: each labelled customer's ids, one column per feature, and the label."""
    valid_df, rejected_df = validate_labelled(customers)
    schema = FeatureSchema.learn(customers, tickets, lookback)
    schema.save(customers.sparkSession, output)
    write_quarantine(rejected_df, output, REJECTION_COLUMNS)
    id_columns = [name for name in ROW_ID_COLUMNS if name in customers.columns]
    features = build_features(valid_df, tickets, schema)
    output_df = features.select(*id_columns, "customerid", *schema.columns, "churned")
    return write_table(output_df, f"{output}/features"), schema


def build_features_from_flexible_exports(
    spark: SparkSession,
    customers_csv: str,
    tickets_csv: str,
    output: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> tuple[DataFrame, FeatureSchema]:
    """Ingest exports of any layout into ``input``, then run :func:`write_feature_table`.

    Returns a DataFrame and the feature schema. Each row has the customer record's source position,
    its ``features`` vector, the latest ticket date as ``last_created``, and the label.
    """
    customers, tickets = ingest_flexible_exports(
        spark, customers_csv, tickets_csv, f"{output}/input"
    )
    features, schema = write_feature_table(customers, tickets, output, lookback)
    customer_tickets = tickets.filter(F.isnotnull("customerid"))
    latest_ticket_dates = customer_tickets.groupBy("customerid").agg(
        F.max("date_created").alias("_last_created")
    )
    output_df = lookup_join(features, latest_ticket_dates, ["customerid"]).select(
        *POSITION_COLUMNS,
        "customerid",
        F.array(*schema.columns).cast("array<double>").alias("features"),
        F.col("_last_created").alias("last_created"),
        "churned",
    )
    return output_df, schema


def write_category_table(
    tickets: DataFrame, output: str
) -> tuple[DataFrame, dict[str, str]]:
    """Write ``counts``, with a row per customer and a column per ticket category.

    Also returns the column-to-category mapping and saves it to ``categories.json``.
    """
    categories = get_category_columns(tickets)
    files.write_json(tickets.sparkSession, f"{output}/categories.json", categories)
    counts = summarise_tickets(tickets, categories=categories).select(
        "customerid", *categories
    )
    return write_table(counts, f"{output}/counts"), categories


def conform_batch(
    customers: DataFrame, tickets: DataFrame, schema: FeatureSchema, output: str
) -> DataFrame:
    """Build features for a scoring batch using the training schema, quarantining invalid rows."""
    valid_df, rejected_df = validate_for_scoring(customers)
    write_quarantine(rejected_df, output, REJECTION_COLUMNS)
    return build_features(valid_df, tickets, schema)


def write_training_set(
    customers: DataFrame,
    tickets: DataFrame,
    output: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write reusable splits: ``train``, oversampled with folds assigned, and ``test``, as is."""
    data = build_training_data(customers, tickets, options.lookback)
    holdout = Holdout.of(data.matrix, options.test_share, options.seed)
    oversampled_df = oversample_and_assign_folds(
        holdout.train, options.folds, options.neighbour_search, options.seed
    )
    data.schema.save(customers.sparkSession, output)
    write_quarantine(data.rejected, output, REJECTION_COLUMNS)
    train_df = write_table(oversampled_df, f"{output}/train")
    test_df = write_table(
        holdout.test.withColumn("subset", F.lit("test")), f"{output}/test"
    )
    return train_df.unionByName(test_df, allowMissingColumns=True)


def write_orphan_tickets(
    customers: DataFrame,
    tickets: DataFrame,
    output: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Write unmatched customer ids to ``holders``, and their unmodified ``tickets`` for repair."""
    orphan_ids = write_table(
        find_orphan_customer_ids(customers, tickets, lookback), f"{output}/holders"
    )
    write_table(get_tickets_for_customers(tickets, orphan_ids), f"{output}/tickets")
    return orphan_ids
