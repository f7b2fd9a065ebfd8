"""Build model features from customers and tickets with one aggregation, join and projection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.names import quote_identifier
from staycast.functions.numeric import finite_or_zero, is_finite
from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback
from staycast.operators.feature_schema import (
    CATEGORICAL_COLUMNS,
    CUSTOMER_COLUMNS,
    Feature,
    FeatureSchema,
    get_attribute_columns,
)
from staycast.operators.joins import lookup_join
from staycast.operators.ordering import add_row_numbers
from staycast.operators.tickets import summarise_tickets
from staycast.sources.tables import require_columns
from staycast.sources.workspace import materialize

REJECTION_COLUMNS = ("reason", "column_name")


class ValidationResult(NamedTuple):
    """Valid and rejected customer rows. ``rejected`` also has the :data:`REJECTION_COLUMNS`."""

    usable: DataFrame
    rejected: DataFrame


class TrainingData(NamedTuple):
    """The feature schema, valid labelled customers with their features, and rejected rows."""

    schema: FeatureSchema
    rows: DataFrame
    rejected: DataFrame

    @property
    def matrix(self) -> DataFrame:
        """The input to sampling and training: ``row_id``, ``features`` and a 0/1 ``churned``."""
        return self.rows.select("row_id", "features", "churned")


def validate_customers(
    customers: DataFrame, non_null_cols: Sequence[str], finite_cols: Sequence[str] = ()
) -> ValidationResult:
    """Reject rows with nulls in ``non_null_cols`` or null/non-finite values in ``finite_cols``."""
    require_columns(customers, [*CUSTOMER_COLUMNS, *non_null_cols], "customer")
    checks = [
        (F.isnotnull(quote_identifier(name)), "null_value", name)
        for name in (*non_null_cols, *finite_cols)
    ]
    checks += [(is_finite(name), "not_finite", name) for name in finite_cols]
    conditions, reasons, names = zip(*checks, strict=True)
    is_valid = reduce(and_, conditions)
    first_failure = F.array_position(F.array(*conditions), False).cast("int")
    rejected = customers.filter(~is_valid).withColumns(
        {
            "reason": F.element_at(F.lit(list(reasons)), first_failure),
            "column_name": F.element_at(F.lit(list(names)), first_failure),
        }
    )
    return ValidationResult(customers.filter(is_valid), rejected)


def validate_labelled(customers: DataFrame) -> ValidationResult:
    """Validate rows for the feature table, which requires a non-null bundle flag and label."""
    return validate_customers(customers, ["has_bundled_services", "churned"])


def validate_for_training(customers: DataFrame) -> ValidationResult:
    """Require the label and all attributes, as distances and splits need complete values."""
    numeric_cols = [
        name
        for name in get_attribute_columns(customers)
        if name != "has_bundled_services"
    ]
    return validate_customers(
        customers, ["has_bundled_services", "churned"], numeric_cols
    )


def validate_for_scoring(customers: DataFrame) -> ValidationResult:
    """Require only the bundle flag; scoring fills other missing values with 0."""
    return validate_customers(customers, ["has_bundled_services"])


def build_ticket_features(tickets: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Aggregate ticket features per customer. Categories not in the schema count only in totals."""
    return summarise_tickets(
        tickets, schema.lookback, schema.level_columns("ticket_category")
    )


def build_features(
    customers: DataFrame, tickets: DataFrame, schema: FeatureSchema
) -> DataFrame:
    """Add the feature columns and feature vector to every customer row, including duplicates."""
    return attach_features(customers, build_ticket_features(tickets, schema), schema)


def attach_features(
    customers: DataFrame,
    ticket_features: DataFrame,
    schema: FeatureSchema,
    how: str = "left",
) -> DataFrame:
    """Join customers to the output of :func:`build_ticket_features` and encode the result."""
    require_columns(customers, CUSTOMER_COLUMNS, "customer")
    customers = customers.drop(*ticket_features.drop("customerid").columns)
    return encode_features(
        lookup_join(customers, ticket_features, ["customerid"], how), schema
    )


def encode_features(df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Encode customer attributes and ticket aggregates as feature columns and ``features``.

    Categorical levels come from the schema, so a row's encoding does not depend on its batch.
    An unknown level gives all-zero flags and a missing column gives 0. Missing attribute values
    stay null in their columns but are 0 in ``features``. Other columns are preserved.
    """
    column_types = {name.lower(): data_type for name, data_type in df.dtypes}
    encodings = {
        feature.column: _encode_feature(feature, column_types)
        for feature in schema.features
    }
    columns = {
        name: output_col
        for name, (output_col, _) in encodings.items()
        if output_col is not None
    }
    columns["features"] = F.array(*[element for _, element in encodings.values()])
    if "churned" in column_types:
        columns["churned"] = F.col("churned").cast("int")
    return df.withColumns(columns)


def has_level(column: str, level: str) -> Column:
    """Return whether a categorical column equals ``level``; false for null."""
    return F.equal_null(F.expr(f"string({column})"), F.lit(level))


def _encode_feature(
    feature: Feature, column_types: dict[str, str]
) -> tuple[Column | None, Column]:
    """Return a feature's output column (None if already in the input) and its vector element.

    The element is deliberately not derived from the column. Otherwise, a filter on the vector or
    on a score would make the optimizer infer one constraint per subset of the features.
    """
    source = feature.source
    if source in (None, "ticket_category"):
        return F.expr(f"coalesce({feature.column}, 0)"), F.expr(
            f"coalesce({feature.column}, 0D)"
        )
    if source in CATEGORICAL_COLUMNS:
        flag = has_level(source, feature.level)
        return flag.cast("int"), flag.cast("double")
    match column_types.get(source.lower()):
        case None:
            return F.lit(0.0), F.lit(0.0)
        case "boolean":
            output_col = F.expr(f"int({quote_identifier(source)})")
        case "float" | "double":
            output_col = F.expr(f"nanvl({quote_identifier(source)}, NULL)")
        case _:
            output_col = (
                None
                if source.lower() == feature.column
                else F.col(quote_identifier(source))
            )
    return output_col, finite_or_zero(source)


def build_training_data(
    customers: DataFrame, tickets: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK
) -> TrainingData:
    """Infer the feature schema and build features for every valid labelled customer."""
    valid, rejected = validate_for_training(customers)
    schema = FeatureSchema.learn(customers, tickets, lookback)
    return TrainingData(
        schema, build_features(with_row_ids(valid), tickets, schema), rejected
    )


def with_row_ids(customers: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` unless the column already exists.

    Rows are ordered by their values, so the IDs, and random values derived from them, do not
    depend on file order or partitioning. The arbitrary tiebreaker only orders exact duplicates,
    which are interchangeable, and lets a large group of them be split across tasks.
    """
    if "row_id" in (name.lower() for name in customers.columns):
        return customers
    sort_cols = [F.col(quote_identifier(name)) for name in customers.columns]
    with_tiebreaker = materialize(
        customers.withColumn("_copy", F.monotonically_increasing_id())
    )
    return add_row_numbers(with_tiebreaker, [*sort_cols, "_copy"], "row_id").drop(
        "_copy"
    )


def pack_levels(
    features: DataFrame, schema: FeatureSchema, keys: Sequence[str]
) -> DataFrame:
    """Pack the per-level columns of a labelled feature table into three array columns.

    This keeps the output schema stable for downstream consumers when new levels appear.
    """

    def build_level_array(source: str, element_type: str) -> Column:
        return F.array(*schema.level_columns(source)).cast(f"array<{element_type}>")

    return features.select(
        *keys,
        *[feature.column for feature in schema.features if feature.level is None],
        build_level_array("ticket_category", "bigint").alias("category_counts"),
        build_level_array("contract_type", "int").alias("contract_flags"),
        build_level_array("recent_plan_change", "int").alias("plan_flags"),
        "churned",
    )
