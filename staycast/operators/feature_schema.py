"""Feature schema, inferred from the training tables and frozen for all later scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from staycast.functions.names import safe_column_names
from staycast.functions.parsing import PARSE_FORMAT_KEY
from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback
from staycast.operators.tickets import TICKET_COLUMNS
from staycast.sources import files
from staycast.sources.tables import require_columns, create_small_table

CATEGORICAL_COLUMNS = ("contract_type", "recent_plan_change")
CUSTOMER_COLUMNS = ("customerid", "has_bundled_services", *CATEGORICAL_COLUMNS)
ROW_ID_COLUMNS = ("row_id", "file_name", "record_no")
NON_FEATURE_COLUMNS = (
    *ROW_ID_COLUMNS,
    "customerid",
    "customer_location_postcode",
    "churned",
)


class Feature(NamedTuple):
    """One entry of the feature vector.

    ``name`` includes its ``level`` verbatim; ``column`` is the sanitized column name.
    ``source`` is the customer or ticket column it derives from, or None for a ticket aggregate.
    """

    name: str
    column: str
    source: str | None
    level: str | None


@dataclass(frozen=True)
class FeatureSchema:
    """Metadata needed to build the same feature vector for any later batch.

    ``attributes`` are the customer columns that pass through unchanged. ``levels`` holds the
    sorted values of the ticket category and of each categorical customer column. The first level
    of a customer column is its reference level and gets no feature. ``spellings`` maps lowercase
    column names to the formats used to parse ids, dates and attributes during training; scoring
    requests may use the same formats.
    """

    attributes: tuple[str, ...]
    levels: Mapping[str, tuple[str, ...]]
    lookback: Lookback = DEFAULT_LOOKBACK
    spellings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def learn(
        cls,
        customers: DataFrame,
        tickets: DataFrame,
        lookback: Lookback = DEFAULT_LOOKBACK,
    ) -> FeatureSchema:
        """Infer the schema from the full tables, including rows excluded from training."""
        require_columns(customers, CUSTOMER_COLUMNS, "customer")
        require_columns(tickets, TICKET_COLUMNS, "ticket")
        attributes = get_attribute_columns(customers)
        levels = learn_levels(
            (customers, CATEGORICAL_COLUMNS), (tickets, ["ticket_category"])
        )
        return cls(attributes, levels, lookback, get_column_formats(customers, tickets))

    @cached_property
    def features(self) -> tuple[Feature, ...]:
        """The features in vector order.

        Attributes come first, then ticket aggregates, category counts, and contract and plan flags.
        """
        aggregates = (
            "total_tickets",
            "avg_res_time",
            "reopened_tkt_count",
            self.lookback.column,
        )
        entries = [(name.lower(), name, None) for name in self.attributes]
        entries += [(name, None, None) for name in aggregates]
        entries += [
            (f"count_{level}", "ticket_category", level)
            for level in self.levels["ticket_category"]
        ]
        for source in CATEGORICAL_COLUMNS:
            entries += [
                (f"{source}_{level}", source, level)
                for level in self.levels[source][1:]
            ]
        reserved = (*NON_FEATURE_COLUMNS, *CATEGORICAL_COLUMNS)
        columns = safe_column_names([name for name, _, _ in entries], reserved)
        return tuple(
            Feature(name, column, source, level)
            for (name, source, level), column in zip(entries, columns, strict=True)
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self.features]

    def level_columns(self, source: str) -> dict[str, str]:
        """Map column names to levels for the features derived from one categorical column."""
        return {f.column: f.level for f in self.features if f.source == source}

    def name_of(self, index_column: str = "feature_no") -> Column:
        """Return an expression that looks up the feature name by its index."""
        return F.lit(self.names)[F.col(index_column)].alias("feature")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, in vector order."""
        rows = [(index, f.name, f.level) for index, f in enumerate(self.features)]
        return create_small_table(
            spark, rows, "feature_no int, feature string, level_value string"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the schema to ``features.json`` in ``folder``."""
        content: dict[str, Any] = {
            "attributes": self.attributes,
            "levels": dict(self.levels),
            "as_of": self.lookback.as_of.isoformat(),
            "lookback_days": self.lookback.days,
            "spellings": dict(self.spellings),
            "features": [feature._asdict() for feature in self.features],
        }
        files.write_json(spark, f"{folder}/features.json", content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureSchema:
        content = files.read_json(spark, f"{folder}/features.json")
        return cls(
            tuple(content["attributes"]),
            {source: tuple(levels) for source, levels in content["levels"].items()},
            Lookback(date.fromisoformat(content["as_of"]), content["lookback_days"]),
            content["spellings"],
        )


def get_attribute_columns(customers: DataFrame) -> tuple[str, ...]:
    """Return the customer columns used as passthrough features, in schema order."""
    excluded_columns = (*NON_FEATURE_COLUMNS, *CATEGORICAL_COLUMNS)
    fields = [f for f in customers.schema if f.name.lower() not in excluded_columns]
    unsupported = [
        f.name for f in fields if not isinstance(f.dataType, NumericType | BooleanType)
    ]
    if unsupported:
        raise ValueError(
            f"Customer columns must be numeric or boolean to become features: {', '.join(unsupported)}."
        )
    return tuple(f.name for f in fields)


def get_column_formats(customers: DataFrame, tickets: DataFrame) -> dict[str, str]:
    """Return the parse formats of ids, dates and attributes.

    Each format comes from the column's metadata, falling back to its data type.
    """
    fields = [*tickets.select("ticketid", "date_created").schema, *customers.schema]
    return {
        f.name.lower(): f.metadata.get(PARSE_FORMAT_KEY, f.dataType.simpleString())
        for f in fields
    }


def unpivot_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``(column_name, level_value)`` rows, dropping nulls."""
    string_df = df.select(*[F.col(name).cast("string").alias(name) for name in columns])
    levels_df = string_df.unpivot([], list(columns), "column_name", "level_value")
    return levels_df.filter(F.isnotnull("level_value"))


def learn_levels(
    *tables: tuple[DataFrame, Sequence[str]], max_levels: int | None = None
) -> dict[str, tuple[str, ...]]:
    """Collect each given column's distinct non-null values, verbatim and sorted by code point.

    Each level becomes a feature. Set ``max_levels`` to fail fast on high cardinality, such as free
    text in a categorical column.
    """
    levels_df = reduce(
        DataFrame.union, [unpivot_levels(df, columns) for df, columns in tables]
    )
    level_rows = (
        levels_df.distinct().take(max_levels + 1)
        if max_levels
        else levels_df.distinct().collect()
    )
    if max_levels and len(level_rows) > max_levels:
        raise ValueError(
            f"The categorical columns have over {max_levels} levels between them."
        )
    return {
        column: tuple(sorted(level for source, level in level_rows if source == column))
        for _, columns in tables
        for column in columns
    }


def get_category_columns(tickets: DataFrame) -> dict[str, str]:
    """Map count column names to categories for every category present in the tickets."""
    levels = learn_levels((tickets, ["ticket_category"]))["ticket_category"]
    return dict(
        zip(
            safe_column_names(f"count_{level}" for level in levels), levels, strict=True
        )
    )
