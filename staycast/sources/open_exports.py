"""Parse customer and ticket exports with any column order, string IDs and extra attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.names import literal, quote_identifier
from staycast.functions.parsing import (
    ANY_DATE,
    NUMBER_OR_FLAG,
    PARSE_FORMAT_KEY,
    parse_text,
)
from staycast.sources.csv_exports import Field
from staycast.sources.csv_scan import POSITION_COLUMNS, TextTable

_CUSTOMER_TEXT_COLUMNS = ("CustomerID", "Contract_Type", "Recent_Plan_Change")
_POSTCODE = "Customer_Location_Postcode"
_BUNDLE = "Has_Bundled_Services"
_LABEL = "Churned"


def get_customer_fields(
    table: TextTable, for_training: bool = True
) -> dict[str, Field]:
    """Map customer column names to fields, treating unrecognised columns as numeric attributes.

    Attributes keep their exact header name, which is also their key in requests. Training
    requires all attributes and the label; scoring requires neither.
    """
    _require_export_columns(
        table, [*_CUSTOMER_TEXT_COLUMNS, _BUNDLE, *[_LABEL] * for_training], "customer"
    )
    known_fields = [
        Field(name, "string") for name in (*_CUSTOMER_TEXT_COLUMNS, _POSTCODE)
    ]
    known_fields.append(Field(_LABEL, "boolean", required=for_training))
    fields = {field.column: field for field in known_fields if table.slot(field.header)}
    attributes = [name for name in table.names if name.lower() not in fields]
    return fields | {
        name: Field(name, NUMBER_OR_FLAG, for_training) for name in attributes
    }


def get_ticket_fields(table: TextTable) -> dict[str, Field]:
    """Map ticket column names to fields, ignoring extra columns."""
    fields = [
        Field("TicketID", "string"),
        Field("CustomerID", "string"),
        Field("Date_Created", ANY_DATE),
        Field("Ticket_Category", "string"),
        Field("Resolution_Time_Hours", "double"),
        Field("Was_Reopened", "boolean"),
    ]
    _require_export_columns(table, [field.header for field in fields], "ticket")
    return {field.column: field for field in fields}


def parse_records(table: TextTable, fields: dict[str, Field]) -> DataFrame:
    """Parse each record into a ``typed`` struct, adding a rejection ``reason`` and ``field_name``.

    A malformed record keeps its reason. Others are checked for ``bad_value``, then ``null_value``.
    """
    typed_exprs, type_checks, null_checks = [], [], []
    for column, field in fields.items():
        raw_column = table.slot(field.header)
        name_literal = literal(field.header)
        is_null = f"typed.{quote_identifier(column)} IS NULL"
        typed_exprs.append(
            f"{parse_text(raw_column, field.data_type)} AS {quote_identifier(column)}"
        )
        type_checks.append(
            f"WHEN {raw_column} IS NOT NULL AND {is_null} THEN struct('bad_value', {name_literal})"
        )
        if field.required:
            null_checks.append(
                f"WHEN {is_null} THEN struct('null_value', {name_literal})"
            )
    malformed_check = "WHEN malformed IS NOT NULL THEN struct(string(malformed) AS col1, NULL AS col2)"
    # Use a generator to block predicate pushdown, so filters do not parse every value again.
    validation_expr = f"inline(array(CASE {' '.join([malformed_check, *type_checks, *null_checks])} END))"
    return (
        table.records.withColumnRenamed("reason", "malformed")
        .selectExpr("*", f"struct({', '.join(typed_exprs)}) AS typed")
        .selectExpr(
            "* EXCEPT (malformed)", f"{validation_expr} AS (reason, field_name)"
        )
    )


def get_accepted_records(parsed: DataFrame, fields: dict[str, Field]) -> DataFrame:
    """Return the valid records as typed columns.

    Each column stores its parse format in metadata, so that serving can accept the same format.
    """
    columns = [
        F.col("typed")[column].alias(
            column, metadata={PARSE_FORMAT_KEY: field.data_type}
        )
        for column, field in fields.items()
    ]
    return parsed.filter(F.isnull("reason")).select(*POSITION_COLUMNS, *columns)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected records with their position, ``reason`` and ``field_name``."""
    rejected = parsed.filter(F.isnotnull("reason"))
    return rejected.select(*POSITION_COLUMNS, "raw_record", "reason", "field_name")


def _require_export_columns(
    table: TextTable, names: Sequence[str], export_name: str
) -> None:
    missing = [name for name in names if table.slot(name) is None]
    if missing:
        raise ValueError(
            f"The {export_name} export lacks required columns: {', '.join(missing)}."
        )
