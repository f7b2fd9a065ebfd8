"""Parse the customer and ticket CSV exports line by line against a declared layout.

Files are read as UTF-8 text and split with column expressions. Spark's CSV reader is unsuitable
here: it keeps the raw line only when its own permissive parsing fails, and it does not
distinguish too many fields from too few. For files with an unknown layout or multiline
records, see :mod:`staycast.sources.csv_scan`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.parsing import (
    infer_type,
    null_if_missing,
    parse_text,
    split_fields,
    unquote,
)
from staycast.sources.workspace import cached, materialize

_FIELDS = split_fields("raw_line")


class Field(NamedTuple):
    """One field of an export. A line whose ``required`` field is null is rejected."""

    header: str
    data_type: str
    required: bool = False

    @property
    def column(self) -> str:
        return self.header.lower()


@dataclass(frozen=True)
class Layout:
    """The fields of an export, in file order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def header(self) -> str:
        return ",".join(field.header for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


CRM_EXPORT = Layout(
    "crm",
    (
        Field("CustomerID", "bigint"),
        Field("Customer_Location_Postcode", "string"),
        Field("Contract_Type", "string"),
        Field("Recent_Plan_Change", "string"),
        Field("Has_Bundled_Services", "boolean", required=True),
        Field("Tenure_Months", "int"),
        Field("Monthly_Charge", "double"),
        Field("Data_Usage_GB", "double"),
        Field("Account_Balance", "double"),
        Field("Churned", "boolean", required=True),
    ),
)

UNLABELLED_CRM_EXPORT = Layout("crm", CRM_EXPORT.fields[:-1])

TICKETS_EXPORT = Layout(
    "tickets",
    (
        Field("TicketID", "bigint"),
        Field("CustomerID", "bigint"),
        Field("Date_Created", "timestamp_ntz"),
        Field("Ticket_Category", "string"),
        Field("Resolution_Time_Hours", "double"),
        Field("Was_Reopened", "boolean"),
        Field("Notes", "string"),
    ),
)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a file, folder or glob into one ``(file_name, raw_line)`` row per line."""
    return _select_line_columns(spark.read.text(location))


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files that arrive in ``location``, with the schema of :func:`read_lines`."""
    reader = spark.readStream.schema("value string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _select_line_columns(reader.text(location))


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


@contextmanager
def parsed_files(lines: DataFrame, layout: Layout) -> Iterator[DataFrame]:
    """Parse whole files by their own headers and yield the cached :func:`parse_lines` result.

    A reordered header shows up among the rejected lines. Only then are the files parsed again,
    with their fields matched by name. If a file has conflicting headers, all its lines are
    rejected as ``mixed_headers``.
    """
    with cached(parse_lines(lines, layout)) as parsed:
        if (
            _detect_headers(get_rejected_lines(parsed, layout), layout)
            .filter("reordered")
            .isEmpty()
        ):
            yield parsed
            return
    headers = (
        _detect_headers(lines, layout)
        .groupBy("file_name")
        .agg(
            F.max("reordered").alias("reordered"),
            F.struct(
                F.min("raw_line").alias("line"),
                F.min("places").alias("places"),
                F.min("width").alias("width"),
                (F.min("places") != F.max("places")).alias("mixed"),
            ).alias("_header"),
        )
    )
    headers = materialize(headers.filter("reordered").drop("reordered"))
    with cached(
        parse_lines(lines.join(headers, "file_name", "left"), layout)
    ) as parsed:
        yield parsed


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each data line into typed columns, adding a rejection ``reason`` and ``field_name``.

    Headers and blank lines are dropped. ``reason`` is null for a valid line, otherwise the first
    match among ``surplus_fields``, ``bad_value`` (cannot be parsed as its type) and ``null_flag``
    (a required field is null). ``field_name`` is the leftmost field with that error. Only
    rejected lines keep their ``raw_line``.
    """
    typed_exprs = [
        f"{parse_text(_text_column_name(f), f.data_type)} AS {f.column}"
        for f in layout.fields
    ]
    checks = [
        f"WHEN size(_fields) > {len(layout.fields)} THEN ('surplus_fields', string(NULL))"
    ]
    data_lines = lines.filter(_is_data_line(layout)).withColumn(
        "_fields", F.expr(_FIELDS)
    )
    if "_header" in lines.columns:
        data_lines = _reorder_fields(data_lines)
        checks.insert(0, "WHEN _header.mixed THEN ('mixed_headers', string(NULL))")
    checks += [
        f"WHEN {_text_column_name(f)} IS NOT NULL AND {f.column} IS NULL THEN ('bad_value', '{f.header}')"
        for f in layout.fields
        if f.data_type != "string"
    ]
    checks += [
        f"WHEN {f.column} IS NULL THEN ('null_flag', '{f.header}')"
        for f in layout.fields
        if f.required
    ]
    # Use a generator to block predicate pushdown. Filters pushed through a projection would
    # split the line again for every field they reference.
    validation_expr = f"inline(array(CASE {' '.join(checks)} ELSE (NULL, NULL) END))"
    return (
        _add_text_columns(data_lines, layout)
        .selectExpr("*", *typed_exprs)
        .selectExpr(
            *lines.columns,
            *layout.columns,
            f"{validation_expr} AS (reason, field_name)",
        )
        .withColumn("raw_line", F.when(F.isnotnull("reason"), F.col("raw_line")))
        .drop("_header")
    )


def get_accepted_rows(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return one typed row per valid line."""
    return parsed.filter(F.isnull("reason")).select(*layout.columns)


def get_rejected_lines(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return the raw rejected lines with their ``reason`` and ``field_name``."""
    return parsed.filter(F.isnotnull("reason")).drop(*layout.columns)


def infer_field_types(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the inferred type and the null and non-null counts for each file and field.

    A file whose types differ from the other files' has an invalid value or shifted columns. Lines
    with extra fields are excluded, since their values cannot be matched to fields.
    """
    profiles = [
        F.expr(f"""struct(
                '{field.header}' AS field_name,
                {infer_type(_text_column_name(field))} AS inferred_type,
                count(_fields) - count({_text_column_name(field)}) AS null_values,
                count({_text_column_name(field)}) AS filled_values)""")
        for field in layout.fields
    ]
    # Null out excluded lines instead of dropping them, so files without data stay in the report.
    is_included = _is_data_line(layout) & (
        F.array_size("_fields") <= len(layout.fields)
    )
    return (
        lines.withColumn("_fields", F.expr(_FIELDS))
        .withColumn("_fields", F.when(is_included, F.col("_fields")))
        .transform(_add_text_columns, layout)
        .groupBy("file_name")
        .agg(F.array(*profiles).alias("profiles"))
        .select("file_name", F.inline("profiles"))
    )


def _is_data_line(layout: Layout) -> Column:
    return (F.col("raw_line") != layout.header) & (F.trim("raw_line") != "")


def _detect_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that contain more than half of the layout's field names.

    ``places`` holds each field's 1-based position in the line, or 0 if it is absent.
    """
    names = F.expr(f"transform({_FIELDS}, field -> lower({unquote('field')}))")
    positions = F.array(
        *[F.array_position("names", column) for column in layout.columns]
    )
    out_of_order = F.filter(
        "places", lambda position, i: (position > 0) & (position != i + 1)
    )
    return (
        lines.filter(F.lower("raw_line").rlike("|".join(layout.columns)))
        .select("file_name", "raw_line", names.alias("names"))
        .withColumns({"places": positions.cast("array<int>"), "width": F.size("names")})
        .filter(2 * F.size(F.array_remove("places", 0)) > len(layout.fields))
        .withColumn("reordered", F.size(out_of_order) > 0)
    )


def _reorder_fields(lines: DataFrame) -> DataFrame:
    """Put ``_fields`` in layout order for files that have a ``_header``. Extra fields stay last."""
    reordered_expr = """concat(
        transform(_header.places, place -> get(_fields, place - 1)),
        slice(_fields, _header.width + 1, 1))"""
    return lines.filter("NOT raw_line <=> _header.line").withColumn(
        "_fields", F.expr(f"coalesce({reordered_expr}, _fields)")
    )


def _add_text_columns(lines: DataFrame, layout: Layout) -> DataFrame:
    """Extract each of the ``_fields`` into an unquoted string column, null if it is missing."""
    names = [_text_column_name(field) for field in layout.fields]
    lines = lines.selectExpr(
        "*", *[f"get(_fields, {i}) AS {name}" for i, name in enumerate(names)]
    )
    for step in (unquote, null_if_missing):
        lines = lines.withColumns({name: F.expr(step(name)) for name in names})
    return lines


def _text_column_name(field: Field) -> str:
    return f"_text_{field.column}"
