"""Read CSV files of any layout, using each file's own header."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.parsing import (
    NULL_TEXTS,
    infer_type,
    null_if_missing,
    parse_text,
    split_fields,
    unquote,
)
from staycast.sources.csv_records import read_records

POSITION_COLUMNS = ("file_name", "record_no")


class TextTable(NamedTuple):
    """Untyped CSV ``records`` and their column ``names``, in order of first appearance.

    Each record has its position, its ``raw_record``, a ``reason`` if it is malformed, and one
    string column per name. These are named by index, because a header may contain any characters.
    """

    names: list[str]
    records: DataFrame

    def slot(self, name: str) -> str | None:
        """Return the ``_c<n>`` column for a case-insensitive name, or None if no file has it."""
        lower_names = [column.lower() for column in self.names]
        return (
            f"_c{lower_names.index(name.lower())}"
            if name.lower() in lower_names
            else None
        )


class CsvScan(NamedTuple):
    """The typed ``rows``, and the ``rejected`` records with their position, text and ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_text_table(
    spark: SparkSession, location: str, null_texts: Sequence[str] = NULL_TEXTS
) -> TextTable:
    """Read UTF-8 CSV files as string columns, matching their fields by name.

    Columns absent from a file, missing trailing fields and ``null_texts`` are read as null.
    The rejection reasons are ``surplus_fields`` and ``unclosed_quote``.
    """
    fields_expr = (
        f"transform({split_fields('raw_record')}, field -> {unquote('field')})"
    )
    records = read_records(spark, location).withColumn("fields", F.expr(fields_expr))
    headers = records.filter("record_no = 0 AND NOT unclosed").select(
        "file_name", "fields"
    )
    names = _collect_column_names(headers)
    header_names = F.transform("fields", lambda name: F.lower(name))
    positions = F.array(
        *[F.array_position(header_names, F.lower(F.lit(name))) - 1 for name in names]
    )
    layouts = headers.select(
        "file_name",
        F.size("fields").alias("width"),
        positions.cast("array<int>").alias("places"),
    )
    reason_expr = """CASE
        WHEN unclosed THEN 'unclosed_quote'
        WHEN size(fields) > width THEN 'surplus_fields' END"""
    text_exprs = [
        f"{null_if_missing(f'get(fields, places[{i}])', null_texts)} AS _c{i}"
        for i in range(len(names))
    ]
    data_records = records.filter("record_no > 0 OR unclosed").join(
        layouts, "file_name", "left"
    )
    return TextTable(
        names,
        data_records.selectExpr(
            *POSITION_COLUMNS, "raw_record", f"{reason_expr} AS reason", *text_exprs
        ),
    )


def scan_csv(
    spark: SparkSession,
    location: str,
    *,
    text_columns: Collection[str] = (),
    null_texts: Sequence[str] = NULL_TEXTS,
) -> CsvScan:
    """Read files with :func:`read_text_table` and infer the schema from all well-formed records.

    ``null_texts`` become null first, so an ``N/A`` does not turn a numeric column into a string.
    ``text_columns`` always remain strings, which preserves leading zeros.
    """
    table = read_text_table(spark, location, null_texts)
    if not table.names:
        raise ValueError(f"There is no CSV header at {location}.")
    raw_columns = [table.slot(name) for name in table.names]
    accepted = table.records.filter(F.isnull("reason"))
    inferred_types = accepted.selectExpr(
        *[f"{infer_type(column)} AS {column}" for column in raw_columns]
    ).first()
    keep_as_text = {name.lower() for name in text_columns}
    typed_exprs = [
        column if name.lower() in keep_as_text else parse_text(column, data_type)
        for column, name, data_type in zip(
            raw_columns, table.names, inferred_types, strict=True
        )
    ]
    rejected = table.records.filter(F.isnotnull("reason")).drop(*raw_columns)
    return CsvScan(accepted.selectExpr(*typed_exprs).toDF(*table.names), rejected)


def _collect_column_names(headers: DataFrame) -> list[str]:
    """Return the distinct column names across all files, ordered by file name, then position.

    Only one row per distinct header is collected to the driver.
    """
    names: dict[str, str] = {}
    layouts = (
        headers.groupBy("fields").agg(F.min("file_name").alias("file_name")).collect()
    )
    for header, file_name in sorted(layouts, key=lambda layout: layout.file_name):
        if len({name.lower() for name in header}) < len(header):
            raise ValueError(f"The header of {file_name} names a column twice.")
        for name in header:
            names.setdefault(name.lower(), name)
    return list(names.values())
