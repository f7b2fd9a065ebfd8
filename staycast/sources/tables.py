"""Parquet table I/O helpers and explicit schemas for the two streaming sources."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

TICKETS_SCHEMA = (
    "ticketid bigint, customerid bigint, date_created timestamp_ntz, ticket_category string, "
    "resolution_time_hours double, was_reopened boolean, notes string, loaded_at timestamp_ntz"
)
REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, caller string, payload string"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fail if the path exists."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(
    rejected_df: DataFrame, output_dir: str, reason_cols: Sequence[str]
) -> DataFrame:
    """Write rejected rows to ``<output_dir>/quarantine`` and log the row count per reason."""
    path = f"{output_dir}/quarantine"
    quarantine_df = write_table(rejected_df, path)
    if log.isEnabledFor(logging.INFO):
        for *reason, row_count in quarantine_df.groupBy(*reason_cols).count().collect():
            log.info(
                "%s: %d rows with %s",
                path,
                row_count,
                " in ".join(filter(None, reason)),
            )
    return quarantine_df


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small Python list, such as a report or a lookup table.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their
    size and no Python worker is needed to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing all missing columns. Matching is case-insensitive."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise ValueError(
            f"The {table_name} table lacks required columns: {', '.join(missing)}."
        )
