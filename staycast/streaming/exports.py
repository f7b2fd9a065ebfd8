"""Streaming ingestion of ticket CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.numeric import total
from staycast.sources.csv_exports import (
    TICKETS_EXPORT,
    get_accepted_rows,
    parsed_files,
    get_rejected_lines,
)
from staycast.sources.stored_tables import AppendTable
from staycast.sources.tables import create_small_table
from staycast.streaming.base import StreamJob

LOAD_LOG_SCHEMA = (
    "file_name string, accepted bigint, rejected bigint, "
    "first_created timestamp_ntz, last_created timestamp_ntz"
)


class TicketExportStream(StreamJob):
    """Appends valid rows to ``tickets`` and rejected lines to ``quarantine``, exactly once.

    The source is :func:`staycast.sources.csv_exports.stream_lines`.
    """

    stateful = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tickets = AppendTable(spark, f"{folder}/tickets")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.load_log = AppendTable(spark, f"{folder}/load_log")

    def plan(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("file_name", "raw_line")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with parsed_files(batch_df, TICKETS_EXPORT) as parsed_df:
            self.tickets.append(get_accepted_rows(parsed_df, TICKETS_EXPORT), batch_id)
            self.quarantine.append(
                get_rejected_lines(parsed_df, TICKETS_EXPORT), batch_id
            )
            self.load_log.append(_build_load_log(batch_df, parsed_df), batch_id)

    def read(self) -> DataFrame:
        """Return the load log: accepted and rejected line counts and the date range per file."""
        if not self.load_log.exists():
            return create_small_table(self.spark, [], LOAD_LOG_SCHEMA)
        return self.load_log.read()


def _build_load_log(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    is_accepted = F.isnull("reason")
    outcomes_df = parsed_df.select(
        "file_name",
        is_accepted.cast("int").alias("accepted"),
        (~is_accepted).cast("int").alias("rejected"),
        F.when(is_accepted, F.col("date_created")).alias("created"),
    )
    # Union in the file names so that files without data rows still appear in the log.
    return (
        outcomes_df.unionByName(lines_df.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            total("accepted").alias("accepted"),
            total("rejected").alias("rejected"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )
