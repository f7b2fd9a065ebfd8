"""Shared streaming components: file sources and exactly-once writes to stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.session import JSON_SETTINGS, session_settings
from staycast.sources.tables import REQUESTS_SCHEMA, TICKETS_SCHEMA
from staycast.sources.workspace import cached

DEFAULT_FILES_PER_BATCH = 1000


def stream_tickets(
    spark: SparkSession, path: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Read the ticket Parquet files arriving in ``path`` as a stream."""
    return _stream_parquet(spark, path, TICKETS_SCHEMA, files_per_batch)


def stream_requests(
    spark: SparkSession, path: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Read the request Parquet files arriving in ``path`` as a stream."""
    return _stream_parquet(spark, path, REQUESTS_SCHEMA, files_per_batch)


def _stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate rows within and across micro-batches. State is never evicted.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task, whereas an aggregation
    combines them map-side first. The current timestamp identifies the batch: Spark holds it
    constant within each batch and reuses it when the batch is replayed after a failure.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for streaming jobs with idempotent writes keyed by batch ID.

    After a failure, Spark replays the last batch with the same ID and contents, and the stored
    tables skip batch IDs that are already committed.
    """

    # Whether :meth:`plan` aggregates and therefore uses Spark's state store.
    stateful: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that emits each micro-batch's new or changed rows."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch produced by :meth:`plan`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger at ``interval`` (e.g. ``"1 minute"``), or use ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query clones the session on start, so it retains these settings.
        with session_settings(self.spark, JSON_SETTINGS):
            return (
                self.plan(source_df)
                .writeStream.outputMode("update")
                .foreachBatch(self._compute_and_write if self.stateful else self.write)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(source_df).awaitTermination()

    def _compute_and_write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators commit state as the batch is computed, so evaluate it fully and only
        # once, whether ``write`` then reads it several times or skips it as a replay.
        with cached(batch_df):
            batch_df.count()
            self.write(batch_df, batch_id)
