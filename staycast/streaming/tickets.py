"""Streaming jobs for support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback
from staycast.jobs.incremental import TicketSummaryTable, load_pinned_model
from staycast.operators.features import (
    attach_features,
    validate_for_scoring,
    build_ticket_features,
)
from staycast.operators.history import compute_daily_volume
from staycast.operators.tickets import TICKET_COLUMNS
from staycast.sources.stored_tables import UpsertTable
from staycast.sources.tables import create_small_table
from staycast.streaming.base import StreamJob


class TicketSummaryStream(StreamJob):
    """Maintains the per-customer ticket summary. The stored table is its only state."""

    stateful = False

    def __init__(
        self, spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
    ) -> None:
        super().__init__(spark, folder)
        self.summary = TicketSummaryTable(
            spark, f"{folder}/summary", lookback, by_category=True
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(*TICKET_COLUMNS)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.summary.read().drop("first_load", "last_load")


class DailyTicketStream(StreamJob):
    """Maintains ticket volume per day and category; late tickets count toward their event date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = UpsertTable(
            spark, f"{folder}/days", ["ticket_day", "ticket_category"]
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        return compute_daily_volume(source_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()


class LiveRescoreStream(StreamJob):
    """Rescores a static table of customers as their tickets arrive.

    Each customer is initially scored with no tickets. The running ticket features are streaming
    state whose schema depends on the model's feature list, so ``folder`` is pinned to its initial
    model version. Use a new directory to upgrade the model.
    """

    def __init__(self, customers: DataFrame, model_location: str, folder: str) -> None:
        super().__init__(customers.sparkSession, folder)
        self.customers = validate_for_scoring(customers).usable
        self.scores = UpsertTable(self.spark, f"{folder}/scores", ["row_id"])
        self.model = load_pinned_model(self.scores, model_location)

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if not self.scores.exists():
            empty_df = create_small_table(self.spark, [], source_df.schema)
            self.scores.upsert(
                self.model.score(self.customers, empty_df).drop("features"), 0
            )
        return super().start(source_df, interval)

    def plan(self, source_df: DataFrame) -> DataFrame:
        return build_ticket_features(source_df, self.model.schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = attach_features(
            self.customers, batch_df, self.model.schema, how="inner"
        )
        self.scores.upsert(
            self.model.classifier.score(changed_df).drop("features"), batch_id + 1
        )

    def read(self) -> DataFrame:
        return self.scores.read()
