"""Persisted tables that are updated incrementally with each load instead of being rebuilt."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.timeframe import (
    DEFAULT_LOOKBACK,
    DEFAULT_LOOKBACK_DAYS,
    Lookback,
    timestamp_literal,
)
from staycast.learning.model import ChurnModel
from staycast.operators.history import build_summary_snapshots
from staycast.operators.joins import lookup_join
from staycast.operators.tickets import (
    PARTIAL_TOTALS,
    compute_category_totals,
    partial_totals,
    recent_count,
    cast_ticket_columns,
)
from staycast.sources.stored_tables import SnapshotTable, TotalsTable, UpsertTable
from staycast.sources.workspace import materialize


class TicketSummaryTable:
    """Per-customer ticket summary, updated incrementally without rereading older tickets.

    The table stores partial aggregates (sums and counts), so a load can be added without reading
    existing data. With ``by_category`` it also stores per-category row counts in a map, so new
    categories need no schema change. Recent counts are only valid for one cutoff, so loads with a
    different cutoff are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback: Lookback = DEFAULT_LOOKBACK,
        by_category: bool = False,
    ) -> None:
        self.table = TotalsTable(spark, path, self._add_up)
        self.lookback = lookback
        self.by_category = by_category

    def merge(self, tickets: DataFrame, load_no: int) -> None:
        """Merge a ticket load. Load numbers must increase; already applied loads are skipped."""
        if self.table.has_applied(load_no):
            return
        cutoff = self.lookback.cutoff.isoformat()
        self.table.pin({"recent_from": cutoff, "by_category": self.by_category})
        load_totals = self._totals(tickets).select(
            "*", F.lit(load_no).alias("first_load"), F.lit(load_no).alias("last_load")
        )
        self.table.add(load_totals, load_no)

    def read(self) -> DataFrame:
        """Return the summary with first and last load numbers, plus category counts if enabled."""
        output_columns = [
            "customerid",
            "total_tickets",
            F.try_divide("hours_sum", "hours_count").alias("avg_res_time"),
            "reopened_tkt_count",
            self.lookback.column,
        ]
        if self.by_category:
            entries = F.sort_array(F.map_entries("category_rows"))
            output_columns += [
                entries["key"].alias("categories"),
                entries["value"].alias("category_rows"),
            ]
        return self.table.read().select(*output_columns, "first_load", "last_load")

    def _totals(self, tickets: DataFrame) -> DataFrame:
        if self.by_category:
            return compute_category_totals(tickets, self.lookback)
        tickets = cast_ticket_columns(tickets).filter(F.isnotnull("customerid"))
        return tickets.groupBy("customerid").agg(
            *partial_totals(), recent_count(self.lookback)
        )

    def _add_up(self, totals: DataFrame) -> DataFrame:
        """Merge partial aggregates across loads.

        Groups stay small because there are few parts, each with at most one row per customer.
        """

        def sum_maps(left: Column, right: Column) -> Column:
            return F.map_zip_with(
                left, right, lambda _, a, b: F.zeroifnull(a) + F.zeroifnull(b)
            )

        sums = [
            F.sum(name).alias(name) for name in (*PARTIAL_TOTALS, self.lookback.column)
        ]
        if self.by_category:
            empty_map = F.create_map().cast("map<string, bigint>")
            category_maps = F.collect_list("category_rows")
            sums.append(
                F.aggregate(category_maps, empty_map, sum_maps).alias("category_rows")
            )
        return totals.groupBy("customerid").agg(
            *sums,
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )


class ScoreTable:
    """Scores keyed by ``row_id``, refreshed by rescoring only customers with new tickets.

    Run numbers must increase; already applied runs are skipped. The table is pinned to its initial
    model version so that scores stay comparable. Create a new table to use a newer version.
    """

    def __init__(self, spark: SparkSession, path: str, model_path: str) -> None:
        previous_columns = {"previous_probability": "probability"}
        self.table = UpsertTable(spark, path, ["row_id"], previous=previous_columns)
        self.model = load_pinned_model(self.table, model_path)

    def score_all(self, customers: DataFrame, tickets: DataFrame, run_no: int) -> None:
        """Score and upsert all customers. Any prior score is read as ``previous_probability``."""
        scores = self.model.score(customers, tickets).drop("features")
        audit_columns = {
            "previous_probability": F.lit(None).cast("double"),
            "run_no": F.lit(run_no),
        }
        self.table.upsert(scores.withColumns(audit_columns), run_no)

    def refresh(
        self, customers: DataFrame, tickets: DataFrame, since: date, run_no: int
    ) -> None:
        """Rescore customers with a ticket loaded at or after ``since``, using all their tickets."""
        is_new = (F.col("loaded_at") >= timestamp_literal(since)) & F.isnotnull(
            "customerid"
        )
        changed_ids = materialize(
            tickets.filter(is_new).select("customerid").distinct()
        )
        affected_customers, affected_tickets = (
            lookup_join(df, changed_ids, ["customerid"], "left_semi")
            for df in (customers, tickets)
        )
        self.score_all(affected_customers, affected_tickets, run_no)

    def read(self) -> DataFrame:
        return self.table.read()


def load_pinned_model(score_table: UpsertTable, model_path: str) -> ChurnModel:
    """Load a score table's pinned model version, pinning the latest version on first use."""
    model = ChurnModel.load(
        score_table.spark, model_path, score_table.settings().get("model_version")
    )
    score_table.pin({"model_version": model.version})
    return model


def backfill_summaries(
    tickets: DataFrame,
    dates: Sequence[date],
    path: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Write a point-in-time ticket summary for each date, leaving other snapshots unchanged."""
    table = SnapshotTable(tickets.sparkSession, path)
    table.replace(build_summary_snapshots(tickets, dates, lookback_days), dates)
    return table.read()
