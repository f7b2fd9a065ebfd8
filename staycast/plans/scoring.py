"""Batch scoring of new customers with a saved model, and reports built on the scores."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.timeframe import timestamp_literal
from staycast.jobs.incremental import ScoreTable
from staycast.jobs.scoring import score_tables
from staycast.learning.learners import Learner, RandomForest, fit, run_fits_concurrently
from staycast.learning.model import ChurnModel
from staycast.operators import retention
from staycast.plans.inputs import (
    SCORING_LEARNER,
    load_training_data,
    read_scoring_tables,
    publish_scoring_model,
)
from staycast.sources.tables import read_table, table_path, write_table
from staycast.sources.workspace import materialize, new_run_folder

LAST_FULL_SCORING = date(2025, 8, 18)

_TICKET_COUNTS = ("total_tickets", "tickets_last_90_days")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a churn probability and class for each new customer."""
    scores = _run_batch_scoring(spark, data_dir)
    return scores.select(
        "row_id", "customerid", *_TICKET_COUNTS, "prediction", "probability"
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk customers per contract type, for retention calls."""
    return retention.get_top_risk_customers(_run_batch_scoring(spark, data_dir))


def expected_churn_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected churners and monthly charges at risk per postcode."""
    return retention.compute_expected_churn(_run_batch_scoring(spark, data_dir))


def outcome_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest scores against churn outcomes observed later, per contract type."""
    outcomes = read_table(spark, data_dir, "churn_outcomes")
    scored = retention.with_outcomes(_run_batch_scoring(spark, data_dir), outcomes)
    return retention.backtest(
        write_table(scored, new_run_folder(spark, "scores_with_outcomes"))
    )


def score_table_upsert(
    spark: SparkSession, data_dir: str, since: date = LAST_FULL_SCORING
) -> DataFrame:
    """Build a score table, upsert scores for customers with new tickets and return the table."""
    customers, tickets = read_scoring_tables(spark, data_dir)
    model_location = publish_scoring_model(spark, data_dir)
    score_table = ScoreTable(
        spark, new_run_folder(spark, "score_table"), model_location
    )
    score_table.score_all(
        customers,
        tickets.filter(F.col("loaded_at") < timestamp_literal(since)),
        run_no=1,
    )
    score_table.refresh(customers, tickets, since, run_no=2)
    return score_table.read().select(
        "row_id",
        "customerid",
        "run_no",
        *_TICKET_COUNTS,
        "probability",
        "previous_probability",
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model type's scores before and after a save/load round trip; they must match."""
    data = load_training_data(spark, data_dir)
    matrix = materialize(data.matrix)
    scoring_tables = read_scoring_tables(spark, data_dir)

    def score_round_trip(learner: Learner) -> DataFrame:
        location = new_run_folder(spark, "model")
        fitted = ChurnModel(data.schema, fit(matrix, learner)).save(spark, location)
        restored = ChurnModel.load(spark, location)
        scores_before, scores_after = (
            model.score(*scoring_tables).select(
                "row_id", F.col("probability").alias(name)
            )
            for model, name in (
                (fitted, "probability_before"),
                (restored, "probability_after"),
            )
        )
        return scores_before.join(scores_after, "row_id").select(
            F.lit(restored.model_type).alias("model_type"),
            "row_id",
            F.lit(len(restored.schema.features)).alias("feature_count"),
            "probability_before",
            "probability_after",
        )

    learners = [SCORING_LEARNER, RandomForest(trees=30, max_depth=8)]
    boosted_scores, forest_scores = run_fits_concurrently(
        spark, [partial(score_round_trip, learner) for learner in learners]
    )
    return boosted_scores.union(forest_scores)


def _run_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_tables(
        spark,
        publish_scoring_model(spark, data_dir),
        table_path(data_dir, "crm_new"),
        table_path(data_dir, "tickets_new"),
        new_run_folder(spark, "scores"),
    )
