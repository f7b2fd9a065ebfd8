"""Score customer tables and CSV exports with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.jobs.features import conform_batch
from staycast.jobs.ingest import ingest_exports
from staycast.learning.model import ChurnModel
from staycast.operators.calibration import Calibrator
from staycast.sources.csv_exports import CRM_EXPORT, Layout
from staycast.sources.tables import write_table


def write_scores(
    model: ChurnModel,
    customers: DataFrame,
    tickets: DataFrame,
    output: str,
    calibrator: Calibrator | None = None,
) -> DataFrame:
    """Write ``scores``: each customer row with its features, ``prediction`` and ``probability``.

    Rows without a bundle flag cannot be scored and are written to ``quarantine``.
    """
    scores = model.classifier.score(
        conform_batch(customers, tickets, model.schema, output)
    )
    if calibrator:
        scores = calibrator.apply(scores)
    return write_table(scores.drop("features"), f"{output}/scores")


def score_tables(
    spark: SparkSession,
    model_location: str,
    customers_path: str,
    tickets_path: str,
    output: str,
) -> DataFrame:
    """Score Parquet tables with the latest model at ``model_location``."""
    model = ChurnModel.load(spark, model_location)
    customers = spark.read.parquet(customers_path)
    tickets = spark.read.parquet(tickets_path)
    return write_scores(model, customers, tickets, output)


def score_exports(
    spark: SparkSession,
    model_location: str,
    customers_csv: str,
    tickets_csv: str,
    output: str,
    customer_layout: Layout = CRM_EXPORT,
) -> DataFrame:
    """Score CSV exports, writing their typed rows and rejected lines under ``input``.

    A label column in the export is passed through to the output and does not affect the scores.
    """
    model = ChurnModel.load(spark, model_location)
    tables = ingest_exports(
        spark, customers_csv, tickets_csv, f"{output}/input", customer_layout
    )
    return write_scores(model, *tables, output)
