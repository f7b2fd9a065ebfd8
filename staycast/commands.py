"""CLI command handlers. Each handler's docstring is used as its command's help text."""

from __future__ import annotations

from argparse import Namespace as Arguments
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.timeframe import Lookback, monthly_dates
from staycast.jobs.evaluation import evaluate_scores
from staycast.jobs.features import write_feature_table, write_training_set
from staycast.jobs.incremental import ScoreTable, TicketSummaryTable, backfill_summaries
from staycast.jobs.ingest import ingest_export, ingest_exports, ingest_flexible_exports
from staycast.jobs.requests import score_request_log, compare_models_on_requests
from staycast.jobs.scoring import write_scores
from staycast.jobs.training import retrain_into, train_from_input
from staycast.learning.model import ChurnModel, list_model_versions
from staycast.learning.training import TrainingOptions
from staycast.operators.calibration import Calibrator
from staycast.operators.metrics import classification_report
from staycast.operators.neighbours import APPROXIMATE, EXACT
from staycast.operators.retention import with_outcomes
from staycast.operators.tickets import cast_ticket_columns
from staycast.plans.catalog import available_queries
from staycast.sources.csv_exports import (
    CRM_EXPORT,
    TICKETS_EXPORT,
    UNLABELLED_CRM_EXPORT,
    stream_lines,
)
from staycast.sources.csv_scan import scan_csv
from staycast.sources.tables import write_quarantine, write_table
from staycast.streaming.base import StreamJob, stream_requests, stream_tickets
from staycast.streaming.exports import TicketExportStream
from staycast.streaming.requests import RequestHealthStream, RequestScoringStream
from staycast.streaming.tickets import (
    DailyTicketStream,
    LiveRescoreStream,
    TicketSummaryStream,
)

LAYOUTS = {
    "crm": CRM_EXPORT,
    "crm-unlabelled": UNLABELLED_CRM_EXPORT,
    "tickets": TICKETS_EXPORT,
}


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a CSV export into a typed table, setting bad lines aside."""
    ingest_export(spark, args.source, LAYOUTS[args.layout], args.output)


def features(spark: SparkSession, args: Arguments) -> None:
    """Write the feature table of labelled customers."""
    write_feature_table(
        *_read_inputs(spark, args, args.output), args.output, _lookback_from_args(args)
    )


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Write a split, oversampled and folded training set, for reuse by many fits."""
    write_training_set(
        *_read_inputs(spark, args, args.output),
        args.output,
        _training_options_from_args(args),
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Train and tune a model, report its hold-out quality and save it as the next version."""
    options = _training_options_from_args(
        args,
        model_type=args.model_type,
        grid=args.grid,
        parallel_fits=args.parallel_fits,
    )
    run = train_from_input(
        spark, partial(_read_inputs, spark, args), args.model, options
    )
    print(f"Saved version {run.model.version} with {run.model.parameters}")
    run.report().show()


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Refit the latest model's settings, adding scored customers whose outcome is now known."""
    current_model = ChurnModel.load(spark, args.model)
    read_parquet = spark.read.parquet
    model, scored_df = retrain_into(
        args.model,
        (read_parquet(args.customers), read_parquet(args.tickets)),
        (read_parquet(args.new_customers), read_parquet(args.new_tickets)),
        read_parquet(args.outcomes),
        current_model.classifier.learner,
        current_model.schema.lookback,
    )
    print(f"Saved version {model.version} with {len(model.schema.features)} features")
    classification_report(scored_df.filter("subset = 'test'")).show()


def versions(spark: SparkSession, args: Arguments) -> None:
    """List a model's versions, newest first."""
    for version, settings in list_model_versions(spark, args.model).items():
        print(version, settings["model_type"], settings["parameters"])


def preview(spark: SparkSession, args: Arguments) -> None:
    """Replay logged requests to see what a candidate model would change for each caller."""
    current_model, candidate_model = (
        ChurnModel.load(spark, path) for path in (args.model, args.candidate)
    )
    comparison_df = compare_models_on_requests(
        spark.read.parquet(args.requests), current_model, candidate_model
    )
    write_table(comparison_df, args.output)


def promote(spark: SparkSession, args: Arguments) -> None:
    """Register a candidate as a model's next version; promote an older version to roll back."""
    model = ChurnModel.load(spark, args.candidate, args.version).save(spark, args.model)
    print(f"Saved version {model.version}; streams use it from their next start")


def score(spark: SparkSession, args: Arguments) -> None:
    """Score customers with the latest model."""
    model = ChurnModel.load(spark, args.model)
    if args.as_of:
        model = model.as_of(args.as_of)
    calibrator = Calibrator.load(args.calibrator) if args.calibrator else None
    write_scores(
        model, *_read_inputs(spark, args, args.output), args.output, calibrator
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Update a stored score table, for everybody or for the customers with new tickets."""
    table = ScoreTable(spark, args.table, args.model)
    customers = spark.read.parquet(args.customers)
    tickets = spark.read.parquet(args.tickets)
    if args.since:
        table.refresh(customers, tickets, args.since, args.run_no)
    else:
        table.score_all(customers, tickets, args.run_no)


def answer(spark: SparkSession, args: Arguments) -> None:
    """Answer a log of JSON scoring requests."""
    score_request_log(spark.read.parquet(args.requests), args.model, args.output)


def evaluate(spark: SparkSession, args: Arguments) -> None:
    """Write quality reports and a calibration for scores whose outcomes are known."""
    scores = spark.read.parquet(args.scores)
    if args.outcomes:
        scores = with_outcomes(scores, spark.read.parquet(args.outcomes))
    evaluate_scores(scores, args.output)["classification_report"].show()


def merge(spark: SparkSession, args: Arguments) -> None:
    """Add one load of tickets to a stored per-customer summary."""
    summary = TicketSummaryTable(spark, args.table, _lookback_from_args(args))
    summary.merge(spark.read.parquet(args.tickets), args.load_no)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Store the ticket summary as it was known at monthly dates up to the as-of date."""
    dates = monthly_dates(args.as_of, args.months)
    backfill_summaries(
        spark.read.parquet(args.tickets), dates, args.table, args.lookback_days
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=60)


def stream_responses(spark: SparkSession, args: Arguments) -> None:
    """Answer scoring requests as they land, each exactly once."""
    job = RequestScoringStream(spark, args.model, args.folder)
    _run_stream(job, stream_requests(spark, args.source), args)


def stream_health(spark: SparkSession, args: Arguments) -> None:
    """Count requests, errors and unseen levels per day and caller."""
    job = RequestHealthStream(
        spark, ChurnModel.load(spark, args.model).schema, args.folder
    )
    _run_stream(job, stream_requests(spark, args.source), args)


def stream_summary(spark: SparkSession, args: Arguments) -> None:
    """Keep the per-customer ticket summary current."""
    job = TicketSummaryStream(spark, args.folder, _lookback_from_args(args))
    _run_stream(job, stream_tickets(spark, args.source), args)


def stream_daily(spark: SparkSession, args: Arguments) -> None:
    """Keep ticket volume per day and category current."""
    _run_stream(
        DailyTicketStream(spark, args.folder), stream_tickets(spark, args.source), args
    )


def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Rescore customers as their tickets land."""
    job = LiveRescoreStream(spark.read.parquet(args.customers), args.model, args.folder)
    _run_stream(job, stream_tickets(spark, args.source), args)


def stream_exports(spark: SparkSession, args: Arguments) -> None:
    """Load ticket CSV files as they land, each exactly once."""
    _run_stream(
        TicketExportStream(spark, args.folder), stream_lines(spark, args.source), args
    )


def _run_stream(job: StreamJob, source: DataFrame, args: Arguments) -> None:
    job.start(source, args.every).awaitTermination()


def _lookback_from_args(args: Arguments) -> Lookback:
    return Lookback(args.as_of, args.lookback_days)


def _training_options_from_args(args: Arguments, **tuning_options) -> TrainingOptions:
    search = EXACT if args.exact_neighbours else APPROXIMATE
    return TrainingOptions(
        lookback=_lookback_from_args(args),
        neighbour_search=search,
        seed=args.seed,
        **tuning_options,
    )


def _read_inputs(
    spark: SparkSession, args: Arguments, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read customers and tickets, quarantining rejected CSV records under ``<folder>/input``."""
    input_paths = (args.customers, args.tickets)
    staging_dir = f"{folder}/input"
    if args.format == "export":
        layout = (
            UNLABELLED_CRM_EXPORT if getattr(args, "unlabelled", False) else CRM_EXPORT
        )
        return ingest_exports(spark, *input_paths, staging_dir, layout)
    if args.format == "open":
        return ingest_flexible_exports(
            spark, *input_paths, staging_dir, for_training=args.run is not score
        )

    def read_input(path: str, name: str) -> DataFrame:
        if args.format == "parquet":
            return spark.read.parquet(path)
        valid_df, rejected_df = scan_csv(
            spark, path, text_columns=["customer_location_postcode"]
        )
        write_quarantine(rejected_df, f"{staging_dir}/{name}", ["reason"])
        return valid_df

    customers = read_input(args.customers, "crm")
    tickets = read_input(args.tickets, "tickets")
    return customers, cast_ticket_columns(tickets, args.date_format)
