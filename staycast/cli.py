"""Command-line interface. Run ``python -m staycast <command> --help`` for each job's usage."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from staycast import commands
from staycast.functions.timeframe import DEFAULT_LOOKBACK
from staycast.learning.learners import LEARNER_TYPES
from staycast.learning.model import ModelNotFoundError
from staycast.learning.training import DEFAULT_OPTIONS
from staycast.plans.catalog import available_queries
from staycast.session import build_session
from staycast.sources import files

Command = Callable[[SparkSession, Namespace], None]
AddCommand = Callable[..., ArgumentParser]

_PATH_ARGUMENT_HELP = {
    "customers": "the customer table",
    "tickets": "the ticket table",
    "new-customers": "the customers who were scored since",
    "new-tickets": "their tickets",
    "outcomes": "status checks with customerid and churned",
    "requests": "a Parquet table with request_id and payload",
    "scores": "a Parquet table with probability",
    "model": "the location that holds the model's versions",
    "candidate": "the location of the model to try or to register",
    "source": "the files to read, or the folder in which they land",
    "output": "a new folder for the results",
    "table": "the stored table to update; created by the first run",
    "folder": "the stream's own folder, for its checkpoint and tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    spark = build_session(args.master)
    if getattr(args, "output", None) and any(
        files.glob_descending(spark, f"{args.output}/*")
    ):
        parser.exit(
            1, f"staycast: {args.output} is not empty; name a new output folder.\n"
        )
    try:
        args.run(spark, args)
    except (ModelNotFoundError, ValueError) as error:
        parser.exit(1, f"staycast: {error}\n")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("staycast", description="Customer-churn jobs on Spark.")
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command,
        path_args: Sequence[str],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command)
        for name in path_args:
            subparser.add_argument(
                f"--{name}", required=True, help=_PATH_ARGUMENT_HELP[name]
            )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    for add_commands in (
        _add_data,
        _add_training,
        _add_scoring,
        _add_streams,
        _add_queries,
    ):
        add_commands(add)
    return parser


def _add_data(add: AddCommand) -> None:
    ingest = add(commands.ingest, ["source", "output"])
    ingest.add_argument("--layout", choices=commands.LAYOUTS, required=True)
    add(commands.features, ["customers", "tickets", "output"], _formats, _lookback)
    merge = add(commands.merge, ["tickets", "table"], _lookback)
    merge.add_argument(
        "--load-no", type=int, required=True, help="rising; a repeat is skipped"
    )
    backfill = add(commands.backfill, ["tickets", "table"], _lookback)
    backfill.add_argument(
        "--months", type=int, default=12, help="how many dates to store"
    )


def _add_training(add: AddCommand) -> None:
    add(
        commands.prepare,
        ["customers", "tickets", "output"],
        _formats,
        _lookback,
        _sampling,
    )
    train = add(
        commands.train,
        ["customers", "tickets", "model"],
        _formats,
        _lookback,
        _sampling,
    )
    train.add_argument(
        "--model-type", choices=LEARNER_TYPES, default=DEFAULT_OPTIONS.model_type
    )
    train.add_argument(
        "--grid", type=json.loads, help="such as '{\"trees\": [50, 100]}'"
    )
    train.add_argument(
        "--parallel-fits", type=int, default=DEFAULT_OPTIONS.parallel_fits
    )
    tables = ["customers", "tickets", "new-customers", "new-tickets", "outcomes"]
    add(commands.retrain, [*tables, "model"])
    add(commands.versions, ["model"])
    add(commands.preview, ["model", "candidate", "requests", "output"])
    promote = add(commands.promote, ["candidate", "model"])
    promote.add_argument(
        "--version", type=int, help="of the candidate; by default its latest"
    )


def _add_scoring(add: AddCommand) -> None:
    score = add(commands.score, ["model", "customers", "tickets", "output"], _formats)
    score.add_argument(
        "--unlabelled", action="store_true", help="the export has no Churned"
    )
    score.add_argument(
        "--as-of", type=date.fromisoformat, help="by default that of the training"
    )
    score.add_argument(
        "--calibrator", help="one stored by evaluate; adds the column calibrated"
    )
    refresh = add(commands.refresh, ["model", "customers", "tickets", "table"])
    refresh.add_argument(
        "--run-no", type=int, required=True, help="rising; a repeat is skipped"
    )
    refresh.add_argument(
        "--since", type=date.fromisoformat, help="first day of the new loads"
    )
    add(commands.answer, ["model", "requests", "output"])
    evaluate = add(commands.evaluate, ["scores", "output"])
    evaluate.add_argument(
        "--outcomes", help="status checks, if the scores have no churned"
    )


def _add_streams(add: AddCommand) -> None:
    add(commands.stream_responses, ["model", "source", "folder"], _polling)
    add(commands.stream_health, ["model", "source", "folder"], _polling)
    add(commands.stream_summary, ["source", "folder"], _polling, _lookback)
    add(commands.stream_daily, ["source", "folder"], _polling)
    add(commands.stream_scores, ["model", "customers", "source", "folder"], _polling)
    add(commands.stream_exports, ["source", "folder"], _polling)


def _add_queries(add: AddCommand) -> None:
    queries = available_queries()
    query = add(commands.query, [])
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query.add_argument("--data", required=True, help="the folder of <table>.parquet")
    query.add_argument(
        "--output", help="a new folder for the result; by default show it"
    )


def _formats(command: ArgumentParser) -> None:
    command.add_argument(
        "--format",
        choices=["export", "open", "csv", "parquet"],
        default="export",
        help="export: the standard CSV columns, validated; open: validated too, with text ids, "
        "other dates and further attributes; csv: any columns, types inferred",
    )
    command.add_argument(
        "--date-format", help="Spark pattern for dates in csv or parquet text"
    )


def _lookback(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of", type=date.fromisoformat, default=DEFAULT_LOOKBACK.as_of
    )
    command.add_argument("--lookback-days", type=int, default=DEFAULT_LOOKBACK.days)


def _sampling(command: ArgumentParser) -> None:
    command.add_argument(
        "--exact-neighbours", action="store_true", help="slow on large tables"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_OPTIONS.seed)


def _polling(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", help="such as '1 minute'; by default stop when caught up"
    )
