"""Validation, decoding and scoring of logged JSON scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.jobs import requests
from staycast.operators.feature_schema import FeatureSchema
from staycast.plans.inputs import (
    train_current_and_candidate,
    read_labelled_tables,
    publish_scoring_model,
)
from staycast.session import JSON_SETTINGS, session_settings
from staycast.sources.requests import (
    decode_requests,
    deduplicate_requests,
    explode_request_rows,
)
from staycast.sources.tables import read_table, write_quarantine
from staycast.sources.workspace import (
    materialize,
    new_run_folder,
    ensure_min_partitions,
)


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests and return their error codes."""
    request_log = ensure_min_partitions(read_table(spark, data_dir, "api_requests"))
    with session_settings(spark, JSON_SETTINGS):
        failed = deduplicate_requests(
            requests.failed_requests(decode_requests(request_log))
        )
        quarantine = write_quarantine(
            failed, new_run_folder(spark, "request_errors"), ["error"]
        )
    return quarantine.select("request_id", "error")


def request_decode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed customer rows from valid requests, with their payload positions."""
    return _decode_request_table(spark, data_dir, "crm")


def request_decode_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed ticket rows from valid requests, with their payload positions."""
    return _decode_request_table(spark, data_dir, "tickets")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector per request and customer, using only that request's tickets."""
    schema = FeatureSchema.learn(*read_labelled_tables(spark, data_dir))
    with session_settings(spark, JSON_SETTINGS):
        decoded = requests.decode_requests_for_schema(
            _read_payloads(spark, data_dir), schema
        )
        features = requests.request_features(decoded.filter("error IS NULL"), schema)
        return materialize(features.drop("error").distinct())


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request: customer scores in payload order, or an error."""
    return requests.score_request_log(
        read_table(spark, data_dir, "api_requests"),
        publish_scoring_model(spark, data_dir),
        new_run_folder(spark, "responses"),
    )


def rollout_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and candidate models' responses to logged requests, per caller."""
    request_log = read_table(spark, data_dir, "api_requests")
    return requests.compare_models_on_requests(
        request_log, *train_current_and_candidate(spark, data_dir)
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "api_requests").select("request_id", "payload")
    )


def _decode_request_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Extract the rows of ``table`` from the request payloads.

    Requests are deduplicated after decoding, so only that table is shuffled.
    """
    with session_settings(spark, JSON_SETTINGS):
        decoded = decode_requests(_read_payloads(spark, data_dir)).select(
            "request_id", table
        )
        return materialize(explode_request_rows(deduplicate_requests(decoded), table))
