"""Score any number of self-contained JSON requests in a single query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.learning.model import ChurnModel
from staycast.operators.feature_schema import FeatureSchema
from staycast.operators.features import encode_features
from staycast.operators.tickets import build_ticket_summary_sql
from staycast.session import JSON_SETTINGS, session_settings
from staycast.sources.requests import (
    decode_requests,
    encode_responses,
    deduplicate_requests,
    get_measure_keys,
)
from staycast.sources.tables import write_quarantine, write_table
from staycast.sources.workspace import ScratchFolder, ensure_min_partitions, stage


def decode_requests_for_schema(requests: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Decode the fields the schema requires, using the spellings from the training data.

    The raw payload is retained only for invalid requests.
    """
    decoded = decode_requests(
        requests, get_measure_keys(schema.attributes), schema.spellings
    )
    return decoded.withColumn("payload", F.when(F.isnotnull("error"), F.col("payload")))


def failed_requests(decoded: DataFrame) -> DataFrame:
    """Return the invalid requests with their original payload and ``error``."""
    return decoded.filter(F.isnotnull("error")).drop("crm", "tickets")


def request_features(decoded: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Build ``features`` for each customer in each request, indexed by ``pos``, without a shuffle.

    Tickets are aggregated within the request's row, so two requests for the same customer never
    share tickets. They are sorted by customer first, so that even in a large request each customer
    aggregates only its own slice. A failed request yields one row with its ``error`` and a null
    ``pos``.
    """
    start_index_sql = "int(array_position(_holders, customer.customerid))"
    ticket_count_sql = (
        "size(_holders) - size(array_remove(_holders, customer.customerid))"
    )
    customer_tickets_sql = (
        f"slice(tickets, greatest({start_index_sql}, 1), {ticket_count_sql})"
    )
    summary_sql = build_ticket_summary_sql(
        "own", schema.lookback, schema.level_columns("ticket_category")
    )
    customer_summary_sql = (
        f"transform(array({customer_tickets_sql}), own -> {summary_sql})[0]"
    )
    customer_rows_sql = f"transform(crm, customer -> struct(customer AS record, {customer_summary_sql} AS summary))"
    keyed_tickets_sql = "transform(tickets, entry -> struct(entry.customerid AS holder, entry AS ticket))"
    request_columns = decoded.drop("crm", "tickets", "payload").columns
    customers = (
        decoded.selectExpr(
            *request_columns, "crm", f"sort_array({keyed_tickets_sql}) AS _sorted"
        )
        .selectExpr(
            *request_columns,
            "crm",
            "_sorted.holder AS _holders",
            "_sorted.ticket AS tickets",
        )
        .selectExpr(
            *request_columns, f"posexplode_outer({customer_rows_sql}) AS (pos, _row)"
        )
        .select(
            F.struct(*request_columns, "pos").alias("_request"),
            "_row.record.*",
            "_row.summary.*",
        )
    )
    return encode_features(customers, schema).select(
        "_request.*", "customerid", "features"
    )


def build_responses(model: ChurnModel, decoded: DataFrame) -> DataFrame:
    """Build one response per request in a single shuffle, deduplicating repeated deliveries."""
    return encode_responses(
        model.classifier.score(request_features(decoded, model.schema))
    )


def score_request_log(
    requests: DataFrame, model_location: str, output: str
) -> DataFrame:
    """Write one row per distinct request to ``responses``, and invalid ones to ``quarantine``."""
    spark = requests.sparkSession
    model = ChurnModel.load(spark, model_location)
    with session_settings(spark, JSON_SETTINGS), ScratchFolder(
        spark, "requests"
    ) as scratch:
        decoded = scratch.stage(
            decode_requests_for_schema(ensure_min_partitions(requests), model.schema)
        )
        write_quarantine(
            deduplicate_requests(failed_requests(decoded)), output, ["error"]
        )
        return write_table(build_responses(model, decoded), f"{output}/responses")


def compare_batch_and_serving_scores(
    model_location: str,
    customers: DataFrame,
    tickets: DataFrame,
    requests: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Compare serving and batch scores, for requests that each contain one of the customers.

    ``join_keys`` match a customer row to its request. Adds ``batch_probability`` and the serving
    result: ``request_features`` and ``request_probability``, or ``error`` if the request failed.
    """
    spark = requests.sparkSession
    model = ChurnModel.load(spark, model_location)
    with session_settings(spark, JSON_SETTINGS):
        features = request_features(
            decode_requests_for_schema(requests, model.schema), model.schema
        )
        serving_columns = [
            F.when(F.isnull("error"), F.col(name)).alias(f"request_{name}")
            for name in ("features", "probability")
        ]
        serving_scores = stage(
            model.classifier.score(features).select(
                *join_keys, "error", *serving_columns
            ),
            "served",
        )
    batch_scores = model.score(customers, tickets).withColumnRenamed(
        "probability", "batch_probability"
    )
    return batch_scores.join(serving_scores, list(join_keys), "left")


def compare_models_on_requests(
    requests: DataFrame,
    current: ChurnModel,
    candidate: ChurnModel,
    group_column: str = "caller",
) -> DataFrame:
    """Replay logged requests against two models to measure a rollout's impact per ``group_column``.

    Counts the customers that the candidate newly flags or no longer flags, and measures the change
    in predicted probability. Each model decodes the requests with its own feature schema.
    """
    request_log = ensure_min_partitions(
        requests.select("request_id", group_column, "payload")
    )

    def replay(model: ChurnModel, alias: str) -> DataFrame:
        features = request_features(
            decode_requests_for_schema(request_log, model.schema), model.schema
        )
        scores = model.classifier.score(features.filter(F.isnull("error")))
        score_struct = F.struct("prediction", "probability").alias(alias)
        return stage(
            scores.select("request_id", "pos", group_column, score_struct).distinct(),
            "replay",
        )

    with session_settings(requests.sparkSession, JSON_SETTINGS):
        old_scores = replay(current, "old")
        new_scores = replay(candidate, "new").drop(group_column)
    prediction_delta = F.col("new.prediction") - F.col("old.prediction")
    probability_delta = F.col("new.probability") - F.col("old.probability")
    return (
        old_scores.join(new_scores, ["request_id", "pos"])
        .groupBy(group_column)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("old.prediction") == 1).alias("flagged"),
            F.count_if(prediction_delta > 0).alias("newly_flagged"),
            F.count_if(prediction_delta < 0).alias("no_longer_flagged"),
            F.avg(probability_delta).alias("mean_change"),
            F.max(F.abs(probability_delta)).alias("largest_change"),
        )
    )
