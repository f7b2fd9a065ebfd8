"""Streaming jobs for scoring requests.

To detect arbitrarily late redeliveries, both jobs keep every request ID in the state store.
Use the RocksDB state store, which :func:`staycast.session.build_session` configures.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.numeric import total
from staycast.jobs.requests import decode_requests_for_schema, build_responses
from staycast.learning.model import ChurnModel
from staycast.operators.feature_schema import CATEGORICAL_COLUMNS, FeatureSchema
from staycast.sources.stored_tables import AppendTable, TotalsTable
from staycast.streaming.base import StreamJob, deduplicate_stream

_HEALTH_COUNTS = (
    "deliveries",
    "requests",
    "failed",
    "customers",
    "unseen_level_customers",
)


class RequestScoringStream(StreamJob):
    """Responds to each request exactly once, recording the ``model_version`` used.

    The latest model is loaded when the job is created. To roll out a new version, save it at the
    same location, stop the stream and start a new job with the same ``folder``.
    """

    def __init__(self, spark: SparkSession, model_location: str, folder: str) -> None:
        super().__init__(spark, folder)
        self.model = ChurnModel.load(spark, model_location)
        self.responses = AppendTable(spark, f"{folder}/responses")

    def plan(self, source_df: DataFrame) -> DataFrame:
        """Union all decoded deliveries with first-seen request IDs flagged as ``unanswered``."""
        deliveries_df = decode_requests_for_schema(
            source_df.select("request_id", "payload"), self.model.schema
        )
        new_ids_df = deduplicate_stream(source_df.select("request_id")).withColumn(
            "unanswered", F.lit(True)
        )
        return deliveries_df.drop("payload").unionByName(
            new_ids_df, allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        responses_df = build_responses(
            self.model, batch_df.filter(F.isnull("unanswered"))
        )
        new_df = responses_df.join(
            batch_df.filter("unanswered").select("request_id"), "request_id", "semi"
        )
        self.responses.append(
            new_df.withColumn("model_version", F.lit(self.model.version)), batch_id
        )

    def read(self) -> DataFrame:
        return self.responses.read()


class RequestHealthStream(StreamJob):
    """Counts traffic per day and caller: deliveries, requests, failures and customers.

    ``unseen_level_customers`` have a contract type or plan change not in the feature schema. They
    are scored as if they had the baseline level, so a rising count is a reason to retrain.
    """

    def __init__(self, spark: SparkSession, schema: FeatureSchema, folder: str) -> None:
        super().__init__(spark, folder)
        self.schema = schema
        self.counts = TotalsTable(spark, f"{folder}/counts", _add_up)

    def plan(self, source_df: DataFrame) -> DataFrame:
        """Emit count increments for each delivery and each deduplicated request."""
        group_keys = [F.col("received_at").cast("date").alias("request_day"), "caller"]
        requests_df = decode_requests_for_schema(source_df, self.schema).select(
            "request_id",
            *group_keys,
            F.lit(1).alias("requests"),
            F.isnotnull("error").cast("int").alias("failed"),
            F.array_size("crm").alias("customers"),
            F.array_size(F.filter("crm", self._has_unseen_level)).alias(
                "unseen_level_customers"
            ),
        )
        deliveries_df = source_df.select(*group_keys, F.lit(1).alias("deliveries"))
        return deliveries_df.unionByName(
            deduplicate_stream(requests_df), allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(_add_up(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _has_unseen_level(self, customer: Column) -> Column:
        conditions = [
            customer[name].isNotNull()
            & ~customer[name].isin(list(self.schema.levels[name]))
            for name in CATEGORICAL_COLUMNS
        ]
        return reduce(or_, conditions)


def _add_up(rows: DataFrame) -> DataFrame:
    totals = [total(name).alias(name) for name in _HEALTH_COUNTS]
    return rows.groupBy("request_day", "caller").agg(*totals)
