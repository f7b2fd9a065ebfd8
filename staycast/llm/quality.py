"""A document quality classifier using boosted trees over full-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.arrays import from_binary, to_binary
from staycast.llm.boosting import BoostingOptions, FlatTrees, fit_trees
from staycast.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    map_blocks,
    iter_partition_blocks,
    deduplicate_by_id,
)
from staycast.llm.text_statistics import STATISTICS, text_statistics
from staycast.session import ship_package


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    options: BoostingOptions = BoostingOptions(),
) -> FlatTrees:
    """Train a classifier on the texts of ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labelled documents are sampled by id hash. Executors compute the features,
    and the trees are fitted on that bounded matrix. Null labels and labels with no matching
    document are ignored; if a document has several labels, the lowest is used. Document ids are
    handled as in ``deduplicate_by_id``. Without labels, every score is 0.5.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    unique_labels = labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    valid_labels = unique_labels.dropna().join(docs.select("doc_id"), "doc_id", "semi")
    # Downsample first so that each task does not send ``max_rows`` rows to the global limit.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sampled_labels = (
        valid_labels.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        sampled_labels.toArrow(), sampled_labels.schema
    )
    features = map_blocks(
        docs.join(broadcast_if_small(sampled_labels), "doc_id"),
        _extract_features,
        "doc_id long, quality int, statistics binary",
    )
    sample = features.toArrow().sort_by("doc_id")
    feature_matrix = from_binary(sample["statistics"], np.float64)[0].reshape(
        -1, len(STATISTICS)
    )
    return fit_trees(feature_matrix, sample["quality"].to_numpy(), options)


def quality_score(
    spark: SparkSession, model: FlatTrees, text: Column | str = "text"
) -> Column:
    """Return the probability, from 0 to 1, that a text is high quality. No shuffle is needed.

    Texts are never truncated, and identical texts get identical scores. A null text is scored as
    empty. No other column is read, so any table, even an empty one, can be scored or filtered.
    """
    ship_package(spark)

    def score(texts: pa.Array) -> pa.Array:
        blocks = iter_partition_blocks([pa.record_batch({"text": texts})])
        scores = [
            model.probabilities(text_statistics(block["text"])) for block in blocks
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return F.arrow_udf(score, "double")(text)


def _extract_features(block: pa.RecordBatch) -> pa.RecordBatch:
    statistics = text_statistics(block["text"]).ravel()
    packed = to_binary(statistics, len(STATISTICS) * np.arange(block.num_rows + 1))
    return block.select(["doc_id", "quality"]).append_column("statistics", packed)
