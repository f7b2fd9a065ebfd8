"""Feature binning and histogram-based split finding for decision trees.

Input DataFrames are training sets with ``_vector``, ``churned`` and an optional ``weight`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.cell_search import to_vector_matrix

_QUANTILE_BINS = 32
# Leave headroom: a larger-than-expected sample produces a few more bins than requested.
BINS = _QUANTILE_BINS + 3
_THRESHOLD_SAMPLE_SIZE = 10_000


def as_arrays(rows: DataFrame) -> DataFrame:
    """Convert ``_vector`` to a ``features`` array, and add a ``weight`` column of 1 if absent."""
    weight = F.col("weight").cast("double") if "weight" in rows.columns else F.lit(1.0)
    columns = {"features": vector_to_array("_vector"), "weight": weight}
    return rows.withColumns(columns).drop("_vector")


def find_thresholds(rows: DataFrame, seed: int) -> list[np.ndarray]:
    """Return the candidate split thresholds for each feature, matching MLlib's."""
    spark = rows.sparkSession
    num_rows, total_weight = as_arrays(rows).agg(F.count("*"), F.sum("weight")).first()
    if not num_rows:
        raise ValueError("There are no usable rows to fit a model on.")
    fraction = min(1.0, _THRESHOLD_SAMPLE_SIZE / num_rows)
    if fraction < 1:
        # Only the JVM RDD sampler reproduces the sample that MLlib uses to compute quantiles.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        jrdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(jrdd, rows._jdf.schema()), spark
        )
    sample = as_arrays(rows).select("features", "weight").toArrow()
    weights = sample["weight"].to_numpy()
    return [
        _quantile_cuts(
            values, weights, fraction * total_weight, min(_QUANTILE_BINS, num_rows)
        )
        for values in to_vector_matrix(sample).T
    ]


def _quantile_cuts(
    values: np.ndarray, weights: np.ndarray, total: float, bins: int
) -> np.ndarray:
    """Return midpoints that split the values into bins of roughly equal weight.

    The weight of zero is inferred as ``total`` minus the weight of the nonzero values.
    """
    is_nonzero = values != 0
    distinct, inverse = np.unique(values[is_nonzero], return_inverse=True)
    counts = np.bincount(inverse, weights[is_nonzero])
    zero_count = total - counts.sum()
    if zero_count > 100 * np.finfo(float).eps * len(inverse):
        index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, index, 0)
        counts = np.insert(counts, index, zero_count)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    target = total / bins
    thresholds = []
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += total / bins
    return np.array(thresholds[: BINS - 1])


def to_bins(vectors: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin index (the count of thresholds below it), shaped (feature, row)."""
    columns = zip(thresholds, vectors.T, strict=True)
    return np.array(
        [np.searchsorted(edges, values).astype(np.uint8) for edges, values in columns]
    )


def score_column(predict: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``predict`` to ``features`` in an Arrow UDF, producing an array of scores per row.

    ``predict`` must return scores shaped (model, row).
    """

    def score_batch(features):
        scores = predict(features.flatten().to_numpy(False).reshape(len(features), -1))
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(scores)
        return pa.ListArray.from_arrays(offsets, scores.T.ravel())

    return F.arrow_udf(score_batch, "array<double>")("features")


class Splits(NamedTuple):
    """The best split for each node, valid only where ``gain`` is positive.

    Bins up to and including ``cut`` go left. ``sides`` holds the weight and target sum for each
    node's left and right child.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def find_best_splits(histograms: np.ndarray) -> Splits:
    """Find the split per node that minimizes squared error (Gini impurity for 0/1 targets).

    ``histograms`` holds the weights and weighted target sums, each shaped (node, feature, bin).
    """
    left = histograms.cumsum(axis=3)
    right = left[..., -1:] - left
    gain = np.square(left[1] * right[0] - right[1] * left[0])
    scale = left[0] * right[0] * left[0, ..., -1:]
    gain /= np.where(scale > 0, scale, np.inf)
    feature, cut = divmod(
        gain.reshape(len(gain), gain.shape[1] * BINS).argmax(axis=1), BINS
    )
    best = (..., np.arange(len(gain)), feature, cut)
    return Splits(feature, cut, gain[best], np.stack([left[best], right[best]], axis=2))
