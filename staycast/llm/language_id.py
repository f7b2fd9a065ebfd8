"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is encoded as a unit vector of hashed character 1- to 3-grams, weighted by log term
frequency and inverse document frequency. Spherical k-means fits a few centroids per language, for
example one per genre. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if it scores lower than nearly all of that language's training texts.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.arrays import from_binary, lengths_to_offsets, to_binary
from staycast.llm.corpus import iter_blocks, select_id_and_text, map_blocks, sum_blocks

UNDETERMINED = "und"

_FEATURE_BITS = 14
_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_BLOCK_ROWS = 32
_KMEANS_ITERATIONS = 10
_SPACE = ord(" ")
# The multiplier of Knuth's multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids``, each with a language and a minimum cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_scores: np.ndarray


def fit_language_model(
    docs: DataFrame,
    num_centroids: int = 4,
    sample_per_language: int = 1000,
    rejection_rate: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``; ``lang`` should have at most a few thousand values.

    Centroids are fitted on a hash-based sample of at most ``sample_per_language`` texts per
    language. Document frequencies and score thresholds are computed without sampling, and the
    thresholds reject a fraction ``rejection_rate`` of each language's texts. Rows with no language
    or no letters are ignored, and duplicate rows are counted once per occurrence. Empty input
    produces a model with no languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = sum_blocks(
        labelled, _document_frequencies, _FEATURES + 1, max_rows=_BLOCK_ROWS
    )
    idf = (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)
    centroid_table = (
        _sample_by_language(labelled, sample_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_spherical_kmeans(sample, idf, num_centroids),
            "lang string, centroid binary",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("centroid", "ascending")])
    )
    vectors = (
        from_binary(centroid_table["centroid"], np.float32)[0]
        .reshape(-1, _FEATURES)
        .copy()
    )
    languages = tuple(centroid_table["lang"].to_pylist())
    model = LanguageModel(idf, vectors, languages, np.zeros(len(vectors)))
    correct_preds = _predict(labelled, model).filter("lang = lang_pred").groupBy("lang")
    cutoffs = dict(
        correct_preds.agg(F.percentile(F.floor("score", 3), rejection_rate)).collect()
    )
    min_scores = np.array([cutoffs.get(language, 0.0) for language in languages])
    return replace(model, least_scores=min_scores)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, the cosine ``score`` and ``rejected`` for each input row.

    ``lang_pred`` is the nearest language even if the text is ``rejected`` for a low score; ties
    are broken alphabetically. Texts are never truncated. If a text is null or has no letters, or
    the model has no languages, the row is labelled ``und``, scored 0 and rejected. Null and
    duplicate ids are preserved. Empty input returns no rows.
    """
    return _predict(select_id_and_text(docs), model)


def _predict(rows: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    schema = f"{rows.drop('text').schema.toDDL()}, lang_pred string, score double, rejected boolean"
    return map_blocks(rows, partial(_assign_nearest_centroid, broadcast_model), schema)


def _assign_nearest_centroid(shared: Broadcast, rows: pa.RecordBatch) -> pa.RecordBatch:
    model: LanguageModel = shared.value
    parts = []
    for block in iter_blocks(rows, max_rows=_BLOCK_ROWS):
        vectors = _tfidf_vectors(block["text"], model.idf)
        # The first column is the "undetermined" fallback, selected only if no language can match.
        undetermined = np.where(vectors.any(axis=1), -1, 0)
        parts.append(np.column_stack([undetermined, vectors @ model.centroids.T]))
    similarities = np.concatenate(parts)
    nearest = similarities.argmax(axis=1)
    scores = similarities.max(axis=1).clip(0, 1)
    return (
        rows.drop_columns(["text"])
        .append_column(
            "lang_pred", pa.array([UNDETERMINED, *model.languages]).take(nearest)
        )
        .append_column("score", scores)
        .append_column(
            "rejected", scores < np.append(np.inf, model.least_scores)[nearest]
        )
    )


def _sample_by_language(labelled: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts per language, shuffling only about twice that many."""
    hashed = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    )
    totals = hashed.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    totals = labelled.sparkSession.createDataFrame(totals.toArrow(), totals.schema)
    sample = (
        hashed.join(F.broadcast(totals), "lang")
        .filter(f"draw * texts < {2 * size}")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sample.withColumn("rank", rank).filter(F.col("rank") <= size)


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, num_centroids: int
) -> pa.Table:
    """Fit spherical k-means, initialised from the first texts of the randomly ordered sample."""
    vectors = np.concatenate(
        [
            _tfidf_vectors(block["text"], idf)
            for block in iter_blocks(sample.sort_by("rank"), max_rows=_BLOCK_ROWS)
        ]
    )
    centroids = vectors[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        membership = np.unique(nearest)[:, None] == nearest
        centroids = _normalise(membership.astype(np.float32) @ vectors)
    return pa.table(
        {
            "lang": sample["lang"][: len(centroids)],
            "centroid": to_binary(
                centroids.ravel(), _FEATURES * np.arange(len(centroids) + 1)
            ),
        }
    )


def _document_frequencies(block: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each feature, followed by the total document count."""
    return np.append(
        (_count_ngrams(block["text"]) > 0).sum(axis=0, dtype=np.uint8), block.num_rows
    )


def _tfidf_vectors(texts: pa.Array | pa.ChunkedArray, idf: np.ndarray) -> np.ndarray:
    weights = _count_ngrams(texts).astype(np.float32)
    weights += 1
    np.log(weights, out=weights)
    weights *= idf
    return _normalise(weights)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors /= np.where(norms > 0, norms, 1)[:, None]
    return vectors


def _count_ngrams(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Count hashed n-grams per text, collapsing each run of non-letters to a single space."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = _build_letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    starts = lengths_to_offsets(np.array([len(text) for text in padded]))[:-1]
    is_letter = code_points != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    code_points = code_points[keep_mask]
    is_letter = is_letter[keep_mask]
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    row_starts = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    discard_bin = len(padded) << _FEATURE_BITS
    bins = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.intp)
    ngram_hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes + np.roll(code_points, -offset)) * _HASH_MULTIPLIER
        bins[offset] = row_starts | ngram_hashes >> (32 - _FEATURE_BITS)
        bins[offset, np.cumsum(lengths)[:, None] - 1 - np.arange(offset)] = discard_bin
    # Exclude space unigrams so that a text without letters has no features.
    bins[0] = np.where(is_letter, bins[0], discard_bin)
    return np.bincount(bins.ravel(), minlength=discard_bin + 1)[:-1].reshape(
        -1, _FEATURES
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )
