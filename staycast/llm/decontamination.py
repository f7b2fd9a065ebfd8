"""Benchmark contamination detection using a prefix-filtered set join.

Every window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A passage contains the window only if it contains all of them, so the prefix filter needs only the
single rarest shingle. The documents' shingles are joined to these prefix tokens. A match gives a
candidate position for the window; if it fits within the document there, the passage is verified
word for word.

The benchmark is the broadcast side of the join, so the corpus is scanned but never shuffled. A
benchmark too large for one broadcast is joined block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    expand_ranges,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    segment_ids,
    slice_by_budget,
    to_lists,
    window_hashes,
)
from staycast.llm.corpus import (
    hash_bucket,
    select_id_and_text,
    map_blocks,
    sum_blocks,
    deduplicate_by_id,
)
from staycast.llm.words import ALPHANUMERIC, Words
from staycast.sources.workspace import ScratchFolder, stage

_SHINGLE_WORDS = 3
_PROBE_BYTES = 2**21
_CANDIDATE_BATCH_SIZE = 2**17
_NO_WORD = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    max_percent: int = 5,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``items`` and ``contaminated`` per document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_size`` consecutive words of a ``benchmark`` row (``item_id``, ``text``), or all of a
    shorter one. ``hit_words`` are the sorted positions of the words inside any occurrence of a
    window, and ``items`` the ids of those windows' items, as sorted strings. A document is
    contaminated if it has hits and they make up ``max_percent`` of its words or more.

    Null and empty texts have no words on either side; long ones are not truncated. Documents are
    deduplicated with ``deduplicate_by_id``. Duplicate items are listed once, and an item with a
    null id produces hits but is not listed. An empty benchmark gives no hits, and an empty corpus
    no rows. About ``block_bytes`` of benchmark text are indexed and broadcast at a time.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block = hash_bucket(F.struct("item_id", "text"), n_blocks)
    block_hits = (
        _match_benchmark_block(
            docs,
            items.filter((F.col("text") != "") & (block == block_id)).toArrow(),
            window_size,
        )
        for block_id in range(n_blocks)
    )
    hits = (
        next(block_hits) if n_blocks == 1 else _combine(docs.sparkSession, block_hits)
    )
    n_hits = F.size("hit_words").cast("long")
    return hits.select(
        "doc_id",
        "n_words",
        "hit_words",
        F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items"),
        ((n_hits > 0) & (100 * n_hits >= max_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _match_benchmark_block(
    docs: DataFrame, items: pa.Table, window_size: int
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    windows = BenchmarkWindows.of(items, window_size)
    shared = sc.broadcast(windows)
    frequencies = sum_blocks(
        docs.select("text"),
        partial(_count_shingles, shared),
        len(windows.shingles),
        max_bytes=_PROBE_BYTES,
    )
    prefixes = sc.broadcast(windows.prefixes(frequencies))
    schema = "doc_id long, n_words long, hit_words array<long>, items array<string>"
    return map_blocks(
        docs, partial(_probe_block, shared, prefixes), schema, max_bytes=_PROBE_BYTES
    )


def _combine(spark: SparkSession, block_hits: Iterator[DataFrame]) -> DataFrame:
    """Merge the hits of several blocks, staging each so that only one index is in use at a time."""

    def merge_arrays(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column)))).alias(
            column
        )

    with ScratchFolder(spark, "benchmark-blocks") as scratch:
        staged_hits = reduce(DataFrame.unionByName, map(scratch.stage, block_hits))
        merged = staged_hits.groupBy("doc_id", "n_words").agg(
            merge_arrays("hit_words"), merge_arrays("items")
        )
        return stage(merged, "benchmark-hits")


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index of ``windows`` by their rarest shingle, with its position in each."""

    offsets: np.ndarray
    windows: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class BenchmarkWindows:
    """The distinct windows of benchmark items, as padded rows of indexes into ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray
    shingles: np.ndarray
    shingle_widths: tuple[int, ...]

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> BenchmarkWindows:
        tokens = Words.of(items["text"], ALPHANUMERIC, lower=True)
        encoded = tokens.to_arrow().dictionary_encode()
        window_counts = np.maximum(tokens.counts - window_size + 1, tokens.counts > 0)
        item_idx = segment_ids(lengths_to_offsets(window_counts))
        starts = expand_ranges(tokens.offsets[:-1], window_counts)
        rows = _extract_padded_windows(
            encoded.indices.to_numpy(), starts, tokens.counts[item_idx], window_size
        )
        words, inverse, counts = np.unique(
            rows, axis=0, return_inverse=True, return_counts=True
        )
        lengths = (words != _NO_WORD).sum(axis=1)
        item_ids = (
            items["item_id"]
            .combine_chunks()
            .take(item_idx[np.argsort(inverse.ravel())])
        )
        shingles, is_valid = _window_shingles(words, lengths)
        return cls(
            encoded.dictionary,
            words,
            lengths,
            to_lists(item_ids, lengths_to_offsets(counts)),
            np.unique(shingles[is_valid]),
            tuple(np.unique(np.minimum(lengths, _SHINGLE_WORDS)).tolist()),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (``_NO_WORD`` if unknown) and the word offsets."""
        tokens = Words.of(texts, ALPHANUMERIC, lower=True)
        word_ids = pc.index_in(tokens.to_arrow(), self.vocabulary).fill_null(_NO_WORD)
        return word_ids.to_numpy(), tokens.offsets

    def find_shingles(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the document index, position and id of each matched shingle, per shingle width."""
        hashes = mix64(word_ids)
        unknown_cumsum = lengths_to_offsets(word_ids == _NO_WORD)
        for width in self.shingle_widths:
            positions = np.flatnonzero(
                unknown_cumsum[width:] == unknown_cumsum[:-width]
            )
            keys = window_hashes(hashes, width)[positions]
            shingle_ids = np.searchsorted(self.shingles[:-1], keys)
            doc_idx = np.searchsorted(offsets, positions, "right") - 1
            is_match = (self.shingles[shingle_ids] == keys) & (
                positions + width <= offsets[doc_idx + 1]
            )
            yield doc_idx[is_match], positions[is_match], shingle_ids[is_match]

    def prefixes(self, frequencies: np.ndarray) -> PrefixIndex:
        """Index each window by its shingle with the lowest corpus frequency."""
        shingles, is_valid = _window_shingles(self.words, self.lengths)
        shingle_ids = np.searchsorted(self.shingles[:-1], shingles)
        positions = np.where(
            is_valid, frequencies[shingle_ids], np.iinfo(np.int64).max
        ).argmin(axis=1)
        rarest_ids = shingle_ids[np.arange(len(positions)), positions]
        order = np.argsort(rarest_ids)
        posting_counts = np.bincount(rarest_ids, minlength=len(self.shingles))
        return PrefixIndex(lengths_to_offsets(posting_counts), order, positions[order])


def _extract_padded_windows(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the words from each start as rows of ``width`` columns, padded beyond their lengths."""
    columns = np.arange(width)
    rows = word_ids.take(starts[:, None] + columns, mode="clip")
    return np.where(columns < lengths[:, None], rows, _NO_WORD)


def _window_shingles(
    words: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hash at each position of each window, and a mask of valid starts."""
    widths = np.minimum(lengths, _SHINGLE_WORDS)
    shingles = np.zeros(words.shape, np.uint64)
    for width in np.unique(widths).tolist():
        rows = words[widths == width]
        hashes = window_hashes(mix64(np.pad(rows.ravel(), (0, width - 1))), width)
        shingles[widths == width] = hashes.reshape(rows.shape)
    return shingles, np.arange(words.shape[1]) <= (lengths - widths)[:, None]


def _count_shingles(shared: Broadcast, block: pa.RecordBatch) -> np.ndarray:
    windows: BenchmarkWindows = shared.value
    counts = np.zeros(len(windows.shingles), np.int64)
    for _, _, shingle_ids in windows.find_shingles(*windows.encode(block["text"])):
        counts += np.bincount(shingle_ids, minlength=len(counts))
    return counts


def _find_occurrences(
    windows: BenchmarkWindows,
    prefixes: PrefixIndex,
    word_ids: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the document index, start and window id of each verified match, as three rows."""
    verified = [np.empty((3, 0), np.int64)]
    for shingle_docs, positions, shingle_ids in windows.find_shingles(
        word_ids, offsets
    ):
        posting_counts = np.diff(prefixes.offsets)[shingle_ids]
        for batch in slice_by_budget(posting_counts, _CANDIDATE_BATCH_SIZE):
            postings = expand_ranges(
                prefixes.offsets[shingle_ids[batch]], posting_counts[batch]
            )
            doc_idx = np.repeat(shingle_docs[batch], posting_counts[batch])
            window_ids = prefixes.windows[postings]
            starts = (
                np.repeat(positions[batch], posting_counts[batch])
                - prefixes.places[postings]
            )
            in_bounds = (starts >= offsets[doc_idx]) & (
                starts + windows.lengths[window_ids] <= offsets[doc_idx + 1]
            )
            doc_idx, starts, window_ids = candidates = np.stack(
                [doc_idx, starts, window_ids]
            )[:, in_bounds]
            passages = _extract_padded_windows(
                word_ids, starts, windows.lengths[window_ids], windows.words.shape[1]
            )
            verified.append(
                candidates[:, (passages == windows.words[window_ids]).all(axis=1)]
            )
    return np.concatenate(verified, axis=1)


def _probe_block(
    shared: Broadcast, prefixes: Broadcast, block: pa.RecordBatch
) -> pa.RecordBatch:
    windows: BenchmarkWindows = shared.value
    word_ids, offsets = windows.encode(block["text"])
    doc_idx, starts, window_ids = _find_occurrences(
        windows, prefixes.value, word_ids, offsets
    )
    span_starts, span_ends = merge_ranges(starts, starts + windows.lengths[window_ids])
    hit_positions = expand_ranges(span_starts, span_ends - span_starts)
    hit_offsets = np.searchsorted(hit_positions, offsets)
    doc_idx, window_ids = np.unique(np.stack([doc_idx, window_ids]), axis=1)
    items = windows.items.take(window_ids)
    item_offsets = items.offsets.to_numpy()[
        np.searchsorted(doc_idx, np.arange(len(offsets)))
    ]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(offsets),
            "hit_words": to_lists(
                hit_positions - offsets[segment_ids(hit_offsets)], hit_offsets
            ),
            "items": to_lists(items.values, item_offsets),
        }
    )
