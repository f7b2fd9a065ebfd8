"""Extract candidate duplicate fragments from a corpus and partition them into independent shards.

Exact substring deduplication must co-locate equal windows, but shuffling every window would move
many times the corpus size. Instead:

1. Each window is represented by its *anchor* (minimizer), the minimum hash of its k-grams
   (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
   Equal windows have equal anchors, and adjacent windows usually share an anchor.
2. Documents are hash-partitioned into groups. Each group shuffles only its distinct anchors and
   receives those that occur in multiple documents, each with a *label* that identifies the first
   span of the corpus containing the anchor.
3. Adjacent windows with the same label form a *fragment*. Copies of a passage get the same labels
   and therefore the same fragment boundaries, so a regular aggregation can deduplicate them.

Two equal windows in different documents always end up in fragments with the same label. Hash
collisions only add fragments, so this prefilter for exact matching has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    expand_ranges,
    from_binary,
    mix64,
    lengths_to_offsets,
    segment_ids,
    find_run_offsets,
    substrings,
    to_binary,
    window_hashes,
    window_minima,
)
from staycast.llm.corpus import (
    iter_blocks,
    broadcast_if_small,
    estimate_group_count,
    hash_bucket,
)
from staycast.llm.words import Words
from staycast.session import ship_package
from staycast.sources.workspace import ScratchFolder

_ANCHOR_FRACTION = 0.6
_ANCHOR_BLOCK_BYTES = 2**17
_BYTE_HASHES = mix64(np.arange(256))

# An anchor consists of its bucket id and 32 low bits. ``mark`` packs the index of its first span in
# the group with a low bit that is set if it occurs in multiple documents within that group.
_ANCHOR_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("mark", "<u2")])
_ANCHOR_LABEL_DTYPE = np.dtype([("anchor", "<u4"), ("label", "<i8")])
_SPAN_BITS = 15


class Symbols(NamedTuple):
    """Symbol hashes for a batch of texts, per-text offsets, and a function to extract ranges."""

    hashes: np.ndarray
    offsets: np.ndarray
    cut: Callable[[np.ndarray, np.ndarray], pa.Array]


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``width`` UTF-8 bytes, with about ``stretch`` windows per fragment."""

    width: int
    stretch: int = 128

    def symbols(self, texts: pa.ChunkedArray) -> Symbols:
        data, offsets = from_binary(texts)
        return Symbols(
            _BYTE_HASHES.take(data), offsets, lambda *bounds: substrings(data, *bounds)
        )

    def split(self, fragment: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(fragment) - self.width + 1)
        return F.transform(
            starts, lambda start: F.substring(fragment, start, self.width)
        )


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``width`` words joined by single spaces, about ``stretch`` per fragment."""

    width: int
    stretch: int = 128

    def symbols(self, texts: pa.ChunkedArray) -> Symbols:
        words = Words.of(texts)

        def extract_ranges(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            joined_words, word_starts = words.spaced()
            return substrings(joined_words, word_starts[starts], word_starts[ends] - 1)

        return Symbols(words.hashes(), words.offsets, extract_ranges)

    def split(self, fragment: Column) -> Column:
        def build_windows(words: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(words) - self.width + 1)
            return F.transform(
                starts, lambda i: F.array_join(F.slice(words, i, self.width), " ")
            )

        wrapped_words = F.array(F.split(fragment.cast("string"), " "))
        return F.transform(wrapped_words, build_windows)[0].cast("array<binary>")


Windows = ByteWindows | WordWindows


def find_shared_fragments(
    docs: DataFrame,
    windows: Windows,
    num_groups: int,
    scratch: ScratchFolder,
    label_fragments: int,
) -> DataFrame:
    """Return fragment occurrences: ``doc_id``, ``start``, ``label``, ``fragment`` and ``digest``.

    ``docs`` must have unique ids. It is hash-partitioned into ``num_groups`` groups, each of which
    must fit in memory. A common phrase in many different contexts would skew one label, so labels
    with more than ``label_fragments`` distinct fragments have their fragments split into single
    windows, each labelled by its content hash.
    """
    ship_package(docs.sparkSession)
    by_group = docs.select(
        hash_bucket("doc_id", num_groups).alias("group"), "doc_id", "text"
    ).groupBy("group")
    anchor_occurrences = by_group.applyInArrow(
        lambda group: _bucket_anchors(group, windows, num_groups),
        "bucket long, sender long, sightings binary",
    )
    anchor_labels = anchor_occurrences.groupBy("bucket").applyInArrow(
        _label_shared_anchors, "receiver long, origin long, verdicts binary"
    )
    fragments = scratch.stage(
        by_group.cogroup(anchor_labels.groupBy("receiver")).applyInArrow(
            lambda group, label_rows: _extract_fragments(
                group, label_rows, windows, num_groups
            ),
            "doc_id long, start long, label long, fragment binary",
        )
    )
    counts = fragments.groupBy("label").agg(
        F.count_distinct(F.xxhash64("fragment")).alias("n")
    )
    skewed_labels = broadcast_if_small(
        scratch.stage(counts.filter(F.col("n") > label_fragments))
    )
    single_windows = (
        fragments.join(skewed_labels, "label", "semi")
        .select("doc_id", "start", F.posexplode(windows.split(F.col("fragment"))))
        .select("doc_id", F.col("start") + F.col("pos"), F.xxhash64("col"), "col")
    )
    non_skewed = fragments.join(skewed_labels, "label", "anti").select(
        fragments.columns
    )
    return non_skewed.union(single_windows).withColumn(
        "digest", F.xxhash64("label", "fragment")
    )


def map_shards(
    fragments: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Deduplicate fragments, shard them by label, and apply ``kernel`` to each shard.

    Each row has ``label``, ``digest`` and ``fragment``, plus ``first_doc`` and ``last_doc``, the
    minimum and maximum ids of the documents containing the fragment.
    """
    num_shards = estimate_group_count(fragments, F.length("fragment"), shard_bytes)
    distinct_fragments = fragments.groupBy("label", "digest", "fragment").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    sharded = distinct_fragments.withColumn("shard", hash_bucket("label", num_shards))
    return sharded.groupBy("shard").applyInArrow(kernel, schema)


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, with text indices and ``[starts, stops)`` symbol ranges."""

    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _find_anchor_runs(symbols: Symbols, width: int, num_buckets: int) -> _AnchorRuns:
    anchor_width = math.ceil(_ANCHOR_FRACTION * width)
    minima = window_minima(
        window_hashes(symbols.hashes, anchor_width), width - anchor_width + 1
    )
    text_stops = symbols.offsets[1:] - width + 1
    is_boundary = np.zeros(len(minima) + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    is_boundary[np.concatenate([symbols.offsets, text_stops]).clip(0, len(minima))] = (
        True
    )
    bounds = np.flatnonzero(is_boundary)
    text_ids = segment_ids(np.searchsorted(bounds[:-1], symbols.offsets))
    valid = np.flatnonzero(bounds[:-1] < text_stops[text_ids])
    anchors = mix64(minima[bounds[valid]]) % np.uint64(num_buckets << 32)
    return _AnchorRuns(
        anchors.view(np.int64), text_ids[valid], bounds[valid], bounds[valid + 1]
    )


def _bucket_anchors(group: pa.Table, windows: Windows, num_buckets: int) -> pa.Table:
    """Return a group's distinct anchors, packed into one row per bucket."""
    parts, text_offset, symbol_offset = [], 0, 0
    for block in iter_blocks(group.sort_by("doc_id"), max_bytes=_ANCHOR_BLOCK_BYTES):
        symbols = windows.symbols(block["text"])
        runs = _find_anchor_runs(symbols, windows.width, num_buckets)
        span_ids = (runs.starts + symbol_offset) // windows.stretch % 2**_SPAN_BITS
        parts.append(
            (runs.anchors, runs.texts + text_offset, span_ids.astype(np.uint16))
        )
        text_offset += block.num_rows
        symbol_offset += len(symbols.hashes)
    anchors, text_ids, span_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(anchors)
    anchors = anchors[order]
    text_ids = text_ids[order]
    starts = find_run_offsets(anchors)[:-1]
    in_multiple_docs = np.minimum.reduceat(text_ids, starts) < np.maximum.reduceat(
        text_ids, starts
    )
    occurrences = np.empty(len(starts), _ANCHOR_OCCURRENCE_DTYPE)
    bucket, occurrences["anchor"] = np.divmod(anchors[starts], 2**32)
    occurrences["mark"] = (
        np.minimum.reduceat(span_ids[order], starts) << 1 | in_multiple_docs
    )
    bucket_offsets = find_run_offsets(bucket)
    return pa.table(
        {
            "bucket": bucket[bucket_offsets[:-1]],
            "sender": pa.repeat(group["group"][0], len(bucket_offsets) - 1),
            "sightings": to_binary(occurrences, bucket_offsets),
        }
    )


def _label_shared_anchors(bucket: pa.Table) -> pa.Table:
    """For each group, return its anchors that occur in multiple documents and their labels."""
    occurrences, offsets = from_binary(bucket["sightings"], _ANCHOR_OCCURRENCE_DTYPE)
    senders = np.repeat(bucket["sender"].to_numpy(), np.diff(offsets))
    encoded = pa.array(occurrences["anchor"]).dictionary_encode()
    anchor_ids = encoded.indices.to_numpy()
    is_shared = (np.bincount(anchor_ids)[anchor_ids] > 1) | (
        occurrences["mark"] & 1 == 1
    )
    shared = occurrences[is_shared]
    anchor_ids = anchor_ids[is_shared]
    labels = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(
        labels, anchor_ids, senders[is_shared] << _SPAN_BITS | shared["mark"] >> 1
    )
    anchor_labels = np.empty(len(shared), _ANCHOR_LABEL_DTYPE)
    anchor_labels["anchor"], anchor_labels["label"] = (
        shared["anchor"],
        labels[anchor_ids],
    )
    return pa.table(
        {
            "receiver": bucket["sender"],
            "origin": bucket["bucket"],
            "verdicts": to_binary(
                anchor_labels, lengths_to_offsets(is_shared)[offsets]
            ),
        }
    )


def _extract_fragments(
    group: pa.Table, label_rows: pa.Table, windows: Windows, num_buckets: int
) -> pa.Table:
    records, offsets = from_binary(label_rows["verdicts"], _ANCHOR_LABEL_DTYPE)
    anchors = (
        np.repeat(label_rows["origin"].to_numpy(), np.diff(offsets)) << 32
        | records["anchor"]
    )
    order = np.argsort(anchors)
    anchors = np.append(anchors[order], -1)
    labels = np.append(records["label"][order], -1)
    max_windows = 2 * windows.stretch
    parts = []
    for block in iter_blocks(group, max_bytes=_ANCHOR_BLOCK_BYTES):
        symbols = windows.symbols(block["text"])
        runs = _find_anchor_runs(symbols, windows.width, num_buckets)
        positions = np.searchsorted(anchors[:-1], runs.anchors)
        run_labels = np.where(anchors[positions] == runs.anchors, labels[positions], -1)
        bounds = find_run_offsets(run_labels, runs.texts)
        has_label = run_labels[bounds[:-1]] >= 0
        first_runs = bounds[:-1][has_label]
        stops = runs.stops[bounds[1:][has_label] - 1]
        # Periodic text can keep the same label indefinitely, so also split by length.
        chunk_counts = -((runs.starts[first_runs] - stops) // max_windows)
        first_runs = np.repeat(first_runs, chunk_counts)
        stops = np.repeat(stops, chunk_counts)
        starts = runs.starts[first_runs] + max_windows * expand_ranges(0, chunk_counts)
        ends = np.minimum(starts + max_windows, stops) + windows.width - 1
        fragments = {
            "doc_id": pc.take(block["doc_id"], runs.texts[first_runs]),
            "start": starts - symbols.offsets[runs.texts[first_runs]],
            "label": run_labels[first_runs],
            "fragment": symbols.cut(starts, ends),
        }
        parts.append(pa.table(fragments))
    return pa.concat_tables(parts).combine_chunks()
