"""Exact substring deduplication across documents using generalized suffix arrays.

The corpus is first reduced to fragments, sharded so that equal substrings are co-located (see
``fragments``). Each shard's suffix array is built column-wise (see ``collection_bwt``). Suffixes
whose longest common prefix (LCP) reaches the minimum length form an interval, and the document
with the smallest id in each interval keeps the substring.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    expand_ranges,
    from_binary,
    merge_ranges,
    segment_ids,
    find_run_offsets,
    to_lists,
    remove_ranges,
)
from staycast.llm.collection_bwt import build_suffix_array
from staycast.llm.corpus import (
    estimate_group_count,
    select_id_and_text,
    map_blocks,
    deduplicate_by_id,
)
from staycast.llm.fragments import ByteWindows, map_shards, find_shared_fragments
from staycast.sources.files import qualify_path
from staycast.sources.workspace import ScratchFolder, stage

_SHARD_BYTES = 2**20
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    work_folder: str | None = None,
    label_fragments: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each document.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a
    document with a smaller id. Matches are computed on the original input and never cross document
    boundaries; repeats within a single document are kept. Spans are maximal and half-open.
    ``kept`` is binary because a span may end inside a multi-byte character.

    Null texts are treated as empty, and long texts are not truncated. Among identical texts, the
    one with the smallest id is kept. Ids are handled as in ``deduplicate_by_id``. Empty input
    returns no rows.

    Each task writes its per-round files to a new folder under ``work_folder``, which defaults to
    the shared scratch folder. The files are private to one task attempt, so a fast executor-local
    disk also works. ``label_fragments`` is the limit passed to ``find_shared_fragments`` and does
    not affect the result.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(select_id_and_text(docs))
    num_groups = estimate_group_count(docs, F.octet_length("text"))
    with ScratchFolder(spark, "suffix-dedup") as scratch:
        work_uri = qualify_path(spark, work_folder or scratch.folder)
        fragments = find_shared_fragments(
            docs, ByteWindows(min_bytes), num_groups, scratch, label_fragments
        )
        repeated_ranges = map_shards(
            fragments,
            lambda shard: _find_repeated_ranges(shard, min_bytes, work_uri),
            "label long, digest long, begin long, end long, earliest long",
            _SHARD_BYTES,
        )
        span = F.struct(
            (F.col("start") + F.col("begin")).alias("start"),
            (F.col("start") + F.col("end")).alias("end"),
        )
        spans = stage(
            fragments.join(repeated_ranges, ["label", "digest"])
            .filter(F.col("earliest") < F.col("doc_id"))
            .groupBy("doc_id")
            .agg(F.collect_list(span).alias("spans")),
            "repeated-spans",
        )
    return map_blocks(docs.join(spans, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA)


def _find_repeated_ranges(
    shard: pa.Table, min_bytes: int, work_folder: str
) -> pa.Table:
    """Find each fragment's duplicate byte ranges and the ``earliest`` document containing them."""
    data, offsets = from_binary(shard["fragment"])
    suffixes = build_suffix_array(data, offsets, min_bytes, work_folder)
    fragment_by_byte = segment_ids(offsets)
    interval_starts = np.flatnonzero(suffixes.lcp < min_bytes)
    doc_ids = shard["first_doc"].to_numpy()[fragment_by_byte[suffixes.positions]]
    earliest = np.empty(len(data), np.int64)
    earliest[suffixes.positions] = np.repeat(
        np.minimum.reduceat(doc_ids, interval_starts),
        np.diff(interval_starts, append=len(data)),
    )
    window_starts = expand_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    run_offsets = find_run_offsets(
        fragment_by_byte[window_starts], earliest[window_starts]
    )
    first = window_starts[run_offsets[:-1]]
    last = window_starts[run_offsets[1:] - 1]
    fragment_idx = fragment_by_byte[first]
    ranges = {
        "label": shard["label"].take(fragment_idx),
        "digest": shard["digest"].take(fragment_idx),
        "begin": first - offsets[fragment_idx],
        "end": last + min_bytes - offsets[fragment_idx],
        "earliest": earliest[first],
    }
    return pa.table(ranges).filter(
        earliest[first] < shard["last_doc"].to_numpy()[fragment_idx]
    )


def _remove_spans(block: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = from_binary(block["text"])
    # Leave a one-position gap between documents so spans cannot merge across them.
    padded_offsets = offsets + np.arange(len(offsets))
    base = padded_offsets[block["spans"].value_parent_indices().to_numpy()]
    starts, ends = merge_ranges(
        *(base + bound.to_numpy() for bound in block["spans"].flatten().flatten())
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_idx = segment_ids(span_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[doc_idx], ends - padded_offsets[doc_idx]],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_lists(spans, span_offsets),
            "kept": remove_ranges(data, offsets, starts - doc_idx, ends - doc_idx),
        }
    )
