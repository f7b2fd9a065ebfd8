"""Prefix filtering: candidate groups with no false negatives, from each set's rarest shingles.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
With all sets in one global order, the intersection of two sets starts at their first common
shingle, so that shingle must come early if they are similar. Sorting rare shingles first puts
boilerplate last, so it only makes documents candidates if they contain little else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import lengths_to_offsets, segment_ids
from staycast.llm.corpus import (
    iter_blocks,
    broadcast_if_small,
    estimate_group_count,
    hash_bucket,
)
from staycast.llm.minhash import SimilarityOptions, shingle_sets
from staycast.session import ship_package
from staycast.sources.workspace import ScratchFolder

_BATCH_BYTES = 2**22


def find_prefix_groups(
    docs: DataFrame, similarity: SimilarityOptions, scratch: ScratchFolder
) -> DataFrame:
    """Group ``docs`` so that every similar pair shares a group, with the smaller set as ``core``.

    ``docs`` must be staged. A group is keyed by its shingle ``node`` and smallest member ``root``,
    and has one row per member. Shingles are counted and looked up once per batch of documents.
    """

    def count_shingles(batch: pa.Table) -> pa.Table:
        nodes, doc_freqs = np.unique(
            _shingle_batch(batch, similarity)[0], return_counts=True
        )
        batch_ids = pa.repeat(batch["batch"][0], len(nodes))
        return pa.table({"batch": batch_ids, "node": nodes, "holders": doc_freqs})

    def select_prefixes(batch: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        return _extract_prefixes(batch, shared_shingles, similarity)

    ship_package(docs.sparkSession)
    n_batches = estimate_group_count(docs, F.octet_length("text"), _BATCH_BYTES)
    batches = docs.withColumn("batch", hash_bucket("doc_id", n_batches)).groupBy(
        "batch"
    )
    batch_counts = scratch.stage(
        batches.applyInArrow(count_shingles, "batch long, node long, holders long")
    )
    totals = (
        batch_counts.groupBy("node")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    shared_shingles = batch_counts.drop("holders").join(
        broadcast_if_small(scratch.stage(totals)), "node"
    )
    cogrouped = batches.cogroup(shared_shingles.groupBy("batch"))
    prefixes = scratch.stage(
        cogrouped.applyInArrow(select_prefixes, "node long, doc_id long, core boolean")
    )
    nodes = prefixes.groupBy("node").agg(
        F.min("doc_id").alias("root"),
        (F.bool_or("core") & (F.count("*") > 1)).alias("has_pair"),
    )
    roots = broadcast_if_small(
        scratch.stage(nodes.filter("has_pair").select("node", "root"))
    )
    return scratch.stage(
        prefixes.join(roots, "node").select("node", "root", "doc_id", "core")
    )


def _shingle_batch(
    batch: pa.Table, similarity: SimilarityOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts, and the size of each set."""
    parts = [
        shingle_sets(block["text"], similarity.shingle_words)
        for block in iter_blocks(batch)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([shingles for shingles, _ in parts]).view(np.int64), sizes


def _extract_prefixes(
    batch: pa.Table, shared_shingles: pa.Table, similarity: SimilarityOptions
) -> pa.Table:
    """Return each document's prefix: the shingles that could be the first it shares with a match.

    A shingle is ``core`` if the matching set could be as large as the document's own.
    """
    shingles, sizes = _shingle_batch(batch, similarity)
    offsets = lengths_to_offsets(sizes)
    percent = similarity.percent
    doc_indices = segment_ids(offsets)
    doc_freqs = (
        shared_shingles["holders"]
        .take(pc.index_in(shingles, shared_shingles["node"]))
        .fill_null(1)
        .to_numpy()
    )
    order = np.lexsort((shingles, doc_freqs, doc_indices))
    set_size = sizes[doc_indices]
    max_overlap = offsets[doc_indices + 1] - np.arange(len(doc_indices))
    prefixes = {
        "node": shingles[order],
        "doc_id": batch["doc_id"].to_numpy()[doc_indices],
        "core": 100 * max_overlap >= percent * (2 * set_size - max_overlap),
    }
    return pa.table(prefixes).filter(
        (doc_freqs[order] > 1) & (100 * max_overlap >= percent * set_size)
    )
