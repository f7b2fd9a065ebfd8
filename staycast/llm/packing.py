"""Training sequence packing that places similar documents next to each other.

Each document's token counts are reduced to a few dimensions by a hash-based random projection.
Documents are range-sorted by the Hilbert key of that point, concatenated, and split into
sequences. Documents are tokenized once and their token ids are shuffled once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.arrays import (
    expand_ranges,
    from_binary,
    mix64,
    lengths_to_offsets,
    segment_ids,
    find_run_offsets,
    to_binary,
)
from staycast.llm.corpus import select_id_and_text, map_blocks, deduplicate_by_id
from staycast.llm.hilbert import hilbert_keys
from staycast.llm.tokenization import ENCODE_BLOCK_BYTES, Vocabulary
from staycast.operators.ordering import add_running_totals
from staycast.session import session_settings
from staycast.sources.workspace import stage

_KEYED_DOC_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)
_KEY_BITS = 60
# A batch is buffered several times on its way to a worker. It ends with the text that exceeds this
# limit, so it usually fits in one block.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODE_BLOCK_BYTES * 15 // 16)
}


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Pack all documents, returning one row for each piece of a document in a sequence.

    A piece contains ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. ``ids`` are little-endian uint32 values.
    Sequences are numbered from 0 in Hilbert order, and all but the last are full.

    A null or empty text encodes to just the end token; a long text spans multiple sequences. Ties
    on ``curve_key`` are broken by ``doc_id``, so the result does not depend on partitioning.
    Document ids are handled as in ``deduplicate_by_id``. Empty input returns no rows.
    """
    encoded = map_blocks(
        deduplicate_by_id(select_id_and_text(docs)),
        partial(_encode_with_curve_keys, vocabulary, dimensions),
        _KEYED_DOC_SCHEMA,
        max_bytes=ENCODE_BLOCK_BYTES,
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        encoded = stage(encoded, "packing")
    ordered = add_running_totals(encoded, ["doc_tokens"], ["curve_key", "doc_id"])
    split_block = partial(
        _split_at_sequence_boundaries, vocabulary.dtype, sequence_length
    )
    return map_blocks(ordered, split_block, _PIECE_SCHEMA, column="ids")


def curve_keys(
    ids: np.ndarray, offsets: np.ndarray, vocabulary_size: int, dimensions: int
) -> np.ndarray:
    """Return the Hilbert key of each non-empty list of token ids."""
    n_docs = len(offsets) - 1
    pair_dtype = np.min_scalar_type(n_docs * vocabulary_size)
    doc_bases = np.arange(n_docs, dtype=pair_dtype) * vocabulary_size
    pairs = np.sort(np.repeat(doc_bases, np.diff(offsets)) + ids)
    run_offsets = find_run_offsets(pairs)
    doc_indices, token_ids = np.divmod(
        pairs[run_offsets[:-1]].astype(np.int64), vocabulary_size
    )
    # Square roots of relative token frequencies form a unit vector that no common token dominates.
    weights = np.sqrt(np.diff(run_offsets) / np.diff(offsets)[doc_indices])
    bits = min(_KEY_BITS // dimensions, 30)
    cells = np.empty((n_docs, dimensions), np.int64)
    for axis in range(dimensions):
        direction = (
            mix64(np.arange(vocabulary_size) * dimensions + axis).view(np.int64)
            / 2.0**63
        )
        projected = np.bincount(doc_indices, weights * direction[token_ids], n_docs)
        cells[:, axis] = (np.tanh(projected) + 1) / 2 * (2**bits - 1)
    return hilbert_keys(cells, bits)


def _encode_with_curve_keys(
    vocabulary: Vocabulary, dimensions: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    ids, offsets = vocabulary.encode(block["text"])
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "curve_key": curve_keys(ids, offsets, vocabulary.size, dimensions),
            "doc_tokens": np.diff(offsets),
            "ids": to_binary(ids, offsets),
        }
    )


def _split_at_sequence_boundaries(
    dtype: np.dtype, sequence_length: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, using their end offsets in the full token stream."""
    sizes = block["doc_tokens"].to_numpy()
    doc_ends = block["running_doc_tokens"].to_numpy()
    doc_starts = doc_ends - sizes
    first_sequence = doc_starts // sequence_length
    piece_counts = (doc_ends - 1) // sequence_length - first_sequence + 1
    doc_indices = segment_ids(lengths_to_offsets(piece_counts))
    sequence_ids = expand_ranges(first_sequence, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    ids, _ = from_binary(block["ids"], dtype)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": sizes[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": block["curve_key"].take(doc_indices),
            "ids": to_binary(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
    )
