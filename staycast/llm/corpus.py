"""Helpers to deduplicate documents by id and process them in blocks and groups of bounded size."""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import slice_by_budget
from staycast.session import ship_package
from staycast.sources.workspace import ScratchFolder

# Kernels use a few dozen bytes per input byte; blocks of this size keep that in the CPU cache.
BLOCK_BYTES = 2**19
GROUP_BYTES = 2**23
BROADCAST_ROWS = 500_000

_TRIM_HEAP = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

Rows = pa.RecordBatch | pa.Table


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, one row with the greatest text is kept.
    The duplicate check shuffles only the ids, so a table without duplicates passes through as is.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit("")))
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame, *carry: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the expected types, plus any ``carry`` columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry
    )


def iter_blocks(
    rows: Rows, column: str = "text", max_bytes: int = BLOCK_BYTES, max_rows: int = 4096
) -> Iterator[Rows]:
    """Yield zero-copy slices with at most ``max_bytes`` in ``column``, or a single larger row."""
    sizes = np.asarray(pc.binary_length(rows[column]).fill_null(0))
    return (
        rows[row_slice] for row_slice in slice_by_budget(sizes, max_bytes, max_rows)
    )


def release_memory() -> None:
    """Release memory freed by kernels to the operating system.

    Python workers outlive their tasks, and the Arrow and C allocators each retain freed pages.
    A worker would otherwise keep the peak memory of all earlier steps during the next.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM_HEAP:
        _TRIM_HEAP(0)


def iter_partition_blocks(
    batches: Iterable[pa.RecordBatch], **limits
) -> Iterator[pa.RecordBatch]:
    """Split each batch with ``iter_blocks``, releasing freed memory before and after it."""
    release_memory()
    for batch in batches:
        yield from iter_blocks(batch, **limits)
        release_memory()


def map_blocks(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    **limits,
) -> DataFrame:
    """Apply ``kernel`` to each block without a shuffle. ``limits`` are passed to ``iter_blocks``."""
    ship_package(rows.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(kernel, iter_partition_blocks(batches, **limits))

    return rows.mapInArrow(map_partition, schema)


def sum_blocks(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray], size: int, **limits
) -> np.ndarray:
    """Sum the count vectors of length ``size`` that ``kernel`` returns for each block.

    Each task computes a partial sum and a shuffle merges them, so only one vector is collected.
    """
    ship_package(rows.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for block in iter_partition_blocks(batches, **limits):
            counts += kernel(block)
        nonzero_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_slots, "count": counts[nonzero_slots]})

    partial_sums = rows.mapInArrow(sum_partition, "slot long, count long")
    summed = partial_sums.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["slot"].to_numpy()] = summed["count"].to_numpy()
    return totals


def estimate_group_count(
    rows: DataFrame, size: Column, target_size: int = GROUP_BYTES
) -> int:
    """Return the group count for about ``target_size`` each, at least the default parallelism."""
    total_size = rows.agg(F.sum(size)).first()[0] or 0
    return max(
        math.ceil(total_size / target_size),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def hash_bucket(key: Column | str, n_buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, staged DataFrame unless it exceeds ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def prepare_lookup_table(
    rows: DataFrame, max_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Prepare a narrow, computed DataFrame of at most ``max_rows`` rows for a skewed join.

    Small tables are broadcast. Larger ones are staged, because Spark cannot split a hot key of a
    join whose other side comes straight from an aggregation on that key.
    """
    return F.broadcast(rows) if max_rows <= BROADCAST_ROWS else scratch.stage(rows)
