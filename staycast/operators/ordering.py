"""Distributed row numbers and running totals for data too large for a single task.

A window over a whole table, or over a few large groups, runs in only as many tasks as there are
groups. This module range-partitions the rows into blocks instead. Each block is processed
independently and offset by the totals of the preceding blocks. The offsets need only one small
row per block and group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.sources.tables import create_small_table
from staycast.sources.workspace import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1
_SAMPLES_PER_BLOCK = 32


def compute_block_bounds(df: DataFrame, key: Column) -> Column:
    """Return a constant, sorted array of ``key`` values that split ``df`` into balanced blocks.

    There is one block per shuffle partition. The bounds only affect load balancing, so they are
    taken from a sample. The input is scanned twice, reading only the key.
    """
    num_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key.alias("key"))
    hash_bucket = F.pmod(F.xxhash64("key"), F.lit(max(keys.count(), 1)))
    sample = keys.filter(hash_bucket < num_blocks * _SAMPLES_PER_BLOCK).agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    step = F.ceil(F.size("keys") / num_blocks)
    bounds = sample.select(
        F.to_json(F.filter("keys", lambda _, i: (i + 1) % step == 0))
    ).first()
    return F.from_json(F.lit(bounds[0]), sample.schema["keys"].dataType)


def find_block_index(key: Column, bounds: Column) -> Column:
    """Return the number of sorted ``bounds`` less than ``key``, using binary search."""

    def advance(index: Column, exponent: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(bounds, candidate - 1) < key, candidate).otherwise(index)

    exponents = F.sequence(F.log2(F.size(bounds) + 1).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), advance)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers in the given order as ``output_col``.

    Tied rows land in the same block, so ``order_by`` should end with a unique tiebreaker.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    blocks = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_block": F.spark_partition_id(), "_position": position})
    )
    offsets = _compute_block_offsets(
        blocks.select("_block", F.lit(1).alias("rows")), [], ["rows"]
    )
    return (
        blocks.join(offsets, "_block")
        .withColumn(output_col, F.col("_before_rows") + F.col("_position"))
        .drop("_position", *offsets.columns)
    )


def add_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>``, including the current row, and ``total_<name>`` per value column.

    Totals restart for each group of the non-null columns ``within``. The groups may be of any
    size but must be few, such as one per feature or model. ``order_by`` is ascending and must be
    unique within a group: aggregate equal values first, which also removes skew from hot keys.
    The input is scanned several times and shuffled once, so it should be materialized.
    """
    key = F.struct(*within, *order_by)
    blocks = df.withColumn(
        "_block", find_block_index(key, compute_block_bounds(df, key))
    )
    running_window = (
        Window.partitionBy(*within, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = {
        f"_inside_{name}": F.sum(name).over(running_window) for name in value_cols
    }
    running_totals = [
        (F.col(f"_before_{name}") + F.col(f"_inside_{name}")).alias(f"running_{name}")
        for name in value_cols
    ]
    totals = [F.col(f"_total_{name}").alias(f"total_{name}") for name in value_cols]
    offsets = _compute_block_offsets(blocks, within, value_cols)
    joined = blocks.withColumns(local_sums).join(offsets, [*within, "_block"], "left")
    return joined.select(*df.columns, *running_totals, *totals)


def _compute_block_offsets(
    blocks: DataFrame, within: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each group and block, sum each value column over preceding blocks and over all blocks."""
    keys = [*within, "_block"]
    block_sums = blocks.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = []
    for _, group_rows in groupby(
        sorted(block_sums.collect()), key=lambda block: block[: len(within)]
    ):
        group = list(group_rows)
        totals = [sum(block[name] for block in group) for name in value_cols]
        prefix_sums = [0] * len(value_cols)
        for block in group:
            offsets.append((*block[: len(keys)], *prefix_sums, *totals))
            prefix_sums = [
                acc + block[name] for acc, name in zip(prefix_sums, value_cols)
            ]
    template = block_sums.select(
        *keys,
        *[F.col(name).alias(f"_before_{name}") for name in value_cols],
        *[F.col(name).alias(f"_total_{name}") for name in value_cols],
    )
    return create_small_table(blocks.sparkSession, offsets, template.schema)
