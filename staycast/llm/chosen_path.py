"""Candidate generation for set similarity joins, using chosen-path trees over MinHash tokens.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). A tree
node is a path of tokens. Its hash selects the next MinHash position, and its members are split by
their token there, so two sets share a child with probability equal to their similarity.

- In a small node, all pairs of sketches are compared.
- In a large node, the *core* members meet the similarity threshold against the node's first
  member, so further splits would rarely separate them. They are emitted as one group with the
  *fringe*: all members that the triangle inequality cannot rule out as matches for the core. All
  non-core members continue to the next level.
- Each level separates some similar pairs, so depth is capped at the value used to choose the number
  of trees. Members still unresolved there are flagged *crowded* and returned for an exact search.

Nodes too large for one task are processed with Spark joins; the others recurse inside a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    expand_ranges,
    from_binary,
    mix64,
    segment_ids,
    find_run_offsets,
    slice_by_budget,
)
from staycast.llm.components import local_components
from staycast.llm.corpus import (
    broadcast_if_small,
    hash_bucket,
    prepare_lookup_table,
    map_blocks,
)
from staycast.llm.minhash import (
    NUM_PERMUTATIONS,
    TREE_DEPTH,
    SimilarityOptions,
    count_sketch_matches,
)
from staycast.sources.workspace import ScratchFolder

# The top levels hold most of the corpus anyway, so each document traverses them independently.
_ENTRY_DEPTH = 2
_SMALL_NODE_SIZE = 64
_PAIR_BATCH_SIZE = 2**15
_BATCH_MEMBERS = 50_000

_GROUP_SCHEMA = "node long, root long, doc_id long, core boolean, crowded boolean"


def entry_nodes(tokens: np.ndarray, n_trees: int) -> np.ndarray:
    """Return each set's entry node in each of the independent trees."""
    nodes = np.tile(mix64(np.arange(n_trees)), (len(tokens), 1))
    for _ in range(_ENTRY_DEPTH):
        nodes = _hash_child_nodes(nodes, tokens, np.arange(len(tokens))[:, None])
    return nodes.view(np.int64)


def find_candidate_groups(
    sets: DataFrame,
    similarity: SimilarityOptions,
    max_task_members: int,
    scratch: ScratchFolder,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate groups and the ``doc_id`` of each set flagged ``crowded``.

    At the target recall, two similar sets share a group, one as ``core``, or are both ``crowded``.

    ``sets`` has ``doc_id``, ``sketch`` and the entry ``nodes``. A group is keyed by its ``node``
    and its smallest member ``root``, and has one row per member. No task recurses on a node
    larger than ``max_task_members``.
    """
    members = sets.select("doc_id", F.explode("nodes").alias("node"))
    groups = []
    for depth in range(_ENTRY_DEPTH, TREE_DEPTH + 1):
        node_sizes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("root")
        )
        colliding = members.join(
            broadcast_if_small(scratch.stage(node_sizes.filter("size > 1"))), "node"
        )
        level_members = scratch.stage(
            colliding.join(sets.select("doc_id", "sketch"), "doc_id")
        )
        is_oversized = F.col("size") > max_task_members
        n_members, n_oversized = level_members.agg(
            F.count("*"), F.count_if(is_oversized)
        ).first()
        local_members = level_members.filter(~is_oversized)
        groups.append(
            _search_in_tasks(local_members, n_members - n_oversized, depth, similarity)
        )
        if n_oversized == 0:
            break
        scored = scratch.stage(_compare_with_roots(level_members.filter(is_oversized)))
        is_core = F.col("agreement") >= similarity.expected_agreement
        core_bounds = (
            scored.filter(is_core)
            .groupBy("node")
            .agg(F.min("agreement").alias("reach"))
        )
        candidates = scored.join(
            prepare_lookup_table(core_bounds, n_oversized // max_task_members, scratch),
            "node",
        ).filter(
            F.col("agreement")
            >= F.col("reach") + similarity.least_agreement - NUM_PERMUTATIONS
        )
        columns = ["node", "root", "doc_id", is_core.alias("core")]
        groups.append(candidates.select(*columns, F.lit(False).alias("crowded")))
        if depth == TREE_DEPTH:
            groups.append(
                scored.filter(~is_core).select(*columns, F.lit(True).alias("crowded"))
            )
        members = scored.filter(~is_core).select("doc_id", F.col("child").alias("node"))
    all_groups = scratch.stage(reduce(DataFrame.unionByName, groups))
    unresolved_ids = scratch.stage(
        all_groups.filter("crowded").select("doc_id").distinct()
    )
    return all_groups.filter("NOT crowded").drop("crowded"), unresolved_ids


def _hash_child_nodes(
    nodes: np.ndarray, tokens: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    return mix64(
        nodes ^ tokens[rows, (nodes % np.uint64(NUM_PERMUTATIONS)).astype(np.intp)]
    )


def _decode_sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(column)[0].reshape(-1, NUM_PERMUTATIONS)


def _compare_with_roots(members: DataFrame) -> DataFrame:
    """Compute each member's sketch ``agreement`` with its node's ``root``, and its ``child`` node."""

    def compare_block(block: pa.RecordBatch) -> pa.RecordBatch:
        sketches = _decode_sketches(block["sketch"])
        nodes = block["node"].to_numpy().view(np.uint64)
        children = _hash_child_nodes(nodes, sketches, np.arange(len(nodes))).view(
            np.int64
        )
        return (
            block.select(["node", "root", "doc_id"])
            .append_column(
                "agreement",
                count_sketch_matches(sketches, _decode_sketches(block["root_sketch"])),
            )
            .append_column("child", children)
        )

    roots = members.filter("doc_id = root").select(
        "node", F.col("sketch").alias("root_sketch")
    )
    schema = "node long, root long, doc_id long, agreement long, child long"
    return map_blocks(
        members.join(roots, "node"), compare_block, schema, column="sketch"
    )


def _search_in_tasks(
    members: DataFrame, n_members: int, depth: int, similarity: SimilarityOptions
) -> DataFrame:
    def search_batch(batch_members: pa.Table) -> pa.Table:
        return pa.concat_tables(_search_subtrees(batch_members, depth, similarity))

    parallelism = members.sparkSession.sparkContext.defaultParallelism
    batch_id = hash_bucket(
        "node", max(parallelism, math.ceil(n_members / _BATCH_MEMBERS))
    )
    return (
        members.select(batch_id.alias("batch"), "node", "doc_id", "sketch")
        .groupBy("batch")
        .applyInArrow(search_batch, _GROUP_SCHEMA)
    )


def _search_subtrees(
    members: pa.Table, depth: int, similarity: SimilarityOptions
) -> Iterator[pa.Table]:
    """Search breadth-first from the nodes at ``depth``, yielding groups and unresolved members."""
    doc_ids = members["doc_id"].to_numpy()
    sketches = _decode_sketches(members["sketch"])
    rows = np.arange(members.num_rows)
    nodes = members["node"].to_numpy().view(np.uint64)
    while len(rows):
        order = np.lexsort((doc_ids[rows], nodes))
        rows, nodes = rows[order], nodes[order]
        offsets = find_run_offsets(nodes)
        node_idx = segment_ids(offsets)
        node_starts = offsets[node_idx]
        is_small = np.diff(offsets)[node_idx] <= _SMALL_NODE_SIZE
        level_sketches = sketches[rows]
        n_preceding = np.where(is_small, np.arange(len(rows)) - node_starts, 0)
        roots = _compare_exhaustively(
            level_sketches, n_preceding, similarity.least_agreement
        )

        match_counts = count_sketch_matches(level_sketches, level_sketches[node_starts])
        is_core = match_counts >= similarity.expected_agreement
        core_bounds = np.minimum.reduceat(
            np.where(is_core, match_counts, NUM_PERMUTATIONS), offsets[:-1]
        )[node_idx]
        is_candidate = (
            match_counts >= core_bounds + similarity.least_agreement - NUM_PERMUTATIONS
        )
        roots = np.where(~is_small & is_candidate, node_starts, roots)

        is_resolved = is_small | is_core
        groups = {
            "node": nodes.view(np.int64),
            "root": doc_ids[rows[roots]],
            "doc_id": doc_ids[rows],
            "core": is_resolved,
            "crowded": np.zeros(len(rows), bool),
        }
        yield pa.table(groups).filter(np.bincount(roots)[roots] > 1)
        if depth == TREE_DEPTH:
            yield pa.table(groups | {"crowded": ~is_resolved}).filter(~is_resolved)
            return
        rows, depth = rows[~is_resolved], depth + 1
        nodes = _hash_child_nodes(nodes[~is_resolved], sketches, rows)


def _compare_exhaustively(
    sketches: np.ndarray, n_preceding: np.ndarray, min_matches: int
) -> np.ndarray:
    """Match each sketch against the ``n_preceding`` before it and label the connected components."""
    edges = []
    for batch in slice_by_budget(n_preceding, _PAIR_BATCH_SIZE):
        rows = np.arange(batch.start, batch.stop)
        pairs = np.stack(
            [
                expand_ranges(rows - n_preceding[batch], n_preceding[batch]),
                rows.repeat(n_preceding[batch]),
            ]
        )
        edges.append(pairs[:, count_sketch_matches(*sketches[pairs]) >= min_matches])
    return local_components(len(sketches), *np.concatenate(edges, axis=1))
