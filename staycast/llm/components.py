"""Connected components, labelled by their smallest member."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.corpus import prepare_lookup_table
from staycast.sources.workspace import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``doc_id`` to its ``root``, the smallest id in its component. Roots get no row.

    ``edges`` must be staged, with ``root <= doc_id``. Each iteration attaches both endpoints of
    an edge to the smallest neighbour of either, halving path lengths. Only min aggregations and
    joins are used, so a node's edges are never collected into one row or task.
    """
    edges = edges.select("doc_id", "root").filter("root < doc_id")
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("doc_id").agg(F.min("root").alias("lowest"))
        parent_lookup = prepare_lookup_table(min_parents, edges.count(), scratch)
        grandparent = F.coalesce("above", "root")
        low = F.least("lowest", grandparent)
        high = F.greatest("lowest", grandparent)
        edges = scratch.stage(
            edges.join(parent_lookup, "doc_id")
            .join(parent_lookup.toDF("root", "above"), "root", "left")
            .select(
                F.explode(F.array("doc_id", high)).alias("doc_id"), low.alias("root")
            )
            .filter("root < doc_id")
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id is either a root or has exactly one edge, to its root."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, 1, 0, root, 0, 1) AS (id, below, above)"
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("below") + F.max("above")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given the edges ``left``-``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
