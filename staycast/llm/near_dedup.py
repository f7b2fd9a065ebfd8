"""Near-duplicate document clustering using a chosen-path set similarity join.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Chosen-path trees over MinHash sketches generate candidate groups (see ``chosen_path``).
   Oversized groups fall back to lossless prefix filtering (see ``prefix_filter``). Overlapping
   groups are merged into *neighbourhoods*, so each text is fetched once rather than once per tree.
3. Each neighbourhood is a *tile*: one task verifies its edges against the full shingle sets. An
   oversized neighbourhood is split into tiles that all include its root document. The component
   roots of those tiles are then regrouped into new tiles until they all fit in one.
4. Members of a candidate group that are still disconnected are compared block by block, so no
   edge is lost.

Only spanning edges are emitted, never all pairs in a group.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    to_binary,
    to_lists,
)
from staycast.llm.chosen_path import find_candidate_groups, entry_nodes
from staycast.llm.components import connected_components
from staycast.llm.corpus import (
    iter_blocks,
    broadcast_if_small,
    estimate_group_count,
    hash_bucket,
    select_id_and_text,
    prepare_lookup_table,
    map_blocks,
    deduplicate_by_id,
)
from staycast.llm.minhash import (
    NUM_PERMUTATIONS,
    SimilarityOptions,
    find_verified_components,
    minhash_signatures,
    shingle_sets,
    to_sketches,
)
from staycast.llm.prefix_filter import find_prefix_groups
from staycast.sources.workspace import ScratchFolder, stage

_SET_SCHEMA = "doc_id long, n_shingles long, weight long, digest binary, sketch binary, nodes array<long>"
# A document's weight is its size in bytes plus this overhead, which also caps the rows per batch.
_ROW_WEIGHT = 1024
_BATCH_WEIGHT = 2**22


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    tile_bytes: int = 2**23,
    task_members: int = 20_000,
    tile_rows: int = 256,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Every edge is verified against the full shingle sets of the untruncated texts.

    A text shorter than a shingle yields one shingle. A null or blank text has an empty set and
    matches nothing. Ids are handled as in ``deduplicate_by_id``. Empty input returns no rows.

    ``task_members`` limits how many of a node's sketches one task searches. ``tile_bytes`` limits
    memory per tile, and ``tile_rows`` limits work per tile, which is quadratic if nothing matches.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    with ScratchFolder(docs.sparkSession, "near-dedup") as scratch:
        sketches = scratch.stage(
            map_blocks(docs, partial(_sketch_documents, similarity), _SET_SCHEMA)
        )
        non_empty = sketches.filter("n_shingles > 0")
        representatives = scratch.stage(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("original"))
        )
        unique_sketches = non_empty.join(
            representatives.select(F.col("original").alias("doc_id")), "doc_id", "semi"
        )
        groups, overflow_ids = find_candidate_groups(
            unique_sketches, similarity, task_members, scratch
        )
        if not overflow_ids.isEmpty():
            overflow_docs = scratch.stage(
                docs.join(broadcast_if_small(overflow_ids), "doc_id", "semi")
            )
            groups = groups.unionByName(
                find_prefix_groups(overflow_docs, similarity, scratch)
            )
        weights = sketches.select("doc_id", "weight")
        verifier = _CandidateVerifier(
            docs, weights, similarity, tile_bytes, tile_rows, scratch
        )
        roots = verifier.components(groups).withColumnRenamed("doc_id", "original")
        component_id = F.coalesce("root", "original", "doc_id")
        clusters = (
            sketches.join(
                representatives.join(roots, "original", "left"), "digest", "left"
            )
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )
        return stage(clusters, "near-duplicates")


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies edges within candidate groups, in tiles of bounded weight and row count."""

    docs: DataFrame
    weights: DataFrame
    similarity: SimilarityOptions
    tile_bytes: int
    tile_rows: int
    scratch: ScratchFolder

    def components(self, groups: DataFrame) -> DataFrame:
        """Return the ``root`` of each ``doc_id`` connected to a smaller id by verified edges."""
        candidate_edges = connected_components(groups, self.scratch)
        members = candidate_edges.union(
            candidate_edges.select("root", "root").distinct()
        )
        edges, split_members = self._link_neighbourhoods(
            members, 2 * candidate_edges.count()
        )
        if split_members.isEmpty():
            return edges
        edges = connected_components(
            self._bridge_tiles(edges, split_members), self.scratch
        )
        split_groups = groups.join(
            broadcast_if_small(split_members.select("doc_id")), "doc_id", "semi"
        )
        disconnected = self._divided_groups(split_groups, edges)
        if disconnected.isEmpty():
            return edges
        new_edges = self._remaining_links(disconnected)
        return (
            edges
            if new_edges.isEmpty()
            else connected_components(edges.union(new_edges), self.scratch)
        )

    def _link_neighbourhoods(
        self, members: DataFrame, max_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the edges within each ``root``'s tiles, and the members of multi-tile roots."""
        members = self._deal(members, max_rows, "root", self.tile_bytes)
        root_parts = F.when(
            F.col("doc_id") == F.col("root"), _index_sequence(F.col("parts"))
        )
        tiles = members.withColumn(
            "part", F.explode(root_parts.otherwise(F.array("part")))
        )
        return self._confirm(tiles, ["root"], "part"), members.filter("parts > 1")

    def _bridge_tiles(self, edges: DataFrame, split_members: DataFrame) -> DataFrame:
        """Add edges between the tiles' component roots, whose count at least halves each pass.

        This merges near duplicates at linear cost even if none matches the neighbourhood's root.
        """
        new_edges = edges
        while True:
            root_ids = new_edges.select(F.col("root").alias("doc_id"))
            tile_roots = root_ids.join(
                broadcast_if_small(split_members.select("doc_id", "root")), "doc_id"
            )
            if tile_roots.filter("doc_id != root").isEmpty():
                return edges
            new_edges, split_members = self._link_neighbourhoods(
                tile_roots.distinct(), new_edges.count()
            )
            edges = edges.union(new_edges)

    def _divided_groups(self, groups: DataFrame, components: DataFrame) -> DataFrame:
        """Return members of multi-component groups, keyed by the core's ``main`` component.

        Each tree finds nearly the same group, so the repeats are deduplicated here.
        """
        members = self.scratch.stage(
            groups.select(F.xxhash64("node", "root").alias("group"), "doc_id", "core")
            .join(broadcast_if_small(components), "doc_id", "left")
            .withColumn("root", F.coalesce("root", "doc_id"))
        )
        sizes = members.groupBy("group", "root").agg(F.count_if("core").alias("size"))
        main_root = F.max(F.struct("size", "root"))["root"]
        group_stats = sizes.groupBy("group").agg(
            main_root.alias("main"), F.count("*").alias("components")
        )
        disconnected = prepare_lookup_table(
            group_stats.filter("components > 1"), members.count() // 2, self.scratch
        )
        return self.scratch.stage(
            members.join(disconnected, "group")
            .selectExpr("main", "doc_id", "core", "root != main AS outside")
            .distinct()
        )

    def _remaining_links(self, members: DataFrame) -> DataFrame:
        """Compare each disconnected group's core with all of its members in other components.

        Every such pair has a member outside the main component, so the cost scales with the
        number of those members.
        """
        max_rows = 2 * members.count()

        def build_join_side(first_filter: str, second_filter: str) -> DataFrame:
            """Build one side of both cross joins: outside x core, and outside core x non-core."""
            products = [
                members.filter(condition).select(
                    F.xxhash64("main", F.lit(index)), "doc_id"
                )
                for index, condition in enumerate((first_filter, second_filter))
            ]
            rows = products[0].union(products[1]).toDF("product", "doc_id")
            return self._deal(rows, max_rows, "product", self.tile_bytes // 2)

        def replicate_side(side: DataFrame, other: DataFrame) -> DataFrame:
            other_parts = other.select(
                "product", F.col("parts").alias("opposite")
            ).distinct()
            return side.join(
                prepare_lookup_table(other_parts, max_rows, self.scratch), "product"
            ).withColumn("opposite", F.explode(_index_sequence(F.col("opposite"))))

        left = build_join_side("outside", "outside AND core")
        right = build_join_side("core", "NOT core")
        left_tiles = replicate_side(left, right).select(
            "doc_id", "weight", "product", "part", "opposite"
        )
        right_tiles = replicate_side(right, left).select(
            "doc_id", "weight", "product", "opposite", "part"
        )
        tiles = self.scratch.stage(left_tiles.union(right_tiles))
        return self._confirm(tiles, ["product", "part"], "opposite")

    def _deal(
        self, members: DataFrame, max_rows: int, key: str, target_bytes: int
    ) -> DataFrame:
        """Hash each key's members into ``parts`` of about ``target_bytes``; add their ``part``."""
        members = self.weights.join(
            prepare_lookup_table(members, max_rows, self.scratch), "doc_id"
        )
        required_parts = F.greatest(
            F.sum("weight") / target_bytes, F.count("*") / self.tile_rows
        )
        part_counts = members.groupBy(key).agg(F.ceil(required_parts).alias("parts"))
        with_counts = members.join(
            prepare_lookup_table(part_counts, max_rows, self.scratch), key
        )
        return self.scratch.stage(
            with_counts.withColumn("part", hash_bucket("doc_id", F.col("parts")))
        )

    def _confirm(
        self, members: DataFrame, key_cols: list[str], index_col: str
    ) -> DataFrame:
        """Link each document to the smallest id reachable within each of its tiles.

        ``key_cols`` and ``index_col`` identify a tile. Each key's tiles are batched round-robin.
        """
        similarity = self.similarity
        n_batches = estimate_group_count(members, F.col("weight"), _BATCH_WEIGHT)
        tile_id = F.shiftright(F.xxhash64(*key_cols), 1) + F.col(index_col)
        assignments = broadcast_if_small(
            members.select("doc_id", tile_id.alias("tile"))
        )
        return self.scratch.stage(
            self.docs.join(assignments, "doc_id")
            .withColumn("batch", F.pmod("tile", F.lit(n_batches)))
            .groupBy("batch")
            .applyInArrow(
                lambda batch: _verify_tiles(batch, similarity), "doc_id long, root long"
            )
        )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _sketch_documents(
    similarity: SimilarityOptions, block: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(block["text"], similarity.shingle_words)
    signatures = minhash_signatures(shingles, offsets)
    row_offsets = np.arange(block.num_rows + 1)
    doc_shingles = np.split(shingles, offsets[1:-1])
    n_trees = similarity.trees
    text_bytes = (
        pc.binary_length(block["text"]).fill_null(0).to_numpy().astype(np.int64)
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_shingles": np.diff(offsets),
            "weight": text_bytes + _ROW_WEIGHT,
            "digest": [
                hashlib.sha256(shingle_set).digest()[:16]
                for shingle_set in doc_shingles
            ],
            "sketch": to_binary(
                to_sketches(signatures).ravel(), row_offsets * NUM_PERMUTATIONS
            ),
            "nodes": to_lists(
                entry_nodes(signatures, n_trees).ravel(), row_offsets * n_trees
            ),
        }
    )


def _verify_tiles(batch: pa.Table, similarity: SimilarityOptions) -> pa.Table:
    batch = batch.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    parts = []
    for block in iter_blocks(batch):
        shingles, offsets = shingle_sets(block["text"], similarity.shingle_words)
        parts.append(
            (
                shingles,
                np.diff(offsets),
                to_sketches(minhash_signatures(shingles, offsets)),
            )
        )
    shingles, sizes, sketches = map(np.concatenate, zip(*parts))
    offsets = lengths_to_offsets(sizes)
    doc_ids = batch["doc_id"].to_numpy()
    roots = np.empty_like(doc_ids)
    tile_offsets = find_run_offsets(batch["tile"].to_numpy())
    for start, stop in zip(tile_offsets[:-1], tile_offsets[1:]):
        tile_shingles = shingles[offsets[start] : offsets[stop]]
        root_indices = find_verified_components(
            tile_shingles,
            lengths_to_offsets(sizes[start:stop]),
            sketches[start:stop],
            similarity,
        )
        roots[start:stop] = doc_ids[start + root_indices]
    return pa.table({"doc_id": doc_ids, "root": roots}).filter(roots < doc_ids)
