"""Build and compare shingle sets and MinHash signatures within a single task."""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from staycast.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    segment_sums,
    window_hashes,
)
from staycast.llm.words import Words

NUM_PERMUTATIONS = 128
# Tree depth is capped, so the number of trees needed for a target recall is corpus-independent.
TREE_DEPTH = 4
_PERMUTATIONS = (mix64(np.arange(NUM_PERMUTATIONS)) | np.uint64(1)).astype(np.uint32)


@dataclass(frozen=True)
class SimilarityOptions:
    """Options for matching ``shingle_words``-word shingle sets at Jaccard threshold ``percent``.

    ``recall`` is the target probability of finding a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99999

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}.")

    @cached_property
    def trees(self) -> int:
        """The number of trees needed for a pair at the threshold to collide at full depth in one.

        All trees sample from the same signature, so the miss probability is summed over the number
        of matching MinHash values. It is limited to half the false negative budget
        (``1 - recall``), because the sketch filter can also miss a pair.
        """
        threshold = self.percent / 100
        matches = np.arange(1, NUM_PERMUTATIONS + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_PERMUTATIONS, count) for count in matches], float
        )
        pmf = (
            binomial_coeffs
            * threshold**matches
            * (1 - threshold) ** (NUM_PERMUTATIONS - matches)
        )
        p_miss = 1 - (matches / NUM_PERMUTATIONS) ** TREE_DEPTH
        miss_budget = (1 - self.recall) / 2
        return bisect_left(
            range(2**40), True, key=lambda n: pmf @ p_miss**n <= miss_budget
        )

    @property
    def expected_agreement(self) -> int:
        """The expected number of matching sketch positions for a pair at the threshold."""
        return NUM_PERMUTATIONS * self.percent // 100

    @property
    def least_agreement(self) -> int:
        """A lower bound on sketch matches at the threshold that holds with probability ``recall``."""
        threshold = self.percent / 100
        std_dev = math.sqrt(NUM_PERMUTATIONS * threshold * (1 - threshold))
        margin = math.ceil(NormalDist().inv_cdf(self.recall) * std_dev) + 1
        return self.expected_agreement - margin


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = Words.of(texts, lower=True)
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(
        window_hashes(padded, width)[expand_ranges(padded_offsets[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``NUM_PERMUTATIONS`` MinHash values per shingle set, or zeros for an empty set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, NUM_PERMUTATIONS), np.uint32)
    hashes = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    for position, permutation in enumerate(_PERMUTATIONS):
        signatures[non_empty, position] = np.minimum.reduceat(
            hashes * permutation, starts
        )
    return signatures


def to_sketches(signatures: np.ndarray) -> np.ndarray:
    """Reduce each MinHash value to one byte (Li and König, "b-bit minwise hashing", 2010)."""
    return mix64(signatures).astype(np.uint8)


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching positions in each pair of sketches."""
    return (left == right).sum(axis=-1, dtype=np.uint8).astype(np.int64)


def find_verified_components(
    shingles: np.ndarray,
    offsets: np.ndarray,
    sketches: np.ndarray,
    similarity: SimilarityOptions,
) -> np.ndarray:
    """Return the lowest index in each set's connected component.

    Edges are verified by exact Jaccard similarity. The traversal only compares against unvisited
    sets, so a cluster of near-duplicates costs one comparison per member instead of one per pair.
    """
    encoded = pa.array(shingles).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    last_seen_in = np.full(len(encoded.dictionary), -1)
    roots = np.arange(len(sizes))
    unvisited = np.arange(len(sizes))
    frontier = []
    min_matches = similarity.least_agreement
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        current = frontier.pop()
        candidates = unvisited[
            count_sketch_matches(sketches[unvisited], sketches[current]) >= min_matches
        ]
        if len(candidates) == 0:
            continue
        last_seen_in[shingle_ids[offsets[current] : offsets[current + 1]]] = current
        in_both = (
            last_seen_in[
                shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
            ]
            == current
        )
        intersection = segment_sums(in_both, lengths_to_offsets(sizes[candidates]))
        union = sizes[candidates] + sizes[current] - intersection
        neighbours = candidates[100 * intersection >= similarity.percent * union]
        roots[neighbours] = roots[current]
        frontier.extend(neighbours)
        unvisited = unvisited[roots[unvisited] == unvisited]
    return roots
