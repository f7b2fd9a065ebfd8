import random
from itertools import combinations

import numpy as np
import pytest

from staycast.llm import corpus, near_dedup
from staycast.llm.components import connected_components, local_components
from staycast.llm.minhash import SimilarityOptions
from staycast.llm.near_dedup import near_duplicates
from staycast.llm.prefix_filter import find_prefix_groups
from staycast.sources.tables import create_small_table
from staycast.sources.workspace import ScratchFolder
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_TEXTS, table, make_dirty_table, words


@pytest.fixture(scope="module")
def texts():
    """Build a near-threshold cluster, a chain, pairs at and just below the threshold, and exact duplicates."""
    rng = random.Random(3)
    base = words(10, 150)
    chain = words(11, 400)
    cluster = []
    for i in range(300):
        edited = list(base)
        for position in rng.sample(range(0, 150, 15), rng.randint(2, 4)):
            edited[position] = rng.choice(["this", "that", f"own{i}"])
        cluster.append(edited)
    chain_windows = [chain[start : start + 104] for start in range(0, 200, 10)]
    pairs = [
        words(seed, size) for seed in range(20, 80) for size in (104, 84 - seed % 2)
    ]
    word_lists = [*cluster, *chain_windows, *pairs, *[words(12, 30)] * 200]
    rng.shuffle(word_lists)
    return EDGE_CASE_TEXTS | {
        doc_id: " ".join(doc_words) for doc_id, doc_words in enumerate(word_lists)
    }


def test_components_match_brute_force_on_dirty_rows(spark, texts):
    result_df = near_duplicates(make_dirty_table(spark, texts))
    assert_same_rows(result_df.collect(), brute_force.find_near_duplicates(texts, 5))


def test_no_edges_are_lost_when_groups_exceed_task_size(spark, texts):
    result_df = near_duplicates(
        table(spark, texts), tile_bytes=100_000, task_members=200
    )
    assert_same_rows(result_df.collect(), brute_force.find_near_duplicates(texts, 5))


@pytest.mark.parametrize("task_members", [20_000, 64])
def test_finds_pairs_at_threshold_when_many_documents_share_a_passage(
    spark, task_members
):
    """The suffixes are chosen so that, in many trees, a pair's tokens differ while its bucket is still large."""

    def build_text(passage, suffix, suffix_length):
        # Synthetic text of numbered words, with 80 shingles in the shared passage.
        parts = [(passage, 84), (suffix, suffix_length)]
        return " ".join(
            f"{name}x{position}" for name, count in parts for position in range(count)
        )

    texts, expected = [], {}
    for passage, suffix in {"a": 2476, "b": 165, "c": 2300}.items():
        texts += [build_text(passage, f"{passage}{i}", 80) for i in range(4000)]
        expected[len(texts) + 1] = len(texts)
        texts += [
            build_text(passage, f"{side}{suffix}", 10) for side in ("left", "right")
        ]
    result_df = near_duplicates(
        table(spark, dict(enumerate(texts))), task_members=task_members
    )
    assert (
        dict(result_df.filter("NOT kept").select("doc_id", "component_id").collect())
        == expected
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_every_similar_pair_shares_a_prefix_group(spark, percent):
    rng, vocabulary = random.Random(5), words(14, 12)
    word_sets = [set(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(150)]
    docs = table(spark, dict(enumerate(map(" ".join, word_sets))))
    with ScratchFolder(spark, "test") as scratch:
        groups = find_prefix_groups(
            docs, SimilarityOptions(1, percent), scratch
        ).collect()
    candidate_pairs = {
        (a.doc_id, b.doc_id)
        for a in groups
        for b in groups
        if a.node == b.node and a.core
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(word_sets)), 2)
        if 100 * len(word_sets[a] & word_sets[b])
        >= percent * len(word_sets[a] | word_sets[b])
    ]
    assert similar_pairs and all(
        (a, b) in candidate_pairs or (b, a) in candidate_pairs for a, b in similar_pairs
    )


def test_cluster_just_below_threshold_forms_no_prefix_group(spark):
    suffixes = [[f"{word}{i}" for word in words(16, 12)] for i in range(100)]
    texts = {
        doc_id: " ".join(words(15, 92) + suffix)
        for doc_id, suffix in enumerate(suffixes)
    }
    with ScratchFolder(spark, "test") as scratch:
        assert find_prefix_groups(
            table(spark, texts), SimilarityOptions(), scratch
        ).isEmpty()


def test_verification_is_linear_when_first_candidate_is_below_threshold(
    spark, monkeypatch
):
    """Comparing all block pairs would fetch each text 40 times. Lookups are staged, as they are at scale."""
    base = words(13, 204)
    similar_texts = {
        doc_id: " ".join([*base, f"own{doc_id}"]) for doc_id in range(1, 200)
    }
    texts = {0: " ".join(base[:164]), **similar_texts}
    fetch_counts = []
    original_confirm = near_dedup._CandidateVerifier._confirm

    def count_fetches(verifier, members, *tile):
        fetch_counts.append(members.count())
        return original_confirm(verifier, members, *tile)

    monkeypatch.setattr(near_dedup._CandidateVerifier, "_confirm", count_fetches)
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    result_df = near_duplicates(table(spark, texts), tile_rows=10)
    assert_same_rows(result_df.collect(), brute_force.find_near_duplicates(texts, 5))
    assert sum(fetch_counts) < 4 * len(texts)


def test_empty_input_returns_no_components(spark):
    assert near_duplicates(table(spark, {})).collect() == []


def test_higher_recall_uses_more_trees_and_lower_agreement_threshold():
    low = SimilarityOptions(recall=0.9)
    high = SimilarityOptions(recall=0.9999)
    assert low.trees < high.trees and low.least_agreement > high.least_agreement
    assert SimilarityOptions(percent=100).trees == 1
    with pytest.raises(ValueError, match="usable"):
        SimilarityOptions(recall=1)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(99, leaf) for leaf in range(70, 99)]]
    expected = [0] * 60 + list(range(60, 70)) + [70] * 30
    assert local_components(100, *np.array(edges).T).tolist() == expected
    edges_df = create_small_table(
        spark, [(max(edge), min(edge)) for edge in edges], "doc_id long, root long"
    )
    with ScratchFolder(spark, "test") as scratch:
        roots = dict(connected_components(edges_df, scratch).collect())
    assert [roots.get(node, node) for node in range(100)] == expected
