"""Tests for exact deduplication of passages and of bytes, including the latter's suffix array."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staycast.llm.arrays import lengths_to_offsets
from staycast.llm.collection_bwt import build_suffix_array
from staycast.llm.fragments import ByteWindows, find_shared_fragments
from staycast.llm.substring_dedup import remove_repeated_passages
from staycast.llm.suffix_dedup import remove_repeated_bytes
from staycast.sources.workspace import ScratchFolder
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    make_dirty_table,
    words,
)


@pytest.fixture(scope="module")
def texts():
    """Build overlapping excerpts of varying length, texts sharing a boilerplate line, and exact duplicates."""
    rng, source = random.Random(5), words(30, 120)
    excerpts = [
        rng.choice([" ", " ", "\n "]).join(source[start : start + rng.randint(3, 30)])
        for start in rng.choices(range(120), k=60)
    ]
    boilerplate_texts = [
        f"{make_text(seed, 5)} {make_text(31, 14)} {make_text(-seed, 5)}"
        for seed in range(100, 160)
    ]
    all_texts = [
        *excerpts,
        *boilerplate_texts,
        *[make_text(32, 90)] * 60,
        make_text(33, 20) + " " + make_text(33, 20),
    ]
    rng.shuffle(all_texts)
    return EDGE_CASE_TEXTS | dict(enumerate(all_texts))


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes), max_size=6)
)
def test_suffix_array_is_sorted_with_correct_lcp(tmp_path_factory, strings):
    data = b"".join(strings)
    offsets = lengths_to_offsets(np.array([len(s) for s in strings], np.int64))
    folder = tmp_path_factory.mktemp("work")
    suffix_array = build_suffix_array(
        np.frombuffer(data, np.uint8), offsets, 5, str(folder)
    )
    suffixes = [
        data[start : offsets[offsets > start][0]] for start in suffix_array.positions
    ]
    assert sorted(suffix_array.positions) == list(
        range(len(data))
    ) and suffixes == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert suffix_array.lcp.tolist() == [min(length, 5) for length in lcp_lengths]
    assert not any(folder.iterdir())


@pytest.mark.parametrize("label_fragments", [4096, 2])
def test_byte_deduplication_matches_brute_force_on_dirty_rows(
    spark, texts, label_fragments
):
    result_df = remove_repeated_bytes(
        make_dirty_table(spark, texts), label_fragments=label_fragments
    )
    assert_same_rows(result_df.collect(), brute_force.find_repeated_bytes(texts, 50))


@pytest.mark.parametrize("bounds", [{}, {"label_fragments": 2, "automaton_bytes": 300}])
def test_passage_deduplication_matches_brute_force_on_dirty_rows(spark, texts, bounds):
    rows = remove_repeated_passages(make_dirty_table(spark, texts), **bounds).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join(brute_force.utf8(row.text).split()),
        )
        for row in rows
    ]
    assert_same_rows(actual, brute_force.find_repeated_passages(texts, 13))
    assert all(row.text == texts[row.doc_id] for row in rows if row.n_removed == 0)


def test_common_phrase_does_not_cause_shard_skew(spark):
    docs = table(
        spark,
        {n: f"{make_text(n, 9)} {'x' * 60} {make_text(n + 99, 9)}" for n in range(99)},
    )
    with ScratchFolder(spark, "test") as scratch:
        fragments_df = find_shared_fragments(
            docs, ByteWindows(50), 3, scratch, label_fragments=10
        )
        distinct_counts_df = (
            fragments_df.select("label", "fragment").distinct().groupBy("label").count()
        )
        assert 0 < max(row["count"] for row in distinct_counts_df.collect()) <= 10


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(table(spark, {})).collect() == []
