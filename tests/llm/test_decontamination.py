import random

import pytest

from staycast.llm.decontamination import find_contamination
from staycast.sources.tables import create_small_table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    make_dirty_table,
    words,
)

# Synthetic benchmark items: long, overlapping, short, duplicated, without words and with a null ID.
BENCHMARK_ITEMS = [
    (10, make_text(40, 30)),
    (9, make_text(40, 15)),
    (9, make_text(40, 15)),
    (2, "One"),
    (3, "two words"),
    (4, "again " * 20),
    (5, "?!"),
    (6, None),
    (None, make_text(41, 5)),
]


def make_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [2**22, 200])
def test_contamination_matches_brute_force_on_dirty_rows(spark, block_bytes):
    rng, item_words = random.Random(6), words(40, 30)
    excerpts = [item_words[start : start + rng.randint(11, 16)] for start in range(20)]
    samples = [
        rng.choice([" ", ", ", "_\n"]).join(excerpt).replace("a", "A")
        for excerpt in excerpts
    ]
    samples += ["ends in two", "words go on", make_text(41, 9)]
    samples += [f"one {make_text(7, 19)}", f"one {make_text(7, 20)}"]
    texts = EDGE_CASE_TEXTS | dict(enumerate(samples))
    docs = make_dirty_table(spark, texts)
    result_df = find_contamination(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    assert_same_rows(
        result_df.collect(),
        brute_force.compute_contamination(texts, BENCHMARK_ITEMS, 13),
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            table(spark, {}), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        table(spark, {1: "one"}), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, 1, [], [], False)]
