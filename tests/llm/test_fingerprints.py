import random

import numpy as np
from pyspark.sql import functions as F

from staycast.llm import fingerprints
from staycast.llm.fingerprints import fingerprint_documents, likeness
from tests.builders import get_executed_plan
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    make_dirty_table,
    words,
)


def make_reweighted_text_pairs(num_pairs: int) -> dict[int, str]:
    """Build text pairs (``2n``, ``2n + 1``) that share a vocabulary and vary only in term frequency."""
    rng, texts = random.Random(8), {}
    for doc_id in range(2 * num_pairs):
        frequencies = [1, *range(1, 2 + doc_id // 2 % 12)]
        vocabulary = words(doc_id // 2, 5 + doc_id // 2 * 3)
        texts[doc_id] = " ".join(
            word for word in vocabulary for _ in range(rng.choice(frequencies))
        )
    return texts


def test_collision_rate_estimates_weighted_jaccard_similarity(spark):
    texts = make_reweighted_text_pairs(200)
    fingerprints_df = fingerprint_documents(table(spark, texts))
    pairs_df = fingerprints_df.groupBy(F.expr("doc_id div 2 * 2")).agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    errors = [
        estimate - brute_force.weighted_jaccard(texts[first_id], texts[first_id + 1])
        for first_id, _, _, estimate in pairs_df.withColumn(
            "likeness", likeness("a", "b")
        ).collect()
    ]
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.07


def test_rank_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = table(spark, EDGE_CASE_TEXTS | make_reweighted_text_pairs(50))
    pruned = dict(fingerprint_documents(docs).collect())
    monkeypatch.setattr(fingerprints, "_HOPELESS_RANK", 1e300)
    assert dict(fingerprint_documents(docs).collect()) == pruned


def test_dirty_rows_get_one_fingerprint_each_without_python_udfs(spark):
    reordered_text = "\n".join(reversed(words(1, 40))).upper()
    docs = make_dirty_table(
        spark, {0: "first", 1: reordered_text, 2: make_text(3, 40)} | EDGE_CASE_TEXTS
    )
    result_df = fingerprint_documents(docs)
    by_doc_id = dict(result_df.collect())
    assert len(by_doc_id) == result_df.count() == len(EDGE_CASE_TEXTS) + 4
    assert {len(fingerprint) for fingerprint in by_doc_id.values()} == {256}
    assert (
        by_doc_id[-7]
        == by_doc_id[-6]
        == by_doc_id[-5]
        != by_doc_id[-4]
        == by_doc_id[-3]
    )
    assert by_doc_id[1] == by_doc_id[2**63 - 1] != by_doc_id[2]
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert fingerprint_documents(table(spark, {})).collect() == []
