"""Tests for language identification and quality scoring, using synthetic languages and noise."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staycast.llm.boosting import BoostingOptions, fit_trees
from staycast.llm.language_id import fit_language_model, identify_languages
from staycast.llm.quality import fit_quality_model, quality_score
from staycast.llm.text_statistics import STATISTICS, text_statistics
from staycast.sources.tables import create_small_table
from tests.builders import collect_by_key
from tests.llm.builders import EDGE_CASE_TEXTS, make_text, table, make_dirty_table

SYLLABLES = {
    "latin": "ka lo mi tu ren",
    "cyrillic": "да но ви жу рок",
    "other": "zeb quo xy wuf gh",
}


def generate_text_in_script(script: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[script].split(), k=3)) for _ in range(40)
    )


@pytest.fixture(scope="module")
def language_model(spark):
    """Fit a model where language ``two`` uses two scripts and so needs more than one centroid."""
    lang_scripts = [("two", "latin"), ("two", "cyrillic"), ("one", "other")]
    rows = [
        (lang, generate_text_in_script(script, seed))
        for lang, script in lang_scripts
        for seed in range(40)
    ]
    rows += [rows[0], (None, "no language"), ("mute", None), ("mute", "123")]
    labelled_df = create_small_table(
        spark, rows, "lang string, text string"
    ).withColumn("score", F.lit("x"))
    return fit_language_model(labelled_df, sample_per_language=30)


def test_identifies_multi_script_language_and_rejects_unknown_language(
    spark, language_model
):
    texts = dict(
        enumerate(
            [
                *(generate_text_in_script(script, 999).upper() for script in SYLLABLES),
                "καλή μέρα",
            ]
        )
    )
    rows = collect_by_key(
        identify_languages(table(spark, texts), language_model), "doc_id"
    )
    assert set(language_model.languages) == {"one", "two"}
    assert [rows[doc_id].lang_pred for doc_id in range(3)] == ["two", "two", "one"]
    assert all(rows[doc_id].score > 0.9 for doc_id in range(3))
    assert rows[3].rejected and rows[3].lang_pred in ("one", "two")


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    docs = make_dirty_table(spark, EDGE_CASE_TEXTS | {1: "12 ² … 📞", 2: "字"})
    rows = identify_languages(docs, language_model).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    undetermined = {tuple(row) for row in rows if row.lang_pred == "und"}
    assert undetermined == {
        (doc_id, "und", 0, True) for doc_id in (-(2**63), -7, -6, -5, 1)
    }


def test_language_model_handles_empty_training_and_inference_input(
    spark, language_model
):
    assert identify_languages(table(spark, {}), language_model).collect() == []
    empty_model = fit_language_model(
        create_small_table(spark, [], "lang string, text string")
    )
    assert identify_languages(table(spark, {1: "a"}), empty_model).collect() == [
        (1, "und", 0, True)
    ]


def test_text_statistics_are_independent_of_batching():
    texts = ["Ab ab 1!\nAb ab 1!\n\nend", *EDGE_CASE_TEXTS.values()]
    batch_stats = text_statistics(pa.array(texts))
    per_text_stats = [
        text_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.isfinite(batch_stats).all() and np.array_equal(
        batch_stats, per_text_stats
    )
    expected = {
        "words": 7,
        "upper_case_share": 2 / 22,
        "distinct_word_share": 4 / 7,
        "top_word_share": 2 / 7,
        "repeated_phrase_share": 1 / 5,
        "repeated_line_share": 1 / 3,
    }
    assert expected.items() <= dict(zip(STATISTICS, batch_stats[0])).items()


def test_boosted_trees_learn_interaction_and_match_manual_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 2] > 0)
    trees = fit_trees(rows[:2000], labels[:2000], BoostingOptions(trees=30))
    predicted = trees.probabilities(rows[2000:])
    assert np.mean((predicted > 0.5) == labels[2000:]) > 0.97
    margin = trees.base
    for features, thresholds, leaves in zip(
        trees.features, trees.thresholds, trees.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if rows[2000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert predicted[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_quality_model_trains_on_dirty_labels_and_scores_every_row(spark):
    texts = {
        n: make_text(n, 50) if n % 2 else make_text(n, 50).replace(" ", "$$$ ")
        for n in range(200)
    }
    docs = make_dirty_table(spark, EDGE_CASE_TEXTS | texts)
    labels = [(n, n % 2) for n in range(100)] + [
        (0, 0),
        (None, 1),
        (-7, 0),
        (150, None),
        (999, 1),
    ]
    model = fit_quality_model(
        docs, create_small_table(spark, labels, "doc_id long, quality int"), 80
    )
    rows = docs.select("doc_id", quality_score(spark, model)).collect()
    scores = dict(rows)
    assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(100, 200))
    assert scores[-7] == scores[-6] and scores[None] == scores[2**63 - 1]


def test_quality_model_handles_empty_training_and_inference_input(spark):
    empty_df = table(spark, {})
    model = fit_quality_model(
        empty_df, create_small_table(spark, [], "doc_id long, quality int")
    )
    assert empty_df.select(quality_score(spark, model)).collect() == []
    assert table(spark, {1: "a"}).select(quality_score(spark, model)).collect() == [
        (0.5,)
    ]
