"""End-to-end corpus pipeline tests on synthetic documents, with one injected case per stage."""

import pytest

import corpus_pipeline
from staycast.llm.queries import PACKING_TOKENIZER
from staycast.llm.tokenization import get_tokenizer_path
from staycast.sources.tables import read_table, create_small_table
from staycast.sources.workspace import stage
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_TEXTS, make_text, table, make_dirty_table

CLEAN_DOCS = {doc_id: make_text(doc_id + 100, 60 + doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: make_text(doc_id + 100, 60).replace(" ", "### ") for doc_id in range(60, 90)
}
INJECTED_DOCS = {
    90: CLEAN_DOCS[59],
    91: CLEAN_DOCS[58] + " more",
    92: f"{make_text(7, 70)} {CLEAN_DOCS[0]}",
    93: f"{make_text(8, 70)} {make_text(9, 20)}",
    94: make_text(110, 40),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(0, 90, 2)]
    tables = {
        "documents": table(spark, CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS),
        "labels": create_small_table(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_table(
            spark, [(1, make_text(9, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_packed_sequences_reflect_every_stage(spark, folder):
    segments_df = corpus_pipeline.run(spark, folder)
    expected_texts = CLEAN_DOCS | {92: make_text(7, 70) + " "}
    expected_tokens = brute_force.encode_texts(
        expected_texts, get_tokenizer_path(PACKING_TOKENIZER)
    )
    lengths = dict(segments_df.groupBy("doc_id").sum("length").collect())
    assert lengths == {doc_id: len(ids) for doc_id, ids in expected_tokens.items()}


def test_stages_preserve_schema_on_dirty_rows(spark, folder):
    docs = make_dirty_table(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    (_, classify), *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    assert stage(classify(spark, docs, folder), "test").dtypes == docs.dtypes
    cleaned_df = docs
    for _, clean in cleaning_stages:
        cleaned_df = stage(clean(spark, cleaned_df, folder), "test")
        assert cleaned_df.dtypes == docs.dtypes
    dropped_ids = (-3, 10**12 + 1, 2**63 - 1)
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id not in dropped_ids
    ]
    assert sorted(cleaned_df.select("doc_id", "text", "n_chars").collect()) == expected
    assert pack(spark, cleaned_df, folder).filter("start = 0").count() == len(expected)


def test_recomputes_n_chars_only_for_shortened_texts(spark, folder):
    docs = table(spark, {0: CLEAN_DOCS[0], 92: INJECTED_DOCS[92]}).selectExpr(
        "*", "-1 AS n_chars"
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert dict(deduplicated_df.select("doc_id", "n_chars").collect()) == {
        0: -1,
        92: len(make_text(7, 70)) + 1,
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    empty_df = stage(read_table(spark, folder, "documents").limit(0), "test")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, folder).collect() == []
