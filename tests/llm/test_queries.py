"""Validate each report on a full table using a brute-force reference, SQL or held-out accuracy."""

from __future__ import annotations

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import queries, queries_sql
from staycast.llm.tokenization import get_tokenizer_path
from staycast.sources.tables import read_table, table_path
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_TEXTS, table


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(folder, name))
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_report_matches(
    report_df: DataFrame, expected: list[tuple], sql: str, folder: str
) -> None:
    rows, (sql_columns, sql_rows) = report_df.collect(), run_sql(sql, folder)
    assert report_df.columns == sql_columns
    assert_same_rows(rows, expected)
    assert_same_rows(rows, sql_rows)


@pytest.fixture(scope="module")
def folder(spark, medium_dir, tmp_path_factory):
    """Write the medium documents and benchmark tables, with the edge-case documents appended."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, benchmark_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "benchmark")
    )
    docs = docs.unionByName(table(spark, EDGE_CASE_TEXTS), allowMissingColumns=True)
    docs.write.parquet(table_path(folder, "documents"))
    benchmark_df.write.parquet(table_path(folder, "benchmark"))
    return folder


@pytest.fixture(scope="module")
def texts(folder):
    return dict(sorted(read_table_rows(folder, "documents", "doc_id", "text")))


def test_near_duplicate_classes(spark, folder, texts):
    expected = brute_force.find_near_duplicates(texts, 4)
    report_df = queries.near_duplicate_classes(spark, folder)
    assert_report_matches(
        report_df, expected, queries_sql.NEAR_DUPLICATE_CLASSES_SQL, folder
    )


def test_language_accuracy_on_held_out_documents(spark, folder, texts):
    rows = (
        queries.document_languages(spark, folder)
        .join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.lang]
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.97
    assert np.mean([row.rejected for row in held_out_rows]) < 0.05


def test_quality_recall_on_held_out_documents(spark, large_dir):
    scored_df = queries.document_quality(spark, large_dir)
    assert scored_df.count() == read_table(spark, large_dir, "documents").count()
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    recall = (
        held_out_df.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert dict(recall)[1] > 0.98 and dict(recall)[0] > 0.95


def test_token_file_round_trip(spark, folder, texts):
    token_ids = brute_force.encode_texts(
        texts, get_tokenizer_path(queries.TOKEN_FILE_TOKENIZER)
    )
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (i, start, len(token_ids[i]), crc32(token_ids[i]))
        for i, start in zip(token_ids, starts)
    ]
    assert_same_rows(queries.token_file_round_trip(spark, folder).collect(), expected)


def test_repeated_bytes(spark, folder, texts):
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force.find_repeated_bytes(
            texts, 50
        )
    ]
    report_df = queries.repeated_bytes(spark, folder)
    assert_report_matches(report_df, expected, queries_sql.REPEATED_BYTES_SQL, folder)


def test_packed_sequences(spark, folder, texts):
    token_ids = brute_force.encode_texts(
        texts, get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    segments = queries.packed_sequences(spark, folder).collect()
    global_offset = 0
    doc_offsets = dict.fromkeys(token_ids, 0)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 2048)
        assert (
            segment.offset + segment.length <= 2048
            and segment.start == doc_offsets[segment.doc_id]
        )
        assert segment.ids_crc32 == crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        global_offset += segment.length
        doc_offsets[segment.doc_id] += segment.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}


def test_benchmark_contamination(spark, folder, texts):
    items = read_table_rows(folder, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(names),
            sha256(",".join(names).encode()),
            contaminated,
        )
        for doc_id, n_words, hits, names, contaminated in brute_force.compute_contamination(
            texts, items, 13
        )
    ]
    assert any(row[-1] for row in expected)
    report_df = queries.benchmark_contamination(spark, folder)
    assert_report_matches(
        report_df, expected, queries_sql.BENCHMARK_CONTAMINATION_SQL, folder
    )


def test_repeated_passages(spark, folder, texts):
    expected = [
        (*row[:3], sha256(row[3]))
        for row in brute_force.find_repeated_passages(texts, 13)
    ]
    report_df = queries.repeated_passages(spark, folder)
    assert_report_matches(
        report_df, expected, queries_sql.REPEATED_PASSAGES_SQL, folder
    )


def test_document_licenses(spark, folder, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.document_licenses(spark, folder).collect()
    }
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        text = text or ""
        has_mit_notice = "Released under the MIT License." in text.split("\n")
        assert ("MIT" in rows_by_id[doc_id].licenses.split(",")) >= has_mit_notice
        assert (
            rows_by_id[doc_id].n_licenses == 0
            or "licen" in text.lower()
            or "rights" in text.lower()
        )
    assert any(row.n_licenses for row in rows_by_id.values())
