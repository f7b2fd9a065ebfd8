"""Tests for tokenization, token files and sequence packing."""

from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staycast.llm.hilbert import hilbert_keys
from staycast.llm.packing import pack_documents
from staycast.llm.token_files import TokenFile, read_token_files, write_token_files
from staycast.llm.tokenization import CachingEncoder, Vocabulary, get_tokenizer_path
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    make_dirty_table,
    words,
)

WHITESPACE = " \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
EDGE_CASE_FRAGMENTS = [*"aΣé\u0301'sİ1.📞", *WHITESPACE, *" .!\na", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(spark, path):
    return Vocabulary.load(spark, path, end_id=1)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, CachingEncoder(tokenizer.to_str())


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_full_text_tokenization(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_falls_back_to_full_text_when_tokens_span_spaces(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens(["New York"])
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(["in New York"]))
    assert ids.tolist() == tokenizer.encode("in New York").ids


def test_token_files_round_trip_dirty_rows(spark, path, vocabulary, tmp_path):
    texts = dict(
        sorted(
            (
                EDGE_CASE_TEXTS | {seed: make_text(seed, 30) for seed in range(200)}
            ).items()
        )
    )
    expected = brute_force.encode_texts(texts, path)
    folder = f"{tmp_path}/new tokens"
    manifest = write_token_files(
        make_dirty_table(spark, texts), folder, vocabulary, 64, 3000
    ).collect()
    # A partial file from a failed task attempt is not in the manifest, so it is never read.
    (tmp_path / "new tokens/tokens-0-lost.arrows").write_bytes(b"cut off")
    stored_rows = sorted(read_token_files(spark, folder).collect())
    assert {
        row.doc_id: unpack_token_ids(row) for row in stored_rows
    } == expected and len(stored_rows) == len(texts)
    end_offsets = list(accumulate(map(len, expected.values())))
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets

    token_stream = [token for ids in expected.values() for token in ids]
    assert len(manifest) > 5
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        sequences = TokenFile(f"{folder}/{entry.file}")
        ids, mask = sequences[len(sequences) - 1]
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(ids) == len(mask) == 64
        )
        file_tokens = token_stream[entry.first_token :][: entry.n_tokens]
        assert (
            ids[mask.to_pylist()].tolist()
            == file_tokens[64 * (entry.n_sequences - 1) :]
        )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, texts), folder, vocabulary)


def test_packs_every_token_of_dirty_rows_once_without_gaps(spark, path, vocabulary):
    segments = pack_documents(
        make_dirty_table(spark, EDGE_CASE_TEXTS), vocabulary, 100
    ).collect()
    segments.sort(key=lambda segment: (segment.sequence_id, segment.offset))
    global_offset, tokens_by_doc = 0, {}
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 100)
        assert 0 < segment.length <= 100 - segment.offset
        assert segment.start == len(tokens_by_doc.setdefault(segment.doc_id, []))
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment)
        global_offset += segment.length
    assert tokens_by_doc == brute_force.encode_texts(EDGE_CASE_TEXTS, path)
    sort_keys = [(segment.curve_key, segment.doc_id) for segment in segments]
    assert sort_keys == sorted(sort_keys)


def test_documents_on_same_topic_are_packed_together(spark, vocabulary):
    rng = np.random.default_rng(0)
    texts = {
        doc_id: " ".join(rng.choice(words(doc_id % 8, 12), 150))
        for doc_id in range(160)
    }
    first_segments_df = pack_documents(table(spark, texts), vocabulary).filter(
        "start = 0"
    )
    topics = np.array(
        [
            row.doc_id % 8
            for row in first_segments_df.orderBy("sequence_id", "offset").collect()
        ]
    )
    assert np.mean(topics[1:] == topics[:-1]) > 0.7


def test_empty_input_produces_no_token_files_or_segments(spark, vocabulary, tmp_path):
    empty_df = table(spark, {})
    assert write_token_files(empty_df, f"{tmp_path}/tokens", vocabulary).collect() == []
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
    assert pack_documents(empty_df, vocabulary).collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}
