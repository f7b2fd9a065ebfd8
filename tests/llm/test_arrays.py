import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from staycast.llm import arrays
from staycast.llm.words import Words

TEXTS = st.lists(st.none() | st.text("aB \n\x00é\x1c", max_size=30), max_size=6)


@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 14))
def test_sliding_window_minima_and_hashes(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert arrays.window_minima(np.array(values), window_size).tolist() == list(
        map(min, windows)
    )
    hashes = arrays.window_hashes(arrays.mix64(np.array(values)), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merge_ranges_preserves_covered_positions(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_ranges(starts, starts + lengths)
    covered = sorted(set(arrays.expand_ranges(starts, lengths)))
    assert (
        arrays.expand_ranges(merged_starts, merged_ends - merged_starts).tolist()
        == covered
    )
    assert all(merged_starts[1:] > merged_ends[:-1])


@given(TEXTS)
def test_words_match_python_split_and_hash_uniquely(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        words.to_arrow().to_pylist()
        == words.spaced()[0].tobytes().split()
        == flat_words
    )
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_slice_by_budget_respects_limits_and_keeps_oversized_items():
    slices = arrays.slice_by_budget(np.array([1, 1, 9, 0, 0, 0, 0]), 2, max_items=3)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]
