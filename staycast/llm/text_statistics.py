"""Language-agnostic text quality statistics: character classes, word lengths and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from staycast.llm.arrays import mix64, segment_ids, find_run_offsets, window_hashes
from staycast.llm.words import Words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n\r",
    "sentence_end": b".?!",
    "pause": b",;:'\"()-",
    "non_ascii": bytes(range(128, 256)),
    "symbol": bytes(range(256)),
}
_CLASS_OF_BYTE = bytes(
    next(
        class_idx
        for class_idx, members in enumerate(_BYTE_CLASSES.values())
        if value in members
    )
    for value in range(256)
)
_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 15, 3
_HASH_BITS = 44

STATISTICS = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite ``STATISTICS`` per text, with all zeros for null or empty texts."""
    words, num_texts = Words.of(texts), len(texts)
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    text_lengths = np.diff(words.text_offsets)
    bin_idx = (
        np.repeat(np.arange(num_texts) * len(_BYTE_CLASSES), text_lengths) + classes
    )
    class_counts = np.bincount(
        bin_idx, minlength=num_texts * len(_BYTE_CLASSES)
    ).reshape(num_texts, -1)

    text_idx = segment_ids(words.offsets)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(text_idx, values, num_texts), words.counts)

    distinct_word_text_idx, frequencies = _count_hash_occurrences(text_idx, hashes)
    top_frequency = np.zeros(num_texts, np.int64)
    np.maximum.at(top_frequency, distinct_word_text_idx, frequencies)

    ngram_hashes = mix64(window_hashes(hashes, _PHRASE_WORDS))
    ngram_text_idx = text_idx[: len(ngram_hashes)]
    in_same_text = ngram_text_idx == text_idx[_PHRASE_WORDS - 1 :]

    word_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    line_starts = np.union1d(word_after_newline, words.offsets)[:-1]
    line_hashes = mix64(np.add.reduceat(hashes, line_starts))

    return np.column_stack(
        [
            _safe_ratio(class_counts, text_lengths[:, None]),
            words.counts,
            average_over_words(word_lengths),
            _safe_ratio(
                words.counts, np.bincount(text_idx[line_starts], minlength=num_texts)
            ),
            average_over_words(word_lengths <= _SHORT_WORD),
            average_over_words(word_lengths >= _LONG_WORD),
            _safe_ratio(
                np.bincount(distinct_word_text_idx, minlength=num_texts), words.counts
            ),
            _safe_ratio(top_frequency, words.counts),
            _duplicate_fraction(
                ngram_text_idx[in_same_text], ngram_hashes[in_same_text], num_texts
            ),
            _duplicate_fraction(text_idx[line_starts], line_hashes, num_texts),
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_hash_occurrences(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    packed_keys = np.sort(
        text_idx << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)
    )
    run_offsets = find_run_offsets(packed_keys)
    return packed_keys[run_offsets[:-1]] >> _HASH_BITS, np.diff(run_offsets)


def _duplicate_fraction(
    text_idx: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    distinct_hash_text_idx, frequencies = _count_hash_occurrences(text_idx, hashes)
    duplicate_counts = np.bincount(distinct_hash_text_idx, frequencies - 1, num_texts)
    return _safe_ratio(duplicate_counts, np.bincount(text_idx, minlength=num_texts))
