"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm.arrays import (
    expand_ranges,
    from_binary,
    mix64,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

# Lookup tables mapping each byte to 1 if it is part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_CHUNK_SIZE = 8


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits the words of each text.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NOT_SPACE,
        lower: bool = False,
    ) -> Words:
        """Split texts into maximal runs of ``word_bytes``.

        ``lower`` lowercases ASCII letters only. Null texts have no words.
        """
        data, text_offsets = from_binary(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        offsets = np.searchsorted(starts, text_offsets)
        return cls(np.frombuffer(raw, np.uint8), text_offsets, starts, ends, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(_CHUNK_SIZE, np.uint8)])
        chunk_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bytes = np.maximum(starts + _CHUNK_SIZE - ends, 0).astype(np.uint64)
            return mix64(chunk_view[starts] << 8 * excess_bytes) + (
                ends - starts
            ).astype(np.uint64)

        hashes = hash_chunks(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > _CHUNK_SIZE)
        num_tail_chunks = (
            self.ends[long_word_idx] - self.starts[long_word_idx] - 1
        ) // _CHUNK_SIZE
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        tail_hashes = mix64(
            hash_chunks(
                self.starts[word_idx] + _CHUNK_SIZE * expand_ranges(1, num_tail_chunks),
                self.ends[word_idx],
            )
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
        )
        return mix64(hashes)

    def to_arrow(self) -> pa.Array:
        """Return the words of all texts as one binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Join all words with single spaces, adding a leading and a trailing space.

        Return the joined bytes and the word start offsets, which end with the total length.
        """
        all_words = to_lists(self.to_arrow(), np.array([0, len(self.starts)]))
        joined = b" %b " % pc.binary_join(all_words, pa.scalar(b" "))[0].as_py()
        return np.frombuffer(joined, np.uint8), 1 + lengths_to_offsets(
            self.ends - self.starts + 1
        )
