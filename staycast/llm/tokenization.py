"""Encode texts as token ids, caching results to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staycast.llm.arrays import from_binary, slice_by_budget, to_binary
from staycast.llm.words import NOT_SPACE

# Large blocks contain more repeated words and amortize the cost of the cache lookup.
ENCODE_BLOCK_BYTES = 2**22
_CACHE_BYTES = 2**26
_CALL_BYTES = 2**12

_IS_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])
_IS_PUNCTUATION = bytes(value in b'!"#$%&)*,.:;?' for value in range(256))

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# The word pattern of CLIP-style vocabularies, which never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pre-tokenizers known to split at every offset returned by ``_find_piece_boundaries``.
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)
# Normalizers that never use context across a piece boundary.
_WORD_NORMALIZERS = (
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast ``tokenizers`` JSON definition and its end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), max_id + 1, end_id)

    @property
    def dtype(self) -> np.dtype:
        """The token id type: uint16 if every id fits, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text.

        Null texts are treated as empty.
        """
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids.astype(self.dtype), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per piece without changing the output.

    A piece is a word with its leading whitespace, or the punctuation that follows a word. If the
    tokenizer is not known to encode such pieces independently, each text is a single piece.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_piecewise_encoding(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_piece_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        piece_idx = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[piece_idx >= 0]] = np.flatnonzero(piece_idx >= 0)
        uncached = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(uncached))
        batches = slice_by_budget(pc.binary_length(uncached).to_numpy(), _CALL_BYTES)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(uncached[batch]) for batch in batches)]
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        # The growing cache cannot reuse its smaller, freed buffers, so release them to the OS.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    # Spark already runs one worker per core; tokenizer threads would only add CPU contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _find_piece_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which text can safely be split into pieces.

    These are unambiguous starts of whitespace, punctuation after a word, and words starting a line.
    """
    raw = data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(NOT_SPACE), bool)
    space_starts = np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:]) + 1
    prev_byte = data[space_starts - 1]
    is_ambiguous = (prev_byte < 0x20) | (
        (prev_byte > 0x7F) & np.isin(data[space_starts - 2], _UNICODE_SPACE_BYTES)
    )
    space_starts = space_starts[~is_ambiguous]
    line_starts = space_starts[data[space_starts] == ord("\n")] + 1
    line_starts = line_starts[_IS_ALPHANUMERIC[data.take(line_starts, mode="clip")]]
    punct_idx = np.flatnonzero(np.frombuffer(raw.translate(_IS_PUNCTUATION), bool))
    return np.concatenate(
        [space_starts, line_starts, punct_idx[_IS_ALPHANUMERIC[data[punct_idx - 1]]]]
    )


def _supports_piecewise_encoding(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(all(step.get(key) == spec[key] for key in spec) for spec in specs)

    def may_span_pieces(token: dict) -> bool:
        content = token["content"]
        has_space = token["lstrip"] or token["rstrip"] or any(map(str.isspace, content))
        return has_space or any(content.encode().translate(_IS_PUNCTUATION))

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORD_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            matches_any(step, _WORD_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(map(may_span_pieces, definition.get("added_tokens", [])))
    )
