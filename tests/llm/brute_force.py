"""Plain Python reference implementations of the operators, on dicts mapping ``doc_id`` to text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tokenizers import Tokenizer

Texts = dict[int, str | None]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def find_near_duplicates(
    texts: Texts, ngram_size: int, threshold_pct: int = 80
) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        shingles[doc_id] = set(_ngrams(utf8(text).lower().split(), ngram_size))
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, shingle_count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += shingle_count
    parents = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        return doc_id if parents[doc_id] == doc_id else find_root(parents[doc_id])

    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((find_root(a), find_root(b)))
            parents[high] = low
    return [(i, len(shingles[i]), find_root(i), find_root(i) == i) for i in texts]


def flag_repeated_ngrams(sequences: dict, ngram_size: int) -> dict[int, list[bool]]:
    """Flag each token covered by an n-gram that also occurs in an earlier sequence."""
    seen, flags = set(), {}
    for doc_id, tokens in sorted(sequences.items()):
        ngrams = [
            tokens[i : i + ngram_size] for i in range(len(tokens) - ngram_size + 1)
        ]
        flags[doc_id] = [False] * len(tokens)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                flags[doc_id][i : i + ngram_size] = [True] * ngram_size
        seen.update(ngrams)
    return flags


def find_repeated_bytes(texts: Texts, ngram_size: int) -> list[tuple]:
    encoded = {doc_id: utf8(text) for doc_id, text in texts.items()}
    rows = []
    for doc_id, flags in flag_repeated_ngrams(encoded, ngram_size).items():
        runs = [
            list(run)
            for flag, run in groupby(range(len(flags)), flags.__getitem__)
            if flag
        ]
        deduplicated = bytes(
            byte for byte, flag in zip(encoded[doc_id], flags) if not flag
        )
        rows.append(
            (doc_id, len(flags), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return rows


def find_repeated_passages(texts: Texts, ngram_size: int) -> list[tuple]:
    words = {doc_id: tuple(utf8(text).split()) for doc_id, text in texts.items()}
    return [
        (
            i,
            len(flags),
            sum(flags),
            b" ".join(w for w, flag in zip(words[i], flags) if not flag),
        )
        for i, flags in flag_repeated_ngrams(words, ngram_size).items()
    ]


def compute_contamination(
    texts: Texts, eval_items: list[tuple], ngram_size: int
) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())
        )

    inverted_index = defaultdict(set)
    for item_id, text in eval_items:
        for ngram in _ngrams(tokenize(text), ngram_size):
            inverted_index[ngram].add(item_id)
    lengths, rows = set(map(len, inverted_index)), []
    for doc_id, text in texts.items():
        words, positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in inverted_index:
                    positions.update(range(i, i + length))
                    matched_ids |= inverted_index[words[i : i + length]]
        item_ids = sorted(str(item) for item in matched_ids - {None})
        rows.append(
            (
                doc_id,
                len(words),
                sorted(positions),
                item_ids,
                0 < len(words) <= 20 * len(positions),
            )
        )
    return rows


def encode_texts(
    texts: Texts, tokenizer_path: str, eos_id: int = 1
) -> dict[int, list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, eos_id] for doc_id, encoding in zip(texts, encodings)
    }


def weighted_jaccard(left: str, right: str) -> float:
    a = Counter(left.lower().split())
    b = Counter(right.lower().split())
    return (a & b).total() / (a | b).total()


def _ngrams(words, ngram_size: int) -> list[tuple]:
    """Return all word n-grams. A non-empty sequence shorter than ``ngram_size`` is kept whole."""
    count = max(len(words) - ngram_size + 1, bool(words))
    return [tuple(words[i : i + ngram_size]) for i in range(count)]
