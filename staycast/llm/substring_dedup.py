"""Remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

1. The corpus is reduced to candidate duplicate fragments (see ``fragments``).
2. Within each shard of fragments, windows are compared word for word. This verifies which
   passages are duplicated and finds the first document containing each.
3. Documents are hash-partitioned into groups. Each group receives only the passages that can occur
   in it, compiles them into automata of bounded size, and streams all its texts through them.
   Every occurrence after a passage's first document is removed.

No automaton is broadcast, and none grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.arrays import (
    expand_ranges,
    merge_ranges,
    lengths_to_offsets,
    segment_ids,
    find_run_offsets,
    segment_sums,
    slice_by_budget,
    substrings,
    to_binary,
    remove_ranges,
)
from staycast.llm.corpus import (
    iter_blocks,
    estimate_group_count,
    hash_bucket,
    select_id_and_text,
    deduplicate_by_id,
)
from staycast.llm.fragments import WordWindows, map_shards, find_shared_fragments
from staycast.llm.words import Words
from staycast.sources.workspace import ScratchFolder, stage

_SHARD_BYTES = 2**22


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    carry: Sequence[str] = (),
    automaton_bytes: int = 2**21,
    label_fragments: int = 4096,
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a window of ``min_words`` words that also occurs in a document with a smaller id. Windows
    are matched against the original input, and repeats within one document are kept. Whitespace
    around a removed passage is preserved, so a text without duplicates is returned unchanged.

    A null text has no words and stays null; long texts are not truncated. Among identical texts,
    the one with the smallest id is kept. Ids are handled as in ``deduplicate_by_id``. Empty input
    returns no rows. Columns named in ``carry`` are passed through. The size limits
    ``automaton_bytes`` (passage bytes per automaton) and ``label_fragments`` (see
    ``find_shared_fragments``) do not affect the result.
    """
    docs = deduplicate_by_id(select_id_and_text(docs, *carry))
    n_groups = estimate_group_count(docs, F.octet_length("text"))
    group_key = hash_bucket("doc_id", n_groups).alias("_group")
    with ScratchFolder(docs.sparkSession, "substring-dedup") as scratch:
        fragments = find_shared_fragments(
            docs, WordWindows(min_words), n_groups, scratch, label_fragments
        )
        duplicates = map_shards(
            fragments,
            lambda shard: _find_repeated_passages(shard, min_words),
            "label long, digest long, passage binary, earliest long",
            _SHARD_BYTES,
        )
        group_fragments = fragments.groupBy("label", "digest", group_key).agg(
            F.max("doc_id").alias("latest")
        )
        passages = stage(
            group_fragments.join(duplicates, ["label", "digest"])
            .filter(F.col("earliest") < F.col("latest"))
            .select("_group", "passage", "earliest"),
            "recurring-passages",
        )
    schema = (
        StructType(list(docs.schema)).add("n_words", "long").add("n_removed", "long")
    )
    return (
        docs.select("*", group_key)
        .groupBy("_group")
        .cogroup(passages.groupBy("_group"))
        .applyInArrow(
            lambda group_docs, group_passages: _remove_passages(
                group_docs, group_passages, automaton_bytes
            ),
            schema,
        )
    )


def _find_repeated_passages(shard: pa.Table, width: int) -> pa.Table:
    """Split fragments into passages whose windows all first occur in one ``earliest`` document."""
    words = Words.of(shard["fragment"])
    window_counts = words.counts - width + 1
    window_starts = expand_ranges(words.offsets[:-1], window_counts)
    fragment_indices = segment_ids(lengths_to_offsets(window_counts))
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
    window_word_ids = sliding_window_view(word_ids, width)[window_starts].ravel()
    encoded_windows = to_binary(
        window_word_ids, width * np.arange(len(window_starts) + 1)
    ).dictionary_encode()
    first_docs = np.full(len(encoded_windows.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(
        first_docs,
        encoded_windows.indices.to_numpy(),
        shard["first_doc"].to_numpy()[fragment_indices],
    )
    earliest = first_docs[encoded_windows.indices.to_numpy()]
    run_offsets = find_run_offsets(fragment_indices, earliest)
    is_repeated = (earliest < shard["last_doc"].to_numpy()[fragment_indices])[
        run_offsets[:-1]
    ]
    first_window = run_offsets[:-1][is_repeated]
    last_window = run_offsets[1:][is_repeated] - 1
    starts = words.starts[window_starts[first_window]]
    ends = words.ends[window_starts[last_window] + width - 1]
    return pa.table(
        {
            "label": shard["label"].take(fragment_indices[first_window]),
            "digest": shard["digest"].take(fragment_indices[first_window]),
            "passage": substrings(words.data, starts, ends),
            "earliest": earliest[first_window],
        }
    )


class PassageAutomaton:
    """Finds all whole-word matches of a set of passages in a single pass over a text."""

    def __init__(self, passages: list[bytes], earliest: np.ndarray) -> None:
        self._earliest = earliest
        self._lengths = np.array([passage.count(b" ") + 1 for passage in passages])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, passage in enumerate(passages):
            # Latin-1 gives one character per byte, so match positions are byte positions.
            self._automaton.add_word(f" {passage.decode('latin-1')} ", index)
        self._automaton.make_automaton()

    def repeated_words(self, words: Words, doc_ids: np.ndarray) -> np.ndarray:
        """Return the indices of words in passages that also occur in an earlier document."""
        spaced_text, word_starts = words.spaced()
        matches = self._automaton.iter(spaced_text.tobytes().decode("latin-1"))
        match_ends, passage_indices = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(word_starts, match_ends + 1)
        starts = ends - self._lengths[passage_indices]
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        is_repeated = (ends <= words.offsets[doc_indices + 1]) & (
            self._earliest[passage_indices] < doc_ids[doc_indices]
        )
        starts, ends = merge_ranges(starts[is_repeated], ends[is_repeated])
        return expand_ranges(starts, ends - starts)


def _build_automata(
    group_passages: pa.Table, max_bytes: int
) -> Iterator[PassageAutomaton]:
    first_docs = dict(
        zip(
            group_passages["passage"].to_pylist(),
            group_passages["earliest"].to_pylist(),
        )
    )
    passages = list(first_docs)
    earliest = np.array(list(first_docs.values()))
    for chunk in slice_by_budget(
        np.array([len(passage) for passage in passages], np.int64), max_bytes
    ):
        yield PassageAutomaton(passages[chunk], earliest[chunk])


def _remove_passages(
    docs: pa.Table, group_passages: pa.Table, automaton_bytes: int
) -> pa.Table:
    blocks = list(iter_blocks(docs.drop_columns("_group")))
    block_words = [Words.of(block["text"]) for block in blocks]
    removal_masks = [np.zeros(len(words.starts), bool) for words in block_words]
    for automaton in _build_automata(group_passages, automaton_bytes):
        for block, words, mask in zip(blocks, block_words, removal_masks):
            mask[automaton.repeated_words(words, block["doc_id"].to_numpy())] = True
        del automaton
    return pa.concat_tables(map(_remove_words, blocks, block_words, removal_masks))


def _remove_words(docs: pa.Table, words: Words, removed: np.ndarray) -> pa.Table:
    run_offsets = find_run_offsets(removed, segment_ids(words.offsets))
    is_removed = removed[run_offsets[:-1]]
    starts = words.starts[run_offsets[:-1][is_removed]]
    ends = words.ends[run_offsets[1:][is_removed] - 1]
    remaining_text = remove_ranges(words.data, words.text_offsets, starts, ends).view(
        pa.string()
    )
    nullable_indices = pa.array(
        np.arange(docs.num_rows), mask=np.asarray(docs["text"].is_null())
    )
    return (
        docs.set_column(
            docs.column_names.index("text"),
            "text",
            remaining_text.take(nullable_indices),
        )
        .append_column("n_words", pa.array(words.counts))
        .append_column("n_removed", pa.array(segment_sums(removed, words.offsets)))
    )
