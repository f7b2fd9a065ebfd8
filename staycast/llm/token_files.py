"""Store token ids in Arrow stream files for zero-copy random access to fixed-length sequences.

Token ids are concatenated in ascending ``doc_id`` order and packed into sequences. Each file
holds whole documents, as record batches with one row per sequence:

- ``input_ids``: a fixed-size list of 16- or 32-bit token ids;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids``, ``doc_starts``: the documents that start in the sequence, and their offsets.

A Parquet manifest lists the files. Every task attempt writes to unique file names and only files
from successful attempts are listed, so executor loss cannot cause missing or duplicate data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from staycast.llm.arrays import lengths_to_offsets, slice_by_budget, to_binary, to_lists
from staycast.llm.corpus import iter_blocks, select_id_and_text, deduplicate_by_id
from staycast.llm.tokenization import ENCODE_BLOCK_BYTES, Vocabulary
from staycast.operators.ordering import add_running_totals
from staycast.session import ship_package
from staycast.sources import files
from staycast.sources.tables import write_table
from staycast.sources.workspace import ScratchFolder

_FILE_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_sequences long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_BATCH_SEQUENCES = 512
_READ_TOKENS = 2**20

# The doc_id values, token counts and flat token ids of consecutive documents.
EncodedDocuments = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    tokens_per_file: int = 2**24,
) -> DataFrame:
    """Tokenize all documents into a new ``folder`` and return the manifest, one row per file.

    Each task buffers one file of about ``tokens_per_file`` tokens in memory. Null or empty texts
    encode to just the end-of-document token, and long texts span multiple sequences. Document ids
    are handled as in ``deduplicate_by_id``. Empty input produces an empty manifest. The folder
    must be on a file system that Arrow supports.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"The token folder {folder} exists already.")
    ship_package(spark)
    output_uri = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in _encode_file_chunks(batches, vocabulary, tokens_per_file):
            yield _write_file(output_uri, encoded, sequence_length)

    partitioned_docs = deduplicate_by_id(select_id_and_text(docs)).repartitionByRange(
        "doc_id"
    )
    file_stats = partitioned_docs.sortWithinPartitions("doc_id").mapInArrow(
        write_partition, _FILE_SCHEMA
    )
    with ScratchFolder(spark, "token-files") as scratch:
        cumulative_stats = add_running_totals(
            scratch.stage(file_stats), ["n_tokens", "n_sequences"], ["first_doc_id"]
        )
        manifest = cumulative_stats.selectExpr(
            *file_stats.columns,
            "running_n_tokens - n_tokens AS first_token",
            "running_n_sequences - n_sequences AS first_sequence",
        )
        return write_table(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds
    little-endian unsigned 32-bit integers, including the end-of-document token.
    """
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    read_partition = partial(_read_documents, files.qualify_path(spark, folder))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenFile:
    """Random access to a token file's sequences by index. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        file_system, path = FileSystem.from_uri(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_stream(path)
        ) as source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and bit-packed attention mask."""
        ids = self.table["input_ids"][index]
        mask = self.table["attention_mask"][index]
        return ids.values.to_numpy(zero_copy_only=True), mask.values

    def documents(self) -> EncodedDocuments:
        """Unpack the sequences into documents, dropping the padding."""
        ids, mask, doc_ids, starts = (
            column.combine_chunks() for column in self.table.columns
        )
        tokens = ids.flatten().filter(mask.flatten()).to_numpy()
        sequence_idx = starts.value_parent_indices().to_numpy()
        offsets = sequence_idx * ids.type.list_size + starts.flatten().to_numpy()
        return (
            doc_ids.flatten().to_numpy(),
            np.diff(offsets, append=len(tokens)),
            tokens,
        )


def _encode_file_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, tokens_per_file: int
) -> Iterator[EncodedDocuments]:
    buffer: list[EncodedDocuments] = []
    for batch in batches:
        for block in iter_blocks(
            batch, max_bytes=min(ENCODE_BLOCK_BYTES, tokens_per_file)
        ):
            ids, offsets = vocabulary.encode(block["text"])
            buffer.append((np.array(block["doc_id"]), np.diff(offsets), ids))
            if sum(len(encoded[2]) for encoded in buffer) >= tokens_per_file:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _write_file(folder: str, encoded: EncodedDocuments, seq_len: int) -> pa.RecordBatch:
    doc_ids, token_counts, tokens = encoded
    padding = (0, -len(tokens) % seq_len)
    ids = pa.FixedSizeListArray.from_arrays(np.pad(tokens, padding), seq_len)
    mask = pa.FixedSizeListArray.from_arrays(
        np.pad(np.ones(len(tokens), bool), padding), seq_len
    )
    doc_starts = lengths_to_offsets(token_counts)[:-1]
    list_offsets = np.searchsorted(doc_starts, np.arange(len(ids) + 1) * seq_len)
    table = pa.table(
        {
            "input_ids": ids,
            "attention_mask": mask,
            "doc_ids": to_lists(doc_ids, list_offsets),
            "doc_starts": to_lists(
                (doc_starts % seq_len).astype(np.int32), list_offsets
            ),
        }
    )
    file_name = f"tokens-{doc_ids[0]}-{uuid.uuid4().hex[:12]}.arrows"
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    with (
        file_system.open_output_stream(f"{path}/{file_name}") as sink,
        pa.ipc.new_stream(sink, table.schema) as writer,
    ):
        writer.write_table(table, max_chunksize=_BATCH_SEQUENCES)
    return pa.record_batch(
        {
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "n_documents": [len(doc_ids)],
            "n_sequences": [len(ids)],
            "n_tokens": [len(tokens)],
        }
    )


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            doc_ids, token_counts, tokens = TokenFile(
                f"{folder}/{entry['file']}"
            ).documents()
            offsets = lengths_to_offsets(token_counts)
            for doc_slice in slice_by_budget(token_counts, _READ_TOKENS):
                ids = tokens[offsets[doc_slice.start] : offsets[doc_slice.stop]].astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["first_token"] + offsets[doc_slice],
                        "n_tokens": token_counts[doc_slice],
                        "ids": to_binary(
                            ids, lengths_to_offsets(token_counts[doc_slice])
                        ),
                    }
                )
