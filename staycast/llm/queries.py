"""Reports that apply each operator to the full ``documents`` table in a data directory.

The operators return texts, spans and token ids. These reports reduce them to counts and digests,
which are small enough to store for every run and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.decontamination import find_contamination
from staycast.llm.language_id import fit_language_model, identify_languages
from staycast.llm.licenses import scan_licenses
from staycast.llm.minhash import SimilarityOptions
from staycast.llm.near_dedup import near_duplicates
from staycast.llm.packing import pack_documents
from staycast.llm.quality import fit_quality_model, quality_score
from staycast.llm.substring_dedup import remove_repeated_passages
from staycast.llm.suffix_dedup import remove_repeated_bytes
from staycast.llm.token_files import read_token_files, write_token_files
from staycast.llm.tokenization import Vocabulary, get_tokenizer_path
from staycast.sources.tables import read_table
from staycast.sources.workspace import new_run_folder

END_ID = 1
MIN_QUALITY = 0.3
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of 4-word shingles."""
    return near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilarityOptions(shingle_words=4)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, read them back, and summarize each document."""
    output_dir = new_run_folder(spark, "token-files")
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path(TOKEN_FILE_TOKENIZER), END_ID
    )
    write_token_files(read_table(spark, sf_dir, "documents"), output_dir, vocabulary)
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings found in earlier documents."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and report the position of each piece."""
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word-level 13-gram overlap with benchmark items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document results of removing 13-word passages found in earlier documents."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return deduplicated.fillna("", "text").select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the known licences that match each document's full text, a paragraph or a line."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "digest",
        "license",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
