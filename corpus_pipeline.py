"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and
``benchmark``. Every stage returns an empty output for an empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.corpus import broadcast_if_small, deduplicate_by_id
from staycast.llm.decontamination import find_contamination
from staycast.llm.near_dedup import near_duplicates
from staycast.llm.packing import pack_documents
from staycast.llm.quality import fit_quality_model, quality_score
from staycast.llm.queries import END_ID, MIN_QUALITY, PACKING_TOKENIZER
from staycast.llm.substring_dedup import remove_repeated_passages
from staycast.llm.tokenization import Vocabulary, get_tokenizer_path
from staycast.session import build_session
from staycast.sources.tables import read_table, write_table
from staycast.sources.workspace import ScratchFolder, new_run_folder, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier fitted on the labelled data in ``sf_dir``.

    Each row is scored on its full text only, regardless of its id. Null text is treated as empty.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        quality_score(spark, fit_quality_model(corpus, labels)) >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles).

    Documents with null text or no words are retained without clustering. From this stage on, rows
    with a null id are dropped and the rest are deduplicated by id; see ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, near_duplicates(docs).filter(~F.col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, dropping any document this empties.

    ``n_chars`` is recomputed for shortened text. Other text, including null or empty, is unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    deduped_df = remove_repeated_passages(nested_df, carry=["row"])
    has_removals = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(has_removals, length).otherwise(columns["n_chars"])
    remaining_df = deduped_df.filter(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%. Documents with no words are retained."""
    docs = deduplicate_by_id(docs)
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(
        docs,
        stage(contamination_df.filter("contaminated").select("doc_id"), "contaminated"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with CRC32 checksums."""
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pack_documents(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, staging each intermediate result as Parquet.

    The packed segments are written to ``output``, which must be a new directory. It defaults to a
    new run directory under the shared directory.
    """
    *cleaning_stages, (_, pack) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchFolder(spark, "corpus-pipeline") as scratch:
        for _, clean in cleaning_stages:
            docs = scratch.stage(clean(spark, docs, sf_dir))
        return write_table(
            pack(spark, docs, sf_dir), output or new_run_folder(spark, "packed-corpus")
        )


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(rejected_df.select("doc_id"))
    return docs.join(rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "anti")


if __name__ == "__main__":
    main()
