"""Builders for small document tables. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.sources.tables import create_small_table
from tests.llm.brute_force import Texts

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_group block count digest group ids kept key_0 label license n_removed n_words node quality "
    "rank root row sample score start term weight a.b"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate seeded random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiké", k=rng.randint(3, 11))) for _ in range(count)
    ]


def make_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


EDGE_CASE_TEXTS: Texts = {
    -(2**63): make_text(1, 40),
    -7: None,
    -6: "",
    -5: " \t\r\n\x0b\x0c ",
    -4: "One",
    -3: "oNE",
    -2: "İß \x00 📞\u00a0x\u2028y " + "z" * 3000,
    -1: "again " * 2000,
    10**12: make_text(2, 30_000),
    10**12 + 1: "again " * 700 + make_text(2, 300),
    2**63 - 1: make_text(1, 40),
}


def table(spark: SparkSession, texts: Texts) -> DataFrame:
    return create_small_table(spark, texts.items(), "doc_id long, text string")


def make_dirty_table(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a table with duplicate rows, a duplicate ID, a null ID and conflicting column names."""
    rows = list(texts.items())
    rows += [*rows[:3], (rows[0][0], ""), (None, rows[0][1])]
    docs_df = create_small_table(spark, rows, "doc_id long, text string")
    return docs_df.withColumns(
        {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    ).repartition(3)
