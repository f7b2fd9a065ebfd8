"""Licence detection by canonical digest, using only built-in Spark expressions.

Texts are normalised following the SPDX matching guidelines, hashed, and joined to the digests of
known licence texts. Matching is exact: changing a single word prevents a match. Each paragraph and
line is looked up in addition to the full document, which detects licence notices embedded in
other content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.corpus import select_id_and_text
from staycast.llm.known_licenses import LONG_TEXT_DIGESTS, iter_license_texts
from staycast.sources.tables import create_small_table

_LINE_PREFIX = r"[^\p{L}\p{N}©(\n]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[]y)|\(c\)[ \t]*\d{4}|©).*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}$)?"
)
_LIST_MARKER = r"(?:\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})\)|\d\.)[ \t]"
_IGNORED_LINE_STARTS = rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"

# Maps spelling variants to their canonical form, written without spaces or punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}


def canonical_digest(text: Column | str) -> Column:
    """Return a text's SHA-256, ignoring case, copyright lines, list markers, spacing and punctuation.

    Spelling variants are normalised first. Null is treated as an empty string.
    """
    return _digest(_normalise_text(text))


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the bundled licence texts and notices as ``license`` and ``text`` columns."""
    return create_small_table(
        spark, iter_license_texts(), "license string, text string"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, the canonical ``digest``, ``license`` and ``licenses`` for each document.

    ``license`` is set if the full text is a known licence. ``licenses`` is the sorted list of
    licences matching the full text or any paragraph or line. If given, ``catalogue`` must have
    ``license`` and ``text`` columns and replaces the small, broadcast table of built-in digests.

    Null and empty texts never match, and long texts are not truncated. If several licences have
    the same text, ``license`` is the first by name. Rows are deduplicated by id, which may be null,
    and canonical text. Empty input returns no rows.
    """
    lookup = (
        _builtin_digests(docs.sparkSession)
        if catalogue is None
        else _known_digests(catalogue)
    )
    # Explode a single-element array so the text is normalised once instead of once per reference.
    cleaned = select_id_and_text(docs).withColumn(
        "text", F.explode(F.array(_normalise_text("text")))
    )
    segments = F.concat(F.array("text"), F.split("text", "\n\n"), F.split("text", "\n"))
    digests = F.transform(F.array_distinct(segments), _digest)
    joined = (
        cleaned.select("doc_id", F.explode(F.array(digests)).alias("digests"))
        .select(
            "doc_id",
            F.get("digests", 0).alias("digest"),
            F.explode("digests").alias("unit"),
        )
        .join(F.broadcast(lookup) if catalogue is None else lookup, "unit", "left")
    )
    is_full_text = F.col("unit") == F.col("digest")
    return (
        joined.filter(is_full_text | F.col("license").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.col("license"))).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )


def _builtin_digests(spark: SparkSession) -> DataFrame:
    precomputed = create_small_table(
        spark, LONG_TEXT_DIGESTS.items(), "unit string, license string"
    )
    return _known_digests(builtin_catalogue(spark)).unionByName(precomputed)


def _known_digests(catalogue: DataFrame) -> DataFrame:
    digests = catalogue.select(canonical_digest("text").alias("unit"), "license")
    return digests.filter(F.col("unit") != canonical_digest(F.lit(""))).distinct()


def _normalise_text(text: Column | str) -> Column:
    """Lowercase a text and keep only the letters, digits and line breaks used for matching."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    cleaned = F.replace(
        F.regexp_replace(lower, _IGNORED_LINE_STARTS, ""), F.lit("&"), F.lit("and")
    )
    return F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")


def _digest(significant: Column) -> Column:
    for spelling, canonical in {"\n": "", **EQUIVALENT_SPELLINGS}.items():
        significant = F.replace(significant, F.lit(spelling), F.lit(canonical))
    return F.sha2(significant, 256)
