"""Document fingerprints by consistent weighted sampling, using only built-in Spark expressions.

A document is a bag of lower-cased words, weighted by term frequency. Following Ioffe,
"Improved consistent sampling, weighted minhash and L1 sketching" (2010), every sample picks one
word and one level of its weight, using Gamma variates derived from the word's hash. Two documents
match in a sample with probability ``sum(min(weights)) / sum(max(weights))``, their generalised
Jaccard similarity.

Words are counted within their row and ranks are reduced on the map side. A few short rows per
document are shuffled, and none if the input is partitioned by a subset of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_DIGITS = 4
_SAMPLE_BITS = 4 * _SAMPLE_DIGITS
# Aggregate samples in bands: a row per sample would fill memory, and one wide row is slow to update.
_BAND = 8
_UNIFORM_BITS = 16
_RANK_RESOLUTION = 2.0**36
# The minimum rank is exponentially distributed, with a mean of one over the number of words. It
# exceeds this multiple of the mean with probability 1e-7, below the resolution of the random draws.
_HOPELESS_RANK = 16


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), n_samples: int = 64
) -> DataFrame:
    """Return one row per value of ``keys``, with a ``fingerprint`` of four hex digits per sample.

    Texts with equal term frequencies have equal fingerprints, whatever their length. A null, empty
    or blank text counts as one empty word, so such texts match only each other. Null keys are
    grouped like any other. Rows that share a key count as one document, with the highest count of
    each word, so duplicate rows have no effect. An empty input returns no rows.
    """
    key_aliases = [f"key_{position}" for position in range(len(keys))]
    terms = _weighted_terms(
        docs.select(*keys, "text").toDF(*key_aliases, "text"), key_aliases
    )
    ranked_terms = _add_sample_ranks(
        terms.withColumn(
            "sample", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1)))
        )
    )
    band = F.expr(f"sample div {_BAND} AS band")
    min_ranks = [
        F.min(F.when(F.col("sample") % _BAND == i, F.col("bid"))) for i in range(_BAND)
    ]
    digits = [
        F.lpad(
            F.hex(_low_bits(F.zeroifnull(packed_rank), _SAMPLE_BITS)),
            _SAMPLE_DIGITS,
            "0",
        )
        for packed_rank in min_ranks
    ]
    ordered_digits = F.array_join(
        F.sort_array(F.collect_list(F.struct("band", "digits"))).digits, ""
    )
    return (
        ranked_terms.groupBy(*key_aliases, band)
        .agg(F.concat(*digits).alias("digits"))
        .groupBy(*key_aliases)
        .agg(F.lower(F.substring(ordered_digits, 1, n_samples * _SAMPLE_DIGITS)))
        .toDF(*keys, "fingerprint")
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of matching samples."""

    def split_samples(fingerprint: Column | str) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit("." * _SAMPLE_DIGITS), 0)

    matches = F.zip_with(split_samples(left), split_samples(right), lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) * _SAMPLE_DIGITS / F.length(left)


def _weighted_terms(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per distinct word of a text: its hash ``term``, ``log_weight`` and ``share``."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s"), "")
    hashes = F.sort_array(F.transform("words", lambda word: F.xxhash64(word)))
    n_words = F.greatest(F.size("hashes"), F.lit(1))
    run_boundaries = F.filter(
        F.sequence(F.lit(1), n_words),
        lambda pos, prev: F.get("hashes", pos) != F.get("hashes", prev),
    )
    weight = F.col("end") - F.zeroifnull(F.get("ends", F.col("run") - 1))
    return (
        docs.select(*keys, F.explode(F.array(words)).alias("words"))
        .select(*keys, hashes.alias("hashes"))
        .withColumn("ends", F.concat(run_boundaries, F.array(n_words)))
        # An inner explode would add a filter on the array's size, which computes it a second time.
        .select("*", F.posexplode_outer("ends").alias("run", "end"))
        .select(
            *keys,
            F.zeroifnull(F.get("hashes", F.col("end") - 1)).alias("term"),
            F.ln(weight).alias("log_weight"),
            (weight / n_words).alias("share"),
        )
    )


def _add_sample_ranks(terms: DataFrame) -> DataFrame:
    """Add a ``bid`` column packing each term's rank (high bits) and sample hash (low bits).

    Logarithms dominate the cost, so a term is pruned first if a logarithm-free lower bound on its
    rank reaches the cutoff. For a weight of 1 the AM-GM inequality gives a tighter bound.
    """
    first_hash = F.xxhash64(F.col("term").bitwiseXOR(F.col("sample")))
    second_hash = F.xxhash64(first_hash)
    # The negative logarithm of a product of two uniform numbers is a Gamma(2, 1) variate.
    step_draw, scale_draw = (
        _uniform_from_hash(first_hash, i) * _uniform_from_hash(first_hash, i + 1)
        for i in (0, 2)
    )
    step = F.col("step")
    scale = -F.ln(scale_draw)
    phase = _uniform_from_hash(second_hash, 0)
    log_weight = F.col("log_weight")
    level = F.col("level")

    rank_lower_bound = 2 * (1 - scale_draw) * step_draw
    cutoff = _HOPELESS_RANK * F.col("share") * (1 + scale_draw)
    candidates = terms.filter(rank_lower_bound < cutoff).filter(
        (log_weight > 0) | (rank_lower_bound < cutoff * (1 - phase * (1 - step_draw)))
    )
    rank = F.floor((F.ln(scale) - step * (level - phase + 1)) * _RANK_RESOLUTION)
    sample_hash = _low_bits(F.xxhash64(second_hash.bitwiseXOR(level)), _SAMPLE_BITS)
    return (
        candidates.withColumn("step", -F.ln(step_draw))
        .withColumn("level", F.floor(log_weight / step + phase))
        .withColumn("bid", F.shiftleft(rank, _SAMPLE_BITS).bitwiseOR(sample_hash))
    )


def _uniform_from_hash(hash_value: Column, field_idx: int) -> Column:
    """Extract one of four independent uniform values in the open interval (0, 1) from a 64-bit hash."""
    draw = _low_bits(F.shiftright(hash_value, field_idx * _UNIFORM_BITS), _UNIFORM_BITS)
    return (draw + 0.5) * 2.0**-_UNIFORM_BITS


def _low_bits(value: Column, count: int) -> Column:
    return value.bitwiseAND(2**count - 1)
