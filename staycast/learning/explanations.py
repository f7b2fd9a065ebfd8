"""Feature importance, partial dependence and per-customer prediction explanations."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.draws import DEFAULT_SEED, random_key
from staycast.functions.vectors import replace_slice
from staycast.learning.model import ChurnModel
from staycast.operators.feature_schema import (
    CATEGORICAL_COLUMNS,
    FeatureSchema,
    unpivot_levels,
)
from staycast.operators.metrics import compute_ranking_metrics
from staycast.operators.ordering import add_row_numbers
from staycast.operators.profiling import estimate_feature_quantiles
from staycast.sources.tables import create_small_table
from staycast.sources.workspace import materialize, ensure_min_partitions

# Percentile grid for partial dependence, and a coarser one to approximate a feature's distribution.
CURVE_PERCENTILES = (1, 10, 20, 30, 40, 50, 60, 70, 80, 90, 99)
TYPICAL_PERCENTILES = (10, 30, 50, 70, 90)


def split_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return each feature's fraction of the model's total split gain, with its rank."""
    importances = model.classifier.importances()
    names = model.schema.names
    ranked_indices = sorted(
        range(len(importances)), key=lambda index: (-importances[index], index)
    )
    return create_small_table(
        spark,
        [
            (model.model_type, index, names[index], importances[index], rank)
            for rank, index in enumerate(ranked_indices, start=1)
        ],
        "model_type string, feature_no int, feature string, importance double, importance_rank int",
    )


def permutation_importance(
    model: ChurnModel, test: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when one feature at a time is permuted across all ``test`` rows.

    Rows are numbered in two random orders and self-joined on the row number to get replacement
    values. This permutes across the whole table rather than within each partition.
    """

    def add_random_position(salt: str) -> DataFrame:
        return add_row_numbers(
            test, [random_key(seed, salt, "row_id"), "row_id"], "position"
        )

    replacements = add_random_position("donor").select(
        "position", F.col("features").alias("donated")
    )
    paired = ensure_min_partitions(
        materialize(add_random_position("recipient").join(replacements, "position"))
    )
    permuted = paired.select(
        "features", "churned", F.posexplode("donated").alias("feature_no", "value")
    ).withColumn(
        "features", replace_slice("features", F.col("feature_no"), F.array("value"))
    )

    base_metrics = compute_ranking_metrics(model.classifier.score(test)).first()
    base_auc = F.lit(base_metrics["roc_auc"]).cast("double")
    return compute_ranking_metrics(
        model.classifier.score(permuted), ["feature_no"]
    ).select(
        "feature_no",
        model.schema.name_of(),
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        base_auc.alias("base_auc"),
        F.col("roc_auc").alias("shuffled_auc"),
        (base_auc - F.col("roc_auc")).alias("auc_drop"),
    )


class FeatureOverride(NamedTuple):
    """A replacement ``value`` or ``level`` for a feature, with its relative ``weight``.

    It is applied by writing ``entries`` into the feature vector at ``position``. A categorical
    column is treated as one feature: its one-hot indicators are replaced together, so invalid
    combinations are never scored.
    """

    feature: str
    value: float | None
    level: str | None
    weight: float
    position: int
    entries: list[float]


def build_feature_overrides(
    df: DataFrame, schema: FeatureSchema, percentiles: Sequence[int]
) -> list[FeatureOverride]:
    """Build overrides for each numeric feature's percentiles and each known categorical level.

    ``df`` contains customers with their features and should already be materialized.
    """
    quantiles = estimate_feature_quantiles(df, schema, percentiles).select(
        "feature_no", "estimate"
    )
    overrides = [
        FeatureOverride(
            feature.name, value, None, count / len(percentiles), index, [value]
        )
        for (index, value), count in sorted(Counter(quantiles.collect()).items())
        if (feature := schema.features[index]).source not in CATEGORICAL_COLUMNS
    ]
    grouped_levels = unpivot_levels(df, CATEGORICAL_COLUMNS).groupBy(
        "column_name", "level_value"
    )
    level_counts = {
        (source, level): count
        for source, level, count in grouped_levels.count().collect()
    }
    for source in CATEGORICAL_COLUMNS:
        one_hot_indices = [
            index for index, f in enumerate(schema.features) if f.source == source
        ]
        total_count = sum(
            level_counts.get((source, level), 0) for level in schema.levels[source]
        )
        for level in schema.levels[source] if one_hot_indices and total_count else ():
            entries = [
                float(schema.features[index].level == level)
                for index in one_hot_indices
            ]
            weight = level_counts.get((source, level), 0) / total_count
            overrides.append(
                FeatureOverride(
                    source, None, level, weight, one_hot_indices[0], entries
                )
            )
    return overrides


def partial_dependence(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Compute mean churn probability with one feature fixed for all customers (Friedman, 2001).

    ``df`` contains customers with their features. ``change`` is the difference from the mean
    prediction on the original feature values.
    """
    df = materialize(df.select("features", *CATEGORICAL_COLUMNS))
    overrides = build_feature_overrides(df, model.schema, CURVE_PERCENTILES)
    scored = materialize(
        ensure_min_partitions(
            model.classifier.score(df).select("features", "probability")
        )
    )
    return (
        _score_with_overrides(model, scored, overrides)
        .withColumnsRenamed({"value": "feature_value", "level": "level_value"})
        .groupBy("feature", "feature_value", "level_value")
        .agg(
            F.count("*").alias("customers"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.col("probability") - F.col("actual")).alias("change"),
        )
    )


def prediction_reasons(
    model: ChurnModel, scored: DataFrame, background: DataFrame, max_reasons: int = 3
) -> DataFrame:
    """Return up to ``max_reasons`` features that most increase each ``scored`` row's probability.

    A feature's effect is the average drop in probability when the customer's value is replaced
    with typical values from ``background``. ``reasons``, ``reason_values`` and ``reason_effects``
    are parallel arrays sorted by descending effect, and are empty if no effect is positive.
    """
    background = materialize(background.select("features", *CATEGORICAL_COLUMNS))
    importances = model.classifier.importances()
    overrides = build_feature_overrides(background, model.schema, TYPICAL_PERCENTILES)
    relevant_overrides = [
        o
        for o in overrides
        if any(importances[o.position : o.position + len(o.entries)])
    ]
    # A model without splits uses no features; fall back to one override to still list its customers.
    effects = _compute_feature_effects(
        model, scored, relevant_overrides or overrides[:1]
    )
    positive_effect = F.when(
        F.col("effect") > 0, F.struct("effect", "feature", "own_value")
    )
    return (
        effects.groupBy("row_id", "customerid", F.col("actual").alias("probability"))
        .agg(
            F.slice(
                F.sort_array(F.collect_list(positive_effect), asc=False), 1, max_reasons
            ).alias("found")
        )
        .select(
            "row_id",
            "customerid",
            "probability",
            F.col("found.feature").alias("reasons"),
            F.col("found.own_value").alias("reason_values"),
            F.col("found.effect").alias("reason_effects"),
        )
    )


def _compute_feature_effects(
    model: ChurnModel, scored: DataFrame, overrides: Sequence[FeatureOverride]
) -> DataFrame:
    """Compute the ``effect`` per row and feature, with the original value as text in ``own_value``."""
    passthrough_columns = ("row_id", "customerid", *CATEGORICAL_COLUMNS)
    # Repartition by row ID first, so each row's variants are aggregated without another shuffle.
    # An explicit count stops Spark from coalescing partitions that are small but costly to score.
    num_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    customers = scored.select(
        *passthrough_columns, "features", "probability"
    ).repartition(num_partitions, "row_id")
    original_levels = [
        F.when(F.col("feature") == name, F.col(name)) for name in CATEGORICAL_COLUMNS
    ]
    return (
        _score_with_overrides(model, customers, overrides)
        .groupBy(*passthrough_columns, "actual", "feature")
        .agg(
            F.sum(F.col("weight") * (F.col("actual") - F.col("probability"))).alias(
                "effect"
            ),
            F.max(F.when(F.isnull("level"), F.col("own")[F.col("position")])).alias(
                "own_number"
            ),
        )
        .withColumn(
            "own_value",
            F.coalesce(F.col("own_number").cast("string"), *original_levels),
        )
    )


def _score_with_overrides(
    model: ChurnModel, scored: DataFrame, overrides: Sequence[FeatureOverride]
) -> DataFrame:
    """Score each row once per override.

    The original feature vector is retained as ``own`` and the original probability as ``actual``.
    """
    overrides_json = json.dumps([override._asdict() for override in overrides])
    overrides_array = F.from_json(
        F.lit(overrides_json),
        "array<struct<feature: string, value: double, level: string, weight: double, "
        "position: int, entries: array<double>>>",
    )
    variants = (
        scored.withColumnsRenamed({"features": "own", "probability": "actual"})
        .select("*", F.inline(overrides_array))
        .withColumn(
            "features", replace_slice("own", F.col("position"), F.col("entries"))
        )
    )
    return model.classifier.score(variants)
