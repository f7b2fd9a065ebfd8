"""Evaluation metrics for churn predictions.

Functions take a scored table: a 0/1 ``churned`` and a ``probability`` between 0 and 1, both
non-null. Churn is predicted where the probability exceeds :data:`DECISION_THRESHOLD`. All results
are exact; scores are never sampled, binned or rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numeric import f1_score, ratio_or_zero, total
from staycast.operators.ordering import add_row_numbers, add_running_totals
from staycast.sources.tables import create_small_table
from staycast.sources.workspace import materialize

DECISION_THRESHOLD = 0.5

_PERMILLE = 1000


def predicts_churn(probability_col: str = "probability") -> Column:
    return F.col(probability_col) > DECISION_THRESHOLD


def confusion_counts() -> list[Column]:
    """Return aggregates for ``tp``, ``fp``, ``fn`` and ``tn``, with churn as the positive class."""
    predicted = predicts_churn()
    churned = F.col("churned") == 1
    return [
        F.count_if(predicted & churned).alias("tp"),
        F.count_if(predicted & ~churned).alias("fp"),
        F.count_if(~predicted & churned).alias("fn"),
        F.count_if(~predicted & ~churned).alias("tn"),
    ]


def churn_f1() -> Column:
    """Return the churn-class F1 score from the columns of :func:`confusion_counts`."""
    return f1_score(F.col("tp"), F.col("fp"), F.col("fn"))


def compute_confusion_matrix(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts and churn-class ``f1``, per group or overall."""
    return (
        scored.groupBy(*group_cols)
        .agg(*confusion_counts())
        .withColumn("f1", churn_f1())
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    negatives, positives = tn + fp, tp + fn
    row_count = negatives + positives
    retained = _class_scores(tn, fn, fp)
    churned = _class_scores(tp, fp, fn)

    def average_scores(
        retained_weight: Column, churned_weight: Column
    ) -> dict[str, Column]:
        return {
            name: ratio_or_zero(
                retained[name] * retained_weight + churned[name] * churned_weight,
                retained_weight + churned_weight,
            )
            for name in retained
        }

    report_rows = [
        F.struct(
            F.lit(title).alias("report_row"),
            *[score.alias(name) for name, score in scores.items()],
            support.alias("support"),
        )
        for title, scores, support in (
            ("0", retained, negatives),
            ("1", churned, positives),
            ("macro avg", average_scores(F.lit(1), F.lit(1)), row_count),
            ("weighted avg", average_scores(negatives, positives), row_count),
        )
    ]
    return scored.agg(*confusion_counts()).select(
        F.inline(F.array(*report_rows)),
        ratio_or_zero(tp + tn, row_count).alias("accuracy"),
    )


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }


def compute_segment_f1(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute confusion counts and F1 per value of each dimension, and for ``all``, in one pass."""
    values = {"all": F.lit(None), **{name: F.col(name) for name in dimensions}}
    segments = [
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment"))
        for name, value in values.items()
    ]
    exploded = scored.select(F.inline(F.array(*segments)), "churned", "probability")
    # The placeholder row affects no counts, but ensures ``all`` is reported for empty input.
    placeholder = create_small_table(
        scored.sparkSession, [("all",)], "dimension string"
    )
    return compute_confusion_matrix(
        exploded.unionByName(placeholder, allowMissingColumns=True),
        ["dimension", "segment"],
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics at every threshold from 0 to 1 in steps of 0.001.

    Each row is counted once, under the lowest threshold that its score does not exceed. The
    windows then run over 1,001 rows, regardless of input size.
    """
    score = F.col("probability")
    # Floating-point error can put the product on either side of an integer, so verify by comparing.
    approx_bucket = F.ceil(score * _PERMILLE)
    bucket = (
        F.when(score <= (approx_bucket - 1) / _PERMILLE, approx_bucket - 1)
        .when(score <= approx_bucket / _PERMILLE, approx_bucket)
        .otherwise(approx_bucket + 1)
    )
    thresholds = scored.sparkSession.range(0, _PERMILLE + 1, numPartitions=1).toDF(
        "permille"
    )
    bucket_counts = (
        scored.select(bucket.alias("permille"), "churned")
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy(F.col("permille").cast("int").alias("permille"))
        .agg(*_class_counts())
    )
    at_or_below_window = Window.orderBy("permille").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    above_window = Window.orderBy("permille").rowsBetween(1, Window.unboundedFollowing)
    rank_window = Window.orderBy(F.desc("f1"), "permille")
    return (
        bucket_counts.select(
            "permille",
            F.coalesce(F.sum("positives").over(above_window), F.lit(0)).alias("tp"),
            F.coalesce(F.sum("negatives").over(above_window), F.lit(0)).alias("fp"),
            F.sum("positives").over(at_or_below_window).alias("fn"),
            F.sum("negatives").over(at_or_below_window).alias("tn"),
        )
        .withColumns(_class_scores(F.col("tp"), F.col("fp"), F.col("fn")))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("churned") == 1).alias("positives"),
        F.count_if(F.col("churned") == 0).alias("negatives"),
    ]


def compute_ranking_metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute ROC AUC, average precision and Kolmogorov-Smirnov distance, per group or overall.

    ``score`` may be any numeric column. Equal scores form one step of the curve, so ties count
    half towards the AUC. The three metrics are null if a class is empty.
    """
    score_counts = scored.groupBy(*group_cols, score).agg(*_class_counts())
    curve = add_running_totals(
        materialize(score_counts),
        ["positives", "negatives"],
        [-F.col(score)],
        group_cols,
    )
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    positives = total("positives")
    negatives = total("negatives")

    # Use decimals: pair counts can overflow 64 bits, and decimal sums do not depend on row order.
    twice_u_statistic = F.sum(
        F.col("negatives").cast("decimal(18)") * (2 * tp - F.col("positives"))
    )
    tpr_minus_fpr = F.try_divide(tp, "total_positives") - F.try_divide(
        fp, "total_negatives"
    )
    metrics = {
        "roc_auc": twice_u_statistic.cast("double") / (2.0 * positives * negatives),
        "average_precision": F.sum(tp / (tp + fp) * F.col("positives")) / positives,
        "ks": F.max(F.abs(tpr_minus_fpr)),
    }
    has_both_classes = (positives > 0) & (negatives > 0)
    return curve.groupBy(*group_cols).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        *[
            F.when(has_both_classes, value).alias(name)
            for name, value in metrics.items()
        ],
        F.count("*").alias("distinct_scores"),
    )


def compute_gains_deciles(scored: DataFrame) -> DataFrame:
    """Compute lift and cumulative gain per decile, in descending order of churn probability.

    Ties are broken by ascending ``row_id``. The windows run over the ten deciles only.
    """
    ranked = add_row_numbers(
        scored.select("row_id", "probability", "churned"),
        [F.desc("probability"), "row_id"],
        "rank",
    )
    decile = (
        F.call_function("div", F.col("rank") * 10, F.lit(max(ranked.count(), 1))) + 1
    )
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("churned") == 1).alias("churners"),
        F.min("probability").alias("min_score"),
    )
    running_window = Window.orderBy("decile")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churners = F.sum("churners").over(total_window)
    base_rate = total_churners / F.sum("customers").over(total_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(F.col("churners") / F.col("customers"), base_rate),
            "cumulative_gain": F.try_divide(
                F.sum("churners").over(running_window), total_churners
            ),
        }
    )
