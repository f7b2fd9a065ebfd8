"""Jobs that write evaluation reports for a score table with known outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators import metrics
from staycast.operators.calibration import Calibrator, build_calibration_table
from staycast.operators.features import with_row_ids
from staycast.sources.tables import require_columns, write_table

SEGMENTS = ("contract_type", "recent_plan_change", "customer_location_postcode")


def recalibrate(scored_df: DataFrame, output: str) -> DataFrame:
    """Fit a calibrator, save it as ``calibrator`` for later scoring, and add ``calibrated``."""
    calibrator = Calibrator.fit(scored_df)
    calibrator.save(f"{output}/calibrator")
    return calibrator.apply(scored_df)


def evaluate_scores(scores: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write each report to ``<output>/<name>``, using only rows with both a label and a score."""
    require_columns(scores, ["churned", "probability"], "score")
    available_columns = [name.lower() for name in scores.columns]
    segment_columns = [name for name in SEGMENTS if name in available_columns]
    id_columns = [
        name for name in ("row_id", "customerid") if name in available_columns
    ]
    scored_df = with_row_ids(
        scores.select(
            *id_columns, *segment_columns, F.col("churned").cast("int"), "probability"
        ).dropna(subset=["churned", "probability"])
    )
    reports = {
        "classification_report": metrics.classification_report(scored_df),
        "segment_f1": metrics.compute_segment_f1(scored_df, segment_columns),
        "threshold_sweep": metrics.sweep_thresholds(scored_df),
        "ranking_quality": metrics.compute_ranking_metrics(scored_df),
        "gains_deciles": metrics.compute_gains_deciles(scored_df),
        "calibration_table": build_calibration_table(scored_df),
        "calibrated_scores": recalibrate(scored_df, output),
    }
    return {
        name: write_table(report, f"{output}/{name}")
        for name, report in reports.items()
    }
