"""Training pipeline: feature building, holdout split, oversampling, tuning, refit and reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.draws import DEFAULT_SEED
from staycast.functions.timeframe import DEFAULT_LOOKBACK, Lookback
from staycast.learning.learners import DEFAULT_PARALLEL_FITS, Learner, fit
from staycast.learning.model import ChurnModel
from staycast.learning.tuning import GridSearch, grid_search, parameter_grid
from staycast.operators.feature_schema import (
    CATEGORICAL_COLUMNS,
    FeatureSchema,
    get_attribute_columns,
    get_column_formats,
    learn_levels,
)
from staycast.operators.features import (
    build_features,
    validate_for_training,
    validate_labelled,
    build_training_data,
)
from staycast.operators.metrics import classification_report
from staycast.operators.neighbours import APPROXIMATE, Search
from staycast.operators.ordering import add_row_numbers
from staycast.operators.oversampling import oversample_and_assign_folds, oversample
from staycast.operators.retention import with_outcomes
from staycast.operators.splits import (
    DEFAULT_FOLDS,
    DEFAULT_TEST_SHARE,
    stratified_split,
)
from staycast.sources.workspace import materialize


class Holdout(NamedTuple):
    """Materialized, labelled feature rows, split into train and test by the ``subset`` column."""

    rows: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        test_share: float = DEFAULT_TEST_SHARE,
        seed: int = DEFAULT_SEED,
    ) -> Holdout:
        return cls(stratified_split(materialize(df), test_share, seed))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("subset") == "train").select(
            "row_id", "features", "churned"
        )

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("subset") == "test").select(
            "row_id", "features", "churned"
        )


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration. ``grid`` overrides entries in the model's default parameter grid."""

    model_type: str = "boosted"
    grid: Mapping[str, Sequence[float]] | None = None
    lookback: Lookback = DEFAULT_LOOKBACK
    test_share: float = DEFAULT_TEST_SHARE
    folds: int = DEFAULT_FOLDS
    neighbour_search: Search = APPROXIMATE
    parallel_fits: int = DEFAULT_PARALLEL_FITS
    seed: int = DEFAULT_SEED

    def candidates(self) -> list[Learner]:
        return parameter_grid(
            self.model_type, **{"seed": [self.seed], **(self.grid or {})}
        )


DEFAULT_OPTIONS = TrainingOptions()


@dataclass(frozen=True)
class TrainingRun:
    """The tuned model, grid search results, scored valid customers and rejected customers."""

    model: ChurnModel
    search: GridSearch
    scored: DataFrame
    rejected: DataFrame

    def report(self) -> DataFrame:
        """Return metrics on the test set, which is excluded from oversampling, tuning and fits."""
        return classification_report(self.scored.filter(F.col("subset") == "test"))


def train(
    customers: DataFrame, tickets: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
) -> TrainingRun:
    """Train a churn model on labelled customers and their support tickets."""
    candidates = options.candidates()
    data = build_training_data(customers, tickets, options.lookback)
    holdout = Holdout.of(data.rows, options.test_share, options.seed)
    cv_df = oversample_and_assign_folds(
        holdout.train, options.folds, options.neighbour_search, options.seed
    )
    search = grid_search(cv_df, candidates, options.folds, options.parallel_fits)
    model = ChurnModel(data.schema, search.best)
    return TrainingRun(model, search, search.best.score(holdout.rows), data.rejected)


def train_untuned(
    customers: DataFrame,
    tickets: DataFrame,
    learner: Learner,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> ChurnModel:
    """Train on all valid customers with fixed hyperparameters, without a holdout or oversampling.

    The class distribution is preserved, so the probabilities sum to the expected churn count.
    """
    data = build_training_data(customers, tickets, lookback)
    return ChurnModel(data.schema, fit(materialize(data.matrix), learner))


def retrain_with_outcomes(
    original: tuple[DataFrame, DataFrame],
    scored: tuple[DataFrame, DataFrame],
    outcome_checks: DataFrame,
    learner: Learner,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> tuple[ChurnModel, DataFrame]:
    """Retrain on the ``original`` customers plus the ``scored`` customers with known outcomes.

    Each cohort is a (customers, tickets) pair with a ``row_id``. Categorical levels are relearned
    from both cohorts, but each cohort's features use only its own tickets. Returns the model and
    all labelled rows with ``source``, ``subset`` and scores.
    """
    levels = learn_levels(
        *[(customers, CATEGORICAL_COLUMNS) for customers, _ in (original, scored)],
        *[(tickets, ["ticket_category"]) for _, tickets in (original, scored)],
    )
    column_formats = get_column_formats(*original)
    schema = FeatureSchema(
        get_attribute_columns(original[0]), levels, lookback, column_formats
    )
    cohorts = {
        "crm": (validate_for_training(original[0]).usable, original[1]),
        "crm_new": (
            validate_labelled(with_outcomes(scored[0], outcome_checks)).usable,
            scored[1],
        ),
    }
    cohort_dfs = [
        build_features(customers, tickets, schema)
        .withColumnRenamed("row_id", "source_row")
        .select(F.lit(source).alias("source"), "source_row", "features", "churned")
        for source, (customers, tickets) in cohorts.items()
    ]
    combined_df = materialize(reduce(DataFrame.unionByName, cohort_dfs))
    holdout = Holdout.of(
        add_row_numbers(combined_df, ["source", "source_row"], "row_id")
    )
    classifier = fit(materialize(oversample(holdout.train)), learner)
    labelled_df = holdout.rows.drop("row_id").withColumnRenamed("source_row", "row_id")
    return ChurnModel(schema, classifier), classifier.score(labelled_df)
