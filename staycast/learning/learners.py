"""A common interface for fitting and scoring gradient-boosted trees and random forests."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, ClassVar, TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.draws import DEFAULT_SEED, random_index
from staycast.learning.boosted_export import to_mllib
from staycast.learning.boosting import (
    FitSpec,
    Tree,
    boost,
    boosted_probabilities,
    can_train_jointly,
)
from staycast.learning.forests import PackedForest, grow_forest
from staycast.learning.histograms import find_thresholds
from staycast.operators.metrics import predicts_churn
from staycast.sources.workspace import materialize

Ensemble = GBTClassificationModel | RandomForestClassificationModel
Result = TypeVar("Result")

DEFAULT_PARALLEL_FITS = 12

# Each tree level is a Spark job that sends all nodes to every task, so per-task overhead is high.
# Start with a few small partitions, and add more only once those reach the target size.
_SMALL_TASKS = 8
_SMALL_TASK_ROWS = 20_000
_TARGET_TASK_ROWS = 250_000

# Row count from which boosting on cached binned blocks is worth the setup cost even for one model.
_BLOCK_BOOSTING_ROWS = 100_000

_SUBFOREST_TREES = 25
# MLlib adds the partition index to the seed, so subforest seeds must be far apart.
_SUBFOREST_SEED_STEP = 1_000_003


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss. The trees are shallow, so all rows are used."""

    model_type: ClassVar[str] = "boosted"
    ensemble_type: ClassVar[type] = GBTClassificationModel
    size_param: ClassVar[str] = "maxIter"
    max_rows: ClassVar[None] = None

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    seed: int = DEFAULT_SEED

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest with bootstrap sampling, Gini impurity and sqrt feature subsampling.

    A deep forest's size grows with the training set, and the model is sent to every scoring task.
    Larger training sets are therefore downsampled to about ``max_rows`` labelled rows using
    ``seed``; None disables sampling. The cap does not restrict tree growth or the rows scored.
    """

    model_type: ClassVar[str] = "forest"
    ensemble_type: ClassVar[type] = RandomForestClassificationModel
    size_param: ClassVar[str] = "numTrees"

    trees: int = 100
    max_depth: int = 10
    max_rows: int | None = 200_000
    seed: int = DEFAULT_SEED

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.seed,
        )

    def groves(self) -> list[RandomForest]:
        """Split this forest into small, independently seeded subforests.

        MLlib processes a fit's nodes on a single thread, which is the bottleneck for deep trees.
        Subforests can be fitted concurrently. The full-size subforests of a smaller forest are a
        prefix of those of a larger one.
        """
        sizes = [
            min(_SUBFOREST_TREES, n) for n in range(self.trees, 0, -_SUBFOREST_TREES)
        ]
        return [
            replace(self, trees=size, seed=self.seed + i * _SUBFOREST_SEED_STEP)
            for i, size in enumerate(sizes)
        ]


Learner = BoostedTrees | RandomForest

LEARNER_TYPES: dict[str, type[Learner]] = {
    "boosted": BoostedTrees,
    "gbt": BoostedTrees,
    "xgb": BoostedTrees,
    "forest": RandomForest,
    "rf": RandomForest,
}


def resolve_learner_type(model_type: str) -> type[Learner]:
    """Return the learner class for a model type or alias, raising ValueError if it is unknown."""
    if model_type not in LEARNER_TYPES:
        raise ValueError(
            f"Unknown model type {model_type!r}; use {', '.join(LEARNER_TYPES)}."
        )
    return LEARNER_TYPES[model_type]


@dataclass(frozen=True)
class Classifier:
    """A fitted ensemble and its hyperparameters."""

    learner: Learner
    ensemble: Ensemble

    @property
    def width(self) -> int:
        """The number of input features."""
        return self.ensemble.numFeatures

    def score(self, df: DataFrame) -> DataFrame:
        """Score ``features``, adding 0/1 ``prediction`` and churn ``probability`` columns."""
        scored_df = self.ensemble.transform(
            df.withColumn("_vector", array_to_vector("features"))
        )
        return scored_df.withColumn(
            "probability", vector_to_array("_classes")[1]
        ).select(
            df["*"], predicts_churn().cast("int").alias("prediction"), "probability"
        )

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances."""
        return self.ensemble.featureImportances.toArray().tolist()

    def first_trees(self, count: int) -> Classifier:
        """Return the model truncated to its first ``count`` trees, avoiding a separate fit."""
        if not 0 < count <= self.learner.trees:
            raise ValueError(f"Cannot take {count} of {self.learner.trees} trees.")
        if count == self.learner.trees:
            return self
        return self.assemble(replace(self.learner, trees=count), [self.ensemble])

    @classmethod
    def assemble(cls, learner: Learner, ensembles: Sequence[Ensemble]) -> Classifier:
        """Merge fitted ensembles into one model, keeping the first ``learner.trees`` trees."""
        # PySpark does not expose the ensemble constructors, so call them on the JVM.
        jvm = SparkSession.active()._jvm
        jmodel = ensembles[0]._java_obj
        trees = [tree for model in ensembles for tree in model._java_obj.trees()][
            : learner.trees
        ]
        tree_type = getattr(jvm, trees[0].getClass().getName())
        args: list[Any] = [
            jmodel.uid(),
            learner.ensemble_type._new_java_array(trees, tree_type),
        ]
        if isinstance(learner, BoostedTrees):
            args.append(jmodel.treeWeights()[: learner.trees])
        jclass = getattr(jvm, jmodel.getClass().getName())
        merged = learner.ensemble_type(
            jclass(*args, jmodel.numFeatures(), jmodel.numClasses())
        )
        ensembles[0]._copyValues(
            merged, {ensembles[0].getParam(learner.size_param): learner.trees}
        )
        merged._transfer_params_to_java()
        return cls(learner, merged)


@dataclass(frozen=True)
class PackedClassifier(Classifier):
    """A forest classifier backed by flat arrays, which are much smaller than MLlib's nodes."""

    ensemble: PackedForest

    @property
    def width(self) -> int:
        return len(self.ensemble.thresholds)

    def score(self, df: DataFrame) -> DataFrame:
        scores = self.ensemble.probabilities(
            [(self.learner.trees, self.learner.max_depth)]
        )
        return df.withColumn("probability", scores[0]).select(
            df["*"], predicts_churn().cast("int").alias("prediction"), "probability"
        )

    def importances(self) -> list[float]:
        return self.ensemble.importances()

    @classmethod
    def assemble(
        cls, learner: Learner, ensembles: Sequence[PackedForest]
    ) -> Classifier:
        (forest,) = ensembles
        if len(forest.trees) < learner.trees:
            raise ValueError(
                f"Cannot take {learner.trees} of {len(forest.trees)} trees."
            )
        return cls(learner, replace(forest, trees=forest.trees[: learner.trees]))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, prepared once for MLlib and reused across fits."""

    rows: DataFrame

    @classmethod
    def of(cls, matrix: DataFrame, learner: Learner) -> TrainingSet:
        """Build a training set from a materialized training matrix.

        Requires ``features`` and ``churned``, and keeps ``weight`` and ``fold`` if present.

        MLlib's bootstrap and binning samples depend on row position. Rows are therefore partitioned
        and sorted by their content and IDs, and the partition count depends only on the row count.
        This keeps the model deterministic across reruns, task retries and clusters.
        """
        id_cols = [
            name for name in ("row_id", "synthetic_no") if name in matrix.columns
        ]
        optional_cols = [name for name in ("weight", "fold") if name in matrix.columns]
        df = matrix.select(*id_cols, "features", "churned", *optional_cols)
        num_rows, num_features = df.agg(F.count("*"), F.max(F.size("features"))).first()
        if not num_rows:
            raise ValueError("There are no usable rows to fit a model on.")
        if learner.max_rows and num_rows > learner.max_rows:
            sample_index = random_index(
                num_rows, learner.seed, "fit", *id_cols, "features"
            )
            df = df.filter(sample_index < learner.max_rows)
            num_rows = learner.max_rows
        num_partitions = max(
            min(math.ceil(num_rows / _SMALL_TASK_ROWS), _SMALL_TASKS),
            math.ceil(num_rows / _TARGET_TASK_ROWS),
        )
        row_key = F.xxhash64(*id_cols, "features")
        # The metadata lets MLlib skip the jobs that infer the vector size and number of classes.
        vector = array_to_vector("features").alias(
            "_vector", metadata={"ml_attr": {"num_attrs": num_features}}
        )
        label = (
            F.col("churned")
            .cast("double")
            .alias("churned", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
        )
        sorted_df = df.repartition(num_partitions, row_key).sortWithinPartitions(
            row_key, "churned"
        )
        return cls(materialize(sorted_df.select(vector, label, *optional_cols)))

    @property
    def width(self) -> int:
        return self.rows.schema["_vector"].metadata["ml_attr"]["num_attrs"]

    def without_fold(self, fold: int | None) -> TrainingSet:
        return (
            self
            if fold is None
            else TrainingSet(self.rows.filter(F.col("fold") != fold))
        )

    def boost_together(
        self, learners: Sequence[Learner], folds: Sequence[int | None]
    ) -> BoostedFits | None:
        """Train each learner once per held-out fold, sharing passes over the data.

        Returns None unless all learners are boosted trees with the same seed and are within the
        depth and feature count limits for joint training.
        """
        seed = learners[0].seed
        if not all(
            isinstance(cfg, BoostedTrees) and cfg.seed == seed for cfg in learners
        ):
            return None
        by_size = sorted(learners, key=lambda learner: learner.trees)
        max_trees = {(cfg.max_depth, cfg.learning_rate): cfg.trees for cfg in by_size}
        fits = [
            FitSpec(fold, n, *params)
            for params, n in max_trees.items()
            for fold in folds
        ]
        if by_size[0].trees < 1 or not can_train_jointly(fits, self.width):
            return None
        jobs = [
            partial(find_thresholds, self.without_fold(fold).rows, seed)
            for fold in folds
        ]
        thresholds = dict(
            zip(folds, run_fits_concurrently(self.rows.sparkSession, jobs))
        )
        return BoostedFits(self, thresholds, boost(self.rows, fits, thresholds))

    def fit_packed(self, learner: RandomForest) -> PackedClassifier:
        """Train each tree within a single task. Suited to deep forests with ``max_rows`` set."""
        forest = grow_forest(self.rows, learner.trees, learner.max_depth, learner.seed)
        return PackedClassifier(learner, forest)

    def fit(self, learner: Learner) -> Classifier:
        use_blocks = (
            isinstance(learner, BoostedTrees)
            and self.rows.count() >= _BLOCK_BOOSTING_ROWS
        )
        if use_blocks and (boosted := self.boost_together([learner], [None])):
            return boosted.classifier(learner)
        if isinstance(learner, RandomForest) and learner.trees > _SUBFOREST_TREES:
            fits = [partial(self._grow, subforest) for subforest in learner.groves()]
            return Classifier.assemble(
                learner, run_fits_concurrently(self.rows.sparkSession, fits)
            )
        return Classifier(learner, self._grow(learner))

    def _grow(self, learner: Learner) -> Ensemble:
        return self.estimator(learner).fit(self.rows)

    def estimator(self, learner: Learner) -> GBTClassifier | RandomForestClassifier:
        estimator = (
            learner.estimator()
            .setParams(
                featuresCol="_vector", labelCol="churned", predictionCol="_class"
            )
            .setProbabilityCol("_classes")
            .setRawPredictionCol("_margins")
        )
        if "weight" in self.rows.columns:
            estimator.setWeightCol("weight")
        return estimator


@dataclass(frozen=True)
class BoostedFits:
    """Jointly trained boosted models. A model with fewer trees is a prefix of a larger one."""

    training: TrainingSet
    thresholds: Mapping[int | None, Sequence[np.ndarray]]
    grown: Mapping[FitSpec, list[Tree]]

    def probabilities(
        self, learners: Sequence[BoostedTrees], fold: int | None
    ) -> Column:
        """Return one churn probability per learner, using models fitted with ``fold`` held out."""
        models = [self._model(learner, fold) for learner in learners]
        return boosted_probabilities(models, self.thresholds[fold])

    def classifier(self, learner: BoostedTrees, fold: int | None = None) -> Classifier:
        spark = self.training.rows.sparkSession
        estimator = self.training.estimator(learner)
        _, trees = self._model(learner, fold)
        return Classifier(
            learner, to_mllib(spark, estimator, trees, self.thresholds[fold])
        )

    def _model(
        self, learner: BoostedTrees, fold: int | None
    ) -> tuple[FitSpec, list[Tree]]:
        target = FitSpec(fold, learner.trees, learner.max_depth, learner.learning_rate)
        (largest,) = [
            spec for spec in self.grown if spec._replace(trees=target.trees) == target
        ]
        return target, self.grown[largest][: target.trees]


def fit(matrix: DataFrame, learner: Learner) -> Classifier:
    """Fit one classifier on a materialized training matrix."""
    return TrainingSet.of(matrix, learner).fit(learner)


def run_fits_concurrently(
    spark: SparkSession,
    fits: Iterable[Callable[[], Result]],
    at_once: int = DEFAULT_PARALLEL_FITS,
) -> list[Result]:
    """Run independent fits concurrently, as one fit leaves the cluster idle between tree levels."""
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap each callable separately: each thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn)) for fit_fn in fits
        ]
        return [future.result() for future in futures]


def fit_classifiers(matrix: DataFrame, learners: Iterable[Learner]) -> list[Classifier]:
    """Fit several classifiers concurrently on the same materialized training matrix."""
    return run_fits_concurrently(
        matrix.sparkSession, [partial(fit, matrix, cfg) for cfg in learners]
    )
