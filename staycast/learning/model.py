"""A trained churn model, consisting of a classifier and its feature schema."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from staycast.learning.forests import PackedForest
from staycast.learning.learners import (
    Classifier,
    PackedClassifier,
    resolve_learner_type,
)
from staycast.operators.feature_schema import FeatureSchema
from staycast.operators.features import build_features, validate_for_scoring
from staycast.sources import files
from staycast.sources.versions import VersionedFolder


class ModelNotFoundError(RuntimeError):
    """Raised when no complete trained model exists at a location."""


@dataclass(frozen=True)
class ChurnModel:
    """The feature schema and classifier needed for scoring. ``version`` is set once saved."""

    schema: FeatureSchema
    classifier: Classifier
    version: int | None = None

    @property
    def model_type(self) -> str:
        return self.classifier.learner.model_type

    @property
    def parameters(self) -> dict[str, float]:
        return asdict(self.classifier.learner)

    def as_of(self, as_of_date: date) -> ChurnModel:
        """Return a copy with the ticket lookback anchored at ``as_of_date``, not the training date.

        Use this when scoring newer data; otherwise the lookback window widens as the model ages.
        """
        lookback = replace(self.schema.lookback, as_of=as_of_date)
        return replace(self, schema=replace(self.schema, lookback=lookback))

    def score(self, customers: DataFrame, tickets: DataFrame) -> DataFrame:
        """Return valid customers with their features, ``prediction`` and ``probability``."""
        valid_df = validate_for_scoring(customers).usable.drop(
            "prediction", "probability"
        )
        return self.classifier.score(build_features(valid_df, tickets, self.schema))

    def save(self, spark: SparkSession, location: str) -> ChurnModel:
        """Save the model as the next version at ``location`` and return a copy with that version.

        Subsequent loads default to this version. Older versions are retained for jobs that still
        use them and for rollback.
        """
        with VersionedFolder(spark, location).commit() as version:
            self.write_to(spark, version.path)
        return replace(self, version=version.number)

    def write_to(self, spark: SparkSession, path: str) -> None:
        """Write the model artifacts to the directory of the version being committed."""
        self.classifier.ensemble.save(f"{path}/ensemble")
        self.schema.save(spark, path)
        metadata = {"model_type": self.model_type, "parameters": self.parameters}
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> ChurnModel:
        """Load the given version (the latest by default) using only its saved artifacts."""
        versions = VersionedFolder(spark, location)
        saved = versions.latest() if version is None else versions.find(version)
        if saved is None:
            description = (
                "trained model" if version is None else f"model version {version}"
            )
            raise ModelNotFoundError(
                f"There is no {description} at {location}; train one first."
            )
        try:
            metadata = files.read_json(spark, f"{saved.path}/model.json")
            learner = resolve_learner_type(metadata["model_type"])(
                **metadata["parameters"]
            )
            schema = FeatureSchema.load(spark, saved.path)
            path = f"{saved.path}/ensemble"
            if PackedForest.is_saved_in(spark, path):
                classifier = PackedClassifier.assemble(
                    learner, [PackedForest.load(spark, path)]
                )
            else:
                classifier = Classifier(learner, learner.ensemble_type.load(path))
        except (
            Py4JJavaError,
            PySparkException,
            KeyError,
            TypeError,
            ValueError,
        ) as error:
            raise ModelNotFoundError(
                f"The model saved at {saved.path} is incomplete or unreadable."
            ) from error
        if classifier.width != len(schema.features):
            raise ModelNotFoundError(
                f"The model at {saved.path} does not fit its feature list."
            )
        return cls(schema, classifier, saved.number)


def list_model_versions(
    spark: SparkSession, location: str
) -> dict[int, dict[str, Any]]:
    """Return the ``model_type`` and ``parameters`` of each saved version, newest first."""
    return {
        version.number: files.read_json(spark, f"{version.path}/model.json")
        for version in VersionedFolder(spark, location).newest_first()
    }
