"""Customer-churn features, training and scoring on Apache Spark."""

from staycast.functions.timeframe import Lookback
from staycast.learning.learners import BoostedTrees, RandomForest
from staycast.learning.model import ChurnModel, ModelNotFoundError
from staycast.learning.training import (
    TrainingOptions,
    TrainingRun,
    train,
    train_untuned,
)
from staycast.operators.feature_schema import FeatureSchema
from staycast.operators.features import build_features

__all__ = [
    "BoostedTrees",
    "ChurnModel",
    "FeatureSchema",
    "Lookback",
    "ModelNotFoundError",
    "RandomForest",
    "TrainingOptions",
    "TrainingRun",
    "build_features",
    "train",
    "train_untuned",
]
