"""Convert boosted trees to an MLlib model through MLlib's persistence format."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.learning.boosting import Node, Tree, tree_weight
from staycast.sources.workspace import ScratchFolder

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


def to_mllib(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Build a ``GBTClassificationModel`` from ``trees``, using the params of ``estimator``."""
    estimator_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(
        class_name: str, params: dict[str, Any], **extra_fields: int
    ) -> str:
        identity_fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uuid.uuid4().hex,
            "timestamp": 0,
        }
        config_fields = {
            "sparkVersion": spark_version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(identity_fields | config_fields | extra_fields)

    def create_writer(rows: list[tuple], schema_ddl: str):
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        table = pa.table(list(map(list, zip(*rows))), schema=schema)
        return spark.createDataFrame(table).coalesce(1).write

    spark_version = spark.version
    dimensions = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", estimator_params, **dimensions
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (i, tree_metadata, tree_weight(estimator_params["stepSize"], i))
        for i in range(len(trees))
    ]
    node_rows = [
        (tree_id, _to_mllib_node(node_id, node, thresholds))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    with ScratchFolder(spark, "boosted") as scratch:
        create_writer([(model_metadata,)], "value string").text(
            f"{scratch.folder}/metadata"
        )
        create_writer(tree_rows, _TREE_METADATA_SCHEMA).parquet(
            f"{scratch.folder}/treesMetadata"
        )
        create_writer(node_rows, _NODE_SCHEMA).parquet(f"{scratch.folder}/data")
        return GBTClassificationModel.load(scratch.folder)


def _to_mllib_node(node_id: int, node: Node, thresholds: Sequence[np.ndarray]) -> tuple:
    """Convert a node to MLlib's ``nodeData`` struct.

    Impurity is set to 0 because scores and feature importances need only node values and gains.
    """
    moments = [node.weight * node.value**power for power in range(3)]
    common_fields = (node_id, node.value, 0.0, moments, round(node.weight))
    if node.left < 0:
        return (*common_fields, -1.0, -1, -1, (-1, [], -1))
    split = (node.feature, [float(thresholds[node.feature][node.cut])], -1)
    return (*common_fields, node.gain / node.weight, node.left, node.left + 1, split)
