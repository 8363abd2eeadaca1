"""Convert fitted models to node tables, the storage format for all forests, and trace their decision paths."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackloom.functions.genres import GENRES
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.sources.scratch import create_scratch_folder

NODE_SCHEMA = TABLE_SCHEMAS["forest_nodes"]

# A node id packs the node's index within its tree into this many low bits, and the tree id into the high bits.
_NODE_BITS = 32


def spark_model_to_nodes(
    spark: SparkSession,
    model: RandomForestClassificationModel | RandomForestRegressionModel,
    inputs: Sequence[str],
) -> DataFrame:
    """Convert an MLlib forest over continuous `inputs` to a node table.

    For regression models, `class_shares` contains only the node's prediction.
    """
    if isinstance(model, RandomForestRegressionModel):
        class_shares_expr = "array(prediction)"
    else:
        # A tree with an empty bootstrap sample has no rows, so fall back to a uniform class distribution.
        share_expr = (
            "try_divide(rows, aggregate(impurityStats, 0D, (total, n) -> total + n))"
        )
        class_shares_expr = f"transform(impurityStats, rows -> coalesce({share_expr}, 1 / size(impurityStats)))"
    threshold_expr = """
        CASE
            WHEN leftChild < 0 THEN 0
            WHEN split.numCategories < 0 THEN split.leftCategoriesOrThreshold[0]
            ELSE raise_error('a forest with categorical splits cannot be stored as a node table')
        END AS threshold"""
    # PySpark exposes the tree nodes only through the saved model files.
    path = f"{create_scratch_folder(spark, 'fitted')}/forest"
    model.save(path)
    return (
        spark.read.parquet(f"{path}/data")
        .selectExpr(
            "bigint(treeID) AS tree_id",
            f"shiftleft(bigint(treeID), {_NODE_BITS}) AS first_id",
            "nodeData.*",
        )
        .withColumn("inputs", lit(list(inputs)))
        .selectExpr(
            "first_id + id AS node_id",
            "tree_id",
            "id = 0 AS is_root",
            "leftChild < 0 AS is_leaf",
            "coalesce(get(inputs, split.featureIndex), '') AS feature",
            threshold_expr,
            "first_id + if(leftChild < 0, id, leftChild) AS left_id",
            "first_id + if(rightChild < 0, id, rightChild) AS right_id",
            f"{class_shares_expr} AS class_shares",
        )
    )


def _thresholds_for_doubles(thresholds: np.ndarray) -> np.ndarray:
    """For each threshold, return the largest double that does not exceed it when rounded to float32."""
    rounded = thresholds.astype(np.float32)
    rounded_down = np.where(
        rounded > thresholds, np.nextafter(rounded, np.float32("-inf")), rounded
    )
    midpoints = (
        rounded_down.astype(float) + np.nextafter(rounded_down, np.float32("inf"))
    ) / 2
    return np.where(
        midpoints.astype(np.float32) == rounded_down,
        midpoints,
        np.nextafter(midpoints, -np.inf),
    )


def sklearn_forest_to_nodes(
    spark: SparkSession, estimator, inputs: Sequence[str]
) -> DataFrame:
    """Convert a fitted scikit-learn `RandomForestClassifier` whose classes are genre codes to a node table.

    scikit-learn casts features to float32 before evaluating splits. The thresholds are adjusted so
    that float64 features follow the same decision paths.
    """
    tree_tables = []
    for tree_id, tree in enumerate(
        tree_estimator.tree_ for tree_estimator in estimator.estimators_
    ):
        local_ids = np.arange(tree.node_count)
        is_leaf = tree.children_left < 0
        id_offset = tree_id << _NODE_BITS
        weights = np.zeros((tree.node_count, len(GENRES)))
        weights[:, np.asarray(estimator.classes_, int)] = tree.value[:, 0]
        columns = {
            "node_id": id_offset + local_ids,
            "tree_id": np.full(tree.node_count, tree_id),
            "is_root": local_ids == 0,
            "is_leaf": is_leaf,
            "feature": np.where(
                is_leaf, "", np.take(inputs, tree.feature, mode="clip")
            ),
            "threshold": np.where(
                is_leaf, 0.0, _thresholds_for_doubles(tree.threshold)
            ),
            "left_id": id_offset + np.where(is_leaf, local_ids, tree.children_left),
            "right_id": id_offset + np.where(is_leaf, local_ids, tree.children_right),
            "class_shares": list(weights / weights.sum(axis=1, keepdims=True)),
        }
        tree_tables.append(pa.table(columns))
    return spark.createDataFrame(pa.concat_tables(tree_tables), NODE_SCHEMA)


def with_decision_paths(nodes: DataFrame) -> DataFrame:
    """Add each node's L/R path from the root (`route`) and its parent's split (`last_feature`, `last_threshold`).

    Each task loads one whole tree at a time, so `nodes` should be within the size limit of `Forest`.
    """

    def trace_paths(tree: pa.Table) -> pa.Table:
        columns = tree.select(
            ["node_id", "is_root", "is_leaf", "left_id", "right_id"]
        ).to_pydict()
        idx_by_id = {node_id: idx for idx, node_id in enumerate(columns["node_id"])}
        paths = [None] * len(tree)
        parents = [None] * len(tree)
        stack = [(columns["is_root"].index(True), "", None)]
        while stack:
            idx, path, parent = stack.pop()
            paths[idx], parents[idx] = path, parent
            if not columns["is_leaf"][idx]:
                stack.append((idx_by_id[columns["left_id"][idx]], path + "L", idx))
                stack.append((idx_by_id[columns["right_id"][idx]], path + "R", idx))
        parent_splits = tree.select(["feature", "threshold"]).take(
            pa.array(parents, pa.int64())
        )
        return (
            tree.append_column("route", pa.array(paths))
            .append_column("last_feature", parent_splits["feature"])
            .append_column("last_threshold", parent_splits["threshold"])
        )

    schema = f"{nodes.schema.toDDL()}, route string, last_feature string, last_threshold double"
    return nodes.groupBy("tree_id").applyInArrow(trace_paths, schema)
