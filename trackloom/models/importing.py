"""Import externally trained forests into the storage format used for scoring."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.functions.genres import top_voted_code
from trackloom.models.forest import Forest, has_model, read_model_nodes, save_model
from trackloom.models.node_tables import (
    sklearn_forest_to_nodes,
    spark_model_to_nodes,
    with_decision_paths,
)
from trackloom.sources.tables import read_table
from trackloom.workspace import Workspace


def current_forest(workspace: Workspace, data_dir: str) -> Forest:
    """Load the workspace's model, or import the pre-trained forest from `data_dir` if there is none yet."""
    if has_model(workspace.spark, workspace.model_path):
        return Forest.load(workspace.spark, workspace.model_path)
    return save_model(
        read_table(workspace.spark, data_dir, "forest_nodes"), workspace.model_path
    )


def import_sklearn_forest(
    spark: SparkSession, estimator, path: str, inputs: Sequence[str] | None = None
) -> Forest:
    """Import a fitted scikit-learn forest. `inputs` is required unless it was fitted with feature names."""
    inputs = list(inputs or estimator.feature_names_in_)
    return save_model(sklearn_forest_to_nodes(spark, estimator, inputs), path, inputs)


def import_spark_model(spark: SparkSession, pipeline_path: str, path: str) -> Forest:
    """Import a saved MLlib `PipelineModel` consisting of a `VectorAssembler` and a random forest classifier."""
    match PipelineModel.load(pipeline_path).stages:
        case [
            VectorAssembler() as assembler,
            RandomForestClassificationModel() as model,
        ]:
            inputs = assembler.getInputCols()
            return save_model(spark_model_to_nodes(spark, model, inputs), path, inputs)
        case stages:
            raise ValueError(
                f"expected a VectorAssembler and a random forest classifier, not {stages}"
            )


def list_leaves(nodes: DataFrame) -> DataFrame:
    """List every leaf with its L/R decision path (`route`), its parent's split and its most likely genre code."""
    return (
        with_decision_paths(nodes)
        .filter("is_leaf")
        .select(
            "tree_id",
            "route",
            "last_feature",
            "last_threshold",
            top_voted_code("class_shares").alias("genre_code"),
            expr("array_max(class_shares) AS top_share"),
        )
    )


def import_forest_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the pre-trained forest as a model, and list the saved leaves to show that the import is complete."""
    path = Workspace.at(spark, out_dir).model_path
    save_model(read_table(spark, data_dir, "forest_nodes"), path)
    return list_leaves(read_model_nodes(spark, path))
