"""Save and load random forests, and expose their predictions as column expressions.

Imported and newly trained forests share one format, a node table. Trees are traversed on Arrow batches
on the executors, which is several times faster than MLlib's row-by-row `transform`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from trackloom.functions.features import as_doubles
from trackloom.models import tree_walk
from trackloom.models.inputs import GENRE_INPUTS
from trackloom.models.tree_walk import Trees, to_arrow_column
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.sources.editions import SnapshotStore
from trackloom.sources.tables import read_table

# Serialize the traversal code with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_walk)

# Every worker holds the whole forest in memory, at about 110 bytes per node.
MAX_NODES = 2_000_000


def _lookup_indices(
    values: pa.ChunkedArray, value_set: pa.Array, error_message: str
) -> np.ndarray:
    indices = pc.index_in(values, value_set=value_set)
    if indices.null_count:
        raise ValueError(f"{error_message}: {values.filter(indices.is_null())[0]}")
    return indices.to_numpy().astype(np.intp)


def _collect_trees(nodes: DataFrame, inputs: Sequence[str]) -> Trees:
    """Collect a node table to the driver and validate its size and structure."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if not 0 < table.num_rows <= MAX_NODES:
        raise ValueError(f"a forest must have between 1 and {MAX_NODES:,} nodes")

    node_ids = table["node_id"].combine_chunks()
    is_leaf = table["is_leaf"].to_numpy()
    split_features = pc.if_else(table["is_leaf"], inputs[0], table["feature"])
    children = [
        _lookup_indices(table[side], node_ids, "a child is missing")
        for side in ("left_id", "right_id")
    ]
    children = np.column_stack(children)
    roots = np.flatnonzero(table["is_root"].to_numpy())

    depth, level = 0, roots
    while not is_leaf[level].all():
        depth = depth + 1
        level = np.unique(children[level[~is_leaf[level]]])
        if depth > table.num_rows:
            raise ValueError("the nodes form a cycle")

    return Trees(
        roots=roots,
        tested_input=_lookup_indices(
            split_features, pa.array(inputs), "a node tests an unknown input"
        ),
        threshold=table["threshold"].to_numpy(),
        children=children,
        shares=pc.list_flatten(table["class_shares"])
        .to_numpy()
        .reshape(table.num_rows, -1),
        depth=depth,
    )


class Forest:
    """A random forest loaded for scoring. Its expressions read the feature columns named in `inputs`.

    Predictions are undefined for rows with a null feature, so filter or mask those rows.
    """

    def __init__(self, nodes: DataFrame, inputs: Sequence[str] = GENRE_INPUTS):
        trees = _collect_trees(nodes, inputs)
        self.inputs = tuple(inputs)
        self.tree_count = len(trees.roots)
        self._arrays = nodes.sparkSession.sparkContext.broadcast(tuple(trees))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the model that `save_model` wrote to `path`."""
        folder, manifest = SnapshotStore(spark, path).current()
        return cls(_read_nodes(spark, folder), manifest["inputs"])

    def code(self) -> Column:
        """Return the class with the most votes, breaking ties by the lowest code."""
        return self._column(Trees.codes, "int")

    def codes_with_each_replaced(self, fills: Sequence[float]) -> Column:
        """Return an array of predicted codes, replacing each of `inputs` in turn with its value in `fills`."""
        return self._column(
            partial(Trees.codes_with_each_replaced, fills=fills), "array<int>"
        )

    def votes(self) -> Column:
        """Return an array of per-class leaf probabilities, summed over all trees."""
        return self._column(Trees.votes, "array<double>")

    def explained_code(self) -> Column:
        """Return an array of the predicted `code` followed by each feature's contribution to it, in `inputs` order."""
        return self._column(Trees.explained_codes, "array<double>")

    def _column(
        self, predict_fn: Callable[[Trees, np.ndarray], np.ndarray], data_type: str
    ) -> Column:
        broadcast_arrays = self._arrays

        @arrow_udf(data_type)
        def walk_forest(inputs: pa.Array) -> pa.Array:
            trees = Trees(*broadcast_arrays.value)
            return to_arrow_column(
                [predict_fn(trees, chunk) for chunk in trees.chunks(inputs)]
            )

        # The UDF is deterministic, but marking it otherwise stops Spark from duplicating it during filter pushdown.
        return walk_forest.asNondeterministic()(as_doubles(self.inputs))


def load_pretrained_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the pre-trained genre forest that ships with the input tables."""
    return Forest(read_table(spark, data_dir, "forest_nodes"))


def _read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["forest_nodes"]).parquet(folder)


def save_model(
    nodes: DataFrame,
    path: str,
    inputs: Sequence[str] = GENRE_INPUTS,
    settings: Mapping[str, Any] | None = None,
) -> Forest:
    """Save a node table and its feature names as the current model in `path`, and return the saved forest.

    The snapshot is committed only after the written nodes pass validation. If validation fails or the
    save is interrupted, the previous model stays current.
    """
    store = SnapshotStore(nodes.sparkSession, path)
    staging_path = store.draft()
    nodes.write.parquet(staging_path)
    forest = Forest(_read_nodes(nodes.sparkSession, staging_path), inputs)
    store.commit(
        staging_path, {"inputs": list(inputs), "settings": dict(settings or {})}
    )
    return forest


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a committed model."""
    return SnapshotStore(spark, path).exists()


def read_model_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the `inputs` and training `settings` of a saved model."""
    return SnapshotStore(spark, path).current().manifest


def read_model_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table of a saved model."""
    return _read_nodes(spark, SnapshotStore(spark, path).current().folder)
