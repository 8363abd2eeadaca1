"""Train random forests with MLlib and convert them to node tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.functions.features import as_doubles
from trackloom.functions.genres import GENRES
from trackloom.models.inputs import GENRE_INPUTS
from trackloom.models.node_tables import spark_model_to_nodes
from trackloom.session import run_concurrently

# Each training task shuffles one histogram per active node, regardless of its row count. In a deep forest this
# overhead dominates small tasks, so past MAX_SMALL_TASKS, increase the task size before adding more tasks.
MIN_ROWS_PER_TASK = 4_000
MAX_SMALL_TASKS = 48
PREFERRED_ROWS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 2_000_000
# At this task count, tasks grow to MAX_ROWS_PER_TASK before more are added.
PREFERRED_TASKS = 256

# Training caches each row with a sample count and a node ID per tree, about 800 bytes per row for 50 trees.
MAX_ROWS_FITTED_TOGETHER = 8_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 20
    max_depth: int = 8
    min_leaf_rows: int = 3
    seed: int = 42

    def as_params(self) -> dict[str, int]:
        """Return the settings as MLlib estimator parameters."""
        return {
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
            # Caching node IDs avoids traversing from the root at every level. It does not affect the model.
            "cacheNodeIds": True,
        }


def _task_count(rows: int) -> int:
    small_tasks = min(MAX_SMALL_TASKS, rows // MIN_ROWS_PER_TASK)
    return max(
        1,
        small_tasks,
        min(PREFERRED_TASKS, rows // PREFERRED_ROWS_PER_TASK),
        rows // MAX_ROWS_PER_TASK,
    )


def _prepare_training_set(
    samples: DataFrame, inputs: Sequence[str], label: Column
) -> DataFrame:
    """Build a training set partitioned and sorted by `sample_id`, with a partition count based only on row count.

    MLlib bootstraps per partition, so the model would otherwise depend on the storage layout and the cluster.
    """
    rows = samples.count()
    if rows == 0:
        raise ValueError("there are no usable rows to train on")
    partitioned = samples.repartition(
        _task_count(rows), "sample_id"
    ).sortWithinPartitions("sample_id")
    return partitioned.select(
        array_to_vector(as_doubles(inputs)).alias("features"), label
    )


def fit_genre_forest(
    samples: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a random forest genre classifier on the output of `filter_valid_samples` and return its node table."""
    # Declare the class count so every node has a probability for each genre, even those absent from the samples.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(GENRES)}}
    label = expr("double(genre_code)").alias("label", metadata=label_metadata)
    model = RandomForestClassifier(**settings.as_params()).fit(
        _prepare_training_set(samples, GENRE_INPUTS, label)
    )
    return spark_model_to_nodes(samples.sparkSession, model, GENRE_INPUTS)


def fit_regression_forest(
    samples: DataFrame,
    inputs: Sequence[str],
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest regressor and return its node table. Each node's `class_shares` holds only its prediction."""
    label = expr(f"double({target}) AS label")
    model = RandomForestRegressor(**settings.as_params()).fit(
        _prepare_training_set(samples, inputs, label)
    )
    return spark_model_to_nodes(samples.sparkSession, model, inputs)


def run_fits(
    spark: SparkSession, rows: int, fits: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run fits of up to `rows` rows each in concurrent batches sized to limit cache usage, and return the results."""
    batches = batched(fits, max(1, MAX_ROWS_FITTED_TOGETHER // rows))
    return [result for batch in batches for result in run_concurrently(spark, *batch)]
