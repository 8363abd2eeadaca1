"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from trackloom.sources.filesystem import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_table_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_step_folders: ContextVar[list[OwnFolder]] = ContextVar("step_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that lasts until the application exits, and return its path."""
    return OwnFolder.temporary(
        spark, get_shared_folder(spark), f"trackloom-{purpose}"
    ).path


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = OwnFolder.temporary(spark, get_shared_folder(spark), "trackloom-table")
    _step_folders.get([]).append(folder)
    df.write.partitionBy(*partition_by).parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _table_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. The tables must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def freeing_its_steps[**Arguments](
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to delete the intermediate tables materialized on its thread when it returns or raises.

    The result must either come directly from `materialize`, in which case it is retained, or not depend on them.
    """

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        created_folders = []
        outer_scope_folders = _step_folders.get([])
        token = _step_folders.set(created_folders)
        try:
            result = operator(*args, **kwargs)
            if (result_folder := _table_folders.get(result)) in created_folders:
                created_folders.remove(result_folder)
                outer_scope_folders.append(result_folder)
            return result
        finally:
            _step_folders.reset(token)
            for folder in created_folders:
                folder.remove()

    return wrapper


def materialize_and_measure(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of a SQL aggregate computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"{agg_expr} AS measure"))
    )
    return materialized_df, observation.get["measure"]
