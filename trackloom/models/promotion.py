"""Promote a newly trained genre forest only if it outperforms the current model."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackloom.models.forest import Forest, read_model_nodes, save_model
from trackloom.models.importing import current_forest
from trackloom.models.inputs import filter_valid_samples, with_popularity
from trackloom.models.training import ForestSettings, fit_genre_forest
from trackloom.models.validation import split_holdout
from trackloom.session import run_concurrently
from trackloom.sources.scratch import materialize_and_measure
from trackloom.sources.tables import read_table
from trackloom.workspace import Workspace

log = logging.getLogger(__name__)


def promote_if_better(
    workspace: Workspace,
    samples: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a candidate and promote it if it is more accurate than the workspace's model on a 20% holdout set.

    Both models are evaluated with the constant popularity used for scoring. The candidate is always saved to a
    separate path, so a rejection, a tie or an interruption at any point leaves scoring unchanged.

    Returns one row per sample with both predictions, a `promoted` flag, and the `live_code` predicted by the model
    reloaded from storage afterwards. If the training set is empty, no candidate is trained and its codes are null.
    """
    spark = workspace.spark
    candidate_path = workspace.path("model_candidates")
    current_model, (split_samples, training_count) = run_concurrently(
        spark,
        lambda: Forest.load(spark, workspace.model_path),
        lambda: split_holdout(samples),
    )
    candidate_code = lit(None).cast("int")
    if training_count:
        nodes = fit_genre_forest(split_samples.filter("NOT held_out"), settings)
        candidate_code = save_model(
            nodes, candidate_path, settings=asdict(settings)
        ).code()

    predictions, correct_delta = materialize_and_measure(
        with_popularity(split_samples).withColumns(
            {"current_code": current_model.code(), "candidate_code": candidate_code}
        ),
        "count_if(held_out AND candidate_code = genre_code) - count_if(held_out AND current_code = genre_code)",
    )
    promoted = bool(training_count) and correct_delta > 0
    log.info(
        "the candidate leads by %s held-out labels and is %s",
        correct_delta,
        "promoted" if promoted else "refused",
    )
    if promoted:
        save_model(
            read_model_nodes(spark, candidate_path),
            workspace.model_path,
            settings=asdict(settings),
        )
    return predictions.select(
        "sample_id",
        "genre_code",
        "held_out",
        "current_code",
        "candidate_code",
        lit(promoted).alias("promoted"),
        Forest.load(spark, workspace.model_path).code().alias("live_code"),
    )


def promote_genre_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a new forest, evaluate it against the current model, and promote it only if it is more accurate."""
    workspace = Workspace.at(spark, out_dir)
    current_forest(workspace, data_dir)
    return promote_if_better(
        workspace, filter_valid_samples(read_table(spark, data_dir, "labeled_tracks"))
    )
