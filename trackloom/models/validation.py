"""Cross-validate and tune the genre forest on held-out tracks."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from trackloom.functions.genres import GENRES, top_voted_code
from trackloom.models.forest import Forest, save_model
from trackloom.models.inputs import filter_valid_samples
from trackloom.models.training import ForestSettings, fit_genre_forest, run_fits
from trackloom.operators.running_totals import with_running_totals
from trackloom.operators.skew import skew_join
from trackloom.sources.scratch import materialize_and_measure
from trackloom.sources.tables import read_table
from trackloom.workspace import Workspace

log = logging.getLogger(__name__)

FOREST_SIZES = ((20, 5), (20, 10), (50, 5), (50, 10))

# Tracks with more than this fraction of all samples are assigned to folds first.
HEAVY_TRACK_SHARE = 0.01


def with_folds(samples: DataFrame, folds: int = 5) -> DataFrame:
    """Add a zero-based `fold` column, keeping each track's samples in one fold to prevent data leakage.

    Tracks are sorted by hash, with heavily represented tracks first, and split evenly by cumulative sample count.
    Unlike plain hash bucketing, this keeps the folds balanced when one track has many of the samples.
    """
    total = samples.count()
    keyed = samples.selectExpr(
        "*", "if(id IS NULL, xxhash64(sample_id), xxhash64(id)) AS track"
    )
    tracks = keyed.groupBy("track").count()
    tracks = tracks.selectExpr(
        "*", f"if(count > {int(total * HEAVY_TRACK_SHARE)}, -count, 0) AS lightness"
    )
    cumulative_counts = with_running_totals(
        tracks, [], ["lightness", "track"], so_far="count"
    )
    track_folds = cumulative_counts.selectExpr(
        "track", f"int((so_far - count / 2) * {folds} / {total}) AS fold"
    )
    return skew_join(keyed, track_folds, ["track"]).drop("track")


def split_holdout(samples: DataFrame) -> tuple[DataFrame, int]:
    """Flag one of five folds as `held_out` and return the materialized samples and the training row count."""
    split_samples = with_folds(samples, folds=5).selectExpr(
        "* EXCEPT (fold)", "fold = 4 AS held_out"
    )
    return materialize_and_measure(split_samples, "count_if(NOT held_out)")


def cross_validate(
    samples: DataFrame, folds: int = 5, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return an out-of-fold prediction for every sample.

    If all samples belong to one track, there is no training data. In that case, log a warning, treat all ten
    genres as equally likely and predict the lowest code.
    """
    split_samples, nonempty_folds = materialize_and_measure(
        with_folds(samples, folds), "collect_set(fold)"
    )
    base_cols = ["sample_id", "genre_code", "fold"]
    if len(nonempty_folds) < 2:
        log.warning(
            "no forest can be fitted, as the samples fill only %d fold; all genres tie",
            len(nonempty_folds),
        )
        return split_samples.selectExpr(
            *base_cols, "0 AS predicted_code", f"1 / {len(GENRES)} AS probability"
        )

    def predict(fold: int) -> DataFrame:
        forest = Forest(
            fit_genre_forest(split_samples.filter(f"fold != {fold}"), settings)
        )
        scored = split_samples.filter(f"fold = {fold}").select(
            *base_cols, forest.votes().alias("votes")
        )
        probability = expr(f"array_max(votes) / {forest.tree_count} AS probability")
        return scored.select(
            *base_cols, top_voted_code("votes").alias("predicted_code"), probability
        )

    predictions = run_fits(
        samples.sparkSession,
        split_samples.count(),
        [partial(predict, fold) for fold in nonempty_folds],
    )
    return reduce(DataFrame.unionByName, predictions)


def tune(
    samples: DataFrame, model_path: str, sizes: Sequence[tuple[int, int]] = FOREST_SIZES
) -> DataFrame:
    """Grid search the (trees, max_depth) pairs in `sizes` on a 20% holdout set and save the best model to `model_path`.

    One forest is trained per size, and ties in accuracy go to the smaller forest. If the training set is empty,
    every size gets zero correct predictions, no model is saved and a warning is logged.
    """
    spark = samples.sparkSession
    split_samples, training_count = split_holdout(samples)

    def fit(size: tuple[int, int]) -> tuple[DataFrame, Forest]:
        nodes = fit_genre_forest(
            split_samples.filter("NOT held_out"), ForestSettings(*size)
        )
        return nodes, Forest(nodes)

    models = (
        run_fits(spark, training_count, [partial(fit, size) for size in sizes])
        if training_count
        else []
    )
    hit_cols = {
        f"hit_{index}": forest.code() == col("genre_code")
        for index, (_, forest) in enumerate(models)
    }
    evaluated = split_samples.filter("held_out").select(
        "*", *[hit.alias(name) for name, hit in hit_cols.items()]
    )
    holdout_count, *hit_counts = evaluated.agg(
        count("*"), *map(count_if, hit_cols)
    ).first()
    correct_by_size = dict(zip_longest(sizes, hit_counts, fillvalue=0))
    valid_count = training_count + holdout_count
    best_size = min(sizes, key=lambda size: (-correct_by_size[size], size))
    if models:
        save_model(
            models[sizes.index(best_size)][0],
            model_path,
            settings=asdict(ForestSettings(*best_size)),
        )
    else:
        log.warning(
            "there are no usable rows to train on, so the model in %s stays as it is",
            model_path,
        )

    trials = ", ".join(
        f"({trees}, {depth}, {correct_by_size[trees, depth]}L)"
        for trees, depth in sizes
    )
    return spark.sql(
        f"VALUES {trials} AS trials(trees, max_depth, correct)"
    ).selectExpr(
        "trees",
        "max_depth",
        f"{valid_count}L AS usable_rows",
        f"{holdout_count}L AS held_out_rows",
        "correct",
        f"try_divide(correct, {holdout_count}) AS accuracy",
        f"(trees, max_depth) = {best_size} AS chosen",
    )


def cross_validate_genre_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return an out-of-fold prediction for every valid labelled sample."""
    return cross_validate(
        filter_valid_samples(read_table(spark, data_dir, "labeled_tracks"))
    )


def tune_genre_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare forest sizes on held-out labelled tracks and save the best model for scoring."""
    samples = filter_valid_samples(read_table(spark, data_dir, "labeled_tracks"))
    return tune(samples, Workspace.at(spark, out_dir).model_path)
