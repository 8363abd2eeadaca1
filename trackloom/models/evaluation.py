"""Evaluate a random forest genre classifier on labelled tracks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, try_divide, zeroifnull

from trackloom.functions.features import unpivot_features
from trackloom.functions.genres import GENRES, genre_name, top_voted_code
from trackloom.models.forest import Forest, load_pretrained_forest
from trackloom.models.inputs import MEAN_POPULARITY, filter_valid_samples
from trackloom.operators.running_totals import with_running_totals
from trackloom.operators.skew import repartition_small_scan
from trackloom.sources.tables import read_table

_EXPLODE_GENRE_CODES = f"explode(sequence(0, {len(GENRES) - 1}))"
_EXPLODE_SETTINGS = "explode(array('own', 'constant')) AS setting"


def confusion_matrix(samples: DataFrame, forest: Forest) -> DataFrame:
    """Count the `samples` for each pair of true and predicted genre, with their share of the true genre's total."""
    counts = (
        samples.select("genre_code", forest.code().alias("code"))
        .groupBy("genre_code", "code")
        .count()
    )
    cells = samples.sparkSession.sql(
        f"SELECT {_EXPLODE_GENRE_CODES} AS genre_code"
    ).selectExpr("*", f"{_EXPLODE_GENRE_CODES} AS code")
    row_total = F.sum("count").over(Window.partitionBy("genre_code"))
    return cells.join(counts, ["genre_code", "code"], "left").select(
        genre_name("genre_code").alias("true_genre"),
        genre_name("code").alias("predicted_genre"),
        zeroifnull("count").alias("samples"),
        try_divide(zeroifnull("count"), row_total).alias("row_share"),
    )


def class_metrics(samples: DataFrame, forest: Forest) -> DataFrame:
    """Compute precision, recall and ROC AUC per genre, with both actual and constant popularity.

    AUC is computed from a vote histogram to avoid a pairwise join. A positive sample outranks every negative
    with fewer votes for that genre, and ties count as half.
    """
    histogram = (
        repartition_small_scan(samples)
        .selectExpr("*", _EXPLODE_SETTINGS)
        .withColumn(
            "popularity", expr(f"if(setting = 'own', popularity, {MEAN_POPULARITY})")
        )
        .select("setting", "genre_code", forest.votes().alias("votes"))
        .withColumn("winner", top_voted_code("votes"))
        .selectExpr(
            "setting", "genre_code", "winner", "posexplode(votes) AS (code, vote)"
        )
        .groupBy("setting", "code", "vote")
        .agg(
            expr("count_if(genre_code = code) AS samples"),
            expr("count_if(genre_code != code) AS others"),
            expr("count_if(winner = code) AS predicted"),
            expr("count_if(winner = code AND genre_code = code) AS correct"),
        )
    )
    u_statistic = "sum(samples * (others_so_far - others / 2))"
    metrics = (
        with_running_totals(
            histogram, ["setting", "code"], ["vote"], others_so_far="others"
        )
        .groupBy("setting", "code")
        .agg(
            *[
                expr(f"sum({name}) AS {name}")
                for name in ("samples", "predicted", "correct")
            ],
            expr(
                f"try_divide({u_statistic}, double(sum(samples)) * sum(others)) AS auc"
            ),
        )
    )
    return (
        samples.sparkSession.sql(f"SELECT {_EXPLODE_SETTINGS}")
        .selectExpr("setting", f"{_EXPLODE_GENRE_CODES} AS code")
        .join(metrics, ["setting", "code"], "left")
        .fillna(0, ["samples", "predicted", "correct"])
        .withColumn("genre", genre_name("code"))
        .selectExpr(
            "setting",
            "genre",
            "samples",
            "predicted",
            "correct",
            "try_divide(correct, predicted) AS precision_rate",
            "try_divide(correct, samples) AS recall_rate",
            "auc",
        )
    )


def lower_medians(samples: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact lower median, the ceil(n / 2)-th smallest value. Columns must not contain nulls."""
    median_rank = (samples.count() + 1) // 2
    histogram = (
        samples.select(unpivot_features(columns)).groupBy("feature", "value").count()
    )
    ranked = with_running_totals(histogram, ["feature"], ["value"], so_far="count")
    return dict(
        ranked.filter(f"so_far >= {median_rank} AND so_far - count < {median_rank}")
        .select("feature", "value")
        .collect()
    )


def compute_feature_importance(samples: DataFrame, forest: Forest) -> DataFrame:
    """Measure how much predictions degrade when each feature in turn is replaced by its median."""
    medians = lower_medians(samples, forest.inputs)
    fill_values = [medians.get(name, 0.0) for name in forest.inputs]
    return (
        repartition_small_scan(samples)
        .withColumns(
            {
                "usual_code": forest.code(),
                "codes": forest.codes_with_each_replaced(fill_values),
            }
        )
        .selectExpr("genre_code", "usual_code", "posexplode(codes) AS (place, code)")
        .groupBy("place")
        .agg(
            get(lit(list(forest.inputs)), "place").alias("input_name"),
            get(lit(fill_values), "place").alias("fill_value"),
            expr("count_if(code != usual_code) AS changed"),
            expr("count_if(code = genre_code) AS correct"),
            expr(
                "count_if(usual_code = genre_code) - count_if(code = genre_code) AS correct_lost"
            ),
        )
        .drop("place")
    )


def _read_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_samples(read_table(spark, data_dir, "labeled_tracks"))


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pre-trained forest's confusion matrix on the labelled tracks."""
    return confusion_matrix(
        _read_test_set(spark, data_dir), load_pretrained_forest(spark, data_dir)
    )


def forest_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pre-trained forest's per-genre metrics, showing the impact of scoring with constant popularity."""
    return class_metrics(
        _read_test_set(spark, data_dir), load_pretrained_forest(spark, data_dir)
    )


def forest_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance for the pre-trained forest."""
    return compute_feature_importance(
        _read_test_set(spark, data_dir), load_pretrained_forest(spark, data_dir)
    )
