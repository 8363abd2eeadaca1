"""Predict track genres, with confidence scores and feature contributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from trackloom.functions.features import all_present
from trackloom.functions.genres import genre_name, top_voted_code
from trackloom.models.forest import Forest, load_pretrained_forest
from trackloom.models.inputs import MEAN_POPULARITY, with_popularity
from trackloom.records.features import get_complete_tracks
from trackloom.sources.tables import read_table


def with_genres(
    tracks: DataFrame, forest: Forest, popularity: int = MEAN_POPULARITY
) -> DataFrame:
    """Add the predicted `genre`, or null if any feature is null. Also supports streaming DataFrames."""
    genre = when(all_present(), genre_name(forest.code()))
    return (
        with_popularity(tracks, popularity)
        .withColumn("genre", genre)
        .drop("popularity")
    )


def predict_track_genres(records: DataFrame, forest: Forest) -> DataFrame:
    """Return the `id` and predicted `genre` of each track whose latest feature record is complete."""
    return with_genres(get_complete_tracks(records), forest).select("id", "genre")


def compute_confidence(tracks: DataFrame, forest: Forest) -> DataFrame:
    """Return each complete track's predicted genre, its `probability` and its `margin` over the `runner_up`."""
    return (
        with_popularity(tracks)
        .select("id", forest.votes().alias("votes"))
        .withColumn("code", top_voted_code("votes"))
        .withColumn(
            "others",
            expr("transform(votes, (vote, place) -> if(place = code, -1, vote))"),
        )
        .select(
            "id",
            genre_name("code").alias("genre"),
            expr(f"votes[code] / {forest.tree_count} AS probability"),
            genre_name(top_voted_code("others")).alias("runner_up"),
            expr(f"(votes[code] - array_max(others)) / {forest.tree_count} AS margin"),
        )
    )


def explain_genres(tracks: DataFrame, forest: Forest, top_n: int = 3) -> DataFrame:
    """Return the `top_n` features that contribute most to each complete track's predicted genre.

    At each split on a decision path, the change in that genre's probability is attributed to the split feature.
    """
    contributions_sql = "zip_with(contributions, names, (push, name) -> struct(-push AS weakness, name, push))"
    return (
        with_popularity(tracks)
        .select("id", forest.explained_code().alias("explained"))
        .select(
            "id",
            genre_name(expr("int(explained[0])")).alias("genre"),
            F.slice("explained", 2, len(forest.inputs)).alias("contributions"),
            lit(list(forest.inputs)).alias("names"),
        )
        .selectExpr(
            "id",
            "genre",
            f"posexplode(slice(sort_array({contributions_sql}), 1, {top_n})) AS (place, input)",
        )
        .selectExpr(
            "id",
            "place + 1 AS input_rank",
            "genre",
            "input.name AS input_name",
            "input.push AS contribution",
        )
    )


def genre_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's genre, probability and runner-up to help identify low-confidence predictions."""
    tracks = get_complete_tracks(read_table(spark, data_dir, "audio_features"))
    return compute_confidence(tracks, load_pretrained_forest(spark, data_dir))


def genre_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each predicted genre with its top three contributing features."""
    tracks = get_complete_tracks(read_table(spark, data_dir, "audio_features"))
    return explain_genres(tracks, load_pretrained_forest(spark, data_dir))
