"""Prepare input features and select valid training samples for the genre model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from trackloom.functions.features import (
    all_finite,
    all_present,
    as_doubles,
    unpivot_features,
)
from trackloom.functions.genres import genre_name, is_genre_code
from trackloom.records.features import get_latest_records
from trackloom.schemas import FEATURES
from trackloom.sources.tables import read_table, read_tables

GENRE_INPUTS = tuple(sorted([*FEATURES, "popularity"]))

# Crawled tracks have no popularity, so it is imputed with the training mean.
MEAN_POPULARITY = 43


def with_popularity(tracks: DataFrame, popularity: int = MEAN_POPULARITY) -> DataFrame:
    """Set `popularity` to a constant for every track."""
    return tracks.withColumn("popularity", lit(popularity))


def is_valid_sample() -> Column:
    """Return a predicate that matches labelled rows with a known genre code and finite inputs."""
    return is_genre_code("genre_code") & all_finite(GENRE_INPUTS)


def filter_valid_samples(labeled: DataFrame) -> DataFrame:
    """Return the labelled rows that are valid for training and evaluating a genre model."""
    return labeled.filter(is_valid_sample()).selectExpr(
        "sample_id", "id", "genre_code", *GENRE_INPUTS
    )


def build_input_vectors(tracks: DataFrame) -> DataFrame:
    """Build each track's `inputs` vector, ordered by feature name, or set `reject_reason` if a feature is null."""
    return with_popularity(tracks).select(
        "id",
        when(all_present(), as_doubles(GENRE_INPUTS)).alias("inputs"),
        when(~all_present(), "null_feature").alias("reject_reason"),
    )


def with_genre_names(df: DataFrame) -> DataFrame:
    """Decode `genre_code` into a `genre` column, or set `reject_reason` if the code is unknown."""
    decoded = df.withColumn("genre", genre_name("genre_code"))
    return decoded.selectExpr(
        "*", "if(genre IS NULL, 'unknown_code', NULL) AS reject_reason"
    )


def compute_feature_means(labeled: DataFrame) -> dict[str, float]:
    """Return the mean of each feature's finite values, omitting features that have none."""
    values = labeled.select(unpivot_features()).filter(all_finite(["value"]))
    return dict(values.groupBy("feature").avg("value").collect())


def impute_missing_features(tracks: DataFrame, means: dict[str, float]) -> DataFrame:
    """Return the model inputs with null features filled from `means`, and each row's null count in `imputed`."""
    null_count = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    casts = [f"double({name}) AS {name}" for name in FEATURES]
    inputs = with_popularity(tracks).selectExpr(
        "id", *casts, "popularity", f"{null_count} AS imputed"
    )
    return inputs.fillna(means) if means else inputs


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each track's feature vector and flag the tracks that cannot be scored."""
    return build_input_vectors(
        get_latest_records(read_table(spark, data_dir, "audio_features"))
    )


def decode_genre_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the class codes of the labelled tracks to genre names."""
    return with_genre_names(
        read_table(spark, data_dir, "labeled_tracks").select(
            "sample_id", "id", "genre_code"
        )
    )


def impute_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with their training means, so that incomplete tracks can be scored."""
    labeled, records = read_tables(spark, data_dir, "labeled_tracks", "audio_features")
    return impute_missing_features(
        get_latest_records(records), compute_feature_means(labeled)
    )
