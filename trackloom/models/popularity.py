"""Predict a track's popularity from its audio features, as an improvement on imputing a constant."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.functions.features import all_finite
from trackloom.models.forest import Forest
from trackloom.models.training import ForestSettings, fit_regression_forest
from trackloom.records.features import get_complete_tracks
from trackloom.schemas import FEATURES
from trackloom.sources.tables import read_tables

POPULARITY_FOREST_SETTINGS = ForestSettings(trees=30, max_depth=8)


def train_popularity_model(
    labeled: DataFrame, settings: ForestSettings = POPULARITY_FOREST_SETTINGS
) -> Forest:
    """Fit a regression forest for popularity on all labelled rows with finite features and popularity."""
    samples = labeled.filter(all_finite([*FEATURES, "popularity"]))
    return Forest(
        fit_regression_forest(samples, FEATURES, "popularity", settings), FEATURES
    )


def with_estimated_popularity(tracks: DataFrame, forest: Forest) -> DataFrame:
    """Set `popularity` to the mean tree prediction, clipped to [0, 100]. Tracks must have no missing features."""
    scored = tracks.drop("popularity").withColumn("votes", forest.votes())
    return scored.selectExpr(
        "*", f"least(greatest(votes[0] / {forest.tree_count}, 0), 100) AS popularity"
    ).drop("votes")


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a popularity model on the labelled tracks and score every crawled track with complete features."""
    labeled, records = read_tables(spark, data_dir, "labeled_tracks", "audio_features")
    return with_estimated_popularity(
        get_complete_tracks(records), train_popularity_model(labeled)
    ).select("id", "popularity")
