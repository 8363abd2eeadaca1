"""Nearest-neighbor search and clustering of tracks, based only on audio features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, expr, lit, stddev_pop

from trackloom.functions.features import unpivot_features
from trackloom.operators.neighbors import nearest_neighbors
from trackloom.records.features import get_complete_tracks
from trackloom.schemas import CONTINUOUS_FEATURES
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_table

_FEATURE_INDICES = range(len(CONTINUOUS_FEATURES))


def mean_point(point_col: str) -> Column:
    """Aggregate the non-null feature vectors in a column into their element-wise mean."""
    return expr(
        f"array({', '.join(f'avg({point_col}[{i}])' for i in _FEATURE_INDICES)})"
    )


def euclidean_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two feature vector columns."""
    diffs = [f"({left_col}[{i}] - {right_col}[{i}])" for i in _FEATURE_INDICES]
    return expr(f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})")


def standardize_sound_features(tracks: DataFrame) -> DataFrame:
    """Scale the continuous features of complete tracks to zero mean and unit variance, as a `point` array."""
    tracks = materialize(tracks.selectExpr("id", *CONTINUOUS_FEATURES))
    feature_stats = (
        tracks.select(unpivot_features(CONTINUOUS_FEATURES))
        .groupBy("feature")
        .agg(avg("value"), stddev_pop("value"), expr("min(value) < max(value)"))
        .collect()
    )
    scaled_exprs = {
        name: f"({name} - double('{mean}')) / double('{stddev}')"
        for name, mean, stddev, has_variance in feature_stats
        if has_variance and stddev
    }
    elements = ", ".join(scaled_exprs.get(name, "0D") for name in CONTINUOUS_FEATURES)
    return tracks.selectExpr("id", f"array({elements}) AS point")


def with_clusters(
    points: DataFrame, num_clusters: int = 10, seed: int = 42
) -> DataFrame:
    """Add each point's zero-based k-means cluster as `cluster_no`."""
    if points.isEmpty():
        return points.withColumn("cluster_no", lit(0))
    vectors = points.withColumn("features", array_to_vector(col("point")))
    # The block solver fails when it is initialized with fewer centroids than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=40,
        tol=0.01,
        solver="row",
        predictionCol="cluster_no",
    )
    model = kmeans.fit(vectors)
    if not all(model.summary.clusterSizes):
        # Each extreme outlier can consume a whole initialization step. Refit with one step per cluster to seed them all.
        model = kmeans.setInitSteps(num_clusters).fit(vectors)
    return model.transform(vectors).drop("features")


def cluster_tracks(tracks: DataFrame, num_clusters: int = 10) -> DataFrame:
    """Return each complete track's `cluster_no` and its `distance` to the cluster centroid."""
    clustered = with_clusters(standardize_sound_features(tracks), num_clusters)
    centroids = clustered.groupBy("cluster_no").agg(mean_point("point").alias("mean"))
    # Safe to broadcast: there is only one row per cluster.
    with_centroids = clustered.join(broadcast(centroids), "cluster_no")
    return with_centroids.select(
        "id", "cluster_no", euclidean_distance("point", "mean").alias("distance")
    )


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbors by audio features."""
    return nearest_neighbors(
        standardize_sound_features(
            get_complete_tracks(read_table(spark, data_dir, "audio_features"))
        )
    )


def sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks into ten clusters by audio features, for comparison with the ten predicted genres."""
    return cluster_tracks(
        get_complete_tracks(read_table(spark, data_dir, "audio_features"))
    )
