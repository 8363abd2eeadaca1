"""Recommend additional tracks for each playlist.

Scoring every track for every playlist is too expensive, so this runs in two stages.

Candidate generation selects tracks that are frequent in similar playlists, popular for the playlist's mood,
or popular overall. Similar playlists are bucketed by MinHash (following Das et al., "Google News
Personalization: Scalable Online Collaborative Filtering", 2007) and aggregated per bucket, with no pairwise join.

A logistic regression then ranks the candidates. Its positive examples are the candidates that are already
in the playlist, with their signals computed leave-one-out.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, rint

from trackloom.discovery.sound import (
    mean_point,
    euclidean_distance,
    standardize_sound_features,
)
from trackloom.functions.features import as_doubles
from trackloom.operators.ranking import top_n_per_group
from trackloom.operators.running_totals import with_running_totals
from trackloom.operators.skew import skew_join, tiled_join
from trackloom.records.features import get_complete_tracks
from trackloom.records.playlists import get_current_members
from trackloom.schemas import CONTINUOUS_FEATURES
from trackloom.session import run_concurrently
from trackloom.sources.scratch import materialize, materialize_and_measure
from trackloom.sources.tables import read_tables

log = logging.getLogger(__name__)

# MinHash buckets per playlist, one per band. The collision probability per band is the squared Jaccard similarity.
NUM_NEIGHBORHOODS = 16

# A mood is a bitmask of which of these features are above their mean.
MOOD_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "valence",
)

SIGNALS = ("company", "fame", "sound_fit")


@dataclass(frozen=True)
class SuggestionSettings:
    """Settings for candidate generation and for training the ranking model.

    A track is frequent in a bucket if at least `common_share` of its playlists contain it. At 0.25, this caps a
    bucket's frequent tracks at four times its average playlist length. Each popularity chart contributes
    `hits_per_suggestion` candidates per requested suggestion. For training, but not for ranking, signals are rounded
    to multiples of `signal_step`, which aggregates any number of candidates into a small table of counts.
    """

    common_share: float = 0.25
    hits_per_suggestion: int = 2
    signal_step: float = 0.05


def _compute_neighborhood_votes(members: DataFrame, min_support: float) -> DataFrame:
    """For each playlist, bucket and frequent track, compute the fraction of other playlists with that track.

    `votes_if_member` applies if the playlist itself contains the track, and `votes` applies otherwise.
    """
    min_hashes = [
        f"min(xxhash64(track_hash, {seed}))" for seed in range(2 * NUM_NEIGHBORHOODS)
    ]
    bucket_keys = ", ".join(
        f"{hash_a} ^ {hash_b}"
        for hash_a, hash_b in zip(min_hashes[::2], min_hashes[1::2])
    )
    assignments = materialize(
        members.selectExpr("playlist_id", "xxhash64(id) AS track_hash")
        .groupBy("playlist_id")
        .agg(expr("count(*) AS length"), expr(f"array({bucket_keys}) AS circles"))
        .selectExpr("playlist_id", "length", "explode(circles) AS circle")
    )
    sizes = assignments.groupBy("circle").agg(
        expr("count(*) AS size"), expr("ceil(avg(length)) AS mean_length")
    )
    assignments = materialize(
        skew_join(assignments.drop("length"), sizes.filter("size > 1"), ["circle"])
    )
    frequent_tracks = (
        skew_join(members, assignments, ["playlist_id"])
        .groupBy("circle", "size", "mean_length", "id")
        .agg(expr("count(*) AS holders"))
        .filter(f"holders >= {min_support} * size")
    )
    return tiled_join(
        assignments, frequent_tracks, "circle", size="size", right_size="mean_length"
    ).selectExpr(
        "playlist_id",
        "id",
        "holders / (size - 1) AS votes",
        f"if(holders - 1 >= {min_support} * size, (holders - 1) / (size - 1), 0) AS votes_if_member",
    )


def _explode_chart_ids(point_col: str) -> str:
    """Build SQL that emits a `chart` row for the overall chart (-1) and, if the vector is present, its mood chart."""
    feature_indices = [CONTINUOUS_FEATURES.index(name) for name in MOOD_FEATURES]
    mood_mask = " + ".join(
        f"int({point_col}[{i}] > 0) * {2**bit}" for bit, i in enumerate(feature_indices)
    )
    return f"explode(if({point_col}[0] IS NULL, array(-1), array(-1, {mood_mask}))) AS chart"


def _get_popular_candidates(
    members: DataFrame, playlists: DataFrame, tracks: DataFrame, count: int, top_n: int
) -> DataFrame:
    """Return the `top_n` tracks of each playlist's charts, extended to at least `count` new tracks where available."""
    entries = tracks.selectExpr("id", "reach", _explode_chart_ids("point"))
    # Safe to broadcast: both the number of charts and the rows per chart are bounded.
    popular = broadcast(
        materialize(
            top_n_per_group(entries, ["chart"], [desc("reach"), "id"], top_n, "place")
        )
    )
    candidates = (
        playlists.selectExpr("playlist_id", _explode_chart_ids("center"))
        .join(popular, "chart")
        .select("playlist_id", "id")
    )

    # If a playlist already has too many of the top tracks, fall back to the overall top `length + count`.
    overlap_counts = (
        members.join(popular.filter("chart = -1"), "id").groupBy("playlist_id").count()
    )
    fallback_playlists = playlists.join(
        overlap_counts.filter(f"count > {top_n - count}"), "playlist_id"
    )
    fallback_ranks = fallback_playlists.selectExpr(
        "playlist_id", f"explode(sequence(1, length + {count})) AS place"
    )
    ranking = with_running_totals(
        tracks.selectExpr("id", "-reach AS obscurity"),
        [],
        ["obscurity", "id"],
        place="1",
    )
    fallback_candidates = skew_join(fallback_ranks, ranking, ["place"]).select(
        "playlist_id", "id"
    )
    return candidates.unionByName(fallback_candidates).selectExpr("*", "true AS hit")


def _build_profiles(
    members: DataFrame, audio_features: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the playlist and track profiles.

    Playlists have a `length`, a centroid (`center`) and a count of tracks with audio features (`heard`).
    Tracks have a playlist count (`reach`) and a feature vector (`point`).
    """
    playlist_counts = members.groupBy("id").agg(expr("count(*) AS reach"))
    tracks = materialize(
        playlist_counts.join(standardize_sound_features(audio_features), "id", "left")
    )
    playlists = (
        skew_join(members, tracks, ["id"])
        .groupBy("playlist_id")
        .agg(
            mean_point("point").alias("center"),
            expr("count(point) AS heard"),
            expr("count(*) AS length"),
        )
    )
    return materialize(playlists), tracks


def _generate_candidates(
    members: DataFrame,
    audio_features: DataFrame,
    count: int,
    settings: SuggestionSettings,
) -> DataFrame:
    """Return each playlist's candidate tracks with their ranking signals and an `is_member` flag."""
    votes, (playlists, tracks) = run_concurrently(
        members.sparkSession,
        lambda: _compute_neighborhood_votes(members, settings.common_share),
        lambda: _build_profiles(members, audio_features),
    )
    popular = _get_popular_candidates(
        members, playlists, tracks, count, count * settings.hits_per_suggestion
    )
    candidates = materialize(
        votes.unionByName(popular, allowMissingColumns=True)
        .unionByName(
            members.selectExpr("*", "true AS member"), allowMissingColumns=True
        )
        .groupBy("playlist_id", "id")
        .agg(
            expr("count(member) > 0 AS is_member"),
            expr("count(hit) > 0 AS is_hit"),
            expr(
                "coalesce(if(count(member) > 0, sum(votes_if_member), sum(votes)), 0) AS votes"
            ),
        )
        .filter("is_hit OR votes > 0")
    )
    return (
        skew_join(
            skew_join(candidates, tracks, ["id"]),
            playlists,
            ["playlist_id"],
            sample_from=candidates,
        )
        .withColumn("distance", euclidean_distance("point", "center"))
        .selectExpr(
            "playlist_id",
            "id",
            "is_member",
            "ln(1 + votes) AS company",
            "ln(1 + reach - int(is_member)) AS fame",
            # Leave-one-out correction: excluding one of n tracks scales its distance to the centroid by n / (n - 1).
            "coalesce(1 / (1 + distance * try_divide(heard, heard - int(is_member))), 0) AS sound_fit",
        )
    )


def learn_weights(candidates: DataFrame, signal_step: float) -> dict[str, float]:
    """Fit a logistic regression that predicts playlist membership and return the weight of each signal.

    Training needs both members and non-members. If either class is missing, log a warning and return equal weights.
    """
    rounded_signals = [
        (rint(col(signal) / signal_step) * signal_step).alias(signal)
        for signal in SIGNALS
    ]
    examples = candidates.groupBy(
        expr("double(is_member) AS label"), *rounded_signals
    ).count()
    examples, has_both_classes = materialize_and_measure(
        examples, "min(label) < max(label)"
    )
    if not has_both_classes:
        log.warning(
            "the candidates are not both members and others, so all signals weigh the same"
        )
        return dict.fromkeys(SIGNALS, 1.0)
    vectors = examples.withColumn("features", array_to_vector(as_doubles(SIGNALS)))
    model = LogisticRegression(
        weightCol="count", maxIter=25, regParam=1e-4, tol=1e-4
    ).fit(vectors)
    return dict(zip(SIGNALS, model.coefficients.toArray().tolist()))


def suggest_tracks(
    members: DataFrame,
    audio_features: DataFrame,
    count: int = 10,
    settings: SuggestionSettings = SuggestionSettings(),
) -> DataFrame:
    """Return up to `count` top-ranked tracks not already in each playlist, with their `score` and signals.

    `members` holds distinct (`playlist_id`, `id`) rows; `audio_features` has one complete feature record per track.
    """
    candidates = materialize(
        _generate_candidates(materialize(members), audio_features, count, settings)
    )
    weights = learn_weights(candidates, settings.signal_step)
    score_expr = " + ".join(
        f"{weight}D * {signal}" for signal, weight in weights.items()
    )
    scored = candidates.filter("NOT is_member").selectExpr(
        "*", f"{score_expr} AS score"
    )
    suggestions = top_n_per_group(
        scored, ["playlist_id"], [desc("score"), "id"], count, "suggestion_rank"
    )
    return suggestions.select("playlist_id", "suggestion_rank", "id", "score", *weights)


def suggest_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten additional tracks for each playlist, based on playlist membership and audio features."""
    pages, audio_features = read_tables(
        spark, data_dir, "playlist_pages", "audio_features"
    )
    return suggest_tracks(
        get_current_members(pages), get_complete_tracks(audio_features)
    )
