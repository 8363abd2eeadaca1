"""Iterative algorithms on the bipartite graph of playlists and tracks.

Messages pass from tracks to playlists and back, so track pairs are never generated. Most tracks belong
to a single playlist, and equivalent ones in the same playlist are collapsed into one weighted node.
The cost of an iteration therefore scales with the number of memberships of multi-playlist tracks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnull, lit, to_json, when

from trackloom.functions.genres import GENRES, is_genre_code, top_voted_code
from trackloom.operators.messaging import iterate, sending_along
from trackloom.operators.skew import skew_join
from trackloom.records.playlists import get_current_members
from trackloom.sources.scratch import materialize, materialize_and_measure
from trackloom.sources.tables import read_table, read_tables


def _summarize_tracks(memberships_df: DataFrame) -> DataFrame:
    """Count each track's `playlists`, and set `home` to the playlist id if there is only one."""
    return memberships_df.groupBy("id").agg(
        expr("count(*) AS playlists"),
        expr("if(count(*) = 1, min(playlist_id), NULL) AS home"),
    )


def _with_node_ids(tracks_df: DataFrame, *attribute_columns: str) -> DataFrame:
    """Add each track's `node` id. Single-playlist tracks with the same `home` and `attribute_columns` share a node."""
    shared_node_id = to_json(
        array("home", *[col(column).cast("string") for column in attribute_columns])
    )
    return tracks_df.withColumn(
        "node", when(isnull("home"), expr("'=' || id")).otherwise(shared_node_id)
    )


def _build_edges(
    memberships_df: DataFrame, tracks_df: DataFrame, *attribute_columns: str
) -> DataFrame:
    """Build one edge per node and playlist, with the node's `attribute_columns` and its track count as `weight`."""
    multi_playlist_tracks_df = tracks_df.filter("home IS NULL").selectExpr(
        "id", "node", *attribute_columns, "1L AS weight"
    )
    single_playlist_groups = tracks_df.filter("home IS NOT NULL").groupBy(
        expr("home AS playlist_id"), "node", *attribute_columns
    )
    collapsed_edges_df = single_playlist_groups.agg(expr("count(*) AS weight"))
    return materialize(
        skew_join(memberships_df, multi_playlist_tracks_df, ["id"])
        .drop("id")
        .unionByName(collapsed_edges_df)
    )


def _weighted_majority_vote(
    votes_df: DataFrame, group_key: str, first_round_expr: str
) -> DataFrame:
    """Return the `genre_code` with the highest total weight per `group_key`, breaking ties by lowest code."""
    weight_sums_sql = ", ".join(
        f"sum(if(genre_code = {code}, weight, 0))" for code in range(len(GENRES))
    )
    totals_df = votes_df.groupBy(group_key).agg(
        expr(f"array({weight_sums_sql}) AS tally"),
        expr(f"{first_round_expr} AS first_round"),
    )
    return totals_df.withColumn("genre_code", top_voted_code("tally")).drop("tally")


def propagate_labels(
    memberships_df: DataFrame, labeled_df: DataFrame, iterations: int = 10
) -> DataFrame:
    """Propagate genre codes by majority vote from tracks to playlists and back to unlabeled tracks.

    Labeled tracks keep their lowest code. `iterations` must be at least one, and `first_round` is the
    iteration in which a track first received a code.
    """
    memberships_df = materialize(memberships_df)
    labels_df = (
        labeled_df.filter(is_genre_code("genre_code"))
        .groupBy("id")
        .agg(expr("min(genre_code) AS label"))
    )
    tracks_df = materialize(
        _with_node_ids(
            _summarize_tracks(memberships_df).join(labels_df, "id", "left"), "label"
        )
    )
    edges_df = _build_edges(memberships_df, tracks_df, "label")
    unlabeled_edges_df, seeds_df = edges_df.filter("label IS NULL").drop(
        "label"
    ), edges_df.filter("label IS NOT NULL")
    seeds_df = seeds_df.selectExpr(
        "playlist_id", "weight", "label AS genre_code", "0 AS first_round"
    )

    with sending_along(unlabeled_edges_df, "node") as send_to_playlists, sending_along(
        unlabeled_edges_df, "playlist_id"
    ) as send_to_nodes:

        def propagate_votes(votes_df: DataFrame) -> DataFrame:
            playlist_labels_df = _weighted_majority_vote(
                votes_df, "playlist_id", "min(first_round) + 1"
            )
            return _weighted_majority_vote(
                send_to_nodes(playlist_labels_df), "node", "min(first_round)"
            )

        def update_labels(node_labels_df: DataFrame) -> DataFrame:
            return propagate_votes(
                seeds_df.unionByName(
                    send_to_playlists(node_labels_df).select(seeds_df.columns)
                )
            )

        node_labels_df = iterate(
            propagate_votes(seeds_df), update_labels, iterations - 1
        )
    return skew_join(
        tracks_df.select("id", "node", "label"), node_labels_df, ["node"], "left"
    ).selectExpr(
        "id",
        "coalesce(label, genre_code) AS genre_code",
        "if(label IS NULL, first_round, 0) AS first_round",
    )


def rank_tracks(
    memberships_df: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for tracks using a track-to-playlist-to-track random walk."""
    memberships_df = materialize(memberships_df)
    tracks_df, track_count = materialize_and_measure(
        _with_node_ids(_summarize_tracks(memberships_df)), "greatest(count(*), 1)"
    )
    edges_df = _build_edges(memberships_df, tracks_df)
    initial_scores_df = edges_df.groupBy("node").agg(
        expr("count(*) AS playlists"), lit(1 / track_count).alias("score")
    )

    with sending_along(edges_df, "node") as send_to_playlists, sending_along(
        edges_df, "playlist_id"
    ) as send_to_nodes:

        def update_scores(nodes_df: DataFrame) -> DataFrame:
            # Every edge carries a message in both directions, so the degrees can be derived from the messages.
            share_expr = "sum(weight * score / playlists) / sum(weight) AS share"
            playlist_shares_df = (
                send_to_playlists(nodes_df).groupBy("playlist_id").agg(expr(share_expr))
            )
            score_expr = (
                f"{(1 - damping) / track_count}D + {damping}D * sum(share) AS score"
            )
            return (
                send_to_nodes(playlist_shares_df)
                .groupBy("node")
                .agg(expr("count(*) AS playlists"), expr(score_expr))
            )

        scores_df = iterate(initial_scores_df, update_scores, iterations)
    return skew_join(tracks_df.select("id", "node"), scores_df, ["node"]).drop("node")


def propagate_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate known genres through shared playlists, including to tracks without audio features."""
    pages_df, labeled_df = read_tables(
        spark, data_dir, "playlist_pages", "labeled_tracks"
    )
    return propagate_labels(get_current_members(pages_df), labeled_df)


def track_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracks by PageRank centrality in the graph of crawled playlists."""
    return rank_tracks(
        get_current_members(read_table(spark, data_dir, "playlist_pages"))
    )
