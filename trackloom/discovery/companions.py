"""Compute the exact top co-occurring tracks (companions) for each track, for playlists of any length.

Generating every track pair in a playlist is quadratic in its length. These exact optimizations avoid that:

* Companions share at least two playlists, so they co-occur in one that is not the largest of either track.
  Pairs are therefore skipped in a playlist that is the largest of both, and the largest playlist overall
  generates no pairs. For short playlists, each track's largest playlist is excluded from the self-join,
  and one lookup per candidate pair checks whether it is also shared.
* For short playlists, a 64-bit signature of each track's playlists prunes most one-off co-occurrences
  inside the join, before they produce output rows.
* Tracks in exactly the same long playlists are interchangeable there. Only one representative per group
  is paired, and only the tracks with the smallest ids can win a tie.
* For long playlists, all co-occurrences between two blocks of tracks are counted in one task, which keeps
  only each track's top matches. The full set of pairs is therefore never shuffled or materialized.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from trackloom.operators.identical_sets import group_identical_sets
from trackloom.operators.ranking import top_n_per_group
from trackloom.operators.skew import shuffle_partitions, skew_join, tiled_join
from trackloom.records.playlists import get_current_members
from trackloom.sources.scratch import materialize, materialize_and_measure
from trackloom.sources.tables import read_table

# Playlists with more tracks than this are treated as long. The threshold affects performance, not results.
LONG_PLAYLIST_THRESHOLD = 256
TILES_PER_PARTITION = 4

# Two shared playlists set two bits in both signatures, unless their hashes collide on the same bit.
_SIGNATURE_PREFILTER = (
    "(bit_count(signature_a & signature_b) > 1 OR collides_a AND collides_b)"
)


def _count_cooccurrences(memberships_df: DataFrame, condition: str) -> DataFrame:
    """Count co-occurrences of tracks `a` and `b`, and identify the one other playlist they may share (`open_playlist`)."""

    def build_join_side(suffix: str) -> DataFrame:
        aliased_columns = [
            f"{column} AS {column}_{suffix}"
            for column in ("largest", "signature", "collides")
        ]
        return memberships_df.selectExpr(
            "playlist_id", "size", f"id AS {suffix}", *aliased_columns
        )

    # Of the two tracks' largest playlists, only the smaller can contain both tracks.
    return (
        tiled_join(
            build_join_side("a"), build_join_side("b"), key="playlist_id", size="size"
        )
        .filter(condition)
        .selectExpr(
            "a",
            "b",
            "least(largest_a, largest_b).playlist_id AS open_playlist",
            "least(largest_a, largest_b).size AS open_size",
            "if(largest_a < largest_b, b, a) AS open_track",
        )
        .groupBy("a", "b", "open_playlist", "open_size", "open_track")
        .agg(expr("count(*) AS meetings"))
    )


def _symmetrize_pairs(pairs_df: DataFrame, shared_count_expr: str) -> DataFrame:
    """Return both directions of each pair whose `shared_count_expr` is at least two."""
    counts_df = pairs_df.selectExpr(
        "a", "b", f"{shared_count_expr} AS shared_playlists"
    ).filter("shared_playlists >= 2")
    return counts_df.selectExpr(
        "stack(2, a, b, b, a) AS (id, companion_id)", "shared_playlists"
    )


def _resolve_companion_pairs(
    cooccurrences_df: DataFrame, memberships_df: DataFrame
) -> DataFrame:
    """Return the companion pairs, counting each pair's `open_playlist` if it contains both tracks."""
    lookup_df = memberships_df.selectExpr(
        "playlist_id AS open_playlist", "id AS open_track", "1 AS held"
    )
    joined_df = skew_join(
        cooccurrences_df, lookup_df, ["open_playlist", "open_track"], "left"
    )
    return _symmetrize_pairs(joined_df, "meetings + coalesce(held, 0)")


def _select_top_companions(pairs_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        pairs_df,
        ["id"],
        [desc("shared_playlists"), "companion_id"],
        count,
        "companion_rank",
    )


def _count_shared_long_playlists(
    memberships_df: DataFrame, requested_pairs_df: DataFrame, top_n: int
) -> DataFrame:
    """Count playlists shared by tracks `a` and `b`, keeping the `top_n` per `a` in each tile plus all requested pairs.

    `requested_pairs_df` has columns `one` and `other`. In both inputs, a track is a struct of id and largest playlist.
    """
    num_blocks = math.isqrt(TILES_PER_PARTITION * shuffle_partitions(memberships_df))

    def build_block_expr(track_column: str) -> str:
        return f"pmod(xxhash64({track_column}.id), {num_blocks})"

    blocks_df = memberships_df.groupBy(
        "playlist_id",
        expr(f"{build_block_expr('track')} AS block"),
        expr("playlist_id = track.largest AS at_home"),
    ).agg(expr("collect_list(track) AS tracks"))

    def build_join_side(suffix: str) -> DataFrame:
        return blocks_df.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in ("block", "at_home", "tracks")}
        )

    tile_keys = ["block_a", "block_b"]
    block_pairs_df = (
        build_join_side("a")
        .join(build_join_side("b"), "playlist_id")
        .filter("NOT (at_home_a AND at_home_b)")
    )
    requests_df = requested_pairs_df.selectExpr(
        build_block_expr("one"),
        build_block_expr("other"),
        "array(one)",
        "array(other)",
        "true",
    )
    rank_window = Window.partitionBy(*tile_keys, "a").orderBy(
        desc("shared_playlists"), "b"
    )
    return (
        block_pairs_df.selectExpr(*tile_keys, "tracks_a", "tracks_b", "false AS asked")
        .union(requests_df)
        .repartition(shuffle_partitions(memberships_df), *tile_keys)
        .selectExpr("* EXCEPT (tracks_a)", "inline(tracks_a) AS (a, largest_a)")
        .selectExpr("* EXCEPT (tracks_b)", "inline(tracks_b) AS (b, largest_b)")
        .groupBy(*tile_keys, "a", "b")
        .agg(
            expr(
                "count_if(NOT asked) + int(any(largest_a = largest_b)) AS shared_playlists"
            ),
            expr("any(asked) AS asked"),
        )
        .filter("asked OR shared_playlists >= 2")
        .withColumn("place", row_number().over(rank_window))
        .filter(f"asked OR place <= {top_n}")
        .select("a", "b", "shared_playlists")
    )


def _pairs_with_long_playlists(
    long_memberships_df: DataFrame, short_cooccurrences_df: DataFrame, count: int
) -> DataFrame:
    """Return candidate pairs with exact counts among tracks in long playlists, including each track's top `count`."""
    groups_df = group_identical_sets(long_memberships_df, "id", "playlist_id").select(
        "id", "leader"
    )
    largest_playlists_df = long_memberships_df.filter(
        "playlist_id = largest.playlist_id"
    ).selectExpr("id", "playlist_id AS largest")
    groups_df = materialize(
        groups_df.join(largest_playlists_df, "id").selectExpr(
            "id", "leader", "struct(leader AS id, largest) AS track"
        )
    )

    # For pairs found in short playlists, add the long playlists shared by their group representatives (`leader`).
    short_pairs_df = short_cooccurrences_df.select("a", "b", "meetings")
    for track_column, leader_column in (("a", "one"), ("b", "other")):
        short_pairs_df = skew_join(
            short_pairs_df,
            groups_df.selectExpr(f"id AS {track_column}", f"track AS {leader_column}"),
            [track_column],
        )
    short_pairs_df = materialize(short_pairs_df)
    leader_memberships_df = skew_join(
        long_memberships_df.select("playlist_id", "id"),
        groups_df.filter("id = leader"),
        ["id"],
    )
    leader_counts_df = materialize(
        _count_shared_long_playlists(
            leader_memberships_df,
            short_pairs_df.select("one", "other").distinct(),
            count + 1,
        )
    )
    long_counts_df = leader_counts_df.selectExpr(
        "a AS one", "b AS other", "shared_playlists AS long_meetings"
    )
    short_pairs_df = short_pairs_df.selectExpr(
        "a", "b", "meetings", "one.id AS one", "other.id AS other"
    )
    combined_pairs_df = _symmetrize_pairs(
        skew_join(short_pairs_df, long_counts_df, ["one", "other"], "left"),
        "meetings + coalesce(long_meetings, 0)",
    )

    # All other pairs use their representatives' count. Keep one extra candidate, as a track may match itself.
    top_members_df = top_n_per_group(groups_df, ["leader"], ["id"], count + 1, "place")
    top_members_df = top_members_df.selectExpr("leader AS b", "id AS companion_id")
    candidates_df = skew_join(
        leader_counts_df.filter("shared_playlists >= 2"), top_members_df, ["b"]
    )
    candidates_df = _select_top_companions(
        candidates_df.selectExpr("a AS id", "companion_id", "shared_playlists"),
        count + 1,
    )
    candidates_df = candidates_df.selectExpr(
        "id AS leader", "companion_id", "shared_playlists"
    )
    long_pairs_df = skew_join(groups_df.drop("track"), candidates_df, ["leader"])

    pairs_df = combined_pairs_df.unionByName(
        long_pairs_df.filter("id != companion_id").drop("leader")
    )
    return pairs_df.groupBy("id", "companion_id").agg(
        expr("max(shared_playlists) AS shared_playlists")
    )


def find_top_companions(
    memberships_df: DataFrame,
    count: int = 5,
    long_playlist: int = LONG_PLAYLIST_THRESHOLD,
) -> DataFrame:
    """Return each track's top `count` companions by shared playlists (at least two), breaking ties by id.

    `memberships_df` must hold distinct (`playlist_id`, `id`) rows. It is read several times, so materialize it first.
    """
    multi_playlist_tracks_df = (
        memberships_df.groupBy("id").count().filter("count > 1").select("id")
    )
    memberships_df = materialize(
        skew_join(memberships_df, multi_playlist_tracks_df, ["id"])
    )
    with_size_df = skew_join(
        memberships_df,
        memberships_df.groupBy("playlist_id").agg(expr("count(*) AS size")),
        ["playlist_id"],
    )
    signature_expr = "bit_or(shiftleft(1L, pmod(hash(playlist_id), 64)))"
    tracks_df = with_size_df.groupBy("id").agg(
        expr("max(struct(size, playlist_id)) AS largest"),
        expr(f"{signature_expr} AS signature"),
        expr(f"bit_count({signature_expr}) < count(*) AS collides"),
    )
    enriched_df = skew_join(with_size_df, tracks_df, ["id"], sample_from=memberships_df)
    is_long = f"size > {long_playlist}"
    is_not_largest = "playlist_id != largest.playlist_id"
    enriched_df, long_non_largest_count = materialize_and_measure(
        enriched_df, f"count_if({is_long} AND {is_not_largest})"
    )

    cooccurrences_df = materialize(
        _count_cooccurrences(
            enriched_df.filter(f"{is_not_largest} AND NOT {is_long}"),
            f"a < b AND {_SIGNATURE_PREFILTER}",
        )
    )
    if long_non_largest_count:
        both_in_long = col("open_size") > long_playlist
        long_pairs_df = _pairs_with_long_playlists(
            enriched_df.filter(is_long), cooccurrences_df.filter(both_in_long), count
        )
        pairs_df = _resolve_companion_pairs(
            cooccurrences_df.filter(~both_in_long), memberships_df
        ).unionByName(long_pairs_df)
    else:
        pairs_df = _resolve_companion_pairs(cooccurrences_df, memberships_df)
    return _select_top_companions(pairs_df, count).select(
        "id", "companion_rank", "companion_id", "shared_playlists"
    )


def track_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks that most often share a current playlist with each track."""
    return find_top_companions(
        materialize(get_current_members(read_table(spark, data_dir, "playlist_pages")))
    )
