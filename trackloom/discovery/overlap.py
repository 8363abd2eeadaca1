"""Exact Jaccard similarity join on playlists, without comparing every pair that shares a popular track.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With tracks ordered by ascending frequency, two similar playlists must share a track in
their prefixes: at their first shared track, both need enough tracks left to reach the required overlap.
Identical playlists are deduplicated before the join.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.operators.identical_sets import group_identical_sets
from trackloom.operators.skew import skew_join, tiled_join
from trackloom.records.playlists import get_current_members
from trackloom.sources.scratch import release_materialized, materialize
from trackloom.sources.tables import read_table

# Approximate maximum number of tracks per chunk when verifying candidates. Affects performance, not results.
TRACKS_PER_PIECE = 4_096


def _meets_threshold(
    threshold: Fraction, overlap: str, size_a: str, size_b: str
) -> str:
    """Build a SQL predicate for Jaccard similarity >= `threshold`, using exact integer arithmetic."""
    return f"{overlap} * {threshold.denominator} >= ({size_a} + {size_b} - {overlap}) * {threshold.numerator}"


def _get_shared_tracks(members: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return membership rows for tracks in more than one deduplicated playlist, with that count as `frequency`."""
    representatives = playlists.filter("playlist_id = leader").select(
        "playlist_id", "size"
    )
    tracks = skew_join(members, representatives, ["playlist_id"])
    frequencies = (
        tracks.groupBy("id").agg(expr("count(*) AS frequency")).filter("frequency > 1")
    )
    return skew_join(tracks, frequencies, ["id"])


def _generate_candidate_pairs(tracks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters; `a` is the smaller playlist."""
    # A running total by frequency gives the number of remaining tracks without sorting a playlist's tracks.
    remaining_counts = (
        tracks.groupBy("playlist_id", "frequency")
        .count()
        .selectExpr(
            "playlist_id",
            "frequency",
            "sum(count) OVER (PARTITION BY playlist_id ORDER BY frequency DESC) AS rest",
        )
    )
    # Upper bounds: at best, the larger playlist matches its own suffix and the smaller matches one of equal size.
    prefixes = skew_join(tracks, remaining_counts, ["playlist_id", "frequency"])
    larger_prefixes = prefixes.filter(
        _meets_threshold(threshold, "rest", "size", "rest")
    )
    smaller_prefixes = prefixes.filter(
        _meets_threshold(threshold, "rest", "size", "size")
    )
    return (
        tiled_join(
            larger_prefixes.selectExpr(
                "id",
                "frequency",
                "playlist_id AS b",
                "size AS size_b",
                "rest AS rest_b",
            ),
            smaller_prefixes.selectExpr(
                "id",
                "frequency",
                "playlist_id AS a",
                "size AS size_a",
                "rest AS rest_a",
            ),
            key="id",
            size="frequency",
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            _meets_threshold(threshold, "least(rest_a, rest_b)", "size_a", "size_b")
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _pieces(size: str) -> str:
    """Build SQL for a playlist's number of hash chunks. Counts are powers of two, so smaller ones divide larger."""
    return f"shiftleft(1L, int(ceil(log2(ceil({size} / {TRACKS_PER_PIECE})))))"


def _build_chunk_pairs(candidates: DataFrame, tracks: DataFrame) -> DataFrame:
    """For each pair, join every chunk of the larger playlist to the chunk of the smaller that it may overlap."""
    chunk_id = expr(f"pmod(xxhash64(id), {_pieces('size')}) AS piece")
    chunks = materialize(
        tracks.groupBy("playlist_id", chunk_id).agg(expr("collect_list(id) AS ids"))
    )
    chunks = chunks.selectExpr("struct(playlist_id, piece) AS list", "ids")
    pair_keys = candidates.selectExpr(
        "*", f"explode(sequence(0, {_pieces('size_b')} - 1)) AS piece"
    ).selectExpr(
        "* EXCEPT (piece)",
        f"struct(a AS playlist_id, piece % {_pieces('size_a')} AS piece) AS list",
        "struct(b AS playlist_id, piece) AS list_b",
    )
    # Use a tiled join because the number of candidates per playlist is unbounded.
    counts = pair_keys.groupBy("list").agg(expr("count(*) AS demand"))
    joined_a = tiled_join(
        skew_join(pair_keys, counts, ["list"]),
        chunks.join(counts, "list"),
        key="list",
        size="demand",
    )
    return skew_join(
        joined_a,
        chunks.selectExpr("list AS list_b", "ids AS ids_b"),
        ["list_b"],
        sample_from=pair_keys,
    )


def _verify_candidates(
    candidates: DataFrame, tracks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact `shared_tracks` count."""
    return (
        _build_chunk_pairs(candidates, tracks)
        .groupBy("a", "b", "size_a", "size_b")
        .agg(expr("sum(size(array_intersect(ids, ids_b))) AS shared_tracks"))
        .filter(_meets_threshold(threshold, "shared_tracks", "size_a", "size_b"))
        .select("a", "b", "shared_tracks")
    )


def _expand_duplicate_playlists(pairs: DataFrame, playlists: DataFrame) -> DataFrame:
    """Expand pairs of representatives (`leader`) to all their duplicates, including pairs within each group."""
    duplicate_groups = playlists.filter("playlist_id = leader AND copies > 1")
    pairs = pairs.unionByName(
        duplicate_groups.selectExpr(
            "leader AS a", "leader AS b", "size AS shared_tracks"
        )
    )
    pairs = pairs.join(
        playlists.filter("playlist_id = leader").selectExpr("leader AS b", "copies"),
        "b",
    )

    def select_join_side(
        key_alias: str, struct_alias: str, *extra_cols: str
    ) -> DataFrame:
        return playlists.selectExpr(
            f"leader AS {key_alias}",
            f"struct(playlist_id, size) AS {struct_alias}",
            *extra_cols,
        )

    expanded_a = skew_join(select_join_side("a", "one"), pairs, ["a"])
    return (
        tiled_join(
            select_join_side("b", "other", "copies"), expanded_a, key="b", size="copies"
        )
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS first",
            "greatest(one, other) AS second",
            "shared_tracks",
        )
    )


def find_overlapping_playlists(
    members: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all playlist pairs with a Jaccard similarity of at least `threshold`, which must be positive."""
    members = materialize(members)
    playlists = materialize(group_identical_sets(members, "playlist_id", "id"))
    tracks = materialize(_get_shared_tracks(members, playlists))
    pairs = _verify_candidates(
        materialize(_generate_candidate_pairs(tracks, threshold)), tracks, threshold
    )
    release_materialized(members, tracks)
    return _expand_duplicate_playlists(pairs, playlists).selectExpr(
        "first.playlist_id AS playlist_a",
        "second.playlist_id AS playlist_b",
        "first.size AS tracks_a",
        "second.size AS tracks_b",
        "shared_tracks",
        "shared_tracks / (first.size + second.size - shared_tracks) AS jaccard",
    )


def playlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlists that share at least half of their tracks, so redundant ones can be dropped from the crawl."""
    return find_overlapping_playlists(
        get_current_members(read_table(spark, data_dir, "playlist_pages"))
    )
