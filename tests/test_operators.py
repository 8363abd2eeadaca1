"""Tests for generic operators: correctness against brute-force results and hot-key skew handling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from tests.rows import create_df
from tests.support import assert_same_rows, physical_plan, settings
from trackloom.discovery import companions, overlap
from trackloom.discovery.companions import find_top_companions
from trackloom.discovery.overlap import find_overlapping_playlists
from trackloom.operators.as_of import join_as_of
from trackloom.operators.components import connected_components
from trackloom.operators.ranking import latest_by
from trackloom.operators.running_totals import with_running_totals
from trackloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    prefilter_by_keys,
    skew_join,
    tiled_join,
)
from trackloom.sources.scratch import materialize

MEMBERS_SCHEMA = "playlist_id string, id string"


@pytest.fixture
def salting(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 10}
    ):
        yield


@pytest.mark.parametrize(
    "aggregates", [{}, {"size": "count(*)"}], ids=["alone", "with an aggregate"]
)
def test_latest_by_takes_all_columns_from_latest_row(spark, aggregates):
    rows = [
        ("a", 1, 9, "older"),
        ("a", 2, 1, None),
        ("a", 2, 1, None),
        ("a", None, 10, "undated"),
        (None, 1, 1, "x"),
    ]
    versions_df = create_df(spark, "id string, day int, n int, value string", rows)
    latest_df = latest_by(versions_df, ["id"], ["day", "n"], **aggregates)
    assert_same_rows(latest_df.drop("size"), [("a", 2, 1, None), (None, 1, 1, "x")])


def test_salting_spreads_hot_key_across_partitions(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    hot_keys = HotKeys.find(df, ["key"])
    partition_sizes = (
        hot_keys.split(df)
        .repartition(16, *hot_keys.salted_keys)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert hot_keys.pieces.count() == 1
    assert max(size for _, size in partition_sizes) < 2 * 600_000 / 16


def test_many_hot_keys_are_all_salted(spark, salting):
    df = spark.range(1_500 * 30).selectExpr(
        "id % 1500 AS key", "id", "map('cannot', 'be hashed') AS extra"
    )
    salt_counts_df = (
        HotKeys.find(df, ["key"])
        .split(df)
        .groupBy("key")
        .agg(count_distinct("_salt").alias("pieces"))
    )
    assert salt_counts_df.filter("pieces > 1").count() == 1_500


def test_hot_key_detection_is_cached_for_same_keys_and_settings(spark, salting):
    df = spark.range(300).selectExpr("id % 3 AS key", "id")
    hot_keys = HotKeys.find(df, ["key"])
    assert hot_keys.pieces.count() == 3 and HotKeys.find(df, ["key"]) is hot_keys
    assert HotKeys.find(df, ["id"]).pieces is None
    with settings(spark, {HOT_KEY_ROWS_SETTING: 1_000}):
        assert HotKeys.find(df, ["key"]).pieces is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, salting, how):
    keys = (
        ["hot"] * 90 + [None] * 40 + ["hot and unmatched"] * 40 + ["cold", "unmatched"]
    )
    skewed_df = create_df(
        spark, "key string, n int", [(key, i % 7) for i, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
    )
    joined_df = skew_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("right_size", [None, "width"])
def test_tiled_join_matches_plain_join(spark, right_size):
    shared_exprs = [
        "id % 3 > 0 AS key",
        "if(key, 600, 300) AS size",
        "if(key, 1000, 10) AS width",
    ]
    left_df = spark.range(900).selectExpr(*shared_exprs, "id AS a")
    right_df = spark.range(30).selectExpr(*shared_exprs, "id AS b")
    joined_df = tiled_join(left_df, right_df, "key", "size", right_size).select(
        "a", "b"
    )
    assert_same_rows(
        joined_df, left_df.join(right_df, "key").select("a", "b").collect()
    )


def test_prefilter_by_keys_applies_only_for_small_batches(spark):
    large_df = materialize(spark.range(20_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert prefilter_by_keys(large_df, spark.range(5), "id").count() == 5
        assert prefilter_by_keys(large_df, spark.range(5_000), "id") is large_df


def test_running_totals_carry_across_partitions(spark):
    rng = random.Random(0)
    groups = {
        name: [rng.randint(-5, 9) for _ in range(size)]
        for name, size in [("a", 3), ("b", 700), ("c", 200)]
    }
    rows = [
        (name, i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    shuffled_df = create_df(
        spark, "name string, at int, value int", rng.sample(rows, len(rows))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = (
            with_running_totals(shuffled_df, ["name"], ["at"], total="value")
            .select("name", "at", "total")
            .collect()
        )
    expected = [
        (name, i, total)
        for name, values in groups.items()
        for i, total in enumerate(accumulate(values))
    ]
    assert_same_rows(totals, expected)


def test_as_of_join_selects_effective_version_for_hot_key(spark, salting):
    versions = {
        ("hot", 2): "two",
        ("hot", 5): None,
        ("hot", 7): "seven",
        ("cold", 4): "four",
        (None, 0): "no key",
    }
    events = [
        (key, i % 10, i)
        for i, key in enumerate(["hot"] * 100 + ["cold"] * 10 + ["unknown", None])
    ]

    def get_value_as_of(key: str | None, day: int) -> str | None:
        days = [
            valid_from
            for version_key, valid_from in versions
            if key and version_key == key and valid_from <= day
        ]
        return versions[key, max(days)] if days else None

    joined_df = join_as_of(
        create_df(spark, "id string, day int, n int", events),
        create_df(
            spark,
            "id string, day int, value string",
            [(*key, value) for key, value in versions.items()],
        ),
        key="id",
        day="day",
    )
    assert_same_rows(
        joined_df, [(key, day, i, get_value_as_of(key, day)) for key, day, i in events]
    )


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        (401, 402),
        (402, 400),
        (400, 401),
        (900, 900),
        (901, None),
    ]
    edges += [(599, spoke) for spoke in range(500, 599)] * 2
    expected = [
        (node, nodes[0])
        for nodes in (range(300), range(400, 403), range(500, 600))
        for node in nodes
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges), "a", "b"),
        expected,
    )


def generate_playlists(seed: int) -> dict[str, set[str]]:
    """Generate playlists with widely varying lengths, skewed track popularity, and exact and near duplicates."""
    rng = random.Random(seed)
    tracks = [f"t{i}" for i in range(120)]
    track_sets = [set(rng.sample(tracks, size)) for size in (110, 80, 40, 30)]
    popularity_weights = [1 / (rank + 1) for rank in range(120)]
    track_sets += [
        set(rng.choices(tracks, popularity_weights, k=rng.randint(1, 14)))
        for _ in range(60)
    ]
    track_sets += [
        members | set(rng.sample(tracks, rng.choice([0, 0, 2])))
        for members in rng.choices(track_sets[:12], k=12)
    ]
    return {f"p{i}": members for i, members in enumerate(track_sets)}


def create_members_df(spark, playlists: dict[str, set[str]]):
    return create_df(
        spark,
        MEMBERS_SCHEMA,
        [(name, track) for name, members in playlists.items() for track in members],
    )


def brute_force_companions(playlists: dict[str, set[str]]) -> list[tuple]:
    expected = []
    for track in set().union(*playlists.values()):
        cooccurrences = Counter(
            other
            for members in playlists.values()
            if track in members
            for other in members - {track}
        )
        top_companions = sorted(
            (-count, other) for other, count in cooccurrences.items() if count >= 2
        )[:5]
        expected += [
            (track, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(top_companions, start=1)
        ]
    return expected


@pytest.mark.parametrize("long_playlist", [0, 12, 1_000])
def test_companions_match_brute_force(spark, long_playlist):
    playlists = generate_playlists(seed=long_playlist)
    actual_df = find_top_companions(
        create_members_df(spark, playlists), long_playlist=long_playlist
    )
    assert_same_rows(actual_df, brute_force_companions(playlists))


def test_materialized_pairs_per_track_are_bounded_for_long_overlapping_playlists(
    spark, monkeypatch
):
    rng = random.Random(0)
    tracks = [f"t{i}" for i in range(700)]
    row_counts = []
    playlists = {f"p{i}": set(rng.sample(tracks, 350)) for i in range(24)}

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(companions, "materialize", spy_materialize)
    assert_same_rows(
        find_top_companions(create_members_df(spark, playlists)),
        brute_force_companions(playlists),
    )
    assert max(row_counts) <= 30 * len(tracks)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_overlaps_match_brute_force(spark, threshold, monkeypatch):
    monkeypatch.setattr(overlap, "TRACKS_PER_PIECE", 16)
    playlists = generate_playlists(seed=1)
    expected = [
        (
            a,
            b,
            len(tracks_a),
            len(tracks_b),
            len(tracks_a & tracks_b),
            len(tracks_a & tracks_b) / len(tracks_a | tracks_b),
        )
        for (a, tracks_a), (b, tracks_b) in combinations(sorted(playlists.items()), 2)
        if Fraction(len(tracks_a & tracks_b), len(tracks_a | tracks_b)) >= threshold
    ]
    assert expected
    assert_same_rows(
        find_overlapping_playlists(create_members_df(spark, playlists), threshold),
        expected,
    )


def test_near_duplicate_verification_is_balanced_across_partitions(spark):
    playlists = {f"p{i:03}": {f"t{track}" for track in range(20)} for i in range(300)}
    tracks_df = create_members_df(spark, playlists).withColumn("size", lit(21))
    pairs = [(a, b, 21, 21) for a, b in combinations(playlists, 2)]
    candidates_df = create_df(
        spark, "a string, b string, size_a bigint, size_b bigint", pairs
    ).coalesce(1)
    partition_sizes = (
        overlap._build_chunk_pairs(candidates_df, tracks_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 8
        and max(size for _, size in partition_sizes) < 2 * len(pairs) / 8
    )
