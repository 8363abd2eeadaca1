"""Daily change history of playlists and titles.

Every window partition and collected set has at most one element per key and day, so the number of days bounds its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.functions.dates import crawl_day
from trackloom.operators.as_of import join_as_of
from trackloom.operators.skew import with_size_stats
from trackloom.records.features import get_latest_daily_records
from trackloom.records.playlists import (
    get_latest_crawls,
    get_latest_titles,
    get_daily_placements,
    extract_track_id_occurrences,
    get_crawl_tracks,
)
from trackloom.sources.tables import read_table, read_tables

PLAYLIST_AUDIO_FEATURES = ("danceability", "energy", "valence", "tempo")


def _get_daily_snapshots(pages: DataFrame) -> DataFrame:
    """Return each playlist's last successful crawl per day, numbered chronologically."""
    over_clause = "OVER (PARTITION BY playlist_id ORDER BY crawl_day)"
    snapshots = get_latest_crawls(
        pages.select("*", crawl_day()), per=["crawl_day"]
    ).selectExpr(
        "*",
        f"row_number() {over_clause} AS snapshot_no",
        f"lag(crawl_day) {over_clause} AS previous_day",
        f"lead(crawl_day) {over_clause} IS NULL AS is_last",
    )
    return with_size_stats(snapshots)


def compute_playlist_churn(pages: DataFrame) -> DataFrame:
    """Count tracks per playlist and crawl day, along with additions and removals since the previous snapshot."""
    snapshots = _get_daily_snapshots(pages)
    track_counts = (
        get_crawl_tracks(pages, snapshots)
        .groupBy("playlist_id", "id")
        .agg(expr("collect_set(snapshot_no) AS held_in"))
        .selectExpr("*", "explode(held_in) AS snapshot_no")
        .groupBy("playlist_id", "snapshot_no")
        .agg(
            expr("count(*) AS tracks"),
            expr("count_if(array_contains(held_in, snapshot_no - 1)) AS stayed"),
        )
    )
    return (
        snapshots.join(track_counts, ["playlist_id", "snapshot_no"], "left")
        .fillna(0, ["tracks", "stayed"])
        .selectExpr(
            "playlist_id",
            "crawl_day",
            "previous_day",
            "tracks",
            "tracks - stayed AS added",
            "lag(tracks, 1, 0) OVER (PARTITION BY playlist_id ORDER BY crawl_day) - stayed AS removed",
        )
    )


def compute_membership_intervals(pages: DataFrame) -> DataFrame:
    """Return each track's continuous playlist membership intervals. Days without a crawl do not split an interval."""
    # Gaps and islands: the snapshot number minus the track's row number is constant within an interval.
    interval_key_expr = "snapshot_no - row_number() OVER (PARTITION BY playlist_id, id ORDER BY snapshot_no) AS stint"
    return (
        get_crawl_tracks(pages, _get_daily_snapshots(pages).drop("previous_day"))
        .groupBy("playlist_id", "id", "snapshot_no", "crawl_day", "is_last")
        .agg(expr("min(position) AS position"))
        .selectExpr("*", interval_key_expr)
        .groupBy("playlist_id", "id", "stint")
        .agg(
            expr("min(crawl_day) AS first_day"),
            expr("max(crawl_day) AS last_day"),
            expr("count(*) AS snapshots"),
            expr("min(position) AS best_position"),
            expr("bool_or(is_last) AS is_current"),
        )
        .drop("stint")
    )


def compute_daily_audio_means(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Compute mean audio features per playlist and day, using each track's features as of that day."""
    versions = get_latest_daily_records(records).selectExpr(
        "id", "run_date AS crawl_day", "record_id", *PLAYLIST_AUDIO_FEATURES
    )
    return (
        join_as_of(
            get_daily_placements(pages),
            versions,
            "id",
            "crawl_day",
            sample_from=extract_track_id_occurrences(pages),
        )
        .groupBy("playlist_id", "crawl_day")
        .agg(
            expr("count(*) AS tracks"),
            expr("count(record_id) AS matched_tracks"),
            *[expr(f"avg({name}) AS mean_{name}") for name in PLAYLIST_AUDIO_FEATURES],
        )
    )


def build_title_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of track titles, with each numbered version valid until the next one starts."""
    over_clause = "OVER (PARTITION BY id ORDER BY crawl_day)"
    return (
        get_latest_titles(pages.select("*", crawl_day()), per=["crawl_day"])
        .selectExpr(
            "*",
            f"row_number() {over_clause} = 1 OR NOT title <=> lag(title) {over_clause} AS is_new",
        )
        .filter("is_new")
        .selectExpr(
            "id",
            f"row_number() {over_clause} AS version_no",
            "title",
            "crawl_day AS valid_from",
            f"lead(crawl_day) {over_clause} AS valid_to",
        )
    )


def playlist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks added to and removed from each playlist between consecutive crawl days."""
    return compute_playlist_churn(read_table(spark, data_dir, "playlist_pages"))


def playlist_track_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each track's continuous playlist membership intervals, with its best position in each."""
    return compute_membership_intervals(read_table(spark, data_dir, "playlist_pages"))


def playlist_sound_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point-in-time mean audio features per playlist and day. Later runs never change an earlier day."""
    return compute_daily_audio_means(
        *read_tables(spark, data_dir, "playlist_pages", "audio_features")
    )


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each track's title with its validity dates; the title state keeps only the latest."""
    return build_title_history(read_table(spark, data_dir, "playlist_pages"))
