"""Audio feature profiles of the predicted genres, and genre distribution by playlist and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, try_divide

from trackloom.functions.features import all_present, unpivot_features
from trackloom.functions.genres import UNKNOWN_GENRE
from trackloom.models.forest import Forest, load_pretrained_forest
from trackloom.models.scoring import predict_track_genres, with_genres
from trackloom.operators.ranking import top_n_per_group
from trackloom.operators.skew import skew_join
from trackloom.records.features import (
    get_complete_tracks,
    get_latest_daily_records,
    get_latest_records,
)
from trackloom.records.playlists import get_current_members, get_daily_placements
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_table, read_tables


def profile_genres(tracks: DataFrame, forest: Forest) -> DataFrame:
    """Compute the count, mean, standard deviation and range per genre and feature over complete tracks."""
    return (
        with_genres(tracks, forest)
        .select("genre", unpivot_features())
        .groupBy("genre", "feature")
        .agg(
            expr("count(*) AS tracks"),
            expr("avg(value) AS mean_value"),
            expr("stddev_pop(value) AS stddev_value"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )


def compute_playlist_genre_mix(members: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute each genre's track count, share and rank per playlist. Unscored tracks count as 'unknown'."""
    playlist_window = Window.partitionBy("playlist_id")
    return (
        skew_join(members, genres, ["id"], "left")
        .fillna(UNKNOWN_GENRE, "genre")
        .groupBy("playlist_id", "genre")
        .agg(expr("count(*) AS tracks"))
        .withColumn(
            "track_share", try_divide("tracks", F.sum("tracks").over(playlist_window))
        )
        .withColumn(
            "genre_rank",
            row_number().over(playlist_window.orderBy(desc("tracks"), "genre")),
        )
    )


def compute_daily_genre_share(placements: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute each genre's placement count, distinct track count and share of placements per day."""
    # Pre-aggregate to one row per track and day so that popular tracks don't skew the join.
    return (
        placements.groupBy("crawl_day", "id")
        .count()
        .join(genres, "id", "left")
        .fillna(UNKNOWN_GENRE, "genre")
        .groupBy("crawl_day", "genre")
        .agg(expr("sum(count) AS placements"), expr("count(*) AS tracks"))
        .selectExpr(
            "*",
            "placements / sum(placements) OVER (PARTITION BY crawl_day) AS placement_share",
        )
    )


def get_top_tracks_per_genre(
    members: DataFrame, genres: DataFrame, titles: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` tracks in `titles` per genre by playlist count, breaking ties by ascending id."""
    playlist_counts = members.groupBy("id").agg(expr("count(*) AS playlists"))
    candidates = playlist_counts.join(genres, "id").join(titles, "id")
    top_tracks = top_n_per_group(
        candidates, ["genre"], [desc("playlists"), "id"], limit, "track_rank"
    )
    return top_tracks.select("genre", "track_rank", "id", "title", "playlists")


def count_transitions(records: DataFrame, forest: Forest) -> DataFrame:
    """Count transitions and distinct tracks for each pair of genres across consecutive scored run dates."""
    return (
        with_genres(get_latest_daily_records(records).filter(all_present()), forest)
        .selectExpr(
            "id",
            "lag(genre) OVER (PARTITION BY id ORDER BY run_date) AS from_genre",
            "genre AS to_genre",
        )
        .filter("from_genre IS NOT NULL")
        .groupBy("from_genre", "to_genre")
        .agg(expr("count(*) AS transitions"), expr("count(DISTINCT id) AS tracks"))
    )


def get_genre_changes_for_run(
    records: DataFrame, titles: DataFrame, forest: Forest, run_date: date
) -> DataFrame:
    """Return tracks in `titles` that a run 'added' to the genre table, 'dropped' from it or 'moved' between genres."""
    current = get_latest_records(records.filter(f"run_date = DATE '{run_date}'"))
    previous = get_latest_records(records.filter(f"run_date < DATE '{run_date}'")).join(
        current, "id", "left_semi"
    )
    change_expr = "CASE WHEN old_genre IS NULL THEN 'added' WHEN new_genre IS NULL THEN 'dropped' ELSE 'moved' END"
    return (
        with_genres(current, forest)
        .selectExpr("id", "genre AS new_genre")
        .join(
            with_genres(previous, forest).selectExpr("id", "genre AS old_genre"),
            "id",
            "left",
        )
        .filter("NOT old_genre <=> new_genre")
        .join(titles, "id")
        .selectExpr("id", "title", "old_genre", "new_genre", f"{change_expr} AS change")
    )


def _load_track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_track_genres(
        read_table(spark, data_dir, "audio_features"),
        load_pretrained_forest(spark, data_dir),
    )


def genre_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the track count and audio feature statistics of each predicted genre."""
    tracks = get_complete_tracks(read_table(spark, data_dir, "audio_features"))
    return profile_genres(tracks, load_pretrained_forest(spark, data_dir))


def playlist_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each playlist's current genre distribution, ranked by track count."""
    members = materialize(
        get_current_members(read_table(spark, data_dir, "playlist_pages"))
    )
    return compute_playlist_genre_mix(members, _load_track_genres(spark, data_dir))


def daily_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's daily share of all playlist placements."""
    return compute_daily_genre_share(
        get_daily_placements(read_table(spark, data_dir, "playlist_pages")),
        _load_track_genres(spark, data_dir),
    )


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each genre's top ten tracks by playlist count, for display on the web page."""
    pages, titles = read_tables(spark, data_dir, "playlist_pages", "track_titles")
    return get_top_tracks_per_genre(
        get_current_members(pages), _load_track_genres(spark, data_dir), titles
    )


def genre_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all past runs and count how often feature revisions change a track's predicted genre."""
    return count_transitions(
        read_table(spark, data_dir, "audio_features"),
        load_pretrained_forest(spark, data_dir),
    )


def genre_table_changes(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """List a run's changes to the genre table for review before publishing. Defaults to the latest run."""
    records, titles = read_tables(spark, data_dir, "audio_features", "track_titles")
    run_date = (
        run_date or records.selectExpr("max(run_date)").first()[0] or date.today()
    )
    return get_genre_changes_for_run(
        records, titles, load_pretrained_forest(spark, data_dir), run_date
    )
