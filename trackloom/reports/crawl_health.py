"""Crawl health reports: completeness, missed days and track yield per playlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr

from trackloom.functions.dates import crawl_day
from trackloom.operators.skew import with_size_stats
from trackloom.records.crawl_lists import get_listed_playlists
from trackloom.records.playlists import get_latest_crawls, get_crawl_tracks
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_table, read_tables


def check_crawl_completeness(pages: DataFrame) -> DataFrame:
    """Compare `received` and `expected` item counts per playlist crawl, using each offset's last successful attempt."""
    offset_counts = (
        pages.withColumn("length", array_size("items.track.id"))
        .groupBy("playlist_id", "crawled_at", "page_offset")
        .agg(
            expr("max_by(length, if(length IS NULL, NULL, page_id)) AS length"),
            expr("max(total_items) AS expected"),
        )
    )
    crawl_counts = offset_counts.groupBy("playlist_id", "crawled_at").agg(
        expr("count(length) AS good_pages"),
        expr("coalesce(sum(length), 0) AS received"),
        expr("max(expected) AS expected"),
    )
    return crawl_counts.selectExpr(
        "*", "good_pages > 0 AND received <=> expected AS is_complete"
    )


def find_crawl_gaps(crawl_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the date ranges within the overall crawl period in which a listed playlist had no successful crawl."""
    dated_pages = pages.select("playlist_id", crawl_day(), "items")
    date_bounds = dated_pages.selectExpr(
        "struct(min(crawl_day) - 1 AS before, max(crawl_day) + 1 AS after)"
    ).scalar()
    crawled_days = (
        dated_pages.filter("items.track.id IS NOT NULL")
        .groupBy("playlist_id")
        .agg(expr("sort_array(collect_set(crawl_day)) AS days"))
    )
    # Find gaps between adjacent crawl days. The date bounds act as sentinels for leading and trailing gaps.
    gaps_expr = """
        zip_with(
            array_prepend(days, calendar.before),
            array_append(days, calendar.after),
            (earlier, later) -> struct(earlier + 1 AS first_day, later - 1 AS last_day))"""
    return (
        get_listed_playlists(crawl_lists)
        .join(crawled_days, "playlist_id", "left")
        .select(
            "playlist_id",
            expr("coalesce(days, array()) AS days"),
            date_bounds.alias("calendar"),
        )
        .selectExpr("playlist_id", f"inline({gaps_expr})")
        .filter("first_day <= last_day")
        .selectExpr("*", "datediff(last_day, first_day) + 1 AS missed_days")
    )


def compute_playlist_yield(crawl_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each listed playlist's API `calls`, current `tracks` and tracks found in no other listed playlist."""
    listed_playlists = materialize(
        get_listed_playlists(crawl_lists).select("playlist_id", "playlist_name")
    )
    call_counts = pages.groupBy("playlist_id").agg(
        expr("count(DISTINCT page_id) AS calls")
    )
    latest_crawls = with_size_stats(
        get_latest_crawls(pages).join(listed_playlists, "playlist_id", "left_semi")
    )
    members = materialize(
        get_crawl_tracks(pages, latest_crawls).select("playlist_id", "id").distinct()
    )
    exclusive_track_counts = (
        members.groupBy("id")
        .agg(expr("min(playlist_id) AS playlist_id"), expr("count(*) AS playlists"))
        .filter("playlists = 1")
        .groupBy("playlist_id")
        .agg(expr("count(*) AS sole_tracks"))
    )
    return (
        listed_playlists.join(call_counts, "playlist_id", "left")
        .join(
            members.groupBy("playlist_id").agg(expr("count(*) AS tracks")),
            "playlist_id",
            "left",
        )
        .join(exclusive_track_counts, "playlist_id", "left")
        .fillna(0)
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine paginated playlist responses and flag crawls with missing items."""
    return check_crawl_completeness(read_table(spark, data_dir, "playlist_pages"))


def missed_crawl_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a listed playlist was not crawled; the daily schedule does not backfill them."""
    return find_crawl_gaps(
        *read_tables(spark, data_dir, "crawl_lists", "playlist_pages")
    )


def crawl_list_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed playlist's API call count with the number of tracks exclusive to it."""
    return compute_playlist_yield(
        *read_tables(spark, data_dir, "crawl_lists", "playlist_pages")
    )
