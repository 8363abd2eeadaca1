"""Views of the landed playlist pages: track occurrences, titles, placements and current members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.functions.dates import crawl_day
from trackloom.operators.ranking import latest_by
from trackloom.operators.skew import skew_join, with_size_stats
from trackloom.sources.tables import read_table

# The order in which items were crawled. When occurrences of a track conflict, the latest takes precedence.
ITEM_ORDER = ("crawled_at", "page_offset", "page_id", "item_index")


def extract_track_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per item with a track id, containing the page columns, `item_index`, `id` and `title`."""
    return (
        pages.selectExpr("*", "posexplode(items) AS (item_index, item)")
        .selectExpr("*", "item.track.id AS id", "item.track.name AS title")
        .filter("id IS NOT NULL")
        .drop("items", "item")
    )


def extract_track_id_occurrences(pages: DataFrame) -> DataFrame:
    """Like `extract_track_occurrences`, but omit `title` so that track names can be pruned from the scan."""
    ids = pages.selectExpr("*", "posexplode(items.track.id) AS (item_index, id)")
    return ids.filter("id IS NOT NULL").drop("items")


def get_latest_titles(
    pages: DataFrame, per: Sequence[str] = (), order: Sequence[str] = ITEM_ORDER
) -> DataFrame:
    """Return the title and `order` columns of the latest occurrence for each id and `per` group."""
    keys = ["id", *per]
    return latest_by(
        extract_track_occurrences(pages).select(*keys, "title", *order), keys, order
    )


def get_daily_placements(pages: DataFrame) -> DataFrame:
    """Return distinct (`playlist_id`, `crawl_day`, `id`) rows, deduplicating repeated crawls within a day."""
    return (
        extract_track_id_occurrences(pages)
        .select("playlist_id", crawl_day(), "id")
        .distinct()
    )


def get_latest_crawls(pages: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest `crawled_at` with a successful response for each playlist and `per` group."""
    # The id array is null exactly when `items` is null, and filtering on it lets the scan prune track names.
    successful_pages = pages.filter("items.track.id IS NOT NULL")
    return successful_pages.groupBy("playlist_id", *per).agg(
        expr("max(crawled_at) AS crawled_at")
    )


def get_crawl_tracks(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the `id` and playlist `position` of every track fetched by each crawl in `crawls`."""
    ids = pages.selectExpr(
        "playlist_id", "crawled_at", "page_offset", "items.track.id AS ids"
    )
    return (
        skew_join(ids, crawls, ["playlist_id", "crawled_at"])
        .selectExpr("*", "posexplode(ids) AS (item_index, id)")
        .filter("id IS NOT NULL")
        .selectExpr(
            *crawls.columns, "id", "bigint(page_offset) + item_index AS position"
        )
    )


def get_current_members(pages: DataFrame) -> DataFrame:
    """Return distinct (`playlist_id`, `id`) pairs from each playlist's latest crawl with a successful response."""
    return (
        get_crawl_tracks(pages, with_size_stats(get_latest_crawls(pages)))
        .select("playlist_id", "id")
        .distinct()
    )


def extract_occurrences_with_position(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `page_id` and return their track occurrences with playlist positions."""
    return extract_track_occurrences(pages.dropDuplicates(["page_id"])).selectExpr(
        "page_id",
        "item_index",
        "playlist_id",
        "crawled_at",
        "bigint(page_offset) + item_index AS playlist_position",
        "id",
        "title",
    )


def flatten_playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested playlist responses into one row per track occurrence."""
    return extract_occurrences_with_position(
        read_table(spark, data_dir, "playlist_pages")
    )
