"""Parse the manually maintained lists that define which playlists to crawl and in what order."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.ranking import latest_by
from trackloom.operators.running_totals import with_running_totals
from trackloom.records.keyed import explode_entries
from trackloom.sources.tables import read_table


def get_listed_playlists(crawl_lists: DataFrame) -> DataFrame:
    """Return one row per listed playlist with its latest name, `listings` count and `first_listing` (crawl order)."""
    playlists = latest_by(
        explode_entries(crawl_lists),
        keys=["entry_key"],
        order=["file_id", "position"],
        first_listing="min(struct(file_id, position))",
        listings="count(*)",
    )
    return playlists.selectExpr(
        "entry_key AS playlist_id",
        "value AS playlist_name",
        "first_listing",
        "listings",
    )


def rank_playlists_by_crawl_order(crawl_lists: DataFrame) -> DataFrame:
    """Return the listed playlists with a 1-based `crawl_rank` assigned in order of first listing."""
    ranked = with_running_totals(
        get_listed_playlists(crawl_lists), [], ["first_listing"], crawl_rank="1"
    )
    return ranked.select("playlist_id", "playlist_name", "crawl_rank", "listings")


def crawl_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyed crawl lists and return the playlists ranked by crawl order."""
    return rank_playlists_by_crawl_order(read_table(spark, data_dir, "crawl_lists"))
