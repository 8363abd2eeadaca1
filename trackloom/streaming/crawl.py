"""Streaming jobs over playlist pages. None uses a watermark, since late pages must never be dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.functions.dates import hour_start
from trackloom.operators.ranking import latest_by
from trackloom.operators.skew import prefilter_by_keys
from trackloom.records.playlists import (
    ITEM_ORDER,
    get_latest_titles,
    extract_track_id_occurrences,
)
from trackloom.schemas import TITLE_SCHEMA
from trackloom.sources.tables import read_table, stream_table
from trackloom.sources.versioned import VersionedTable
from trackloom.streaming.job import StreamJob, deduplicate_stream
from trackloom.workspace import Workspace

_HOURLY_COUNT_COLUMNS = ("page_count", "failed_pages", "item_count", "late_pages")


def build_title_state_job(
    pages: DataFrame, initial_titles: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts incoming titles into a state table seeded with `initial_titles`.

    Each title is stored with its crawl order columns, so a late page never overwrites a newer title.
    """
    schema = f"{TITLE_SCHEMA}, crawled_at timestamp_ntz, page_offset int, page_id bigint, item_index int"
    keep_latest = partial(latest_by, keys=["id"], order=ITEM_ORDER)
    state = VersionedTable(
        initial_titles.sparkSession, f"{folder}/titles", schema, keep_latest
    )
    if not state.exists():
        state.replace(
            state.read().unionByName(
                initial_titles.select("id", "title"), allowMissingColumns=True
            )
        )
    return StreamJob(
        updates=pages.select("crawled_at", "page_offset", "page_id", "items"),
        store=lambda batch, batch_name: state.add(
            get_latest_titles(batch), once_as=batch_name
        ),
        result=lambda: state.read().selectExpr(
            "id", "title", "crawled_at AS last_crawled_at"
        ),
        folder=folder,
    )


def build_new_tracks_job(
    pages: DataFrame, known_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that enqueues each track missing from `known_df` once, with a page from its first micro-batch."""
    schema = "id string, playlist_id string, crawled_at timestamp_ntz"
    queue = VersionedTable(pages.sparkSession, f"{folder}/queue", schema)

    def write_batch(df: DataFrame, batch_name: str) -> None:
        queue.add(
            df.join(
                prefilter_by_keys(known_df.select("id"), df, "id"), "id", "left_anti"
            ),
            once_as=batch_name,
        )

    first_seen = deduplicate_stream(
        extract_track_id_occurrences(pages).select("id", "crawled_at", "playlist_id"),
        "id",
    )
    return StreamJob(first_seen, write_batch, queue.read, folder, keeps_state=True)


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *[expr(f"sum({name}) AS {name}") for name in _HOURLY_COUNT_COLUMNS]
    )


def build_hourly_crawl_counts_job(pages: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts pages, failed calls, items and late pages per crawl hour, deduplicated by page id."""
    schema = ", ".join(
        [
            "hour_start timestamp_ntz",
            *[f"{name} bigint" for name in _HOURLY_COUNT_COLUMNS],
        ]
    )
    hourly_counts = VersionedTable(
        pages.sparkSession, f"{folder}/hours", schema, _sum_by_hour
    )
    page_metrics = pages.withColumn("hour_start", hour_start("crawled_at")).selectExpr(
        "page_id",
        "hour_start",
        "1 AS page_count",
        "int(items IS NULL) AS failed_pages",
        "coalesce(array_size(items), 0) AS item_count",
        "int(landed_at > crawled_at + INTERVAL 1 HOUR) AS late_pages",
    )
    return StreamJob(
        updates=deduplicate_stream(page_metrics, "page_id"),
        store=lambda batch, batch_name: hourly_counts.add(
            _sum_by_hour(batch), once_as=batch_name
        ),
        result=hourly_counts.read,
        folder=folder,
        keeps_state=True,
    )


def stream_title_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the title state from incoming playlist pages."""
    pages = stream_table(spark, data_dir, "playlist_pages")
    titles = read_table(spark, data_dir, "track_titles")
    return build_title_state_job(
        pages, titles, Workspace.at(spark, out_dir).path("streams/title_state")
    ).run(every)


def stream_new_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Queue each newly discovered track for a feature lookup, exactly once."""
    pages = stream_table(spark, data_dir, "playlist_pages")
    known_df = read_table(spark, data_dir, "track_titles")
    return build_new_tracks_job(
        pages, known_df, Workspace.at(spark, out_dir).path("streams/new_tracks")
    ).run(every)


def stream_crawl_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the hourly crawl metrics: volume, failed calls and late pages."""
    pages = stream_table(spark, data_dir, "playlist_pages")
    return build_hourly_crawl_counts_job(
        pages, Workspace.at(spark, out_dir).path("streams/crawl_hours")
    ).run(every)
