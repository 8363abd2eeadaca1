"""Ingest tracks from the listed playlists, then look up the features of every known track."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from trackloom.functions.dates import crawl_day, on_or_after_day, on_or_before_day
from trackloom.operators.skew import skew_join
from trackloom.plans.title_state import (
    extract_crawled_titles,
    read_title_state,
    update_title_state,
)
from trackloom.records.crawl_lists import get_listed_playlists
from trackloom.records.features import get_latest_responses
from trackloom.records.keyed import KEYED_TABLES, explode_entries
from trackloom.records.rejects import get_landed_rejects, get_page_rejects
from trackloom.schemas import RESPONSE_SCHEMA, FEATURES, PLAYLIST_PAGES_SCHEMA
from trackloom.session import run_concurrently
from trackloom.sources.files import read_json, write_json
from trackloom.sources.keyed_files import read_keyed_files, write_keyed_files
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_table, read_tables
from trackloom.workspace import Workspace


@dataclass(frozen=True)
class Crawl:
    """Raw crawler output and the seed titles used to initialize the title state."""

    crawl_lists: DataFrame
    pages: DataFrame
    responses: DataFrame
    seed_titles: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Crawl":
        """Read the crawl tables from `data_dir`."""
        tables = read_tables(
            spark, data_dir, "crawl_lists", "playlist_pages", "feature_responses"
        )
        return cls(
            *tables, read_table(spark, data_dir, "track_titles", missing_ok=True)
        )

    @cached_property
    def pages_per_day(self) -> dict[date, int]:
        """The number of landed pages per crawl date, including duplicates."""
        return dict(self.pages.groupBy(crawl_day()).count().collect())

    def days(self) -> list[date]:
        """Return the dates on which any playlist was crawled, oldest first."""
        return sorted(self.pages_per_day)

    def during(self, days: Collection[date]) -> "Crawl":
        """Filter to the pages crawled on one or more `days` and all lookups through the end of the last day."""
        # The range predicate is pushed down to the Parquet scan, whereas the list of days would not be.
        in_range = on_or_after_day(min(days), "crawled_at") & on_or_before_day(
            max(days), "crawled_at"
        )
        return replace(
            self,
            pages=self.pages.filter(in_range & expr("date(crawled_at)").isin(*days)),
            responses=self.responses.filter(on_or_before_day(max(days), "fetched_at")),
        )


def extract_titles_and_rejects(
    pages: DataFrame,
    crawl_lists: DataFrame,
    per_day: bool = False,
    sample_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the listed playlists' titles (see `extract_crawled_titles`) and their invalid items by `crawl_day`.

    The pages are read once. Among playlists crawled on the same day, the one listed later takes precedence.
    Pass `sample_from` to detect hot playlist ids from a copy of the pages that is cheaper to scan.
    """
    playlists = get_listed_playlists(crawl_lists).select("playlist_id", "first_listing")
    pages = pages.drop("landed_at", "total_items")
    pages = materialize(
        skew_join(pages, playlists, ["playlist_id"], sample_from=sample_from).drop(
            "playlist_id"
        )
    )
    rejects = get_page_rejects(pages.select("*", crawl_day()), keep=["crawl_day"])
    return extract_crawled_titles(pages, "first_listing", per_day), rejects


def merge_pages(
    workspace: Workspace,
    pages: DataFrame,
    crawl_lists: DataFrame,
    seed_titles: DataFrame | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Upsert the listed playlists' titles, overwrite the rejects for their crawl dates, and return the title state."""
    titles, rejects = extract_titles_and_rejects(
        pages, crawl_lists, sample_from=sample_from
    )
    crawl_days = (pages if sample_from is None else sample_from).select(crawl_day())
    state, _ = run_concurrently(
        workspace.spark,
        lambda: update_title_state(workspace, titles, seed_titles),
        lambda: workspace.ingest_rejects.replace_days(
            rejects, "crawl_day", taken_from=crawl_days
        ),
    )
    return state


def landing_count_exprs(is_new: Column) -> list[Column]:
    """Return aggregate expressions that count a run's landed entries. `is_new` is true for tracks added by the run."""
    return [
        expr("count(*) AS tracks"),
        count_if(is_new).alias("new_tracks"),
        expr("count_if(found) AS with_features"),
        expr("count_if(NOT found) AS null_entries"),
    ]


def land_answers(
    workspace: Workspace, answered: DataFrame, run_date: date
) -> dict[str, int]:
    """Overwrite the `run_date` partition with the `answer`, or null, of every track known as of that date.

    Returns the `landing_count_exprs` metrics, which are observed during the write.
    """
    known_tracks = answered.filter(f"added_on IS NULL OR added_on <= DATE '{run_date}'")
    entries = known_tracks.selectExpr(
        "id", "added_on", "answer IS NOT NULL AS found", "answer"
    )
    observation = Observation()
    count_exprs = landing_count_exprs(expr(f"added_on = DATE '{run_date}'"))
    workspace.landed_answers.replace_day(
        entries.observe(observation, *count_exprs), run_date
    )
    return observation.get


def crawl_track_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the playlist responses as JSON and merge the listed playlists' titles into the title state."""
    workspace = Workspace.at(spark, out_dir)
    crawl_lists, pages = read_tables(spark, data_dir, "crawl_lists", "playlist_pages")
    write_json(pages, workspace.path("raw/playlist_pages"))
    landed_pages = read_json(
        spark, workspace.path("raw/playlist_pages"), PLAYLIST_PAGES_SCHEMA
    )
    seed_titles = read_table(spark, data_dir, "track_titles", missing_ok=True)
    return merge_pages(
        workspace, landed_pages, crawl_lists, seed_titles, sample_from=pages
    ).select("id", "title")


def fetch_audio_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each known track's latest response, or null, to keyed files, and read them back."""
    workspace = Workspace.at(spark, out_dir)
    seed_titles = read_table(
        spark, data_dir, "track_titles", missing_ok=workspace.title_state.exists()
    )
    tracks = read_title_state(workspace, seed_titles).select("id")
    path = workspace.path("keyed/features")
    track_responses = tracks.join(
        get_latest_responses(read_table(spark, data_dir, "feature_responses")),
        "id",
        "left",
    )
    write_keyed_files(track_responses, "id", "answer", path, entries=tracks.count())
    feature_cols = [f"value.{name}" for name in FEATURES]
    return explode_entries(
        read_keyed_files(spark, path), f"struct<{RESPONSE_SCHEMA}>"
    ).selectExpr(
        "entry_key AS id",
        "value IS NOT NULL AS found",
        "value.id AS answer_id",
        *feature_cols,
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid file, feature entry and playlist item in one table, with its rejection reason."""
    workspace = Workspace.at(spark, out_dir)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("playlist_pages", *KEYED_TABLES)
    }
    workspace.quarantine(get_landed_rejects(tables), "landed")
    return workspace.rejects("landed")
