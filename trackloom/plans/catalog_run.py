"""The end-to-end pipeline as restartable stages: ingest, clean, score and publish."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackloom.functions.features import all_present
from trackloom.models.forest import Forest
from trackloom.models.importing import current_forest
from trackloom.models.scoring import with_genres
from trackloom.plans.clean import (
    clean_latest_records,
    clean_records,
    find_untitled_records,
)
from trackloom.plans.daily_runs import ingest_days
from trackloom.plans.ingest import Crawl, land_answers, merge_pages
from trackloom.plans.publish import GENRE_TABLE, publish_results
from trackloom.plans.score import get_unscorable_rejects, write_results
from trackloom.plans.stages import Stage, read_ledger, run_stages, write_and_count
from trackloom.records.features import responses_to_records, get_latest_responses
from trackloom.records.rejects import rows_to_rejects
from trackloom.schemas import FEATURE_COLUMNS_DDL, RESULT_SCHEMA, TITLE_SCHEMA
from trackloom.session import in_background, run_concurrently
from trackloom.sources.files import read_csv
from trackloom.sources.tables import read_tables
from trackloom.workspace import Workspace

_CLEANED_TRACK_SCHEMA = f"{TITLE_SCHEMA}, entry_key string, {FEATURE_COLUMNS_DDL}"


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _ingest_stage(
    workspace: Workspace, crawl: Crawl, run_date: date, one_day: bool
) -> Stage:
    def write(pages: DataFrame, _folder: str) -> int:
        if one_day:
            counts = ingest_days(workspace, crawl, [run_date])[run_date]
        else:
            state = merge_pages(workspace, pages, crawl.crawl_lists, crawl.seed_titles)
            counts = land_answers(
                workspace,
                state.join(get_latest_responses(crawl.responses), "id", "left"),
                run_date,
            )
        return counts["tracks"]

    return Stage(
        "ingest", write, lambda _folder: workspace.landed_answers.read_day(run_date)
    )


def _clean_stage(
    workspace: Workspace, write_fn: Callable[[DataFrame, str], int]
) -> Stage:
    return Stage(
        "clean",
        write_fn,
        lambda folder: workspace.spark.read.schema(_CLEANED_TRACK_SCHEMA).parquet(
            folder
        ),
    )


def _clean_responses(workspace: Workspace, answers: DataFrame, folder: str) -> int:
    """Clean and write the landed responses, quarantine rejects with a reason, and return the number of rows written."""
    titles = workspace.title_state.read().select("id", "title")
    records = responses_to_records(answers)
    not_found = rows_to_rejects(
        answers.filter("NOT found").select("id", "added_on"),
        "feature_responses",
        "no_answer",
    )
    # Only tracks in the title state were requested, so only a relinked response can have an id missing from it.
    relinked = records.filter("id != entry_key")
    # Relinks are also the only source of hot keys, so both joins can share one sample of the records.
    unmatched = rows_to_rejects(
        find_untitled_records(titles, relinked, sample_from=records),
        "feature_responses",
        "not_in_state",
    )
    cleaned_count, _ = run_concurrently(
        workspace.spark,
        lambda: write_and_count(
            _write_parquet, clean_records(titles, records, sample_from=records), folder
        ),
        lambda: workspace.quarantine(not_found.unionByName(unmatched), "clean"),
    )
    return cleaned_count


def _score_stage(workspace: Workspace, forest: Forest) -> Stage:
    def write(tracks: DataFrame, folder: str) -> int:
        results = with_genres(tracks.filter(all_present()), forest).select(
            "id", "title", "genre"
        )
        scored_count, _ = run_concurrently(
            workspace.spark,
            lambda: write_and_count(_write_parquet, results, folder),
            lambda: workspace.quarantine(get_unscorable_rejects(tracks), "score"),
        )
        return scored_count

    return Stage(
        "score",
        write,
        lambda folder: workspace.spark.read.schema(RESULT_SCHEMA).parquet(folder),
    )


def _publish_stage(
    workspace: Workspace, table_name: str, run_date: date | None = None
) -> Stage:
    # Publish on read, so that resuming a completed run also re-registers the table if it is missing from the catalog.
    def publish_and_read(folder: str) -> DataFrame:
        publish_results(workspace, folder, table_name, run_date)
        return read_csv(workspace.spark, f"{folder}/csv", RESULT_SCHEMA)

    return Stage("publish", partial(write_and_count, write_results), publish_and_read)


def build_refresh_stages(
    workspace: Workspace,
    titles: DataFrame,
    forest: Forest,
    table_name: str = GENRE_TABLE,
) -> list[Stage]:
    """Build the stages that clean and score each track's latest feature record and publish the genre table."""

    def clean(records: DataFrame, folder: str) -> int:
        return write_and_count(
            _write_parquet, clean_latest_records(titles, records), folder
        )

    return [
        _clean_stage(workspace, clean),
        _score_stage(workspace, forest),
        _publish_stage(workspace, table_name),
    ]


def run_catalog(
    workspace: Workspace,
    crawl: Crawl,
    forest: Forest,
    run_date: date,
    one_day: bool,
    run_id: str | None = None,
    table_name: str = GENRE_TABLE,
) -> DataFrame:
    """Run the pipeline on the full crawl, or only on `run_date` if `one_day` is set, and return the published table.

    Calling this again with the same `run_id`, by default the run date, resumes the run. The table points to
    the previous run's files until the new ones are complete, and never reverts to an earlier date.
    Every track in the title state produces either a published row or a reject from the 'clean' or 'score' stage.
    """
    stages = [
        _ingest_stage(workspace, crawl, run_date, one_day),
        _clean_stage(workspace, partial(_clean_responses, workspace)),
        _score_stage(workspace, forest),
        _publish_stage(workspace, table_name, run_date),
    ]
    pages = crawl.during([run_date]).pages if one_day else crawl.pages
    page_count = None if one_day else sum(crawl.pages_per_day.values())
    run_stages(pages, stages, workspace.path(f"runs/{run_id or run_date}"), page_count)
    return workspace.spark.table(table_name)


def genre_catalog_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest, clean, score and publish in one resumable run, and return the published table.

    If `run_date` is given, only that day's pages are merged into the stored state, for daily incremental runs.
    Otherwise, all pages are merged and the run date is the latest crawl date.
    """
    workspace = Workspace.at(spark, out_dir)
    crawl = Crawl.read(spark, data_dir)
    with in_background(spark) as submit:
        forest_future = submit(current_forest, workspace, data_dir)
        effective_date = run_date or max(crawl.days(), default=date.today())
    return run_catalog(
        workspace,
        crawl,
        forest_future.result(),
        effective_date,
        one_day=run_date is not None,
        run_id=run_id,
    )


def refresh_genre_table(
    spark: SparkSession, data_dir: str, out_dir: str, run_id: str
) -> DataFrame:
    """Clean, score and publish the feature records, resuming the run if interrupted, and return its ledger."""
    workspace = Workspace(spark, out_dir)
    titles, records = read_tables(spark, data_dir, "track_titles", "audio_features")
    run_folder = workspace.path(f"refreshes/{run_id}")
    run_stages(
        records,
        build_refresh_stages(workspace, titles, current_forest(workspace, data_dir)),
        run_folder,
    )
    return read_ledger(spark, run_folder)
