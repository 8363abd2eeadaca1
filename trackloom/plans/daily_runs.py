"""Daily ingestion: each run updates the title state and lands the features of every known track."""

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import Future
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, lead, lit, row_number

from trackloom.functions.dates import day_token, on_or_before_day
from trackloom.plans.ingest import (
    Crawl,
    land_answers,
    landing_count_exprs,
    extract_titles_and_rejects,
)
from trackloom.plans.title_state import append_to_title_state, read_title_state
from trackloom.records.features import RESPONSE_ORDER, answers, newest_lookups
from trackloom.records.titles import upsert_title_batches
from trackloom.session import default_settings, in_background, run_concurrently
from trackloom.sources.scratch import release_materialized, materialize
from trackloom.sources.tables import create_values_df
from trackloom.workspace import Workspace

log = logging.getLogger(__name__)

# Scans can only skip whole Parquet pages. At the default 20,000 rows per page, most pages would span many days.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _IncrementalBatch(NamedTuple):
    """Titles and new responses for the pending runs to merge, each materialized and partitioned by day."""

    titles: DataFrame
    answers: DataFrame


def _get_response_watermark(workspace: Workspace) -> date | None:
    label = workspace.answer_state.last_label()
    return date.fromisoformat(label) if label else None


def _get_latest_lookups_per_run(lookups: DataFrame, days: list[date]) -> DataFrame:
    """Return the latest lookup per track and `run_date`, the earliest of `days` on or after the fetch date."""
    first_run_date = array_min(
        F.filter(lit(days), lambda day: day >= expr("date(fetched_at)"))
    )
    return newest_lookups(lookups.withColumn("run_date", first_run_date), "run_date")


def _parse_incremental_batch(
    workspace: Workspace, crawl: Crawl, days: list[date]
) -> _IncrementalBatch:
    """Read the pages for `days` once, along with the lookups newer than the response watermark.

    Page rejects do not depend on state, so they are written directly to their date partitions.
    """
    crawl = crawl.during(days)
    watermark = _get_response_watermark(workspace)
    titles, rejects = extract_titles_and_rejects(
        crawl.pages, crawl.crawl_lists, per_day=True
    )
    lookups = answers(crawl.responses)
    if watermark:
        lookups = lookups.filter(~on_or_before_day(watermark, "fetched_at"))
    *materialized_dfs, _ = run_concurrently(
        workspace.spark,
        lambda: materialize(titles, ["titled_on"]),
        lambda: materialize(_get_latest_lookups_per_run(lookups, days), ["run_date"]),
        lambda: workspace.ingest_rejects.replace_each_day(rejects, "crawl_day", days),
    )
    return _IncrementalBatch(*materialized_dfs)


def _get_lookups_to_land(
    workspace: Workspace, crawl: Crawl, batch: _IncrementalBatch, days: list[date]
) -> DataFrame:
    """Return the stored and new lookups with their `run_date`, or all lookups when reprocessing a day for late data."""
    watermark = _get_response_watermark(workspace)
    if watermark and watermark >= days[0]:
        return _get_latest_lookups_per_run(answers(crawl.during(days).responses), days)
    return (
        workspace.answer_state.read()
        .withColumn("run_date", lit(days[0]))
        .unionByName(batch.answers)
    )


def _build_landing_entries(
    workspace: Workspace, crawl: Crawl, batch: _IncrementalBatch, days: list[date]
) -> DataFrame:
    """Build the entries to land: each track's `answer`, or null, valid from `first_day` through `last_day`.

    The state tables are combined with the batch once, to avoid reshuffling every track for each run date.
    """
    title_batches = batch.titles.selectExpr("*", "titled_on AS version")
    tracks = upsert_title_batches(
        read_title_state(workspace, crawl.seed_titles), title_batches
    ).select("id", "added_on")
    track_window = Window.partitionBy("id").orderBy(*RESPONSE_ORDER)
    lookups = _get_lookups_to_land(workspace, crawl, batch, days).withColumns(
        {
            "replaced_on": lead("run_date").over(track_window),
            "is_first": row_number().over(track_window) == 1,
        }
    )
    response_expr = "struct(answer, run_date, replaced_on)"
    pre_lookup_expr = (
        "struct(NULL AS answer, NULL AS run_date, run_date AS replaced_on)"
    )
    intervals = lookups.selectExpr(
        "id",
        f"inline(if(is_first, array({pre_lookup_expr}, {response_expr}), array({response_expr})))",
    )
    entries = tracks.join(intervals, "id", "left").selectExpr(
        "id",
        "added_on",
        "answer",
        f"greatest(run_date, added_on, DATE '{days[0]}') AS first_day",
        f"coalesce(date_sub(replaced_on, 1), DATE '{days[-1]}') AS last_day",
    )
    return entries.filter("first_day <= last_day")


def _update_response_state(
    workspace: Workspace,
    responses: DataFrame,
    new_responses: DataFrame,
    day: date,
    after: Future | None,
) -> None:
    """Update the response state through the end of `day`."""
    state = workspace.answer_state
    watermark = _get_response_watermark(workspace)
    if watermark and watermark >= day:
        # The day is being reprocessed for late-arriving data, so rebuild from all lookups up to the watermark.
        rebuilt = newest_lookups(
            answers(responses).filter(on_or_before_day(watermark, "fetched_at"))
        )
        state.replace(rebuilt, str(watermark), after)
    else:
        state.add(new_responses, str(day), after)


def _merge_day(
    workspace: Workspace,
    crawl: Crawl,
    batch: _IncrementalBatch,
    day: date,
    after: Future | None,
) -> None:
    """Merge the day's rows into both state tables, committing only once the previous landing (`after`) completes."""
    log.info("ingesting %s", day)
    titles = batch.titles.filter(f"titled_on = DATE '{day}'")
    new_responses = batch.answers.filter(f"run_date = DATE '{day}'").drop("run_date")
    run_concurrently(
        workspace.spark,
        lambda: append_to_title_state(workspace, titles, crawl.seed_titles, after),
        lambda: _update_response_state(
            workspace, crawl.responses, new_responses, day, after
        ),
    )


def ingest_days(
    workspace: Workspace, crawl: Crawl, run_dates: Collection[date]
) -> dict[date, dict[str, int]]:
    """Ingest each run date, oldest first. State updates commit only after the previous run has landed.

    Each run merges its day's pages into the title state and the lookups since the last run into the response
    state, then lands the responses as of the end of that day. Any date can be rerun; this overwrites only
    its own partition and picks up every lookup that arrived too late for an earlier run.

    Returns the `landing_count_exprs` metrics for each date.
    """
    days = sorted(set(run_dates))
    if not days:
        return {}
    batch = _parse_incremental_batch(workspace, crawl, days)
    landing_future = None
    futures_by_day = {}
    entries = _build_landing_entries(workspace, crawl, batch, days)
    materialized_dfs = [*batch]
    if len(days) > 1:
        # Sorting lets each day's scan skip Parquet pages that contain only other days' entries.
        with default_settings(workspace.spark, _SMALL_PAGE_OPTIONS):
            entries = materialize(entries.sortWithinPartitions("first_day", "last_day"))
        materialized_dfs.append(entries)
    with in_background(workspace.spark) as submit:
        for day in days:
            _merge_day(workspace, crawl, batch, day, landing_future)
            day_entries = entries.filter(
                f"first_day <= DATE '{day}' AND last_day >= DATE '{day}'"
            )
            landing_future = futures_by_day[day] = submit(
                land_answers, workspace, day_entries, day
            )
    release_materialized(*materialized_dfs)
    return {day: future.result() for day, future in futures_by_day.items()}


def ingest_day(workspace: Workspace, crawl: Crawl, run_date: date) -> DataFrame:
    """Ingest a single date, as in a scheduled daily run, and return the landed entries."""
    ingest_days(workspace, crawl, [run_date])
    return workspace.landed_answers.read_day(run_date)


def get_pending_days(workspace: Workspace, crawl: Crawl) -> list[date]:
    """Return the crawl dates whose responses have not been landed yet. Merging these dates is idempotent."""
    return sorted(set(crawl.days()) - workspace.landed_answers.finished_days())


def summarize_runs(
    workspace: Workspace, counts_by_day: Mapping[date, dict[str, int]] | None = None
) -> DataFrame:
    """Count the landed tracks, new tracks and tracks with features for each completed run.

    Partitions that already have counts in `counts_by_day`, the result of `ingest_days`, are not rescanned.
    """
    landing_table = workspace.landed_answers
    precomputed = [
        {"day": day, **counts}
        for day, counts in (counts_by_day or {}).items()
        if counts
    ]
    uncounted = landing_table.read().filter(
        ~col("ds").isin([day_token(lit(run["day"])) for run in precomputed])
    )
    counts = uncounted.groupBy("ds").agg(
        *landing_count_exprs(day_token("added_on") == col("ds"))
    )
    if precomputed:
        precomputed_df = workspace.spark.createDataFrame(
            pa.Table.from_pylist(precomputed)
        )
        counts = counts.unionByName(
            precomputed_df.withColumn("ds", day_token("day")).drop("day")
        )
    runs = create_values_df(
        workspace.spark, sorted(landing_table.finished_days()), "day", "date"
    )
    return (
        runs.select(day_token("day").alias("ds")).join(counts, "ds", "left").fillna(0)
    )


def daily_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest `run_date`, or every pending crawl date if omitted, and return the landing counts per run."""
    workspace = Workspace.at(spark, out_dir)
    crawl = Crawl.read(spark, data_dir)
    counts_by_day = ingest_days(
        workspace, crawl, [run_date] if run_date else get_pending_days(workspace, crawl)
    )
    return summarize_runs(workspace, counts_by_day)
