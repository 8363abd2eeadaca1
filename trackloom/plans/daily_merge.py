"""Incrementally update the genre table by scoring only each day's records."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trackloom.models.forest import Forest
from trackloom.models.importing import current_forest
from trackloom.operators.ranking import latest_by
from trackloom.plans.score import score_with_rejects
from trackloom.records.features import get_latest_daily_records
from trackloom.schemas import REJECTS_SCHEMA, RESULT_SCHEMA
from trackloom.session import in_background
from trackloom.sources.dated_folders import DatePartitionedTable
from trackloom.sources.tables import read_tables
from trackloom.sources.versioned import VersionedTable
from trackloom.workspace import Workspace

log = logging.getLogger(__name__)


def _merge_daily_rows(rows: DataFrame) -> DataFrame:
    """Keep each track's latest row and earliest `first_run_date`, making merges idempotent and order-independent."""
    return latest_by(
        rows,
        ["id"],
        ["last_run_date", "record_id"],
        first_run_date="min(first_run_date)",
    )


def _genre_table(workspace: Workspace) -> VersionedTable:
    schema = (
        f"{RESULT_SCHEMA}, first_run_date date, last_run_date date, record_id bigint"
    )
    return VersionedTable(
        workspace.spark, workspace.path("state/genres"), schema, _merge_daily_rows
    )


def get_merge_reject_folders(workspace: Workspace) -> DatePartitionedTable:
    """Return the table of records excluded from the merge because of a null feature, partitioned by run date."""
    return DatePartitionedTable(
        workspace.spark, workspace.path("rejects/merge"), REJECTS_SCHEMA
    )


def merge_days(
    workspace: Workspace, records: DataFrame, titles: DataFrame, forest: Forest
) -> None:
    """Score each titled track's latest record per run date, and upsert the results into the genre table in date order.

    Each merge writes only that day's rows, regardless of table size.
    """
    tracks = get_latest_daily_records(records).join(titles.select("id", "title"), "id")
    results, rejects = score_with_rejects(
        tracks, forest, keep=["record_id"], partition_by=["run_date"]
    )
    updates = results.selectExpr(
        "*", "run_date AS first_run_date", "run_date AS last_run_date"
    )
    table = _genre_table(workspace)
    with in_background(workspace.spark) as submit:
        submit(
            get_merge_reject_folders(workspace).replace_days,
            rejects,
            "run_date",
            records,
        )
        for (run_date,) in sorted(results.select("run_date").distinct().collect()):
            log.info("merging the genres of %s", run_date)
            table.add(updates.filter(f"run_date = DATE '{run_date}'").drop("run_date"))


def read_merged_genres(workspace: Workspace) -> DataFrame:
    """Return each track's latest genre with the first and last run dates on which it was scored."""
    return _genre_table(workspace).read().drop("record_id")


def merge_genre_table_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge `run_date`, or each date in order if omitted, into the genre table without a full rescore."""
    workspace = Workspace.at(spark, out_dir)
    records, titles = read_tables(spark, data_dir, "audio_features", "track_titles")
    if run_date:
        records = records.filter(f"run_date = DATE '{run_date}'")
    merge_days(workspace, records, titles, current_forest(workspace, data_dir))
    return read_merged_genres(workspace)
