"""Streaming jobs that turn incoming files and responses into clean records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from trackloom.operators.ranking import latest_by
from trackloom.records.features import RESPONSE_ORDER, answers
from trackloom.records.keyed import parse_feature_entries, filter_feature_records
from trackloom.records.playlists import ITEM_ORDER, extract_track_occurrences
from trackloom.records.rejects import get_feature_entry_rejects
from trackloom.schemas import (
    RESPONSE_SCHEMA,
    FEATURE_COLUMNS_DDL,
    FEATURES,
    REJECTS_SCHEMA,
    TITLE_SCHEMA,
)
from trackloom.session import in_background
from trackloom.sources.dated_folders import DatePartitionedTable
from trackloom.sources.tables import stream_table
from trackloom.sources.versioned import VersionedTable
from trackloom.streaming.job import StreamJob, cached
from trackloom.workspace import Workspace


def build_feature_files_job(files: DataFrame, folder: str) -> StreamJob:
    """Build a job that flattens keyed feature files into date-partitioned records and rejects, and logs each file."""
    spark = files.sparkSession
    records = DatePartitionedTable(
        spark,
        f"{folder}/records",
        f"file_id bigint, entry_key string, {RESPONSE_SCHEMA}",
    )
    rejects = DatePartitionedTable(spark, f"{folder}/rejects", REJECTS_SCHEMA)
    processed_files = DatePartitionedTable(spark, f"{folder}/files", "file_id bigint")

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(parse_feature_entries(batch)) as entries, in_background(
            spark
        ) as submit:
            submit(
                processed_files.add_batch, batch.drop("body"), "run_date", batch_name
            )
            submit(
                records.add_batch,
                filter_feature_records(entries),
                "run_date",
                batch_name,
            )
            submit(
                rejects.add_batch,
                get_feature_entry_rejects(entries, keep=["run_date"]),
                "run_date",
                batch_name,
            )

    def count_by_run_date() -> DataFrame:
        return (
            processed_files.read()
            .selectExpr("ds", "'file' AS kind")
            .unionByName(records.read().selectExpr("ds", "'record' AS kind"))
            .unionByName(rejects.read().selectExpr("ds", "reason AS kind"))
            .groupBy("ds")
            .agg(
                expr("count_if(kind = 'file') AS files"),
                expr("count_if(kind = 'bad_file') AS bad_files"),
                expr("count_if(kind = 'record') AS records"),
                expr("count_if(kind = 'null_entry') AS null_entries"),
                expr("count_if(kind = 'not_object') AS not_objects"),
            )
        )

    return StreamJob(
        files.select("file_id", "run_date", "body"),
        write_batch,
        count_by_run_date,
        folder,
    )


def build_clean_join_job(
    pages: DataFrame, responses: DataFrame, folder: str
) -> StreamJob:
    """Build a job that joins each track's latest title to its latest non-null feature result, in any arrival order.

    A stream-stream join without watermarks would retain every row and emit every matching pair. Instead, both
    streams feed a single aggregation, whose state holds one title and one feature result per track.
    """
    schema = f"{TITLE_SCHEMA}, {FEATURE_COLUMNS_DDL}, batch string"
    keep_latest = partial(latest_by, keys=["id"], order=["batch"])
    cleaned = VersionedTable(
        pages.sparkSession, f"{folder}/cleaned", schema, keep_latest
    )

    fields = ", ".join(f"answer.{name}" for name in FEATURES)
    titles = extract_track_occurrences(pages).selectExpr(
        "id", f"struct({', '.join(ITEM_ORDER)}, title) AS item"
    )
    lookups = answers(responses).filter("answer IS NOT NULL")
    lookups = lookups.selectExpr(
        "id",
        f"struct({', '.join(RESPONSE_ORDER)}, struct({fields}) AS features) AS lookup",
    )
    updates = (
        titles.unionByName(lookups, allowMissingColumns=True)
        .groupBy("id")
        .agg(expr("max(item) AS item"), expr("max(lookup) AS lookup"))
        .filter("item IS NOT NULL AND lookup IS NOT NULL")
        .select("id", "item.title", "lookup.features.*")
    )
    return StreamJob(
        updates=updates,
        store=lambda batch, batch_name: cleaned.add(
            batch.withColumn("batch", lit(batch_name)), once_as=batch_name
        ),
        result=lambda: cleaned.read().drop("batch"),
        folder=folder,
        keeps_state=True,
    )


def stream_feature_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten incoming keyed feature files and return file, record and reject counts per run date."""
    files = stream_table(spark, data_dir, "feature_files")
    return build_feature_files_job(
        files, Workspace.at(spark, out_dir).path("streams/feature_files")
    ).run(every)


def stream_clean_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the cleaned track records from incoming playlist pages and feature responses."""
    pages = stream_table(spark, data_dir, "playlist_pages")
    responses = stream_table(spark, data_dir, "feature_responses")
    return build_clean_join_job(
        pages, responses, Workspace.at(spark, out_dir).path("streams/clean_join")
    ).run(every)
