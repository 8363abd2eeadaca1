"""Clean feature records by dropping link fields and joining in track titles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, monotonically_increasing_id, when, xxhash64

from trackloom.functions.dates import day_token
from trackloom.operators.ranking import latest_by
from trackloom.operators.skew import SALTING_COLUMNS, skew_join, repartition_small_scan
from trackloom.records.features import get_latest_records
from trackloom.records.keyed import (
    explode_entries,
    parse_feature_entries,
    filter_feature_records,
)
from trackloom.records.rejects import get_feature_entry_rejects, get_file_rejects
from trackloom.schemas import (
    RESPONSE_SCHEMA,
    FEATURE_RECORD_SCHEMA,
    LINK_FIELDS,
    TITLE_SCHEMA,
)
from trackloom.session import in_background, run_concurrently
from trackloom.sources.files import read_json, write_json
from trackloom.sources.open_json import read_json_with_extra_fields, write_open_json
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_tables
from trackloom.workspace import Workspace


def clean_records(
    titles: DataFrame,
    records: DataFrame,
    keys: Sequence[str] = ("id",),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join `records` with `titles`, dropping link fields and placing the `titles` columns first.

    Pass `sample_from` to detect hot keys from a copy of the records that is cheaper to scan.
    """
    records = records.drop(*LINK_FIELDS).filter("id IS NOT NULL")
    record_cols = [
        records[f"`{name.replace('`', '``')}`"]
        for name in records.columns
        if name not in titles.columns
    ]
    joined = skew_join(
        records.select(*keys, *record_cols), titles, keys, sample_from=sample_from
    )
    return joined.select(*titles.columns, *record_cols)


def find_untitled_records(
    titles: DataFrame, records: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the `records` whose id is not in `titles`. See `clean_records`, which drops them, for `sample_from`."""
    joined = skew_join(
        records, titles.selectExpr("id", "true AS titled"), ["id"], "left", sample_from
    )
    return joined.filter("titled IS NULL").drop("titled")


def clean_latest_records(titles: DataFrame, records: DataFrame) -> DataFrame:
    """Like `clean_records`, but keep only each track's latest record. Deduplicating first eliminates join skew."""
    return titles.select("id", "title").join(get_latest_records(records), "id")


def clean_record_files(
    spark: SparkSession,
    folder: str,
    title_schema: str = TITLE_SCHEMA,
    record_schema: str = FEATURE_RECORD_SCHEMA,
    keys: Sequence[str] = ("id",),
    infer_schema: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Clean the JSON records in `folder`/titles and `folder`/features into `folder`/cleaned, and read the result back.

    With `infer_schema`, an extra pass discovers fields missing from `record_schema` so that they are preserved.
    """
    titles = read_json(spark, f"{folder}/titles", title_schema)
    if infer_schema:
        records = read_json_with_extra_fields(
            spark,
            f"{folder}/features",
            record_schema,
            [*titles.columns, *SALTING_COLUMNS],
        )
    else:
        records = read_json(spark, f"{folder}/features", record_schema)
    cleaned = clean_records(titles, records, keys, sample_from)
    write_json(cleaned, f"{folder}/cleaned")
    return read_json(spark, f"{folder}/cleaned", cleaned.schema)


def write_keyed_as_records(
    workspace: Workspace,
    title_files: DataFrame,
    feature_files: DataFrame,
    folder: str,
    group_cols: Sequence[str] = (),
    keep_unknown_fields: bool = False,
) -> None:
    """Convert keyed files to JSON records in `folder`/titles and `folder`/features, and quarantine invalid data.

    Entries are deduplicated by key and `group_cols`, keeping the last entry in the file with the highest
    `file_id`. If that is a feature entry whose value is not a JSON object, no record is written.

    Without `group_cols`, each key is accounted for exactly once: its record keeps its `file_id` and `entry_key`
    and gets a `record_id`, and an invalid entry is quarantined only if it is the latest for its key.
    """
    dedup_keys = [*group_cols, "entry_key"]
    with in_background(workspace.spark) as submit:
        titles = latest_by(
            explode_entries(title_files), dedup_keys, ["file_id", "position"]
        )
        submit(
            write_json,
            titles.selectExpr(*group_cols, "entry_key AS id", "value AS title"),
            f"{folder}/titles",
        )
        entries = parse_feature_entries(
            repartition_small_scan(feature_files), keep_unknown_fields
        )
        # Rows for invalid or empty files have no key. A unique id keeps them through deduplication in the same scan.
        entries = entries.withColumn(
            "keyless_row", when(isnull("entry_key"), monotonically_increasing_id())
        )
        # Parsing is expensive, so materialize once for both the records and the rejects.
        entries = materialize(entries)
        latest_entries = latest_by(
            entries, [*dedup_keys, "keyless_row"], ["file_id"]
        ).drop("keyless_row")
        if group_cols:
            records = filter_feature_records(latest_entries).drop(
                "file_id", "entry_key"
            )
        else:
            records = filter_feature_records(latest_entries).withColumn(
                "record_id", xxhash64("entry_key")
            )
        if keep_unknown_fields:
            submit(write_open_json, records, "unknown_fields", f"{folder}/features")
        else:
            submit(write_json, records, f"{folder}/features")
        rejects = get_feature_entry_rejects(entries if group_cols else latest_entries)
        workspace.quarantine(
            rejects.unionByName(get_file_rejects(title_files, "title_files")), "clean"
        )


def _clean_keyed_tables(
    workspace: Workspace, data_dir: str, keep_unknown_fields: bool
) -> DataFrame:
    spark = workspace.spark
    folder = workspace.path("keyed_records")
    title_files, feature_files = (
        files.select(day_token("run_date").alias("ds"), "file_id", "body")
        for files in read_tables(spark, data_dir, "title_files", "feature_files")
    )
    write_keyed_as_records(
        workspace, title_files, feature_files, folder, ["ds"], keep_unknown_fields
    )
    schemas = f"ds string, {TITLE_SCHEMA}", f"ds string, {RESPONSE_SCHEMA}"
    return clean_record_files(
        spark, folder, *schemas, keys=["ds", "id"], infer_schema=keep_unknown_fields
    )


def clean_keyed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert keyed title and feature files to records, quarantine invalid data, and clean the records per run date."""
    return _clean_keyed_tables(
        Workspace.at(spark, out_dir), data_dir, keep_unknown_fields=False
    )


def clean_inferred_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the keyed files with an inferred schema to preserve new fields added by the feature service.

    Field names that collide (case-insensitively) get trailing underscores. Fields with mixed types become strings.
    """
    return _clean_keyed_tables(
        Workspace.at(spark, out_dir), data_dir, keep_unknown_fields=True
    )


def clean_track_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the titles and feature records from all runs as JSON, and clean them to produce the model input."""
    folder = Workspace.at(spark, out_dir).path("records")
    titles, records = read_tables(spark, data_dir, "track_titles", "audio_features")
    run_concurrently(
        spark,
        lambda: write_json(titles, f"{folder}/titles"),
        lambda: write_json(records, f"{folder}/features"),
    )
    return clean_record_files(spark, folder, sample_from=records)
