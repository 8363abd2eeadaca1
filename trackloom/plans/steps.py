"""Pipeline for the crawlers' keyed JSON files, run as a single job or as separately scheduled steps.

Each step reads the previous step's output from the workspace. No input tables are required, only a saved model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackloom.models.forest import Forest
from trackloom.plans.clean import (
    clean_record_files,
    find_untitled_records,
    write_keyed_as_records,
)
from trackloom.plans.publish import (
    GENRE_TABLE,
    preview_table,
    render_preview_html,
    publish_results,
)
from trackloom.plans.score import read_record_files, score_cleaned_files, score_tracks
from trackloom.records.rejects import rows_to_rejects
from trackloom.schemas import FEATURE_RECORD_SCHEMA
from trackloom.session import run_concurrently
from trackloom.sources.files import read_json
from trackloom.sources.filesystem import write_text
from trackloom.sources.keyed_files import read_numbered_files
from trackloom.sources.scratch import release_materialized, materialize
from trackloom.workspace import Workspace

# Records from keyed files retain their source file and key for lineage.
KEYED_RECORD_SCHEMA = f"{FEATURE_RECORD_SCHEMA}, file_id bigint, entry_key string"


def convert_keyed_folders(
    spark: SparkSession,
    titles_dir: str,
    features_dir: str,
    out_dir: str,
    run_date: date | None = None,
) -> DataFrame:
    """Convert folders of keyed title and feature files to JSON records and return the feature records.

    On conflict, the file whose name sorts last takes precedence. File ids in rejects follow the same order.
    Unknown fields are preserved in the written records. A missing folder raises an error.
    """
    workspace = Workspace(spark, out_dir)
    title_files, feature_files = run_concurrently(
        spark,
        # Materialize the title files: both records and rejects need them, and opening and numbering each is expensive.
        lambda: materialize(read_numbered_files(spark, titles_dir)),
        lambda: read_numbered_files(spark, features_dir),
    )
    feature_files = feature_files.withColumn("run_date", lit(run_date or date.today()))
    write_keyed_as_records(
        workspace,
        title_files,
        feature_files,
        workspace.path("records"),
        keep_unknown_fields=True,
    )
    release_materialized(title_files)
    return read_json(spark, workspace.path("records/features"), FEATURE_RECORD_SCHEMA)


def clean_landed_records(
    spark: SparkSession,
    out_dir: str,
    infer_schema: bool = False,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Clean the workspace's title and feature records. With `infer_schema`, unknown fields are preserved.

    If the feature records have already been joined, pass them as `sample_from` to reuse their detected hot keys.
    """
    folder = Workspace(spark, out_dir).path("records")
    return clean_record_files(
        spark,
        folder,
        record_schema=KEYED_RECORD_SCHEMA,
        infer_schema=infer_schema,
        sample_from=sample_from,
    )


def score_cleaned_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Score each track's latest cleaned record with the workspace's model and write JSON and CSV results."""
    workspace = Workspace(spark, out_dir)
    return score_cleaned_files(workspace, Forest.load(spark, workspace.model_path))


def publish_scored_results(
    spark: SparkSession, out_dir: str, table: str = GENRE_TABLE
) -> DataFrame:
    """Publish the workspace's results as a table, write its first ten rows as HTML and return those rows."""
    workspace = Workspace(spark, out_dir)
    publish_results(workspace, workspace.results.current().folder, table)
    write_text(
        spark, workspace.path("final/index.html"), render_preview_html(spark, table)
    )
    return preview_table(spark, table)


def publish_keyed_folders(
    spark: SparkSession,
    titles_dir: str,
    features_dir: str,
    out_dir: str,
    table: str = GENRE_TABLE,
) -> DataFrame:
    """Convert, clean, score and publish folders of keyed files, and return the published table.

    Every feature key produces either a row or a reject, even when multiple keys resolve to the same track.
    """
    workspace = Workspace(spark, out_dir)
    forest = Forest.load(spark, workspace.model_path)
    convert_keyed_folders(spark, titles_dir, features_dir, out_dir)
    titles, records = read_record_files(workspace, "features", KEYED_RECORD_SCHEMA)
    untitled = find_untitled_records(titles, records)
    run_concurrently(
        spark,
        lambda: score_tracks(
            workspace, clean_landed_records(spark, out_dir, sample_from=records), forest
        ),
        lambda: workspace.quarantine(
            rows_to_rejects(untitled, "feature_files", "not_in_state", "file_id"),
            "titles",
        ),
    )
    return publish_results(workspace, workspace.results.current().folder, table)
