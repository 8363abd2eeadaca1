"""Predict genres for cleaned tracks and write id, title and genre as JSON and CSV."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct, when

from trackloom.functions.features import all_present
from trackloom.functions.genres import is_genre_code
from trackloom.models.forest import Forest, save_model
from trackloom.models.importing import current_forest
from trackloom.models.inputs import (
    is_valid_sample,
    filter_valid_samples,
    with_genre_names,
)
from trackloom.models.scoring import with_genres
from trackloom.models.training import ForestSettings, fit_genre_forest
from trackloom.plans.clean import clean_latest_records
from trackloom.records.rejects import rows_to_rejects
from trackloom.schemas import CLEANED_RECORD_SCHEMA, RESULT_SCHEMA, TITLE_SCHEMA
from trackloom.session import run_concurrently
from trackloom.sources.files import read_csv, read_json, write_csv, write_json
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_table, read_tables
from trackloom.workspace import Workspace


def get_unscorable_rejects(tracks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return rows with a null feature as rejects, including the `keep` columns."""
    source_id = "record_id" if "record_id" in tracks.columns else "NULL"
    return rows_to_rejects(
        tracks.filter(~all_present()),
        "cleaned_records",
        "null_feature",
        source_id,
        keep,
    )


def score_with_rejects(
    tracks: DataFrame,
    forest: Forest,
    keep: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Score titled tracks in a single pass and return the materialized results and rejects.

    Results include the `keep` columns. Both outputs include the `partition_by` columns, which are cheap to filter on.
    """
    # Retain the feature columns only for rejected rows.
    rejected = when(isnull("genre"), struct(*tracks.columns)).alias("rejected")
    scored = with_genres(tracks, forest).select(
        "id", "title", "genre", *keep, rejected, *partition_by
    )
    scored = materialize(scored, partition_by)
    rejects = get_unscorable_rejects(
        scored.filter("genre IS NULL").select("rejected.*"), keep=partition_by
    )
    return scored.filter("genre IS NOT NULL").drop("rejected"), rejects


def write_results(results: DataFrame, folder: str) -> None:
    """Overwrite `folder`/json and `folder`/csv with `results`, which is evaluated once per format."""
    results = results.select("id", "title", "genre")
    run_concurrently(
        results.sparkSession,
        lambda: write_json(results, f"{folder}/json"),
        lambda: write_csv(results, f"{folder}/csv"),
    )


def score_tracks(workspace: Workspace, tracks: DataFrame, forest: Forest) -> DataFrame:
    """Score cleaned tracks into a new results snapshot, quarantine the rejects and read back the JSON output."""
    (results, rejects), staging_dir = (
        score_with_rejects(tracks, forest),
        workspace.results.draft(),
    )
    run_concurrently(
        workspace.spark,
        lambda: write_results(results, staging_dir),
        lambda: workspace.quarantine(rejects, "score"),
    )
    workspace.results.commit(staging_dir)
    return read_json(workspace.spark, f"{staging_dir}/json", RESULT_SCHEMA)


def read_record_files(
    workspace: Workspace, name: str, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Read the workspace's title records and the records selected by `name` ('features' or 'cleaned')."""
    spark = workspace.spark
    folder = workspace.path("records")
    return read_json(spark, f"{folder}/titles", TITLE_SCHEMA), read_json(
        spark, f"{folder}/{name}", schema
    )


def score_cleaned_files(workspace: Workspace, forest: Forest) -> DataFrame:
    """Score the latest cleaned record for each track in the workspace.

    Titles come from the title records, which may be newer than the cleaned records.
    """
    titles, cleaned = read_record_files(workspace, "cleaned", CLEANED_RECORD_SCHEMA)
    return score_tracks(workspace, clean_latest_records(titles, cleaned), forest)


def train_model(
    workspace: Workspace,
    labeled: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Fit a genre forest on the valid labeled rows, save it and quarantine the invalid rows."""
    reason = when(is_genre_code("genre_code"), "unusable_input").otherwise(
        "unknown_code"
    )
    rejects = rows_to_rejects(
        labeled.filter(~is_valid_sample()), "labeled_tracks", reason, "sample_id"
    )
    nodes, _ = run_concurrently(
        workspace.spark,
        lambda: fit_genre_forest(filter_valid_samples(labeled), settings),
        lambda: workspace.quarantine(rejects, "train"),
    )
    save_model(nodes, workspace.model_path, settings=asdict(settings))


def predict_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the titles and cleaned records as JSON, then score those files with the saved model."""
    workspace = Workspace.at(spark, out_dir)
    titles, records = read_tables(spark, data_dir, "track_titles", "audio_features")
    forest, *_ = run_concurrently(
        spark,
        lambda: current_forest(workspace, data_dir),
        lambda: write_json(titles, workspace.path("records/titles")),
        lambda: write_json(
            clean_latest_records(titles, records), workspace.path("records/cleaned")
        ),
    )
    titles, cleaned = read_record_files(workspace, "cleaned", CLEANED_RECORD_SCHEMA)
    return score_tracks(workspace, titles.join(cleaned.drop("title"), "id"), forest)


def train_and_predict_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a forest on the labeled tracks, save it and score every cleaned track with the saved model."""
    workspace = Workspace.at(spark, out_dir)
    labeled, titles, records = read_tables(
        spark, data_dir, "labeled_tracks", "track_titles", "audio_features"
    )
    train_model(workspace, labeled)
    return score_tracks(
        workspace,
        clean_latest_records(titles, records),
        Forest.load(spark, workspace.model_path),
    )


def result_files_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the labeled tracks as JSON and CSV and read both back, to show that the round trip is lossless."""
    folder = Workspace.at(spark, out_dir).path("labeled")
    write_results(
        with_genre_names(read_table(spark, data_dir, "labeled_tracks")), folder
    )
    json_df = read_json(spark, f"{folder}/json", RESULT_SCHEMA).selectExpr(
        "'json' AS file_format", "*"
    )
    csv_df = read_csv(spark, f"{folder}/csv", RESULT_SCHEMA).selectExpr(
        "'csv' AS file_format", "*"
    )
    return json_df.unionByName(csv_df)
