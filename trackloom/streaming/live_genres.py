"""Streaming jobs that score feature records as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from trackloom.functions.genres import UNKNOWN_GENRE
from trackloom.models.forest import Forest
from trackloom.models.importing import current_forest
from trackloom.models.scoring import with_genres
from trackloom.operators.ranking import latest_by
from trackloom.operators.skew import prefilter_by_keys, skew_join
from trackloom.records.features import RECORD_ORDER
from trackloom.records.rejects import rows_to_rejects
from trackloom.schemas import REJECTS_SCHEMA, RESULT_SCHEMA
from trackloom.session import run_concurrently
from trackloom.sources.tables import read_table, stream_table
from trackloom.sources.versioned import VersionedTable
from trackloom.streaming.job import StreamJob, cached, deduplicate_stream
from trackloom.workspace import Workspace

_GENRE_COUNTS_SCHEMA = "genre string, tracks bigint"
_TRACK_GENRES_SCHEMA = "id string, run_date date, record_id bigint, genre string"


def build_scoring_job(
    records: DataFrame, titles: DataFrame, forest: Forest, folder: str
) -> StreamJob:
    """Build a job that appends a result per record, or a reject if its id is not in `titles` or a feature is null."""
    spark = records.sparkSession
    results = VersionedTable(
        spark, f"{folder}/results", f"record_id bigint, run_date date, {RESULT_SCHEMA}"
    )
    rejects = VersionedTable(spark, f"{folder}/rejects", REJECTS_SCHEMA)
    title_lookup = titles.selectExpr("id", "title", "true AS in_state")

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(
            skew_join(
                batch, prefilter_by_keys(title_lookup, batch, "id"), ["id"], "left"
            )
        ) as joined_df:
            valid_df = joined_df.filter("in_state AND genre IS NOT NULL").drop(
                "in_state"
            )
            invalid_df = joined_df.filter("in_state IS NULL OR genre IS NULL")
            reason = expr("if(in_state, 'null_feature', 'not_in_state')")
            run_concurrently(
                spark,
                lambda: results.add(valid_df, once_as=batch_name),
                lambda: rejects.add(
                    rows_to_rejects(invalid_df, "audio_features", reason, "record_id"),
                    once_as=batch_name,
                ),
            )

    # Score before deduplicating, so the state store holds each record's genre rather than its features.
    scored = with_genres(records, forest).select("record_id", "run_date", "id", "genre")
    return StreamJob(
        deduplicate_stream(scored, "record_id"),
        write_batch,
        results.read,
        folder,
        keeps_state=True,
    )


def _sum_by_genre(counts: DataFrame) -> DataFrame:
    return counts.groupBy("genre").agg(expr("sum(tracks) AS tracks"))


def _get_latest_genres(tracks: DataFrame) -> DataFrame:
    return latest_by(tracks, ["id"], [*RECORD_ORDER, "genre"])


def _get_new_or_multi_genre_tracks(scored: DataFrame) -> DataFrame:
    """Return the latest record and genre for each track in a micro-batch that can affect the genre counts.

    These tracks are either new (`is_new`) or have records in multiple genres (`is_mixed`). For an existing track,
    `earlier_genre` is the genre of one of its records from an earlier batch. The state store holds one row per track,
    and records sharing a placeholder id are combined map-side. Batches are identified by their timestamps,
    which Spark preserves on replay and which need not be monotonically increasing.
    """
    genre_expr = "if(min(batch_time) = current_timestamp(), max_by(genre, batch_time), min_by(genre, batch_time))"
    # Select the id from the struct, because Spark fails to cache a micro-batch it knows is sorted by the grouping key.
    return (
        scored.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy("id")
        .agg(
            F.max(struct(*RECORD_ORDER, "genre", "id")).alias("latest"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
            expr("min(genre) != max(genre) AS is_mixed"),
            expr(f"{genre_expr} AS earlier_genre"),
        )
        .filter("is_new OR is_mixed")
        .select("latest.*", "is_new", "is_mixed", "earlier_genre")
    )


def _compute_genre_deltas(tracks: DataFrame, prior_multi_genre: DataFrame) -> DataFrame:
    """Return count deltas in the `tracks` column: +1 for each track's current genre and -1 for its previous one.

    A track missing from `prior_multi_genre` had only one genre, so any earlier record gives its previous genre.
    """
    existing = tracks.filter("NOT is_new").select("id", "earlier_genre")
    prior = prefilter_by_keys(
        prior_multi_genre.selectExpr("id", "genre AS counted_as"), existing, "id"
    )
    decrements = existing.join(prior, "id", "left").selectExpr(
        "coalesce(counted_as, earlier_genre) AS genre", "-1 AS tracks"
    )
    return tracks.selectExpr("genre", "1 AS tracks").unionByName(decrements)


def build_genre_counts_job(
    records: DataFrame, forest: Forest, folder: str
) -> StreamJob:
    """Build a job that counts tracks per genre. A newer record moves its track from the old genre to the new one."""
    counts = VersionedTable(
        records.sparkSession, f"{folder}/counts", _GENRE_COUNTS_SCHEMA, _sum_by_genre
    )
    multi_genre = VersionedTable(
        records.sparkSession,
        f"{folder}/mixed_tracks",
        _TRACK_GENRES_SCHEMA,
        _get_latest_genres,
    )

    def write_batch(tracks: DataFrame, batch_name: str) -> None:
        # Write the counts first: even on replay, they must use the multi-genre table as it was before this batch.
        counts.add(
            _sum_by_genre(_compute_genre_deltas(tracks, multi_genre.read())),
            once_as=batch_name,
        )
        multi_genre.add(
            tracks.filter("is_mixed").select("id", *RECORD_ORDER, "genre"),
            once_as=batch_name,
        )

    scored = with_genres(records.filter("id IS NOT NULL"), forest).selectExpr(
        "id", *RECORD_ORDER, f"coalesce(genre, '{UNKNOWN_GENRE}') AS genre"
    )
    return StreamJob(
        updates=_get_new_or_multi_genre_tracks(scored),
        store=write_batch,
        result=lambda: counts.read().filter("tracks > 0"),
        folder=folder,
        keeps_state=True,
    )


def stream_genre_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming feature records with the saved model, deduplicated by record id."""
    workspace = Workspace.at(spark, out_dir)
    titles = read_table(spark, data_dir, "track_titles")
    forest = current_forest(workspace, data_dir)
    records = stream_table(spark, data_dir, "audio_features")
    return build_scoring_job(
        records, titles, forest, workspace.path("streams/scoring")
    ).run(every)


def stream_genre_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the track counts per genre from incoming feature records."""
    workspace = Workspace.at(spark, out_dir)
    records = stream_table(spark, data_dir, "audio_features")
    forest = current_forest(workspace, data_dir)
    return build_genre_counts_job(
        records, forest, workspace.path("streams/genre_counts")
    ).run(every)
