"""Reports on feature lookup outcomes and tracks with missing features or titles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, expr, lit, struct, translate

from trackloom.functions.features import all_present
from trackloom.operators.running_totals import with_running_totals
from trackloom.operators.skew import skew_join
from trackloom.records.playlists import (
    get_current_members,
    extract_track_id_occurrences,
)
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_table, read_tables

IDS_PER_REQUEST = 100


def _deduplicate_lookups(responses: DataFrame) -> DataFrame:
    """Deduplicate lookups, projecting results to outcome flags first to reduce the shuffle size."""
    return responses.selectExpr(
        "response_id",
        "track_id",
        "fetched_at",
        "results IS NULL AS is_failed",
        "get(results, 0) IS NOT NULL AS is_found",
        "get(results, 0).id != track_id AS is_relinked",
    ).distinct()


def count_daily_outcomes(responses: DataFrame) -> DataFrame:
    """Count daily API calls by outcome, along with repeated calls for tracks that were already found."""
    first_successes = (
        responses.filter("get(results, 0) IS NOT NULL")
        .groupBy("track_id")
        .agg(expr("min(struct(fetched_at, response_id)) AS first_found"))
    )
    return (
        skew_join(
            _deduplicate_lookups(responses),
            first_successes,
            ["track_id"],
            "left",
            sample_from=responses,
        )
        .groupBy(expr("date(fetched_at) AS fetch_day"))
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(is_failed) AS failed"),
            expr("count_if(NOT is_failed AND NOT is_found) AS unknown_tracks"),
            expr("count_if(is_found) AS found"),
            expr("count_if(is_relinked) AS relinked"),
            expr(
                "count_if(struct(fetched_at, response_id) > first_found) AS repeated_calls"
            ),
        )
    )


def get_lookup_backlog(
    titles: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return known tracks for which no lookup has ever found features, with the attempt count and reason."""
    known_ids = (
        titles.select("id")
        .unionByName(extract_track_id_occurrences(pages).select("id"))
        .distinct()
    )
    lookup_stats = (
        _deduplicate_lookups(responses)
        .groupBy(expr("track_id AS id"))
        .agg(
            expr("count(*) AS calls"),
            expr("max(fetched_at) AS last_fetched_at"),
            expr("bool_and(is_failed) AS all_failed"),
            expr("bool_or(is_found) AS answered"),
        )
    )
    return (
        known_ids.join(lookup_stats, "id", "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "id",
            "coalesce(calls, 0) AS attempts",
            "last_fetched_at",
            "CASE WHEN calls IS NULL THEN 'never_asked' WHEN all_failed THEN 'calls_failed' "
            "ELSE 'unknown_track' END AS reason",
        )
    )


def batch_requests(
    backlog: DataFrame, members: DataFrame, ids_per_request: int = IDS_PER_REQUEST
) -> DataFrame:
    """Split the backlog into request batches, assigning each track a `request_no` and a position (`place`).

    Tracks with fewer attempts go first, so that repeatedly failing lookups don't exhaust the API quota.
    Ties are broken by descending playlist count.
    """
    playlist_counts = members.groupBy("id").agg(expr("count(*) AS playlists"))
    pending_tracks = (
        backlog.select("id", "attempts").join(playlist_counts, "id", "left").fillna(0)
    )
    pending_tracks = materialize(
        pending_tracks.selectExpr("*", "-playlists AS obscurity")
    )
    return with_running_totals(
        pending_tracks, [], ["attempts", "obscurity", "id"], turn="1"
    ).selectExpr(
        f"(turn - 1) DIV {ids_per_request} + 1 AS request_no",
        f"int((turn - 1) % {ids_per_request}) + 1 AS place",
        "id",
        "attempts",
        "playlists",
    )


def match_malformed_ids(titles: DataFrame, records: DataFrame) -> DataFrame:
    """Return ids in `records` that are missing from `titles` but match exactly one after trimming and lowercasing."""
    join_key = translate(
        btrim("id", lit(" \t\r\n")), ascii_uppercase, ascii_lowercase
    ).alias("plain_id")
    unambiguous_ids = (
        titles.groupBy(join_key)
        .agg(expr("min(id) AS state_id"), expr("count(*) AS ids"))
        .filter("ids = 1")
    )
    unmatched_ids = (
        records.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("max(run_date) AS last_run_date"))
        .join(titles, "id", "left_anti")
    )
    return (
        unmatched_ids.select("*", join_key)
        .join(unambiguous_ids, "plain_id")
        .select("id", "state_id", "last_run_date")
    )


def compute_catalog_coverage(
    pages: DataFrame, titles: DataFrame, records: DataFrame
) -> DataFrame:
    """Return every track id with the sources it appears in and the first reason, if any, that it cannot be scored."""
    crawled_ids = (
        extract_track_id_occurrences(pages)
        .selectExpr("id", "true AS in_playlists")
        .distinct()
    )
    state_ids = titles.selectExpr("id", "true AS in_state")
    feature_records = records.select(
        "id",
        struct("run_date", "record_id", all_present().alias("complete")).alias(
            "record"
        ),
    )
    status_expr = """
        CASE
            WHEN NOT in_state THEN 'not_in_state'
            WHEN latest IS NULL THEN 'no_features'
            WHEN NOT latest.complete THEN 'null_feature'
            ELSE 'ready'
        END AS status"""
    return (
        crawled_ids.unionByName(state_ids, allowMissingColumns=True)
        .unionByName(feature_records, allowMissingColumns=True)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("count(in_playlists) > 0 AS in_playlists"),
            expr("count(in_state) > 0 AS in_state"),
            expr("max(record) AS latest"),
        )
        .selectExpr(
            "id",
            "in_playlists",
            "in_state",
            "latest IS NOT NULL AS in_features",
            status_expr,
        )
    )


def lookup_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feature lookup outcomes, including failed, unknown, relinked and repeated calls."""
    return count_daily_outcomes(read_table(spark, data_dir, "feature_responses"))


def feature_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks that still need a lookup, so that a run does not have to refetch every known track."""
    return get_lookup_backlog(
        *read_tables(
            spark, data_dir, "track_titles", "playlist_pages", "feature_responses"
        )
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile track ids across sources, showing which tracks cleaning and scoring would silently drop."""
    return compute_catalog_coverage(
        *read_tables(
            spark, data_dir, "playlist_pages", "track_titles", "audio_features"
        )
    )


def lookup_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the lookup backlog into requests of up to 100 ids in priority order, to avoid one API call per track."""
    members = get_current_members(read_table(spark, data_dir, "playlist_pages"))
    return batch_requests(feature_lookup_backlog(spark, data_dir), members)


def recoverable_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature records that cleaning drops only because their id has surrounding whitespace or the wrong case."""
    return match_malformed_ids(
        *read_tables(spark, data_dir, "track_titles", "audio_features")
    )
