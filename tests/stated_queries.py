"""Mapping from query functions to the reference SQL that defines their expected results."""

from trackloom.discovery import companions, graph, overlap, relinks
from trackloom.discovery import sql as discovery_sql
from trackloom.models import evaluation, importing, inputs, scoring
from trackloom.models import sql as models_sql
from trackloom.plans import (
    catalog_run,
    clean,
    daily_merge,
    daily_runs,
    ingest,
    landing,
    publish,
    score,
    title_state,
)
from trackloom.plans import sql as plans_sql
from trackloom.records import crawl_lists, features, keyed, playlists
from trackloom.records import sql as records_sql
from trackloom.reports import (
    crawl_health,
    deliveries,
    feature_quality,
    genres,
    history,
    lookups,
)
from trackloom.reports import sql as reports_sql
from trackloom.streaming import cleaning, crawl, live_genres
from trackloom.streaming import sql as streaming_sql

REFERENCE_QUERIES = {
    ingest.crawl_track_titles: plans_sql.CRAWLED_TITLE_STATE_SQL,
    ingest.fetch_audio_features: plans_sql.FETCHED_FEATURES_SQL,
    daily_runs.daily_ingest: plans_sql.INGEST_RUNS_SQL,
    ingest.ingest_rejects: plans_sql.REJECT_REASONS_SQL,
    title_state.title_state_changes: plans_sql.TITLE_CHANGES_SQL,
    title_state.rebuild_title_state: plans_sql.REBUILT_TITLE_STATE_SQL,
    title_state.export_keyed_titles: plans_sql.EXPORTED_TITLES_SQL,
    clean.clean_keyed_files: plans_sql.CLEANED_KEYED_FILES_SQL,
    clean.clean_track_records: plans_sql.CLEANED_RECORDS_SQL,
    landing.clean_dated_landing: plans_sql.CLEANED_DAYS_SQL,
    score.predict_genres: plans_sql.GENRE_TABLE_SQL,
    score.result_files_round_trip: plans_sql.EXPORTED_RESULTS_SQL,
    publish.publish_genre_table: plans_sql.GENRE_TABLE_SQL,
    publish.serve_genre_preview: plans_sql.GENRE_PREVIEW_SQL,
    catalog_run.genre_catalog_end_to_end: plans_sql.GENRE_CATALOG_SQL,
    daily_merge.merge_genre_table_daily: plans_sql.MERGED_GENRE_TABLE_SQL,
    crawl_lists.crawl_list_entries: records_sql.CRAWL_LIST_ENTRIES_SQL,
    playlists.flatten_playlist_items: records_sql.PLAYLIST_ITEMS_SQL,
    keyed.keyed_titles_to_records: records_sql.TITLE_RECORDS_SQL,
    keyed.keyed_features_to_records: records_sql.FEATURE_RECORDS_SQL,
    keyed.keyed_file_shape_check: records_sql.FILE_SHAPES_SQL,
    keyed.infer_feature_schema: records_sql.FEATURE_SCHEMA_SQL,
    features.latest_feature_records: records_sql.COMPACTED_RECORDS_SQL,
    inputs.model_input_vectors: models_sql.INPUT_VECTORS_SQL,
    inputs.decode_genre_codes: models_sql.DECODED_GENRES_SQL,
    inputs.impute_training_means: models_sql.IMPUTED_FEATURES_SQL,
    importing.import_forest_model: models_sql.FOREST_LEAVES_SQL,
    scoring.genre_confidence: models_sql.GENRE_CONFIDENCE_SQL,
    scoring.genre_explanations: models_sql.GENRE_EXPLANATIONS_SQL,
    evaluation.forest_confusion_matrix: models_sql.CONFUSION_MATRIX_SQL,
    evaluation.forest_class_metrics: models_sql.CLASS_METRICS_SQL,
    evaluation.forest_input_importance: models_sql.INPUT_IMPORTANCE_SQL,
    crawl_health.crawl_completeness: reports_sql.CRAWL_COMPLETENESS_SQL,
    crawl_health.missed_crawl_days: reports_sql.MISSED_CRAWL_DAYS_SQL,
    lookups.lookup_outcomes_daily: reports_sql.LOOKUP_OUTCOMES_SQL,
    lookups.feature_lookup_backlog: reports_sql.LOOKUP_BACKLOG_SQL,
    lookups.catalog_coverage: reports_sql.CATALOG_COVERAGE_SQL,
    feature_quality.feature_quality_daily: reports_sql.FEATURE_QUALITY_SQL,
    feature_quality.feature_revisions: reports_sql.FEATURE_REVISIONS_SQL,
    feature_quality.feature_drift: reports_sql.FEATURE_DRIFT_SQL,
    genres.genre_feature_profile: reports_sql.GENRE_PROFILE_SQL,
    genres.playlist_genre_mix: reports_sql.PLAYLIST_GENRE_MIX_SQL,
    genres.daily_genre_share: reports_sql.DAILY_GENRE_SHARE_SQL,
    genres.top_tracks_per_genre: reports_sql.TOP_TRACKS_PER_GENRE_SQL,
    genres.genre_transitions: reports_sql.GENRE_TRANSITIONS_SQL,
    history.playlist_churn: reports_sql.PLAYLIST_CHURN_SQL,
    history.playlist_track_stints: reports_sql.MEMBERSHIP_INTERVALS_SQL,
    history.playlist_sound_as_of: reports_sql.DAILY_AUDIO_MEANS_SQL,
    history.title_history: reports_sql.TITLE_HISTORY_SQL,
    genres.genre_table_changes: reports_sql.GENRE_TABLE_CHANGES_SQL,
    crawl_health.crawl_list_yield: reports_sql.PLAYLIST_YIELD_SQL,
    lookups.lookup_request_batches: reports_sql.LOOKUP_REQUESTS_SQL,
    lookups.recoverable_track_ids: reports_sql.RECOVERABLE_IDS_SQL,
    deliveries.landing_delays: reports_sql.LANDING_DELAYS_SQL,
    deliveries.repeated_keyed_files: reports_sql.DUPLICATE_FILES_SQL,
    overlap.playlist_overlap: discovery_sql.PLAYLIST_OVERLAP_SQL,
    companions.track_companions: discovery_sql.TRACK_COMPANIONS_SQL,
    relinks.relinked_track_groups: discovery_sql.RELINK_GROUPS_SQL,
    graph.propagate_genre_labels: discovery_sql.PROPAGATED_LABELS_SQL,
    graph.track_centrality: discovery_sql.TRACK_CENTRALITY_SQL,
    crawl.stream_title_state: streaming_sql.STREAMED_TITLE_STATE_SQL,
    crawl.stream_new_tracks: streaming_sql.NEW_TRACK_IDS_SQL,
    crawl.stream_crawl_windows: streaming_sql.HOURLY_CRAWL_COUNTS_SQL,
    cleaning.stream_feature_files: streaming_sql.FEATURE_FILE_COUNTS_SQL,
    cleaning.stream_clean_join: streaming_sql.RESPONSES_WITH_TITLES_SQL,
    live_genres.stream_genre_scoring: streaming_sql.SCORED_RECORDS_SQL,
    live_genres.stream_genre_counts: streaming_sql.GENRE_COUNTS_SQL,
}

# Columns omitted from the reference SQL because their exact values are unspecified.
UNCHECKED_COLUMNS = {
    ingest.ingest_rejects: ["raw_text"],
    title_state.export_keyed_titles: ["file_name"],
    crawl.stream_new_tracks: ["playlist_id", "crawled_at"],
}
