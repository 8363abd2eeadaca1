"""Registry of CLI jobs, grouped by topic. Each job takes a SparkSession and returns a DataFrame."""

from trackloom.discovery import companions, graph, overlap, relinks, sound, suggestions
from trackloom.models import (
    evaluation,
    importing,
    inputs,
    popularity,
    promotion,
    scoring,
    validation,
)
from trackloom.plans import (
    catalog_run,
    clean,
    daily_merge,
    daily_runs,
    ingest,
    landing,
    publish,
    score,
    steps,
)
from trackloom.plans.title_state import (
    export_keyed_titles,
    rebuild_title_state,
    title_state_changes,
)
from trackloom.records import crawl_lists, features, keyed, playlists
from trackloom.reports import (
    crawl_health,
    deliveries,
    estimates,
    feature_quality,
    genres,
    history,
    lookups,
)
from trackloom.streaming import cleaning, crawl, live_genres

TOPICS = {
    "The whole flow": (
        catalog_run.genre_catalog_end_to_end,
        catalog_run.refresh_genre_table,
        daily_merge.merge_genre_table_daily,
        steps.publish_keyed_folders,
    ),
    "Separate steps on one workspace": (
        steps.convert_keyed_folders,
        steps.clean_landed_records,
        steps.score_cleaned_records,
        steps.publish_scored_results,
    ),
    "Ingest": (
        daily_runs.daily_ingest,
        ingest.crawl_track_titles,
        ingest.fetch_audio_features,
        ingest.ingest_rejects,
        landing.land_feature_records,
        title_state_changes,
        rebuild_title_state,
        export_keyed_titles,
    ),
    "Records": (
        crawl_lists.crawl_list_entries,
        playlists.flatten_playlist_items,
        keyed.keyed_titles_to_records,
        keyed.keyed_features_to_records,
        keyed.keyed_file_shape_check,
        keyed.infer_feature_schema,
        features.latest_feature_records,
    ),
    "Clean, score and publish": (
        clean.clean_keyed_files,
        clean.clean_inferred_records,
        clean.clean_track_records,
        landing.clean_dated_landing,
        score.predict_genres,
        score.train_and_predict_genres,
        score.result_files_round_trip,
        publish.publish_genre_table,
        publish.serve_genre_preview,
    ),
    "Models": (
        importing.import_forest_model,
        inputs.model_input_vectors,
        inputs.decode_genre_codes,
        inputs.impute_training_means,
        scoring.genre_confidence,
        scoring.genre_explanations,
        evaluation.forest_confusion_matrix,
        evaluation.forest_class_metrics,
        evaluation.forest_input_importance,
        validation.cross_validate_genre_forest,
        validation.tune_genre_forest,
        promotion.promote_genre_model,
        popularity.predict_popularity,
    ),
    "Health of the crawl and the data": (
        crawl_health.crawl_completeness,
        crawl_health.missed_crawl_days,
        crawl_health.crawl_list_yield,
        deliveries.landing_delays,
        deliveries.repeated_keyed_files,
        lookups.lookup_outcomes_daily,
        lookups.feature_lookup_backlog,
        lookups.lookup_request_batches,
        lookups.catalog_coverage,
        lookups.recoverable_track_ids,
        feature_quality.feature_quality_daily,
        feature_quality.feature_revisions,
        feature_quality.feature_drift,
        estimates.approx_distinct_tracks,
        estimates.approx_feature_quantiles,
        estimates.approx_frequent_tracks,
    ),
    "Genres and playlists over time": (
        genres.genre_feature_profile,
        genres.playlist_genre_mix,
        genres.daily_genre_share,
        genres.top_tracks_per_genre,
        genres.genre_transitions,
        genres.genre_table_changes,
        history.playlist_churn,
        history.playlist_track_stints,
        history.playlist_sound_as_of,
        history.title_history,
    ),
    "Discovery": (
        overlap.playlist_overlap,
        companions.track_companions,
        relinks.relinked_track_groups,
        graph.propagate_genre_labels,
        graph.track_centrality,
        sound.similar_tracks,
        sound.sound_clusters,
        suggestions.suggest_playlist_tracks,
    ),
    "Streams": (
        crawl.stream_title_state,
        crawl.stream_new_tracks,
        crawl.stream_crawl_windows,
        cleaning.stream_feature_files,
        cleaning.stream_clean_join,
        live_genres.stream_genre_scoring,
        live_genres.stream_genre_counts,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
