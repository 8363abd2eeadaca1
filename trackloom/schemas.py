"""Column names and schemas for the input tables and the files passed between jobs."""

# Audio feature names and their data types, in column order.
FEATURE_TYPES = {
    "danceability": "double",
    "energy": "double",
    "music_key": "int",
    "loudness": "double",
    "music_mode": "int",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "duration_ms": "bigint",
    "time_signature": "int",
}
FEATURES = tuple(FEATURE_TYPES)

# Continuous features, which form the feature space for audio similarity.
CONTINUOUS_FEATURES = tuple(
    name for name, data_type in FEATURE_TYPES.items() if data_type == "double"
)

# Feature response fields that hold API resource metadata rather than audio features.
LINK_FIELDS = ("type", "uri", "track_href", "analysis_url")

FEATURE_COLUMNS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)
LINK_COLUMNS_DDL = ", ".join(f"{name} string" for name in LINK_FIELDS)

TITLE_SCHEMA = "id string, title string"
RESPONSE_SCHEMA = f"id string, {FEATURE_COLUMNS_DDL}, {LINK_COLUMNS_DDL}"
FEATURE_RECORD_SCHEMA = f"record_id bigint, run_date date, {RESPONSE_SCHEMA}"
CLEANED_RECORD_SCHEMA = (
    f"{TITLE_SCHEMA}, record_id bigint, run_date date, {FEATURE_COLUMNS_DDL}"
)
RESULT_SCHEMA = f"{TITLE_SCHEMA}, genre string"
REJECTS_SCHEMA = (
    "source string, source_id bigint, entry_key string, reason string, raw_text string"
)
KEYED_FILES_SCHEMA = (
    "file_id bigint, run_date date, landed_at timestamp_ntz, body string"
)
PLAYLIST_PAGES_SCHEMA = (
    "page_id bigint, playlist_id string, crawled_at timestamp_ntz, landed_at timestamp_ntz, "
    "page_offset int, total_items int, items array<struct<track: struct<id: string, name: string>>>"
)

TABLE_SCHEMAS = {
    "crawl_lists": "file_id bigint, body string",
    "playlist_pages": PLAYLIST_PAGES_SCHEMA,
    "feature_responses": (
        f"response_id bigint, track_id string, fetched_at timestamp_ntz, results array<struct<{RESPONSE_SCHEMA}>>"
    ),
    "title_files": KEYED_FILES_SCHEMA,
    "feature_files": KEYED_FILES_SCHEMA,
    "track_titles": TITLE_SCHEMA,
    "audio_features": FEATURE_RECORD_SCHEMA,
    "labeled_tracks": f"sample_id bigint, {TITLE_SCHEMA}, {FEATURE_COLUMNS_DDL}, popularity int, genre_code int",
    "forest_nodes": (
        "node_id bigint, tree_id bigint, is_root boolean, is_leaf boolean, feature string, "
        "threshold double, left_id bigint, right_id bigint, class_shares array<double>"
    ),
}
