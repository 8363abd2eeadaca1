"""DuckDB reference queries for this package's jobs. Tests compare their results with the job output."""

from trackloom.models.sql import (
    DECODED_GENRES_SQL,
    SCORED_DAYS,
    SCORED_TRACKS,
    scored_tracks_sql,
)
from trackloom.records.sql import (
    RESPONSE_FEATURES,
    CRAWL_LIST_ENTRIES_SQL,
    ENTRY_FEATURES,
    ENTRY_ID,
    FEATURE_ENTRIES,
    FEATURE_LIST,
    IS_OBJECT,
    ITEMS,
    KEYED_FILES,
    ITEM_ORDER_DESC,
    LATEST_OCCURRENCES,
    LATEST_RESPONSES,
    TRACK_OCCURRENCES,
    TITLE_ENTRIES,
)

_LISTED_OCCURRENCES = f"SELECT * FROM ({TRACK_OCCURRENCES}) JOIN ({CRAWL_LIST_ENTRIES_SQL}) USING (playlist_id)"

CRAWLED_TITLE_STATE_SQL = f"""
WITH crawled AS (
    SELECT id, title FROM ({_LISTED_OCCURRENCES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawl_day DESC, crawl_rank DESC, {ITEM_ORDER_DESC}) = 1
)
SELECT * FROM crawled UNION ALL SELECT id, title FROM track_titles ANTI JOIN crawled USING (id)
"""

FETCHED_FEATURES_SQL = f"""
SELECT id, answer IS NOT NULL AS found, answer.id AS answer_id, {RESPONSE_FEATURES}
FROM track_titles LEFT JOIN ({LATEST_RESPONSES}) USING (id)
"""

INGEST_RUNS_SQL = f"""
WITH runs AS (SELECT DISTINCT crawled_at::DATE AS run_date FROM playlist_pages),
known AS (
    SELECT id, NULL::DATE AS added_on FROM track_titles
    UNION ALL SELECT id, min(crawl_day) FROM ({_LISTED_OCCURRENCES}) ANTI JOIN track_titles USING (id) GROUP BY id
), landed AS (
    SELECT run_date, id, added_on = run_date AS is_new, results[1] IS NOT NULL AS found
    FROM runs JOIN known ON coalesce(added_on <= run_date, true)
    LEFT JOIN feature_responses ON track_id = id AND fetched_at::DATE <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT strftime(run_date, '%Y%m%d') AS ds, count(id) AS tracks, count(id) FILTER (is_new) AS new_tracks,
       count(id) FILTER (found) AS with_features, count(id) FILTER (NOT found) AS null_entries
FROM runs LEFT JOIN landed USING (run_date) GROUP BY run_date
"""

# `raw_text` is omitted because its format is unspecified.
REJECT_REASONS_SQL = f"""
SELECT DISTINCT 'playlist_pages' AS source, page_id AS source_id, '' AS entry_key, 'failed_call' AS reason
FROM playlist_pages WHERE items IS NULL
UNION ALL
SELECT 'playlist_pages', page_id, item_index::VARCHAR, if(item.track IS NULL, 'null_track', 'null_id')
FROM ({ITEMS}) WHERE item.track.id IS NULL
UNION ALL
SELECT source, file_id, '', 'bad_file' FROM ({KEYED_FILES}) WHERE NOT {IS_OBJECT}
UNION ALL
SELECT 'feature_files', file_id, entry_key, if(kind = 'NULL', 'null_entry', 'not_object')
FROM ({FEATURE_ENTRIES}) WHERE kind != 'OBJECT'
"""

_LATEST_FILE_PER_RUN = "QUALIFY row_number() OVER (PARTITION BY run_date, entry_key ORDER BY file_id DESC) = 1"

CLEANED_KEYED_FILES_SQL = f"""
WITH titles AS (SELECT run_date, entry_key AS id, value ->> '$' AS title FROM ({TITLE_ENTRIES}) {_LATEST_FILE_PER_RUN}),
entries AS (SELECT * FROM ({FEATURE_ENTRIES}) {_LATEST_FILE_PER_RUN}),
records AS (SELECT run_date, {ENTRY_ID} AS id, {ENTRY_FEATURES} FROM entries WHERE kind = 'OBJECT')
SELECT strftime(run_date, '%Y%m%d') AS ds, id, title, {FEATURE_LIST} FROM titles JOIN records USING (run_date, id)
"""

CLEANED_RECORDS_SQL = f"""
SELECT id, title, record_id, run_date, {FEATURE_LIST} FROM track_titles JOIN audio_features USING (id)
"""

CLEANED_DAYS_SQL = f"SELECT strftime(run_date, '%Y%m%d') AS ds, * EXCLUDE (run_date) FROM ({CLEANED_RECORDS_SQL})"

GENRE_TABLE_SQL = (
    f"SELECT id, title, genre FROM ({SCORED_TRACKS}) JOIN track_titles USING (id)"
)

GENRE_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY id)::INT AS row_no, * FROM ({GENRE_TABLE_SQL}) QUALIFY row_no <= 10
"""

_RESPONSE_RECORDS = f"""
SELECT id AS asked_id, coalesce(answer.id, id) AS track_id, {RESPONSE_FEATURES}
FROM ({CRAWLED_TITLE_STATE_SQL}) JOIN ({LATEST_RESPONSES}) USING (id)
"""

GENRE_CATALOG_SQL = f"""
SELECT id, title, genre
FROM ({scored_tracks_sql(_RESPONSE_RECORDS, "asked_id")}) JOIN ({CRAWLED_TITLE_STATE_SQL}) ON id = track_id
"""

MERGED_GENRE_TABLE_SQL = f"""
SELECT id, title, arg_max(genre, run_date) AS genre, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM ({SCORED_DAYS}) JOIN track_titles USING (id) GROUP BY id, title
"""

TITLE_CHANGES_SQL = f"""
SELECT id, state.title AS old_title, if(batch.id IS NULL, state.title, batch.title) AS new_title,
       CASE WHEN state.id IS NULL THEN 'insert' WHEN batch.id IS NULL THEN 'keep'
            WHEN state.title IS DISTINCT FROM batch.title THEN 'update' ELSE 'same' END AS outcome
FROM track_titles state FULL JOIN ({LATEST_OCCURRENCES}) batch USING (id)
"""

REBUILT_TITLE_STATE_SQL = f"""
SELECT entry_key AS id, last(value ->> '$' ORDER BY run_date, file_id) AS title,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date, count(DISTINCT file_id) AS files
FROM ({TITLE_ENTRIES}) GROUP BY entry_key
"""

# `file_name` is omitted because the assignment of ids to files is unspecified.
EXPORTED_TITLES_SQL = "SELECT id, title FROM track_titles"

EXPORTED_RESULTS_SQL = f"""
SELECT unnest(['json', 'csv']) AS file_format, labeled_tracks.id, title, genre
FROM labeled_tracks JOIN ({DECODED_GENRES_SQL}) USING (sample_id)
"""
