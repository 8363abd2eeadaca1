"""DuckDB reference queries that the tests compare with each stream's output after all input is processed."""

from trackloom.models.sql import SCORED_TRACKS, scored_tracks_sql
from trackloom.records.sql import (
    RESPONSE_FEATURES,
    FEATURE_ENTRIES,
    IS_OBJECT,
    LATEST_OCCURRENCES,
    LATEST_RECORDS,
)

STREAMED_TITLE_STATE_SQL = f"""
SELECT id, if(seen.id IS NULL, state.title, seen.title) AS title, crawled_at AS last_crawled_at
FROM track_titles state FULL JOIN ({LATEST_OCCURRENCES}) seen USING (id)
"""

# The page recorded for a queued track depends on arrival order, so only the ids are selected.
NEW_TRACK_IDS_SQL = (
    f"SELECT id FROM ({LATEST_OCCURRENCES}) ANTI JOIN track_titles USING (id)"
)

HOURLY_CRAWL_COUNTS_SQL = """
SELECT date_trunc('hour', crawled_at) AS hour_start, count(*) AS page_count,
       count(*) FILTER (items IS NULL) AS failed_pages, coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       count(*) FILTER (landed_at > crawled_at + INTERVAL 1 HOUR) AS late_pages
FROM (SELECT DISTINCT ON (page_id) * FROM playlist_pages) GROUP BY 1
"""

FEATURE_FILE_COUNTS_SQL = f"""
SELECT strftime(run_date, '%Y%m%d') AS ds, count(DISTINCT file_id) AS files,
       count(*) FILTER (NOT is_object) AS bad_files, count(*) FILTER (kind = 'OBJECT') AS records,
       count(*) FILTER (kind = 'NULL') AS null_entries, count(*) FILTER (kind NOT IN ('OBJECT', 'NULL')) AS not_objects
FROM (SELECT file_id, run_date, {IS_OBJECT} AS is_object FROM feature_files)
LEFT JOIN ({FEATURE_ENTRIES}) USING (file_id, run_date) GROUP BY run_date
"""

RESPONSES_WITH_TITLES_SQL = f"""
WITH found AS (
    SELECT track_id AS id, results[1] AS answer FROM feature_responses WHERE results[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT id, title, {RESPONSE_FEATURES} FROM ({LATEST_OCCURRENCES}) JOIN found USING (id)
"""

SCORED_RECORDS_SQL = f"""
SELECT record_id, run_date, id, title, genre
FROM ({scored_tracks_sql("SELECT DISTINCT ON (record_id) * FROM audio_features", "record_id")}) JOIN track_titles USING (id)
"""

GENRE_COUNTS_SQL = f"""
SELECT coalesce(genre, 'unknown') AS genre, count(*) AS tracks
FROM ({LATEST_RECORDS}) LEFT JOIN ({SCORED_TRACKS}) USING (id) GROUP BY 1
"""
