"""What this package's reports return, stated plainly in DuckDB SQL. The tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

from trackloom.models.sql import SCORED_DAYS, SCORED_TRACKS, scored_tracks_sql
from trackloom.records.sql import (
    COMPLETE_TRACKS,
    CRAWL_LIST_ENTRIES_SQL,
    CURRENT_MEMBERS,
    DAILY_RECORDS,
    FEATURE_NAMES,
    FEATURE_VALUES,
    KEYED_FILES,
    ITEM_ORDER_DESC,
    LATEST_RECORDS,
    LIST_ENTRIES,
    PLACEMENTS,
    TRACK_OCCURRENCES,
)

CRAWL_COMPLETENESS_SQL = """
WITH counted AS (
    SELECT playlist_id, crawled_at, len(items) AS length FROM playlist_pages WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playlist_id, crawled_at, page_offset ORDER BY page_id DESC) = 1
), crawls AS (SELECT playlist_id, crawled_at, max(total_items) AS expected FROM playlist_pages GROUP BY ALL)
SELECT playlist_id, crawled_at, count(length) AS good_pages, coalesce(sum(length), 0)::BIGINT AS received,
       expected, coalesce(good_pages > 0 AND received = expected, false) AS is_complete
FROM crawls LEFT JOIN counted USING (playlist_id, crawled_at) GROUP BY playlist_id, crawled_at, expected
"""

MISSED_CRAWL_DAYS_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(crawled_at::DATE), max(crawled_at::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM playlist_pages
), missed AS (
    SELECT entry_key AS playlist_id, day FROM ({LIST_ENTRIES}), calendar
    EXCEPT SELECT playlist_id, crawled_at::DATE FROM playlist_pages WHERE items IS NOT NULL
)
SELECT playlist_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS missed_days
FROM (SELECT *, day - row_number() OVER (PARTITION BY playlist_id ORDER BY day)::INT AS stretch FROM missed)
GROUP BY playlist_id, stretch
"""

LOOKUP_OUTCOMES_SQL = """
WITH calls AS (
    SELECT *, count(results[1]) OVER (PARTITION BY track_id ORDER BY fetched_at, response_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS found_before
    FROM (SELECT DISTINCT ON (response_id) * FROM feature_responses)
)
SELECT fetched_at::DATE AS fetch_day, count(*) AS calls, count(*) FILTER (results IS NULL) AS failed,
       count(*) FILTER (results IS NOT NULL AND results[1] IS NULL) AS unknown_tracks, count(results[1]) AS found,
       count(*) FILTER (results[1].id != track_id) AS relinked, count(*) FILTER (found_before > 0) AS repeated_calls
FROM calls GROUP BY 1
"""

LOOKUP_BACKLOG_SQL = f"""
SELECT id, count(DISTINCT response_id) AS attempts, max(fetched_at) AS last_fetched_at,
       CASE WHEN attempts = 0 THEN 'never_asked' WHEN count(results) = 0 THEN 'calls_failed'
            ELSE 'unknown_track' END AS reason
FROM (SELECT id FROM track_titles UNION SELECT id FROM ({TRACK_OCCURRENCES})) LEFT JOIN feature_responses ON track_id = id
GROUP BY id HAVING count(results[1]) = 0
"""

CATALOG_COVERAGE_SQL = f"""
WITH crawled AS (SELECT id FROM ({TRACK_OCCURRENCES})), looked_up AS (SELECT id FROM audio_features WHERE id IS NOT NULL)
SELECT id, id IN (FROM crawled) AS in_playlists, id IN (SELECT id FROM track_titles) AS in_state,
       id IN (FROM looked_up) AS in_features,
       CASE WHEN id NOT IN (SELECT id FROM track_titles) THEN 'not_in_state'
            WHEN id NOT IN (FROM looked_up) THEN 'no_features'
            WHEN id NOT IN (SELECT id FROM ({COMPLETE_TRACKS})) THEN 'null_feature' ELSE 'ready' END AS status
FROM (FROM crawled UNION FROM looked_up UNION SELECT id FROM track_titles)
"""

FEATURE_QUALITY_SQL = f"""
SELECT run_date, feature, count(*) AS records, count(*) - count(value) AS null_values, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS stddev_value
FROM (SELECT run_date, {FEATURE_VALUES} FROM (SELECT DISTINCT ON (record_id) * FROM audio_features)) GROUP BY ALL
"""

FEATURE_REVISIONS_SQL = f"""
SELECT id, run_date, feature, lag(run_date) OVER by_run AS previous_run_date, lag(value) OVER by_run AS old_value,
       value AS new_value
FROM (SELECT id, run_date, {FEATURE_VALUES} FROM ({DAILY_RECORDS}))
WINDOW by_run AS (PARTITION BY id, feature ORDER BY run_date)
QUALIFY previous_run_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT true AS trains, {FEATURE_VALUES} FROM labeled_tracks
    UNION ALL SELECT false, {FEATURE_VALUES} FROM ({LATEST_RECORDS})
), gaps AS (
    SELECT *, count(*) FILTER (trains) OVER so_far / nullif(count(*) FILTER (trains) OVER whole, 0)
            - count(*) FILTER (NOT trains) OVER so_far / nullif(count(*) FILTER (NOT trains) OVER whole, 0) AS gap
    FROM sides WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (trains) AS training_values, count(*) FILTER (NOT trains) AS catalog_values,
       avg(value) FILTER (trains) AS training_mean, avg(value) FILTER (NOT trains) AS catalog_mean,
       max(abs(gap)) AS ks_distance
FROM (SELECT {FEATURE_NAMES}) LEFT JOIN gaps USING (feature) GROUP BY feature
"""

GENRE_PROFILE_SQL = f"""
SELECT genre, feature, count(*) AS tracks, avg(value) AS mean_value, stddev_pop(value) AS stddev_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT genre, {FEATURE_VALUES} FROM ({SCORED_TRACKS})) GROUP BY ALL
"""

PLAYLIST_GENRE_MIX_SQL = f"""
SELECT *, tracks / sum(tracks) OVER (PARTITION BY playlist_id) AS track_share,
       row_number() OVER (PARTITION BY playlist_id ORDER BY tracks DESC, genre)::INT AS genre_rank
FROM (SELECT playlist_id, coalesce(genre, 'unknown') AS genre, count(*) AS tracks
      FROM ({CURRENT_MEMBERS}) LEFT JOIN ({SCORED_TRACKS}) USING (id) GROUP BY 1, 2)
"""

DAILY_GENRE_SHARE_SQL = f"""
SELECT *, placements / sum(placements) OVER (PARTITION BY crawl_day) AS placement_share
FROM (SELECT crawl_day, coalesce(genre, 'unknown') AS genre, count(*) AS placements, count(DISTINCT id) AS tracks
      FROM ({PLACEMENTS}) LEFT JOIN ({SCORED_TRACKS}) USING (id) GROUP BY 1, 2)
"""

TOP_TRACKS_PER_GENRE_SQL = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY playlists DESC, id)::INT AS track_rank,
       id, title, playlists
FROM (SELECT id, count(*) AS playlists FROM ({CURRENT_MEMBERS}) GROUP BY id)
JOIN ({SCORED_TRACKS}) USING (id) JOIN track_titles USING (id)
QUALIFY track_rank <= 10
"""

GENRE_TRANSITIONS_SQL = f"""
SELECT from_genre, to_genre, count(*) AS transitions, count(DISTINCT id) AS tracks
FROM (SELECT id, genre AS from_genre, lead(genre) OVER (PARTITION BY id ORDER BY run_date) AS to_genre
      FROM ({SCORED_DAYS}))
WHERE to_genre IS NOT NULL GROUP BY ALL
"""

_SNAPSHOTS = f"""
WITH snapshots AS (
    SELECT playlist_id, crawled_at::DATE AS crawl_day, max(crawled_at) AS crawled_at,
           row_number() OVER (PARTITION BY playlist_id ORDER BY crawl_day) AS snapshot_no,
           count(*) OVER (PARTITION BY playlist_id) AS last_no
    FROM playlist_pages WHERE items IS NOT NULL GROUP BY 1, 2
), held AS (
    SELECT playlist_id, crawl_day, snapshot_no, last_no, id, min(page_offset::BIGINT + item_index) AS position
    FROM snapshots JOIN ({TRACK_OCCURRENCES}) USING (playlist_id, crawl_day, crawled_at) GROUP BY ALL
)"""

PLAYLIST_CHURN_SQL = f"""
{_SNAPSHOTS}, sets AS (
    SELECT playlist_id, crawl_day, coalesce(list(id) FILTER (id IS NOT NULL), []) AS ids
    FROM snapshots LEFT JOIN held USING (playlist_id, crawl_day) GROUP BY ALL
), paired AS (
    SELECT *, lag(crawl_day) OVER by_day AS previous_day, lag(ids, 1, []) OVER by_day AS previous_ids
    FROM sets WINDOW by_day AS (PARTITION BY playlist_id ORDER BY crawl_day)
)
SELECT playlist_id, crawl_day, previous_day, len(ids) AS tracks,
       len(ids) - len(list_intersect(ids, previous_ids)) AS added,
       len(previous_ids) - len(list_intersect(ids, previous_ids)) AS removed
FROM paired
"""

MEMBERSHIP_INTERVALS_SQL = f"""
{_SNAPSHOTS}, starts AS (
    SELECT *, snapshot_no - 1 IS DISTINCT FROM lag(snapshot_no) OVER (PARTITION BY playlist_id, id ORDER BY crawl_day)
              AS is_start
    FROM held
)
SELECT playlist_id, id, min(crawl_day) AS first_day, max(crawl_day) AS last_day, count(*) AS snapshots,
       min(position) AS best_position, max(snapshot_no) = max(last_no) AS is_current
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY playlist_id, id ORDER BY crawl_day) AS stint FROM starts)
GROUP BY playlist_id, id, stint
"""

DAILY_AUDIO_MEANS_SQL = f"""
SELECT playlist_id, crawl_day, count(*) AS tracks, count(record_id) AS matched_tracks,
       avg(danceability) AS mean_danceability, avg(energy) AS mean_energy, avg(valence) AS mean_valence,
       avg(tempo) AS mean_tempo
FROM ({PLACEMENTS}) placed
ASOF LEFT JOIN ({DAILY_RECORDS}) records ON placed.id = records.id AND crawl_day >= run_date
GROUP BY ALL
"""

TITLE_HISTORY_SQL = f"""
WITH days AS (
    SELECT id, crawl_day, title FROM ({TRACK_OCCURRENCES})
    QUALIFY row_number() OVER (PARTITION BY id, crawl_day ORDER BY {ITEM_ORDER_DESC}) = 1
), starts AS (
    SELECT * FROM days QUALIFY [title] IS DISTINCT FROM lag([title]) OVER (PARTITION BY id ORDER BY crawl_day)
)
SELECT id, (row_number() OVER by_day)::INT AS version_no, title, crawl_day AS valid_from,
       lead(crawl_day) OVER by_day AS valid_to
FROM starts WINDOW by_day AS (PARTITION BY id ORDER BY crawl_day)
"""


def _published_genres_sql(records: str) -> str:
    return f"SELECT id, genre FROM ({scored_tracks_sql(LATEST_RECORDS.replace('audio_features', records), 'id')})"


GENRE_TABLE_CHANGES_SQL = f"""
WITH earlier AS (FROM audio_features WHERE run_date < (SELECT max(run_date) FROM audio_features))
SELECT id, title, before.genre AS old_genre, after.genre AS new_genre,
       CASE WHEN old_genre IS NULL THEN 'added' WHEN new_genre IS NULL THEN 'dropped' ELSE 'moved' END AS change
FROM ({_published_genres_sql("earlier")}) before FULL JOIN ({_published_genres_sql("audio_features")}) after USING (id)
JOIN track_titles USING (id) WHERE old_genre IS DISTINCT FROM new_genre
"""

PLAYLIST_YIELD_SQL = f"""
WITH listed AS ({CRAWL_LIST_ENTRIES_SQL}), members AS (
    SELECT playlist_id, count(*) OVER (PARTITION BY id) = 1 AS is_sole
    FROM ({CURRENT_MEMBERS}) SEMI JOIN listed USING (playlist_id)
)
SELECT playlist_id, playlist_name,
       (SELECT count(DISTINCT page_id) FROM playlist_pages WHERE playlist_id = listed.playlist_id) AS calls,
       count(is_sole) AS tracks, count(*) FILTER (is_sole) AS sole_tracks
FROM listed LEFT JOIN members USING (playlist_id) GROUP BY playlist_id, playlist_name
"""

LOOKUP_REQUESTS_SQL = f"""
WITH waiting AS (
    SELECT id, attempts, count(playlist_id) AS playlists,
           row_number() OVER (ORDER BY attempts, count(playlist_id) DESC, id) - 1 AS turn
    FROM ({LOOKUP_BACKLOG_SQL}) LEFT JOIN ({CURRENT_MEMBERS}) USING (id) GROUP BY id, attempts
)
SELECT turn // 100 + 1 AS request_no, (turn % 100 + 1)::INT AS place, id, attempts, playlists FROM waiting
"""

_NORMALIZED_ID = f"translate(trim(id, ' ' || chr(9) || chr(10) || chr(13)), '{ascii_uppercase}', '{ascii_lowercase}')"

RECOVERABLE_IDS_SQL = f"""
SELECT id, min(state_id) AS state_id, max(run_date) AS last_run_date
FROM (SELECT id, run_date, {_NORMALIZED_ID} AS plain_id FROM audio_features ANTI JOIN track_titles USING (id))
JOIN (SELECT id AS state_id, {_NORMALIZED_ID} AS plain_id FROM track_titles) state USING (plain_id)
GROUP BY id HAVING count(DISTINCT state.state_id) = 1
"""

LANDING_DELAYS_SQL = """
WITH delays AS (
    SELECT DISTINCT 'playlist_pages' AS source, page_id, landed_at::DATE - crawled_at::DATE AS days FROM playlist_pages
    UNION ALL SELECT 'title_files', file_id, landed_at::DATE - run_date FROM title_files
    UNION ALL SELECT 'feature_files', file_id, landed_at::DATE - run_date FROM feature_files
)
SELECT DISTINCT source, days::INT AS days_late, count(*) OVER (PARTITION BY source, days) AS deliveries,
       cume_dist() OVER (PARTITION BY source ORDER BY days) AS share_by_then
FROM delays
"""

DUPLICATE_FILES_SQL = f"""
SELECT source, file_id, min(file_id) OVER (PARTITION BY source, body) AS first_file_id, strlen(body) AS body_bytes
FROM ({KEYED_FILES}) QUALIFY file_id > first_file_id
"""

# The exact figures that the sketches estimate.
EXACT_DISTINCT_TRACKS_SQL = f"""
SELECT day AS crawl_day, count(DISTINCT id) FILTER (crawl_day = day) AS day_tracks,
       count(DISTINCT id) FILTER (crawl_day >= day - 6) AS week_tracks, count(DISTINCT id) AS total_tracks
FROM (SELECT DISTINCT crawled_at::DATE AS day FROM playlist_pages) LEFT JOIN ({TRACK_OCCURRENCES}) ON crawl_day <= day
GROUP BY day
"""

EXACT_OCCURRENCE_COUNTS_SQL = (
    f"SELECT id, count(*) AS sightings FROM ({TRACK_OCCURRENCES}) GROUP BY id"
)
