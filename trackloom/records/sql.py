"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two.

Names that end in `_SQL` are whole results; the others are building blocks that other packages share.
"""

from trackloom.schemas import FEATURE_TYPES, FEATURES

FEATURE_LIST = ", ".join(FEATURES)
HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
IS_OBJECT = "coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)"
ITEM_ORDER_DESC = "crawled_at DESC, page_offset DESC, page_id DESC, item_index DESC"

_ENTRIES_TEMPLATE = f"""
SELECT files.* EXCLUDE (body), entry.id AS position, entry.key AS entry_key, entry.value, entry.type AS kind
FROM {{table}} files, json_each(CASE WHEN {IS_OBJECT} THEN body END) entry
"""
_LAST_ENTRY_PER_KEY = "QUALIFY row_number() OVER (PARTITION BY file_id, entry_key ORDER BY position DESC) = 1"

LIST_ENTRIES = _ENTRIES_TEMPLATE.format(table="crawl_lists")
TITLE_ENTRIES = _ENTRIES_TEMPLATE.format(table="title_files") + _LAST_ENTRY_PER_KEY
FEATURE_ENTRIES = _ENTRIES_TEMPLATE.format(table="feature_files") + _LAST_ENTRY_PER_KEY

ENTRY_ID = "CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN value ->> '$.id' ELSE entry_key END"
ENTRY_FEATURES = ", ".join(
    f"CASE WHEN json_type(value, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN (value ->> '$.{name}')::{kind} END AS {name}"
    for name, kind in FEATURE_TYPES.items()
)

KEYED_FILES = """
SELECT 'crawl_lists' AS source, file_id, body FROM crawl_lists
UNION ALL SELECT 'title_files', file_id, body FROM title_files
UNION ALL SELECT 'feature_files', file_id, body FROM feature_files
"""

ITEMS = """
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS item_index,
       crawled_at::DATE AS crawl_day
FROM (SELECT DISTINCT ON (page_id) * FROM playlist_pages)
"""

TRACK_OCCURRENCES = f"""
SELECT * EXCLUDE (item), item.track.id AS id, item.track.name AS title
FROM ({ITEMS}) WHERE item.track.id IS NOT NULL
"""

LATEST_OCCURRENCES = f"""
SELECT * FROM ({TRACK_OCCURRENCES}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ITEM_ORDER_DESC}) = 1
"""

PLACEMENTS = f"SELECT DISTINCT playlist_id, crawl_day, id FROM ({TRACK_OCCURRENCES})"

CURRENT_MEMBERS = f"""
SELECT DISTINCT playlist_id, id
FROM ({TRACK_OCCURRENCES})
JOIN (SELECT playlist_id, max(crawled_at) AS crawled_at FROM playlist_pages WHERE items IS NOT NULL GROUP BY 1)
    USING (playlist_id, crawled_at)
"""

LATEST_RECORDS = f"""
SELECT id, record_id, run_date, {FEATURE_LIST} FROM audio_features WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, record_id DESC) = 1
"""

COMPLETE_TRACKS = f"SELECT * FROM ({LATEST_RECORDS}) WHERE {HAS_ALL_FEATURES}"

DAILY_RECORDS = f"""
SELECT id, record_id, run_date, {FEATURE_LIST} FROM audio_features WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY record_id DESC) = 1
"""

LATEST_RESPONSES = """
SELECT track_id AS id, results[1] AS answer FROM feature_responses
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

RESPONSE_FEATURES = ", ".join(f"answer.{name} AS {name}" for name in FEATURES)

FEATURE_NAMES = f"unnest({list(FEATURES)}) AS feature"
FEATURE_VALUES = f"{FEATURE_NAMES}, unnest([{FEATURE_LIST}]::DOUBLE[]) AS value"

CRAWL_LIST_ENTRIES_SQL = f"""
SELECT entry_key AS playlist_id, last(value ->> '$' ORDER BY file_id, position) AS playlist_name,
       row_number() OVER (ORDER BY min((file_id, position))) AS crawl_rank, count(*) AS listings
FROM ({LIST_ENTRIES}) GROUP BY entry_key
"""

PLAYLIST_ITEMS_SQL = f"""
SELECT page_id, item_index, playlist_id, crawled_at, page_offset::BIGINT + item_index AS playlist_position,
       id, title
FROM ({TRACK_OCCURRENCES})
"""

TITLE_RECORDS_SQL = (
    f"SELECT file_id, entry_key AS id, value ->> '$' AS title FROM ({TITLE_ENTRIES})"
)

FEATURE_RECORDS_SQL = f"""
SELECT file_id, entry_key, {ENTRY_ID} AS id, {ENTRY_FEATURES} FROM ({FEATURE_ENTRIES}) WHERE kind = 'OBJECT'
"""

FILE_SHAPES_SQL = rf"""
SELECT source, file_id,
       CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) IN ('OBJECT', 'ARRAY', 'NULL') THEN lower(json_type(body))
            ELSE 'scalar' END AS shape,
       CASE WHEN {IS_OBJECT} THEN len(list_distinct(json_keys(body))) END AS entries
FROM ({KEYED_FILES})
"""

FEATURE_SCHEMA_SQL = f"""
WITH fields AS (
    SELECT field.key AS field_name,
           CASE WHEN field.type = 'UBIGINT' THEN if(try_cast(field.value AS BIGINT) IS NULL, 'DOUBLE', 'BIGINT')
                ELSE nullif(field.type, 'NULL') END AS kind
    FROM (SELECT value FROM ({FEATURE_ENTRIES}) WHERE kind = 'OBJECT') record, json_each(record.value) field
)
SELECT field_name,
       CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(*) AS present, count(kind) AS non_null
FROM fields GROUP BY field_name
"""

COMPACTED_RECORDS_SQL = f"""
SELECT * FROM ({LATEST_RECORDS})
JOIN (SELECT id, count(DISTINCT record_id) AS records FROM audio_features GROUP BY id) USING (id)
"""
