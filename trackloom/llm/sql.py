"""DuckDB reference queries for the leading output columns of selected jobs. Tests compare the jobs against them."""

import string

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS_EXPR = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})"


def _ngrams_sql(width: int) -> str:
    """Return SQL for the n-gram (`phrase`) of up to `width` words at each `start` offset in `split.words`."""
    window_frame = f"ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    return f"""
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start {window_frame}) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)"""


REPETITION_MEASURES_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start FROM ({_ngrams_sql(5)}) WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS places FROM repeated, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.weights, found.weights)]), 0) AS total
    FROM vectors asked JOIN vectors found ON asked.vec_id != found.vec_id WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY total DESC, vec_id)::INT AS rank, vec_id,
       total::BIGINT AS score
FROM scored QUALIFY rank <= 10
"""

# Capping the top k sources by size/weight gives a lower bound on the water-filling level, which is exact for some k.
MIX_TARGETS_SQL = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER clamped, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER clamped, 0)) AS level
    FROM sources WINDOW clamped AS (ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words
    FROM (SELECT doc_id, translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, phrase AS shingle FROM ({_ngrams_sql(4)}) WHERE len(phrase) = 4 OR start = 0
), sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) WHERE a != b GROUP BY a, b
    ) JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) LEFT JOIN sizes USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS holder
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM payloads
"""
