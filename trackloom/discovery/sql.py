"""What this package's queries return, stated by brute force in DuckDB SQL. The tests compare the two."""

from trackloom.records.sql import CURRENT_MEMBERS

_MEMBERS_CTE = f"""
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size, count(*) OVER (PARTITION BY id) AS playlists
    FROM ({CURRENT_MEMBERS})
)"""

PLAYLIST_OVERLAP_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, a.size AS tracks_a, b.size AS tracks_b,
       count(*) AS shared_tracks, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.id = b.id AND a.playlist_id < b.playlist_id
GROUP BY 1, 2, 3, 4 HAVING jaccard >= 0.5
"""

TRACK_COMPANIONS_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT a.id, row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id)::INT AS companion_rank,
       b.id AS companion_id, count(*) AS shared_playlists
FROM members a JOIN members b ON a.playlist_id = b.playlist_id AND a.id != b.id
GROUP BY a.id, b.id HAVING count(*) >= 2 QUALIFY companion_rank <= 5
"""

RELINK_GROUPS_SQL = """
WITH RECURSIVE relinks AS (
    SELECT track_id AS id, results[1].id AS other FROM feature_responses WHERE results[1].id != track_id
), links AS (FROM relinks UNION SELECT other, id FROM relinks),
smallest(id, group_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM links
    UNION ALL
    SELECT links.other, min(smallest.group_id)
    FROM smallest JOIN links ON links.id = smallest.id JOIN recurring.smallest known ON known.id = links.other
    WHERE smallest.group_id < known.group_id GROUP BY links.other
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
"""

_LABEL_PROPAGATION_CTES = "".join(f""",
playlists_{step} AS MATERIALIZED (
    SELECT playlist_id, genre_code FROM members JOIN tracks_{step - 1} USING (id) WHERE genre_code IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, genre_code) = 1
), elected_{step} AS (
    SELECT id, genre_code AS elected FROM members JOIN playlists_{step} USING (playlist_id)
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, genre_code) = 1
), tracks_{step} AS MATERIALIZED (
    SELECT id, if(earlier.first_round = 0, earlier.genre_code, elected) AS genre_code,
           coalesce(earlier.first_round, if(elected IS NULL, NULL, {step})) AS first_round
    FROM tracks_{step - 1} earlier LEFT JOIN elected_{step} USING (id)
)""" for step in range(1, 11))

PROPAGATED_LABELS_SQL = f"""
WITH {_MEMBERS_CTE}, tracks_0 AS MATERIALIZED (
    SELECT id, min(labels.genre_code) AS genre_code, if(count(labels.genre_code) > 0, 0, NULL) AS first_round
    FROM members LEFT JOIN (FROM labeled_tracks WHERE genre_code BETWEEN 0 AND 9) labels USING (id) GROUP BY id
){_LABEL_PROPAGATION_CTES}
SELECT * FROM tracks_10
"""

_PAGERANK_CTES = "".join(f""",
playlists_{step} AS MATERIALIZED (
    SELECT playlist_id, sum(score / playlists) AS received FROM members JOIN scores_{step - 1} USING (id) GROUP BY 1
), scores_{step} AS MATERIALIZED (
    SELECT id, 0.15 / count(*) OVER () + 0.85 * sum(received / size) AS score
    FROM members JOIN playlists_{step} USING (playlist_id) GROUP BY id
)""" for step in range(1, 11))

TRACK_CENTRALITY_SQL = f"""
WITH {_MEMBERS_CTE}, scores_0 AS (SELECT id, 1 / count(*) OVER () AS score FROM members GROUP BY id){_PAGERANK_CTES}
SELECT DISTINCT id, playlists, score FROM members JOIN scores_10 USING (id)
"""
