"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from trackloom.functions.genres import GENRES
from trackloom.records.sql import (
    COMPLETE_TRACKS,
    DAILY_RECORDS,
    HAS_ALL_FEATURES,
    LATEST_RECORDS,
)
from trackloom.schemas import FEATURES

_INPUTS = sorted([*FEATURES, "popularity"])
_INPUT_LIST = f"[{', '.join(_INPUTS)}]::DOUBLE[]"
_GENRE_NAMES = (
    f"SELECT unnest(range({len(GENRES)})) AS code, unnest({list(GENRES)}) AS genre"
)


def _tree_traversal_sql(rows: str, key: str) -> str:
    """Tables `given` (`rows`), `walk` (the nodes that each visits) and `scored` (with votes and genre)."""
    votes = ", ".join(f"sum(class_shares[{code + 1}])" for code in range(len(GENRES)))
    return f"""
WITH RECURSIVE given AS MATERIALIZED (SELECT *, {_INPUT_LIST} AS inputs FROM ({rows})),
walk AS (
    SELECT {key}, node_id, NULL::BIGINT AS parent_id FROM given, forest_nodes WHERE is_root
    UNION ALL
    SELECT {key}, if(inputs[list_position({_INPUTS}, feature)] <= threshold, left_id, right_id), node_id
    FROM walk JOIN forest_nodes USING (node_id) JOIN given USING ({key}) WHERE NOT is_leaf
), voted AS (
    SELECT {key}, [{votes}] AS votes FROM walk JOIN forest_nodes USING (node_id) WHERE is_leaf GROUP BY ALL
), scored AS (
    SELECT * FROM given JOIN voted USING ({key})
    JOIN ({_GENRE_NAMES}) ON code = list_position(votes, list_max(votes)) - 1
)"""


def scored_tracks_sql(tracks: str, key: str) -> str:
    """The complete `tracks`, which are unique in `key`, with their votes and genre at popularity 43."""
    return (
        _tree_traversal_sql(
            f"SELECT *, 43 AS popularity FROM ({tracks}) WHERE {HAS_ALL_FEATURES}", key
        )
        + " FROM scored"
    )


SCORED_TRACKS = scored_tracks_sql(LATEST_RECORDS, "id")
SCORED_DAYS = scored_tracks_sql(DAILY_RECORDS, "record_id")

VALID_SAMPLES = f"""
SELECT * FROM labeled_tracks
WHERE genre_code BETWEEN 0 AND 9 AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in _INPUTS)}
"""

INPUT_VECTORS_SQL = f"""
SELECT id, CASE WHEN {HAS_ALL_FEATURES} THEN {_INPUT_LIST} END AS inputs,
       CASE WHEN inputs IS NULL THEN 'null_feature' END AS reject_reason
FROM (SELECT *, 43 AS popularity FROM ({LATEST_RECORDS}))
"""

DECODED_GENRES_SQL = f"""
SELECT sample_id, id, genre_code, genre, CASE WHEN genre IS NULL THEN 'unknown_code' END AS reject_reason
FROM labeled_tracks LEFT JOIN ({_GENRE_NAMES}) ON code = genre_code
"""

_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, (SELECT avg(known.{name}) FROM labeled_tracks known WHERE isfinite(known.{name}::DOUBLE)))"
    f"::DOUBLE AS {name}"
    for name in FEATURES
)

IMPUTED_FEATURES_SQL = f"""
SELECT id, {_IMPUTED_FEATURES}, 43 AS popularity,
       {" + ".join(f"(latest.{name} IS NULL)::INT" for name in FEATURES)} AS imputed
FROM ({LATEST_RECORDS}) latest
"""

FOREST_LEAVES_SQL = """
WITH RECURSIVE routes AS (
    SELECT node_id, '' AS route, NULL::VARCHAR AS last_feature, NULL::DOUBLE AS last_threshold
    FROM forest_nodes WHERE is_root
    UNION ALL
    SELECT unnest([left_id, right_id]), route || unnest(['L', 'R']), feature, threshold
    FROM routes JOIN forest_nodes USING (node_id) WHERE NOT is_leaf
)
SELECT tree_id, route, last_feature, last_threshold,
       list_position(class_shares, list_max(class_shares)) - 1 AS genre_code, list_max(class_shares) AS top_share
FROM routes JOIN forest_nodes USING (node_id) WHERE is_leaf
"""

_TREE_COUNT = "(SELECT count(DISTINCT tree_id) FROM forest_nodes)"

GENRE_CONFIDENCE_SQL = f"""
WITH ranked AS (
    SELECT id, names.genre, votes[names.code + 1] / {_TREE_COUNT} AS probability,
           row_number() OVER (PARTITION BY id ORDER BY votes[names.code + 1] DESC, names.code) AS place
    FROM ({SCORED_TRACKS}), ({_GENRE_NAMES}) names
)
SELECT id, best.genre, best.probability, other.genre AS runner_up, best.probability - other.probability AS margin
FROM ranked best JOIN ranked other USING (id) WHERE best.place = 1 AND other.place = 2
"""

GENRE_EXPLANATIONS_SQL = f"""
{_tree_traversal_sql(f"SELECT *, 43 AS popularity FROM ({COMPLETE_TRACKS})", "id")}, credits AS (
    SELECT id, parent.feature AS input_name,
           sum(child.class_shares[code + 1] - parent.class_shares[code + 1]) AS credit
    FROM walk JOIN scored USING (id) JOIN forest_nodes child USING (node_id)
    JOIN forest_nodes parent ON parent.node_id = parent_id GROUP BY ALL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY coalesce(credit, 0) DESC, input_name)::INT AS input_rank,
       genre, input_name, coalesce(credit, 0) / {_TREE_COUNT} AS contribution
FROM (SELECT id, genre, unnest({_INPUTS}) AS input_name FROM scored) LEFT JOIN credits USING (id, input_name)
QUALIFY input_rank <= 3
"""

CONFUSION_MATRIX_SQL = f"""
{_tree_traversal_sql(VALID_SAMPLES, "sample_id")}
SELECT truth.genre AS true_genre, guess.genre AS predicted_genre, count(sample_id) AS samples,
       count(sample_id) / nullif(sum(count(sample_id)) OVER (PARTITION BY truth.genre), 0) AS row_share
FROM ({_GENRE_NAMES}) truth CROSS JOIN ({_GENRE_NAMES}) guess
LEFT JOIN scored ON genre_code = truth.code AND scored.code = guess.code
GROUP BY truth.genre, guess.genre
"""

_SETTINGS = "SELECT unnest(['own', 'constant']) AS setting"
_BOTH_POPULARITIES = f"""
SELECT * REPLACE (if(setting = 'own', popularity, 43) AS popularity) FROM ({VALID_SAMPLES}), ({_SETTINGS})
"""

CLASS_METRICS_SQL = f"""
{_tree_traversal_sql(_BOTH_POPULARITIES, "sample_id, setting")}, ranked AS (
    SELECT setting, names.genre, genre_code = names.code AS is_true, scored.code = names.code AS is_predicted,
           (rank() OVER by_vote + count(*) OVER by_vote) / 2 AS mid_rank
    FROM scored, ({_GENRE_NAMES}) names
    WINDOW by_vote AS (PARTITION BY setting, names.code ORDER BY votes[names.code + 1])
)
SELECT setting, genre, count(*) FILTER (is_true) AS samples, count(*) FILTER (is_predicted) AS predicted,
       count(*) FILTER (is_true AND is_predicted) AS correct,
       correct / nullif(predicted, 0) AS precision_rate, correct / nullif(samples, 0) AS recall_rate,
       (sum(mid_rank) FILTER (is_true) - samples * (samples + 1) / 2)
           / nullif(samples * count(*) FILTER (NOT is_true), 0) AS auc
FROM (SELECT setting, genre FROM ({_SETTINGS}), ({_GENRE_NAMES})) LEFT JOIN ranked USING (setting, genre)
GROUP BY setting, genre
"""

_MEDIANS = f"""
SELECT input_name, value AS fill_value
FROM (SELECT unnest({_INPUTS}) AS input_name, unnest({_INPUT_LIST}) AS value FROM ({VALID_SAMPLES}))
QUALIFY row_number() OVER (PARTITION BY input_name ORDER BY value)
    = ceil(count(*) OVER (PARTITION BY input_name) / 2)
"""

_ONE_INPUT_REPLACED = f"""
SELECT * REPLACE ({", ".join(f"if(input_name = '{name}', fill_value, {name}) AS {name}" for name in _INPUTS)})
FROM ({VALID_SAMPLES}), (({_MEDIANS}) UNION ALL SELECT 'none', NULL)
"""

INPUT_IMPORTANCE_SQL = f"""
{_tree_traversal_sql(_ONE_INPUT_REPLACED, "sample_id, input_name")}
SELECT input_name, fill_value, count(*) FILTER (code != usual) AS changed,
       count(*) FILTER (code = genre_code) AS correct, count(*) FILTER (usual = genre_code) - correct AS correct_lost
FROM scored JOIN (SELECT sample_id, code AS usual FROM scored WHERE input_name = 'none') USING (sample_id)
WHERE input_name != 'none' GROUP BY input_name, fill_value
"""
