"""Capture invalid rows with a reason in a common reject schema, instead of failing the job or dropping them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from trackloom.operators.skew import repartition_small_scan
from trackloom.records.keyed import find_malformed_files, parse_feature_entries


def get_page_rejects(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated rejects for failed calls and items with a null track or id, including the `keep` columns."""
    reason = "CASE WHEN failed THEN 'failed_call' WHEN item.track IS NULL THEN 'null_track' ELSE 'null_id' END"
    return (
        pages.selectExpr(
            "page_id",
            *keep,
            "items IS NULL AS failed",
            "posexplode_outer(items) AS (item_index, item)",
        )
        .filter("failed OR (item_index IS NOT NULL AND item.track.id IS NULL)")
        .selectExpr(
            "'playlist_pages' AS source",
            "page_id AS source_id",
            "coalesce(string(item_index), '') AS entry_key",
            f"{reason} AS reason",
            "coalesce(to_json(item, map('ignoreNullFields', 'false')), 'null') AS raw_text",
            *keep,
        )
        .distinct()
    )


def get_file_rejects(files: DataFrame, source: str) -> DataFrame:
    """Return rejects for keyed files that are not JSON objects."""
    return find_malformed_files(files).selectExpr(
        f"'{source}' AS source",
        "file_id AS source_id",
        "'' AS entry_key",
        "'bad_file' AS reason",
        "body AS raw_text",
    )


def get_feature_entry_rejects(
    entries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return malformed files and null or non-object values from `parse_feature_entries`, with the `keep` columns."""
    return entries.filter(
        "outcome IN ('bad_file', 'null_entry', 'not_object')"
    ).selectExpr(
        "'feature_files' AS source",
        "file_id AS source_id",
        "coalesce(entry_key, '') AS entry_key",
        "outcome AS reason",
        "raw_text",
        *keep,
    )


def rows_to_rejects(
    df: DataFrame,
    source: str,
    reason: Column | str,
    source_id: str = "NULL",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert entire track rows to rejects, including the `keep` columns. `source_id` names their numeric id column.

    Each reject is keyed by its row's `entry_key` (the requested id or source JSON key), falling back to its `id`.
    """
    key_columns = ", ".join(name for name in ("entry_key", "id") if name in df.columns)
    return df.select(
        lit(source).alias("source"),
        expr(f"bigint({source_id}) AS source_id"),
        expr(f"coalesce({key_columns}, '') AS entry_key"),
        lit(reason).alias("reason"),
        expr("to_json(struct(*), map('ignoreNullFields', 'false')) AS raw_text"),
        *keep,
    )


def get_landed_rejects(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejects from the given landed tables. `tables` maps table names to DataFrames."""

    def get_table_rejects(name: str) -> DataFrame:
        if name == "playlist_pages":
            return get_page_rejects(tables[name])
        if name == "feature_files":
            return get_feature_entry_rejects(
                parse_feature_entries(repartition_small_scan(tables[name]))
            )
        return get_file_rejects(tables[name], name)

    return reduce(DataFrame.unionByName, map(get_table_rejects, tables))
