"""Deduplicate each track's feature records and lookup responses."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.functions.features import all_present
from trackloom.operators.ranking import latest_by
from trackloom.schemas import FEATURES
from trackloom.sources.tables import read_table

RECORD_ORDER = ("run_date", "record_id")
RESPONSE_ORDER = ("fetched_at", "response_id")


def _drop_null_ids(records: DataFrame) -> DataFrame:
    return records.filter("id IS NOT NULL").selectExpr(
        "id", "record_id", "run_date", *FEATURES
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each track. Nulls are never filled from older records."""
    return latest_by(_drop_null_ids(records), ["id"], RECORD_ORDER)


def get_complete_tracks(records: DataFrame) -> DataFrame:
    """Return the rows from `get_latest_records` that have no missing features."""
    return get_latest_records(records).filter(all_present())


def get_latest_daily_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each track and run date."""
    return latest_by(_drop_null_ids(records), ["id", "run_date"], ["record_id"])


def compact_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each track, with the track's distinct record count in the `records` column."""
    deduplicated = _drop_null_ids(records).dropDuplicates(["id", "record_id"])
    return latest_by(deduplicated, ["id"], RECORD_ORDER, records="count(*)")


def answers(responses: DataFrame) -> DataFrame:
    """Return each lookup's requested `id` and its first result as `answer` (null if there is none)."""
    return responses.selectExpr(
        "track_id AS id", *RESPONSE_ORDER, "get(results, 0) AS answer"
    )


def newest_lookups(lookups: DataFrame, *per: str) -> DataFrame:
    """Return the latest lookup for each id and `per` group. Expects rows in the format returned by `answers`."""
    return latest_by(lookups, ["id", *per], RESPONSE_ORDER)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the `answer` from each requested track's latest lookup, or null if it failed or had no results."""
    return latest_by(answers(responses), ["id"], RESPONSE_ORDER).select("id", "answer")


def responses_to_records(responses: DataFrame) -> DataFrame:
    """Convert each non-null `answer` to a feature record. Its id overrides the requested id, kept as `entry_key`."""
    columns = (
        "coalesce(answer.id, id) AS id",
        "id AS entry_key",
        *[f"answer.{name}" for name in FEATURES],
    )
    return responses.filter("answer IS NOT NULL").selectExpr(*columns)


def latest_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feature records from all runs to the latest record per track, without merging fields."""
    return compact_records(read_table(spark, data_dir, "audio_features"))
