"""As-of join: look up the version of a record that was in effect on a given day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnotnull, isnull, last, struct

from trackloom.operators.skew import HotKeys


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest version of its key on or before the event's day.

    `versions` must have at most one row per key and day; unmatched events get nulls. The inputs are
    unioned and sorted per key, so each event matches at most one version. For hot keys, events are
    salted and versions are replicated to every salt bucket. Hot keys are detected from
    `sample_from`, which defaults to `events`.
    """
    hot_keys = HotKeys.find(events if sample_from is None else sample_from, [key])
    value_cols = [name for name in versions.columns if name not in (key, day)]
    changes = versions.filter(isnotnull(key)).select(
        key, day, struct(*value_cols).alias("_version")
    )
    timeline = hot_keys.split(events).unionByName(
        hot_keys.replicate(changes), allowMissingColumns=True
    )

    is_event = isnull("_version")
    window = (
        Window.partitionBy(*hot_keys.salted_keys)
        .orderBy(day, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_in_force", last("_version", ignorenulls=True).over(window)
        )
        .filter(is_event)
        .select(*events.columns, "_in_force.*")
    )
