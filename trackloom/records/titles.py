"""Upsert batches of crawled titles into the title state."""

from pyspark.sql import DataFrame

from trackloom.operators.ranking import latest_by


def upsert_titles(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert `batch` into `state`, adding each track's `old_title` and `outcome`.

    Null titles overwrite existing values, but a batch never overwrites a title from a later day,
    so batches can be replayed or applied out of order.
    """
    overwrite_condition = (
        "in_batch AND coalesce(batch.titled_on >= state.titled_on, true)"
    )
    outcome_expr = f"""
        CASE
            WHEN in_state IS NULL THEN 'insert'
            WHEN {overwrite_condition} THEN if(state.title <=> batch.title, 'same', 'update')
            ELSE 'keep'
        END AS outcome"""
    state = state.selectExpr("*", "true AS in_state").alias("state")
    batch = batch.selectExpr("*", "true AS in_batch").alias("batch")
    return state.join(batch, "id", "full_outer").selectExpr(
        "id",
        f"if({overwrite_condition}, batch.title, state.title) AS title",
        "if(in_state IS NULL OR batch.added_on < state.added_on, batch.added_on, state.added_on) AS added_on",
        "greatest(batch.titled_on, state.titled_on) AS titled_on",
        "state.title AS old_title",
        outcome_expr,
    )


def upsert_title_batches(state: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert all batches at once, producing the same state as calling `upsert_titles` on each in `version` order."""
    return upsert_titles(
        state,
        latest_by(batches, ["id"], ["titled_on", "version"], added_on="min(added_on)"),
    )
