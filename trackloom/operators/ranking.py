"""Select the latest row or top N rows per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a one-based row number in `rank_col`.

    Spark also applies the limit map-side, so only a few rows per task and key are shuffled.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def latest_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key by `order`, with nulls sorting lowest. Tied rows must be exact duplicates.

    `aggregates` maps column names to SQL aggregates over all of a key's rows, replacing any existing columns
    with those names. Each map task shuffles one row per key, so hot keys don't cause skew.
    """
    if not aggregates:
        # Unlike max(struct(...)), a window lets Spark prune columns that are unused downstream.
        return top_n_per_group(
            rows, keys, [desc(name) for name in order], 1, "_place"
        ).drop("_place")
    excluded_cols = {*keys, *order, *aggregates}
    value_cols = [name for name in rows.columns if name not in excluded_cols]
    latest = expr(f"max(struct({', '.join([*order, *value_cols])})) AS _latest")
    agg_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    select_exprs = [
        name if name in keys or name in aggregates else f"_latest.{name}"
        for name in output_cols
    ]
    return rows.groupBy(*keys).agg(latest, *agg_exprs).selectExpr(*select_exprs)
