"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id, zeroifnull

from trackloom.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], **sums: str
) -> DataFrame:
    """Add a per-group running total, including the current row, for each SQL expression in `sums`.

    `order` must be unique within a group, so aggregate ties first. A plain window would process each
    group in a single task. Instead, the rows are range-partitioned, each partition is summed
    independently, and its subtotal is added as an offset to later partitions.
    """
    partitioned = df.repartitionByRange(*group_cols, *order).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitions.
    partitioned = materialize(partitioned)

    # This window sees at most one row per range partition, even without grouping columns.
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()])
        .withColumn("_continues", count("*").over(preceding_ranges) > 0)
        .withColumns({name: F.sum(name).over(preceding_ranges) for name in sums})
        .filter("_continues")
        .drop("_continues")
    )

    window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: only a partition's first group can need an offset, so there is at most one row per partition.
    return (
        partitioned.join(broadcast(offsets), [*group_cols, "_range"], "left")
        .withColumns(
            {
                name: zeroifnull(name) + F.sum(F.expr(expr)).over(window)
                for name, expr in sums.items()
            }
        )
        .drop("_range")
    )
