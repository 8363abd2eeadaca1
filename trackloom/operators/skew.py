"""Skew-aware joins that use salting to distribute a hot key's rows across tasks.

A placeholder track id, a popular track, or a frequently polled chart can account for a large share of a table.
The salt is a hash of the row's content and its source partition id. This distributes even exact
duplicates and is independent of row order, so task retries assign every row the same salt.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from trackloom.sources.scratch import materialize

# Keys with more rows than this threshold are split into salt buckets of roughly this size.
HOT_KEY_ROWS_SETTING = "spark.trackloom.skew.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
SAMPLED_ROWS_PER_SALT = 20

# Hot keys are broadcast, so their count is capped at the larger of these two limits. The most frequent keys are kept,
# so any key beyond the cap holds less than 1/16 of a shuffle partition and cannot cause task skew.
KEYS_PER_PARTITION = 16
KEYS_PER_TABLE = 100_000

# Column names reserved for salting. Join inputs must not contain them.
SALTING_COLUMNS = ("_salt", "_key_hash", "_pieces")

# Approximate number of rows per tile from each split side of a many-to-many join.
ROWS_PER_TILE = 256

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, "HotKeys"]] = (
    WeakKeyDictionary()
)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """A table's hot join keys. `pieces` holds their hashes and salt bucket counts, or is None if no key is hot."""

    keys: Sequence[str]
    pieces: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys from a sample. A poor estimate affects performance, not correctness.

        Results are cached, so a DataFrame joined repeatedly on the same keys, as in a loop, is sampled only once.
        """
        rows_per_salt = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        cache = _hot_key_cache.setdefault(df, {})
        cache_key = (tuple(keys), rows_per_salt, shuffle_partitions(df))
        if cache_key not in cache:
            cache[cache_key] = cls._sample(df, *cache_key)
        return cache[cache_key]

    @classmethod
    def _sample(
        cls, df: DataFrame, keys: Sequence[str], rows_per_salt: int, num_partitions: int
    ) -> "HotKeys":
        fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
        top_keys = (
            df.select(xxhash64(*keys).alias("_key_hash"))
            .sample(fraction, seed=0)
            .groupBy("_key_hash")
            .agg(expr(f"ceil(count(*) / {rows_per_salt * fraction}D) AS _pieces"))
            .filter("_pieces > 1")
            .orderBy(desc("_pieces"))
            .limit(max(KEYS_PER_TABLE, KEYS_PER_PARTITION * num_partitions))
            .withColumn("_pieces", least("_pieces", lit(4 * num_partitions)))
            .toArrow()
        )
        # Both sides of a join must see the same hot keys, so collect them once to prevent resampling.
        return cls(
            keys, df.sparkSession.createDataFrame(top_keys) if len(top_keys) else None
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of `split` and `replicate`."""
        return list(self.keys) if self.pieces is None else [*self.keys, "_salt"]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets. The salt hashes the columns, so drop unused ones first."""
        hash_cols = [
            f"`{name.replace('`', '``')}`"
            for name, dtype in df.dtypes
            if not re.search("map<|variant", dtype)
        ]
        return self._salted(
            df,
            lambda num_salts: pmod(
                xxhash64(spark_partition_id(), *hash_cols), num_salts
            ),
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._salted(
            df, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if self.pieces is None:
            return df
        joined = df.join(
            broadcast(self.pieces), xxhash64(*self.keys) == col("_key_hash"), "left"
        )
        return joined.withColumn("_salt", salt_fn(expr("coalesce(_pieces, 1)"))).drop(
            "_key_hash", "_pieces"
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_size_stats(agg_df: DataFrame) -> DataFrame:
    """Return an aggregate with size statistics suitable for planning a join with a much larger table.

    Spark estimates an aggregate to be about as large as its input, and runtime statistics arrive only after
    the other side is shuffled. The aggregate is therefore materialized unless the estimate already allows a broadcast.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `skewed_df`, which may have hot keys, with `lookup_df`, which has few rows per key.

    Unless `lookup_df` is small enough to broadcast, `skewed_df` is first sampled for hot keys. If it is
    expensive to compute, pass an upstream table with the same hot keys as `sample_from`.
    The join keys must have the same types on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the replicated side"
        )
    if fits_broadcast(lookup_df):
        return skewed_df.join(lookup_df, list(keys), how)
    hot_keys = HotKeys.find(skewed_df if sample_from is None else sample_from, keys)
    return (
        hot_keys.split(skewed_df)
        .join(hot_keys.replicate(lookup_df), hot_keys.salted_keys, how)
        .drop("_salt")
    )


def prefilter_by_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the keys in `batch_df` ahead of a join, when doing so reduces the shuffle.

    If the batch's keys are small enough to broadcast and `df` is not, a semi join filters `df` during
    the scan, at the cost of an extra read of `batch_df`. Otherwise, `df` is returned unchanged.
    """
    batch_keys = batch_df.select(key)
    if fits_broadcast(df) or not fits_broadcast(batch_keys):
        return df
    return df.join(batch_keys, key, "left_semi")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str,
    right_size: str | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each key into tiles that are distributed across tasks.

    Both sides must have the column `size`, the approximate row count per key in `left`. If `right` may have
    far more rows, pass its count column as `right_size`, also required on both sides, to tile in both dimensions.
    """

    def assign_tiles(
        split_df: DataFrame, replicated_df: DataFrame, count_col: str, tile_col: str
    ) -> tuple[DataFrame, DataFrame]:
        num_tiles_expr = f"ceil({count_col} / {ROWS_PER_TILE})"
        return (
            split_df.selectExpr(
                "*", f"pmod(xxhash64(*), {num_tiles_expr}) AS {tile_col}"
            ),
            replicated_df.selectExpr(
                "*", f"explode(sequence(0, {num_tiles_expr} - 1)) AS {tile_col}"
            ),
        )

    left, right = assign_tiles(left, right, size, "_row")
    join_keys = [key, "_row"]
    if right_size:
        right, left = assign_tiles(right, left, right_size, "_column")
        right = right.drop(right_size)
        join_keys = [*join_keys, "_column"]
    # The output is much larger than the inputs. Based on input size, Spark would broadcast a side or use too few tasks.
    repartitioned = left.repartition(shuffle_partitions(left), *join_keys)
    return repartitioned.join(right.drop(size).hint("merge"), join_keys).drop(
        "_row", "_column"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work if it has no more splits than the cluster has cores.

    Even with one split per core, a single task may get all rows, because Parquet row groups are not splittable.
    Data already shuffled by a join or aggregation is repartitioned only if it has fewer shuffle partitions than cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    ):
        # Getting this plan's partition count would make adaptive execution run its shuffles and then discard them.
        return df.repartition(num_cores) if shuffle_partitions(df) < num_cores else df
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df
