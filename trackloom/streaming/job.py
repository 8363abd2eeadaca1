"""Shared utilities for streaming jobs: execution, checkpoint recovery and deduplication."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from trackloom.session import default_settings

# State grows with the number of keys, so keep it on disk in RocksDB. Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of `updates`, with callbacks to write each micro-batch (`store`) and read the output (`result`).

    After a restart, Spark replays the uncommitted batch to `store` under the same batch name. `store` must
    be idempotent to guarantee exactly-once processing. `keeps_state` indicates that
    `updates` comes from a stateful operator, such as an aggregation.
    """

    updates: DataFrame
    store: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    folder: str
    keeps_state: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or process available files and stop."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A query copies the session's settings when it starts.
        with default_settings(self.updates.sparkSession, _STATE_STORE_DEFAULTS):
            return writer.start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query from its last checkpoint, wait for termination, and return the stored result."""
        self.start(every).awaitTermination()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits a partition's state only after its rows are consumed, which `store` skips on replay.
        with cached(batch) if self.keeps_state else nullcontext():
            self.store(batch, f"batch-{batch_id:09d}")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears, dropping duplicates however late they arrive.

    `dropDuplicates` would shuffle all duplicates of a key to one task. Aggregating instead
    combines them map-side. A key is new if all its rows have the same batch timestamp, which
    Spark preserves when it replays a batch.
    """
    return (
        stream.selectExpr(key, "struct(*) AS row", "current_timestamp() AS batch_time")
        .groupBy(key)
        .agg(
            expr("min(row) AS row"), expr("min(batch_time) = max(batch_time) AS is_new")
        )
        .filter("is_new")
        .select("row.*")
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully materialize a micro-batch for reuse, then unpersist it on exit."""
    batch.persist()
    try:
        batch.select().write.format("noop").mode("append").save()
        yield batch
    finally:
        batch.unpersist()
