"""Message passing over a fixed set of edges for iterative graph algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trackloom.operators.skew import HotKeys, fits_broadcast
from trackloom.sources.scratch import release_materialized, materialize


@contextmanager
def sending_along(
    edges: DataFrame, sender: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins messages, one row per `sender`, to all of that sender's edges.

    Edges too large to broadcast are salted, partitioned, sorted and cached once, so each iteration
    shuffles only the messages. If an executor is lost, its cached partitions are recomputed from
    `edges`. Materialize the result inside the `with` block, as the edges are unpersisted on exit.
    """
    if fits_broadcast(edges):
        yield lambda messages: broadcast(edges).join(messages, sender)
        return
    hot_keys = HotKeys.find(edges, [sender])
    cached_edges = (
        hot_keys.split(edges)
        .repartition(*hot_keys.salted_keys)
        .sortWithinPartitions(*hot_keys.salted_keys)
        .persist()
    )
    try:
        yield lambda messages: cached_edges.join(
            hot_keys.replicate(messages), hot_keys.salted_keys
        )
    finally:
        cached_edges.unpersist()


def iterate(
    initial: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    checkpoint_interval: int = 2,
) -> DataFrame:
    """Apply `step` for the given number of iterations and return the materialized result.

    Periodic checkpoints keep query plans short and limit recomputation after an executor is lost. Each
    checkpoint is released as soon as the next one is complete.
    """
    current, checkpoints = initial, []
    for remaining in reversed(range(iterations)):
        current = step(current)
        if remaining % checkpoint_interval == 0:
            current = materialize(current)
            release_materialized(*checkpoints)
            checkpoints = [current]
    return current
