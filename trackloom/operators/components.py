"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges are
rewired until every component is a star centered on its smallest node. The edge count never
grows, and the number of steps scales with the logarithm of a component's size, not with its diameter.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackloom.operators.skew import skew_join
from trackloom.sources.scratch import (
    release_materialized,
    materialize,
    materialize_and_measure,
)


def _min_neighbors(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(expr("min(low) AS smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbors = _min_neighbors(links).withColumnRenamed("high", "low")
    return skew_join(links, min_neighbors, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    return skew_join(links, _min_neighbors(links), ["high"]).selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "low != smallest AS moved",
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated `node`, with the smallest reachable node as its `component`."""
    endpoints = f"{src_col}, {dst_col}"
    links = edges.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    ).filter("high != low")
    materialized = links = materialize(links.distinct())

    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired = (
            next(steps)(links)
            .groupBy("high", "low")
            .agg(expr("bool_or(moved) AS moved"))
        )
        rewired, changed_count = materialize_and_measure(rewired, "count_if(moved)")
        release_materialized(materialized)
        materialized = rewired
        links = rewired.drop("moved")
        unchanged_steps = 0 if changed_count else unchanged_steps + 1

    roots = links.selectExpr("low AS node", "low AS component").distinct()
    return links.selectExpr("high AS node", "low AS component").unionByName(roots)
