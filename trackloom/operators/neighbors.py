"""Approximate k-nearest-neighbour search for all points, with measured recall.

Points are sorted along several randomly rotated Z-order curves and compared only within a window on
each curve (based on Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce",
2012). Sorting balances work across tasks regardless of dense regions or duplicate points.
Curves are added until the target recall is reached on a sample whose exact neighbours are known.
The windows widen over the iterations, so the search always terminates, at worst as an exact search.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from trackloom.operators import point_batches
from trackloom.operators.point_batches import (
    to_matrix,
    nearest_indices,
    z_order_values,
    euclidean_distances,
    coalesce_batches,
    neighbors_along_curve,
)
from trackloom.operators.ranking import top_n_per_group
from trackloom.operators.skew import shuffle_partitions
from trackloom.sources.scratch import release_materialized, materialize_and_measure
from trackloom.sources.tables import create_empty_df

# Pickle `point_batches` by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(point_batches)

CURVES_PER_WAVE = 5
# Initial window radius: the number of points compared on each side along a curve.
FIRST_REACH = 512
WAVES_PER_DOUBLING = 2
AUDIT_POINTS = 512
MIN_POINTS_PER_TASK = 10_000

_NEIGHBORS_SCHEMA = (
    "id string, neighbors array<struct<distance: double, neighbor_id: string>>"
)


def _search_curves(
    points: DataFrame, total: int, sample: np.ndarray, count: int, iteration: int
) -> DataFrame:
    """Return each point's nearest neighbours along each of this iteration's curves."""
    rng = np.random.default_rng(iteration)
    dims = sample.shape[1]
    rotations = [
        np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(CURVES_PER_WAVE)
    ]
    # Use quantile bins so outliers don't reduce the curve's resolution.
    bins = 2 ** min(7, 63 // dims)
    curves = [
        (rotation, np.quantile(sample @ rotation, np.arange(1, bins) / bins, axis=0).T)
        for rotation in rotations
    ]

    window_radius = FIRST_REACH << iteration // WAVES_PER_DOUBLING
    # Windows can't span partitions or batches, so both must be large relative to the window.
    min_batch_rows = 2 * CURVES_PER_WAVE * window_radius

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["point"])
            for curve, (rotation, bin_edges) in enumerate(curves):
                rotated = matrix @ rotation
                keys = [
                    np.full(len(matrix), curve),
                    z_order_values(rotated, bin_edges),
                    rotated[:, 0].copy(),
                ]
                yield pa.record_batch(
                    [*keys, *batch.columns],
                    ["curve", "position", "detail", "id", "point"],
                )

    def find_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, min_batch_rows):
            _, starts, lengths = np.unique(
                batch["curve"].to_numpy(), return_index=True, return_counts=True
            )
            for segment in map(batch.slice, starts, lengths):
                if len(segment) > 1:
                    yield neighbors_along_curve(
                        segment["id"], to_matrix(segment["point"]), count, window_radius
                    )

    num_partitions = max(
        1,
        min(
            shuffle_partitions(points),
            total * CURVES_PER_WAVE // max(MIN_POINTS_PER_TASK, min_batch_rows),
        ),
    )
    sort_cols = ["curve", "position", "detail", "id"]
    keyed = points.mapInArrow(
        add_sort_keys,
        "curve bigint, position bigint, detail double, id string, point array<double>",
    )
    return (
        keyed.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(find_neighbors, _NEIGHBORS_SCHEMA)
    )


def _exact_kth_distances(
    points: DataFrame, sample: np.ndarray, count: int
) -> np.ndarray:
    """Return the distance from each sampled point to its exact `count`-th nearest neighbour among all points."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["point"])
            indices = nearest_indices(sample, matrix, min(count + 1, len(matrix)))
            query_ids = np.repeat(np.arange(len(sample)), indices.shape[1])
            yield pa.record_batch(
                {
                    "probe": query_ids,
                    "distance": euclidean_distances(sample, matrix, indices).ravel(),
                }
            )

    candidates = points.mapInArrow(scan, "probe bigint, distance double")
    # Take one extra row because rank 1 is the sampled point itself.
    nearest = top_n_per_group(candidates, ["probe"], ["distance"], count + 1, "place")
    kth_distances = dict(
        nearest.filter(f"place = {count + 1}").select("probe", "distance").collect()
    )
    return np.array([kth_distances[query_id] for query_id in range(len(sample))])


def _estimate_recall(
    neighbors: DataFrame, kth_distances: dict[str, float], count: int
) -> float:
    sample_rows = (
        neighbors.filter(col("id").isin(list(kth_distances)))
        .select("id", "neighbors.distance")
        .collect()
    )
    hits = sum(
        distance <= kth_distances[row.id] * (1 + 1e-9)
        for row in sample_rows
        for distance in row.distance
    )
    return hits / (len(kth_distances) * count)


def _search_neighbors(
    points: DataFrame, total: int, count: int, recall: float
) -> DataFrame:
    sample_table = points.orderBy(xxhash64("id")).limit(AUDIT_POINTS).toArrow()
    sample = to_matrix(sample_table["point"].combine_chunks())
    kth_distances = dict(
        zip(sample_table["id"].to_pylist(), _exact_kth_distances(points, sample, count))
    )

    neighbors = create_empty_df(points.sparkSession, _NEIGHBORS_SCHEMA)
    dedup_sql = "filter(offers, (offer, place) -> place = 0 OR offer.neighbor_id != offers[place - 1].neighbor_id)"
    for iteration in itertools.count():
        merged = (
            neighbors.unionByName(
                _search_curves(points, total, sample, count, iteration)
            )
            .groupBy("id")
            .agg(expr("sort_array(flatten(collect_list(neighbors))) AS offers"))
            .selectExpr("id", f"slice({dedup_sql}, 1, {count}) AS neighbors")
        )
        merged, complete_count = materialize_and_measure(
            merged, f"count_if(size(neighbors) = {count})"
        )
        if iteration:
            release_materialized(neighbors)
        neighbors = merged
        if (
            complete_count == total
            and _estimate_recall(neighbors, kth_distances, count) >= recall
        ):
            return neighbors


def nearest_neighbors(
    points: DataFrame, count: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find `count` approximate nearest neighbours of each `point`, or all other points if there are fewer.

    `id` must be unique. Returns `id`, `neighbor_rank`, `neighbor_id` and the exact `distance`. In the evaluation
    sample, the fraction of neighbours within the exact `count`-th nearest distance is at least `recall`.
    """
    total = points.count()
    if total < 2:
        neighbors = create_empty_df(points.sparkSession, _NEIGHBORS_SCHEMA)
    else:
        neighbors = _search_neighbors(
            points.select("id", "point"), total, min(count, total - 1), recall
        )
    return neighbors.selectExpr(
        "id", "posexplode(neighbors) AS (place, neighbor)"
    ).selectExpr(
        "id", "place + 1 AS neighbor_rank", "neighbor.neighbor_id", "neighbor.distance"
    )
