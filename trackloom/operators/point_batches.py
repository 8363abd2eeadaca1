"""NumPy routines for nearest-neighbour search on Arrow batches of points. Runs on the executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

POINTS_PER_STEP = 128


def to_matrix(points: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per point."""
    return points.flatten().to_numpy().reshape(len(points), -1)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive batches so that all but the last have at least `rows` rows."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= rows:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending = []
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def z_order_values(points: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Compute each point's Z-order value by interleaving the bits of its bin indices across all axes."""
    bins = [np.searchsorted(edges, axis) for edges, axis in zip(bin_edges, points.T)]
    z_values = np.zeros(len(points), np.int64)
    for bit in reversed(range(bin_edges.shape[1].bit_length())):
        for axis_bins in bins:
            z_values = z_values << 1 | axis_bins >> bit & 1
    return z_values


def nearest_indices(
    queries: np.ndarray,
    points: np.ndarray,
    count: int,
    self_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Return the indices of the `count` nearest points to each query, excluding its own index in `self_indices`."""
    # Center on a nearby point to preserve precision for small distances far from the origin.
    queries = queries - points[len(points) // 2]
    points = points - points[len(points) // 2]
    scores = (-2 * queries) @ points.T
    scores += np.einsum("ij,ij->i", points, points)
    rows = np.arange(len(queries))
    indices = np.empty((len(queries), count), np.intp)
    if self_indices is not None:
        scores[rows, self_indices] = np.inf
    for rank in range(count):
        indices[:, rank] = scores.argmin(axis=1)
        scores[rows, indices[:, rank]] = np.inf
    return indices


def euclidean_distances(
    queries: np.ndarray, points: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Compute the Euclidean distance from each query to the points in its row of `indices`."""
    return np.linalg.norm(points[indices] - queries[:, None], axis=2)


def neighbors_along_curve(
    ids: pa.Array, points: np.ndarray, count: int, window_radius: int
) -> pa.RecordBatch:
    """Find the nearest neighbours of two or more curve-ordered points, scanning at least `window_radius` per side."""
    count = min(count, len(points) - 1)
    index_chunks = []
    for start in range(0, len(points), POINTS_PER_STEP):
        queries = points[start : start + POINTS_PER_STEP]
        window_start = max(0, start - window_radius)
        window = points[window_start : start + POINTS_PER_STEP + window_radius]
        index_chunks.append(
            window_start
            + nearest_indices(
                queries, window, count, start - window_start + np.arange(len(queries))
            )
        )
    indices = np.concatenate(index_chunks)
    fields = [
        pa.array(euclidean_distances(points, points, indices).ravel()),
        ids.take(indices.ravel()),
    ]
    neighbors = pa.StructArray.from_arrays(fields, ["distance", "neighbor_id"])
    offsets = np.arange(0, indices.size + 1, count, dtype=np.int32)
    return pa.record_batch(
        {"id": ids, "neighbors": pa.ListArray.from_arrays(offsets, neighbors)}
    )
