"""Vectorized traversal of all trees in a forest for a batch of rows. Runs on the executors."""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of (row, tree) pairs per chunk, chosen to keep the working arrays in the CPU cache.
TRAVERSALS_PER_CHUNK = 16_384


def _take_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range, and wrap mode is faster than NumPy's default bounds check.
    return table.take(indices, axis=0, mode="wrap")


class Trees(NamedTuple):
    """A forest stored as arrays indexed by node. Both children of a leaf point to the leaf itself."""

    roots: np.ndarray
    tested_input: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int

    def levels(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node indices at each depth, from roots to leaves, as arrays of shape (trees, rows)."""
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = np.repeat(self.roots[:, None], len(rows), axis=1)
        yield nodes
        for _ in range(self.depth):
            indices = _take_rows(self.tested_input, nodes)
            indices += row_offsets
            branches = 2 * nodes
            branches += _take_rows(values, indices) > _take_rows(self.threshold, nodes)
            nodes = _take_rows(self.children.ravel(), branches)
            yield nodes

    def votes(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities, summed over all trees."""
        (leaves,) = deque(self.levels(rows), maxlen=1)
        return _take_rows(self.shares, leaves).sum(axis=0)

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Return the class with the most votes for each row, breaking ties by lowest class code."""
        return self.votes(rows).argmax(axis=1).astype(np.int32)

    def codes_with_each_replaced(
        self, rows: np.ndarray, fills: Sequence[float]
    ) -> np.ndarray:
        """Return the predicted class per row and feature when only that feature is replaced by its fill value."""
        variants = (
            np.where(mask, fills, rows) for mask in np.eye(len(fills), dtype=bool)
        )
        return np.column_stack([self.codes(variant) for variant in variants])

    def explained_codes(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's predicted class, followed by each feature's contribution to that class's probability."""
        levels = list(self.levels(rows))
        predicted = _take_rows(self.shares, levels[-1]).sum(axis=0).argmax(axis=1)
        probabilities = (
            _take_rows(self.shares.ravel(), nodes * self.shares.shape[1] + predicted)
            for nodes in levels
        )
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        contributions = np.zeros(rows.size)
        for parents, (parent_probs, child_probs) in zip(
            levels, pairwise(probabilities)
        ):
            indices = row_offsets + _take_rows(self.tested_input, parents)
            contributions += np.bincount(
                indices.ravel(), (child_probs - parent_probs).ravel(), rows.size
            )
        return np.column_stack(
            [predicted, contributions.reshape(rows.shape) / len(self.roots)]
        )

    def chunks(self, inputs: pa.ListArray) -> list[np.ndarray]:
        """Split a batch of equal-length lists into matrices sized for the CPU cache. Nulls become NaN."""
        rows = inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
        chunk_size = max(1, TRAVERSALS_PER_CHUNK // len(self.roots))
        return [
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        ]


def to_arrow_column(chunks: list[np.ndarray]) -> pa.Array:
    """Concatenate per-chunk results into one Arrow column. Matrix rows become lists."""
    values = np.concatenate(chunks)
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())
