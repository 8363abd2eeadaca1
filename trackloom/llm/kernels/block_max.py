"""Exact top-k inner product search within one shard, using block-max pruning (Mallia, Suel and Tonellotto, 2024)."""

from typing import NamedTuple

import numpy as np

from trackloom.llm.kernels.arrays import lengths_to_offsets, find_runs

LONG = np.iinfo(np.int64)
NO_SCORE = LONG.min


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows of `left` and `right`, clipped to the int64 range."""
    left_floats = left.astype(np.float64)
    right_floats = right.astype(np.float64)
    if np.abs(left_floats).max() * np.abs(right_floats).max() * left.shape[1] < 2**53:
        return (left_floats @ right_floats.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -LONG.max, LONG.max
    ).astype(np.int64)


def _partition_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Recursively bisect `rows` into blocks along the highest-variance dimension to tighten their score bounds."""
    if len(rows) <= block_rows:
        return [rows]
    split_dim = vectors[rows[:: len(rows) // block_rows]].var(axis=0).argmax()
    sorted_rows = rows[np.argsort(vectors[rows, split_dim], kind="stable")]
    halves = np.split(sorted_rows, [-(-len(rows) // (2 * block_rows)) * block_rows])
    return [
        block
        for half in halves
        for block in _partition_by_similarity(vectors, half, block_rows)
    ]


class TopKState(NamedTuple):
    """Running top-k scores and ids for each query, best first, and the number of blocks it has scored."""

    scores: np.ndarray
    ids: np.ndarray
    scored_blocks: np.ndarray

    def would_take(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank each query's current k-th result."""
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge one block's `scores` and `ids` into the top-k results of the given queries."""
        improved = self.would_take(query_idx, scores, ids).any(axis=1)
        query_idx = query_idx[improved]
        scores = scores[improved]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top, 1
        ), np.take_along_axis(ids, top, 1)


class BlockIndex(NamedTuple):
    """Forward index split into blocks of rows, with each block's minimum id and per-dimension max and min weights."""

    ids: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray
    least_ids: np.ndarray
    extremes: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int
    ) -> "BlockIndex":
        """Build an index over one or more rows."""
        blocks = _partition_by_similarity(vectors, np.argsort(ids), block_rows)
        order = np.concatenate(blocks)
        offsets = lengths_to_offsets([len(block) for block in blocks])
        ids = ids[order]
        vectors = vectors[order]
        starts = offsets[:-1]
        extremes = np.hstack(
            [np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)]
        )
        return cls(ids, vectors, offsets, np.minimum.reduceat(ids, starts), extremes)

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> TopKState:
        """Return each query's top `k` rows, skipping its entry in `exclude_ids`. Unfilled slots hold `NO_SCORE`.

        Each query scans blocks by descending upper bound and stops at the first bound below its k-th score. Queries
        advance in lockstep, doubling the blocks per round, so those on the same block share a matrix multiplication.
        """
        # The upper bound uses a dimension's max weight where the query is positive, and its min weight otherwise.
        bounds = inner_products(
            np.hstack([queries.clip(min=0), queries.clip(max=0)]), self.extremes
        )
        block_order = np.argsort(~bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, block_order, 1)
        shape = len(queries), k
        top_k = TopKState(
            np.full(shape, NO_SCORE),
            np.full(shape, LONG.max),
            np.zeros(len(queries), np.int64),
        )

        active, cursor = np.arange(len(queries)), 0
        while cursor < block_order.shape[1] and len(
            active := active[bounds[active, cursor] >= top_k.scores[active, -1]]
        ):
            window = slice(cursor, 2 * cursor + 1)
            blocks = block_order[active, window]
            query_idx, block_pos = np.nonzero(
                top_k.would_take(active, bounds[active, window], self.least_ids[blocks])
            )
            by_block = np.argsort(blocks[query_idx, block_pos])
            blocks = blocks[query_idx, block_pos][by_block]
            query_idx = active[query_idx[by_block]]
            for start, count in zip(*find_runs(blocks)):
                self._score(
                    blocks[start],
                    query_idx[start : start + count],
                    queries,
                    exclude_ids,
                    top_k,
                )
            cursor = window.stop
        return top_k

    def _score(
        self,
        block: int,
        query_idx: np.ndarray,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        top_k: TopKState,
    ) -> None:
        rows = slice(self.offsets[block], self.offsets[block + 1])
        scores = inner_products(queries[query_idx], self.vectors[rows])
        if exclude_ids is not None:
            scores[exclude_ids[query_idx, None] == self.ids[rows]] = NO_SCORE
        top_k.offer(query_idx, scores, self.ids[rows])
        top_k.scored_blocks[query_idx] += 1
