"""Exact top-k search by integer inner product.

The corpus is hash-partitioned into shards and the queries into groups, both of bounded size, so neither side
is broadcast or collected. Each tile (one group and one shard) is indexed and searched, pruning blocks by their
score upper bound. Only k rows per query and tile are shuffled to the final ranking.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, forall, transform, when

from trackloom.llm.kernels.block_max import NO_SCORE, BlockIndex
from trackloom.operators.ranking import top_n_per_group
from trackloom.operators.skew import shuffle_partitions

# Number of weights (8 bytes each) that a task holds in memory for each side of a tile.
WEIGHTS_PER_TILE_SIDE = 2**21
QUERY_BATCH_SIZE = 1024


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or has a null or non-finite component."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_tile(
    queries: pa.Table,
    shard: pa.Table,
    n_dims: int,
    k: int,
    block_rows: int,
    skip_own_id: bool,
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        index = BlockIndex.build(
            shard["id"].to_numpy(), _to_matrix(shard, n_dims), block_rows
        )
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries.slice(start, QUERY_BATCH_SIZE)
            query_ids = batch["id"].to_numpy()
            top_k = index.search(
                _to_matrix(batch, n_dims),
                min(k, len(shard)),
                query_ids if skip_own_id else None,
            )
            has_score = top_k.scores != NO_SCORE
            results.append(
                np.stack(
                    [
                        query_ids.repeat(has_score.sum(axis=1)),
                        top_k.ids[has_score],
                        top_k.scores[has_score],
                    ]
                )
            )
    return pa.table(dict(zip(("query_id", "id", "score"), np.hstack(results))))


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows, their count and the maximum vector length (at least 1)."""
    valid_vectors = vectors.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_vectors = valid_vectors.filter(
        "id IS NOT NULL AND forall(vector, weight -> weight IS NOT NULL)"
    )
    return (
        valid_vectors,
        *valid_vectors.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first(),
    )


def top_k_by_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 64,
    weights_per_tile_side: int = WEIGHTS_PER_TILE_SIDE,
) -> DataFrame:
    """Return up to `k` highest-scoring corpus rows per query, as `query_id`, `rank`, `id` and `score`.

    Both tables have an integer `id` and a `vector` of integer weights, one per dimension; other columns are
    ignored. Ranks start at 1 and ties go to the smaller id. Shorter vectors are zero-padded, and scores
    are clamped to the range of a long. Rows with a null id, vector or weight are dropped.
    Corpus rows are not deduplicated. Queries are deduplicated by id, keeping the maximum vector.

    Pruning is most effective on sparse or clustered vectors. On dense random ones nearly every block is scored.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries, n_queries, query_dims = _filter_valid_vectors(queries)
    corpus, n_rows, corpus_dims = _filter_valid_vectors(corpus)
    n_dims = max(query_dims, corpus_dims)
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_groups = max(1, math.ceil(n_queries * n_dims / weights_per_tile_side))
    n_shards = max(
        math.ceil(n_cores / n_groups),
        math.ceil(n_rows * n_dims / weights_per_tile_side),
    )
    # Tiles are compute-heavy for their input size, so fix the task count to stop Spark coalescing them into a few tasks.
    n_tasks = min(n_groups * n_shards, max(4 * n_cores, shuffle_partitions(corpus)))

    def group_by_tile(df: DataFrame, group: str, shard: str) -> GroupedData:
        assigned_rows = df.selectExpr("*", f"{group} AS group", f"{shard} AS shard")
        tile_rows = assigned_rows.selectExpr(
            "id", "vector", f"int(group * {n_shards} + shard) AS tile"
        )
        return tile_rows.repartitionById(n_tasks, "tile").groupBy("tile")

    def build_bucket_expr(n_buckets: int) -> str:
        return f"int(pmod(xxhash64(id), {n_buckets}))"

    def build_replication_expr(n_copies: int) -> str:
        return f"explode(sequence(0, {n_copies - 1}))"

    queries = queries.groupBy("id").agg(F.max("vector").alias("vector"))
    query_tiles = group_by_tile(
        queries,
        group=build_bucket_expr(n_groups),
        shard=build_replication_expr(n_shards),
    )
    corpus_tiles = group_by_tile(
        corpus,
        group=build_replication_expr(n_groups),
        shard=build_bucket_expr(n_shards),
    )
    candidates = query_tiles.cogroup(corpus_tiles).applyInArrow(
        lambda query_group, shard: _search_tile(
            query_group, shard, n_dims, k, block_rows, skip_own_id
        ),
        "query_id bigint, id bigint, score bigint",
    )
    ranked = top_n_per_group(candidates, ["query_id"], [desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", "id", "score")
