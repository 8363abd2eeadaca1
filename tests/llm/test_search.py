"""Tests for block-max search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.rows import create_df
from tests.support import assert_same_rows
from trackloom.llm.kernels.block_max import BlockIndex
from trackloom.llm.search import quantize_vector, top_k_by_inner_product

VECTORS_SCHEMA = "id bigint, vector array<bigint>"


def brute_force_top_k(queries: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    def filter_valid(rows: list[tuple]) -> list[tuple]:
        return [
            (key, vector)
            for key, vector in rows
            if key is not None and vector is not None and None not in vector
        ]

    def clamped_dot(left: list[int], right: list[int]) -> int:
        return max(1 - 2**63, min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    expected = []
    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-clamped_dot(query, vector), key)
            for key, vector in filter_valid(corpus)
            if key != query_id
        )
        expected += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("spread", [1, 1000], ids=["many ties", "few ties"])
def test_top_k_matches_brute_force(spark, like_a_cluster, spread):
    rng = random.Random(spread)
    corpus = [
        (key, [rng.randint(-spread, spread) for _ in range(6)])
        for key in range(-200, 400)
    ]
    corpus += [(key, [spread] * 6) for key in range(400, 700)]
    queries = corpus[::9]
    result_df = top_k_by_inner_product(
        create_df(spark, VECTORS_SCHEMA, queries),
        create_df(spark, VECTORS_SCHEMA, corpus),
        10,
        block_rows=4,
        weights_per_tile_side=400,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, corpus, 10))


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (1, [3, -1]),
        (2, []),
        (3, [0, 0, 0]),
        (4, [2]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    rows += [
        (7, [2**31 + 1, 1]),
        (8, [2**31 + 3, 1]),
        (9, [2**62, -(2**62)]),
        (2**63 - 1, [-5, 1]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, [*rows, rows[0]])
    )
    assert_same_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 20),
        brute_force_top_k(rows, [*rows, rows[0]], 20),
    )


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = create_df(spark, VECTORS_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert (
        top_k_by_inner_product(vectors_df, empty_df, 3).isEmpty()
        and top_k_by_inner_product(empty_df, vectors_df, 3).isEmpty()
    )


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(40, 32)).repeat(200, axis=0) * 100
        + rng.normal(size=(8000, 32)) * 8
    ).astype(int)
    vectors = rng.permutation(vectors)
    result = BlockIndex.build(np.arange(8000), vectors, block_rows=16).search(
        vectors[:50], 10
    )
    assert (result.scores == -np.sort(-vectors[:50] @ vectors.T)[:, :10]).all()
    assert result.scored_blocks.mean() < 0.15 * 8000 / 16


def test_quantize_vector_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_df(spark, "embedding array<float>", [(vector,) for vector in vectors])
    assert [
        row[0] for row in df.select(quantize_vector("embedding", 1024)).collect()
    ] == [[512, -1], [], *[None] * 4]
