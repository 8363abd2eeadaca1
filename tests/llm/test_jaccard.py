"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.rows import create_df
from tests.support import assert_same_rows
from trackloom.llm import circles, jaccard, shingle_sets
from trackloom.llm.jaccard import jaccard_join, remove_near_duplicates
from trackloom.llm.kernels.set_trie import Sets, build_trie, find_similar_sets

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def as_sets(sets: list[set[int]]) -> Sets:
    return Sets.of(
        np.fromiter(chain(*map(sorted, sets)), np.int64),
        np.array([len(elements) for elements in sets]),
    )


def brute_force_jaccard_join(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    word_lists = [split_words((text or "").translate(ASCII_LOWER)) for text in texts]
    sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in word_lists
    ]
    component_ids, degrees = list(range(len(sets))), [0] * len(sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if (overlap := len(set_a & set_b)) and overlap >= threshold * (
            len(set_a) + len(set_b) - overlap
        ):
            degrees[a], degrees[b], (min_id, max_id) = (
                degrees[a] + 1,
                degrees[b] + 1,
                sorted([component_ids[a], component_ids[b]]),
            )
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [(i, len(sets[i]), component_ids[i], degrees[i]) for i in range(len(sets))]


@settings(deadline=None, database=None)
@given(
    st.integers(), st.fractions(Fraction(1, 10), 1, max_denominator=20), st.booleans()
)
def test_find_similar_sets_matches_brute_force(seed, threshold, self_join):
    rng = random.Random(seed)
    base_elements = rng.sample(range(400), rng.choice([3, 150]))
    sets = [
        set(base_elements[rng.randint(0, 2) :])
        ^ set(rng.sample(range(400), rng.choice([0, 1, 30])))
        for _ in range(24)
    ]
    sets = [elements | {rng.choice([0, 500])} for elements in sets]
    build_ids, probe_ids = (
        (range(24), range(24)) if self_join else (range(10), range(10, 24))
    )
    sizes = np.array([len(elements) for elements in sets])
    matches = find_similar_sets(
        as_sets(sets), sizes, np.array(build_ids), np.array(probe_ids), threshold
    )
    assert sorted((a, b) for a, neighbors in matches for b in neighbors) == [
        (a, b)
        for a in build_ids
        for b in probe_ids
        if a < b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_trie_shares_nodes_for_common_prefixes():
    root = build_trie(
        as_sets([{1, 2, 3, 4}, {1, 2, 3, 5}, {1, 2}, {1, 2, 4, 5}]), range(4)
    )
    assert (root.depth, root.ending) == (2, [2])
    assert sorted((child.members, child.depth) for child in root.children) == [
        ([0, 1], 3),
        ([3], 4),
    ]


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate exact duplicates, near-duplicate stars and chains, templated pages, shared footers and very short texts."""
    rng, texts = random.Random(seed), []
    footer = generate_words(rng, 12)

    def apply_random_edit(words: list[str]) -> list[str]:
        pos = rng.randrange(len(words))
        return [
            *words[:pos],
            *rng.choice([[], ["ba"], [f"own{rng.random()}"]]),
            *words[pos + rng.randint(0, 2) :],
        ]

    for num_words, num_copies in [(8, 6), (40, 12), (70, 60), (200, 15)]:
        original = mutated = generate_words(rng, num_words)
        for _ in range(num_copies):
            mutated = apply_random_edit(mutated)
            texts += [apply_random_edit(original), mutated, original]
    texts += [
        [*footer * 2, *generate_words(random.Random(1), 40), f"page{number}"]
        for number in range(20)
    ]
    texts += [
        [*generate_words(rng, rng.choice([0, 1, 2, 50])), *footer] for _ in range(60)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É a",
        "é a",
        "a a a a a a",
        "a",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width, threshold", [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_components_and_degrees_match_brute_force(
    spark, like_a_cluster, monkeypatch, width, threshold
):
    monkeypatch.setattr(shingle_sets, "SHINGLES_PER_BUCKET", 3000)
    texts = generate_near_duplicate_texts(width)
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    joined_df = jaccard_join(docs, width, float(threshold), shingles_per_block=4000)
    assert_same_rows(
        joined_df, brute_force_jaccard_join(texts, width, Fraction(threshold))
    )


def test_dense_cluster_is_linked_without_all_pairs_tiling(spark, monkeypatch):
    def spy_into_tiles(*args):
        tiles_df = circles.into_tiles(*args)
        tile_counts.extend(tiles_df.groupBy("set_id", "circle").count().collect())
        return tiles_df

    rng, tile_counts = random.Random(0), []
    original = generate_words(rng, 300)
    deletions = [
        set(rng.sample(range(300), 2 if doc_id % 100 else 6)) for doc_id in range(400)
    ]
    texts = [
        " ".join(word for pos, word in enumerate(original) if pos not in deleted)
        for deleted in deletions
    ]
    monkeypatch.setattr(jaccard, "into_tiles", spy_into_tiles)
    joined_df = jaccard_join(
        create_documents_df(spark, texts), 4, 0.85, shingles_per_block=4000
    )
    assert_same_rows(joined_df, brute_force_jaccard_join(texts, 4, Fraction("0.85")))
    # Out of about 40 blocks, each close duplicate is compared only with the block holding the four less similar ones.
    assert {num_tiles for set_id, _, num_tiles in tile_counts if set_id % 100} == {1}


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_range_text(start: int, end: int) -> str:
        return " ".join(map(str, range(start, end)))

    prefix = make_range_text(1000, 61_000)
    texts = [
        make_range_text(0, 20),
        make_range_text(0, 17),
        make_range_text(100, 120),
        make_range_text(100, 116),
    ]
    texts += [prefix, f"{prefix} end", f"{prefix} {make_range_text(70_000, 90_000)}"]
    joined_df = jaccard_join(create_documents_df(spark, texts), 1, 0.85).select(
        "doc_id", "component_id"
    )
    assert_same_rows(joined_df, enumerate([0, 0, 2, 3, 4, 4, 6]))


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    rows = [
        (3, "a b"),
        (1, "A B"),
        (1, "A B"),
        (2, "other"),
        (2, None),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS, rows))
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()], [rows[1], rows[3], *rows[5:]]
    )


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()
