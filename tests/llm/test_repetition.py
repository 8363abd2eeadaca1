"""Test the repetition rules against brute-force substring counting."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.rows import create_df
from tests.support import assert_same_rows
from trackloom.llm.kernels.suffix_arrays import lcp_array, maximal_repeats, suffix_array
from trackloom.llm.repetition import RepetitionRules, apply_repetition_rules


def brute_force_maximal_repeats(
    tokens: list, min_length: int
) -> dict[tuple, list[int]]:
    """Map each maximal repeat (one whose occurrences differ in both left and right context) to its start positions."""
    positions_by_ngram = defaultdict(list)
    for start in range(len(tokens)):
        for end in range(start + min_length, len(tokens) + 1):
            positions_by_ngram[tuple(tokens[start:end])].append(start)
    padded = [*tokens, None]
    return {
        ngram: positions
        for ngram, positions in positions_by_ngram.items()
        if len({padded[pos - 1] for pos in positions}) > 1
        and len({padded[pos + len(ngram)] for pos in positions}) > 1
    }


def get_covered_positions(repeats: dict[tuple, list[int]]) -> set[int]:
    return {
        start + offset
        for ngram, positions in repeats.items()
        for start in positions
        for offset in range(len(ngram))
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 5))
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(tokens, min_length):
    terminated = [*tokens, -1]
    suffix_order = suffix_array(np.array(terminated))
    assert suffix_order.tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    expected_lcp = [
        next(
            n for n in range(len(terminated)) if terminated[a + n] != terminated[b + n]
        )
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert lcp_array(np.array(terminated), suffix_order).tolist() == [0, *expected_lcp]

    actual = maximal_repeats(np.array(tokens, np.int64), min_length)
    expected = brute_force_maximal_repeats(tokens, min_length)
    assert sorted(
        tuple(tokens[start : start + n])
        for start, n in zip(actual.start, actual.length)
    ) == sorted(expected)
    assert set(np.flatnonzero(actual.covered)) == get_covered_positions(expected)


def test_repetition_metrics_match_brute_force(spark, like_a_cluster):
    rng = random.Random(0)
    lines = [" ".join(generate_words(rng, rng.randint(0, 9))) for _ in range(12)] + [
        " ",
        "a | b\r",
        "a | b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(80)],
    ]
    rows = collect_by_id(
        apply_repetition_rules(
            with_conflicting_columns(create_documents_df(spark, texts))
        )
    )
    for doc_id, text in enumerate(texts):
        row, words = rows[doc_id], split_words(text)
        repeats = brute_force_maximal_repeats(words, 5)
        covered, non_blank_lines = get_covered_positions(repeats), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text or "")
        assert row.n_dup_lines == len(non_blank_lines) - len(set(non_blank_lines))
        assert (row.n_repeat_words, row.repeat_chars) == (
            len(covered),
            sum(len(words[pos]) for pos in covered),
        )
        assert (row.n_repeats, row.longest_repeat) == (
            len(repeats),
            max(map(len, repeats), default=0),
        )
        assert [
            pos
            for start, length in row.repeat_spans
            for pos in range(start, start + length)
        ] == sorted(covered)
        assert row.base_failed == (
            len(words) < 10 or 100 * len(covered) > 20 * len(words)
        )
        assert not (row.kept and row.base_failed)


def test_thresholds_apply_independently_and_boundary_values_pass(spark):
    def make_text(num_unique_words: int, repeated_words: list[str]) -> str:
        return " ".join(
            [
                *repeated_words,
                *[f"{number:03}" for number in range(num_unique_words)],
                *repeated_words,
            ]
        )

    short_words = [f"r{number:02}" for number in range(9)]
    long_words = [letter * 30 for letter in "abcde"]
    texts = [
        make_text(40, short_words[:5]),
        make_text(39, short_words[:5]),
        make_text(90, long_words),
        make_text(400, short_words[:8]),
        make_text(400, short_words),
    ]
    rows = collect_by_id(
        apply_repetition_rules(
            create_documents_df(spark, texts), RepetitionRules(max_longest_repeat=8)
        )
    )
    actual = [(rows[doc_id].base_failed, rows[doc_id].kept) for doc_id in range(5)]
    assert actual == [
        (False, True),
        (True, False),
        (False, False),
        (False, True),
        (False, False),
    ]


def test_long_texts_are_not_truncated(spark):
    unique_text = " ".join(map(str, range(400_000)))
    rows = collect_by_id(
        apply_repetition_rules(
            create_documents_df(
                spark, ["la " * 300_000, f"a b c d e f {unique_text} a b c d e f"]
            )
        )
    )
    assert (rows[0].n_repeat_words, rows[0].longest_repeat, rows[0].kept) == (
        300_000,
        299_999,
        False,
    )
    assert (rows[1].repeat_spans, rows[1].kept) == ([(0, 6), (400_006, 6)], True)


def test_evaluates_duplicate_rows_independently_and_handles_empty_input(spark):
    text = "one two three four five six seven eight nine ten"
    docs = create_df(spark, DOCUMENTS, [(1, text), (1, text), (None, text)]).coalesce(1)
    assert_same_rows(
        apply_repetition_rules(docs).select("doc_id", "kept"),
        [(1, True), (1, True), (None, True)],
    )
    assert apply_repetition_rules(create_documents_df(spark, [])).isEmpty()
