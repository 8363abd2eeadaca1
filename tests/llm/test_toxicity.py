"""Tests for segment search against brute force and for held-out classifier accuracy. The insults are synthetic."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    insert_insults,
)
from tests.rows import create_df
from tests.support import assert_same_rows
from trackloom.llm import toxicity
from trackloom.llm.kernels.segments import log_p_value, maximal_segments
from trackloom.llm.toxicity import (
    score_toxicity,
    train_toxicity_model,
    filter_toxic_documents,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
DUPLICATED_TEXT = " ".join(f"harmless{i}x" for i in range(60)) + " grobnik wuzzock"


def brute_force_maximal_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, -a)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    score, neg_length, neg_start = max(candidates, default=(0, 0, 0))
    if score <= 0:
        return []
    start, end = -neg_start, -neg_start - neg_length
    left = brute_force_maximal_segments(scores, low, start)
    right = brute_force_maximal_segments(scores, end, high)
    return [*left, (start, end, score), *right]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 5]), max_size=30))
def test_maximal_segments_matches_brute_force(scores):
    segments = maximal_segments(
        [(position, score) for position, score in enumerate(scores) if score > 0], -2
    )
    assert [
        (segment.start, segment.end, segment.score) for segment in segments
    ] == brute_force_maximal_segments(scores, 0, len(scores))


def test_p_value_follows_gumbel_for_one_segment_and_is_lower_for_multiple():
    assert math.exp(log_p_value([2.0])) == pytest.approx(1 - math.exp(-math.exp(-2)))
    assert (
        log_p_value([4.0, 4.0, 4.0])
        < log_p_value([4.0])
        == log_p_value([4.0, -1.0])
        < log_p_value([-900.0])
        == 0
    )
    assert log_p_value([5000.0]) == -5000


def generate_texts(seed: int, count: int) -> list[str]:
    """Generate random texts, making every fifth one toxic."""
    rng = random.Random(seed)
    word_lists = [generate_words(rng, rng.randint(40, 200)) for _ in range(count)]
    return [
        " ".join(insert_insults(rng, words, 0 if i % 5 else 4))
        for i, words in enumerate(word_lists)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *generate_texts(0, 400),
        *[f"{DUPLICATED_TEXT} lullaby {i}" for i in range(30)],
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ] + [(0, 1), (None, 1), (1, None)]
    return train_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, texts)),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_classifies_held_out_texts_accurately(spark, model, like_a_cluster):
    rows = collect_by_id(
        score_toxicity(create_documents_df(spark, generate_texts(1, 300)), model)
    )
    assert (
        np.mean(
            [(row.score >= 0.7) == (doc_id % 5 == 0) for doc_id, row in rows.items()]
        )
        >= 0.99
    )


def test_finds_all_passages_in_long_text_regardless_of_case_suffix_or_punctuation(
    spark, model
):
    clean_text = " ".join(generate_words(random.Random(2), 100_000))
    toxic_text = f"{clean_text} GROBNIK, ba «snarflets» wuzzockery! {clean_text} wuzzock-grobnik snarflet"
    rows = collect_by_id(
        score_toxicity(
            create_documents_df(spark, [toxic_text, f"{clean_text} {clean_text}"]),
            model,
        )
    )
    assert [passage[:2] for passage in rows[0].passages] == [(100_000, 4), (200_004, 3)]
    assert rows[0].score > 0.99 and rows[1].score < 0.5 and rows[1].passages == []


def test_detects_insults_despite_unicode_separators_and_invisible_characters(
    spark, model
):
    words = ["ba", "grobnik", "snarflet", "wuzzock", "de"]
    texts = [
        separator.join(words)
        for separator in (" ", "—", "\u00a0", "…", "。", "\U0001f3b7", " \u2764\ufe0f ")
    ]
    texts += [
        " ".join(invisible_char.join(word) for word in words)
        for invisible_char in ("\u200b", "\u00ad")
    ]
    rows = collect_by_id(score_toxicity(create_documents_df(spark, texts), model))
    assert rows[0].score > 0.9 and all(row[1:] == rows[0][1:] for row in rows.values())


def test_calibration_is_robust_to_toxic_outlier_labeled_clean(spark, model):
    rng = random.Random(3)
    texts = [
        " ".join(insert_insults(rng, generate_words(rng, 300), 0 if i else 300))
        for i in range(200)
    ]
    recalibrated_model = replace(
        model,
        chance=toxicity._fit_null_distribution(
            create_documents_df(spark, texts), model
        ),
    )
    assert recalibrated_model.chance.decay < 1
    assert (
        filter_toxic_documents(
            create_documents_df(spark, generate_texts(1, 100)), recalibrated_model, 0.7
        ).count()
        == 80
    )


def test_words_from_near_duplicate_texts_do_not_become_cues(model):
    assert "lullaby" not in model.cues and "grobnik" in model.cues


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ba"), (50, "ba"), (50, "ba")]
    rows += [(60, "grobnik wuzzock"), (None, "grobnik " * 3)]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS, rows))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(set(scores[:-2])) == 1 and 0 < scores[0] < 0.5 < min(scores[-2:])
    assert_same_rows(
        filter_toxic_documents(docs_df, model, 0.7), docs_df.collect()[:-2]
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 0)]], ids=["no labels", "only toxic", "only clean"]
)
def test_model_trained_without_both_classes_keeps_all_documents(spark, labels):
    docs_df = create_documents_df(spark, ["grobnik wuzzock", None])
    assert (
        filter_toxic_documents(
            docs_df,
            train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels)),
            0.5,
        ).count()
        == 2
    )
