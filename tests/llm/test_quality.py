"""Test the quality classifier for holdout accuracy and against a row-by-row tree traversal."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import create_df
from tests.support import assert_same_rows
from trackloom.llm.kernels.boosting import BoostingParams, fit_boosted_trees
from trackloom.llm.kernels.text_statistics import text_statistics
from trackloom.llm.labels import training_sample
from trackloom.llm.quality import (
    document_statistics,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = (
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word + "###" for word in words],
    lambda words: words[:4] * (len(words) // 4),
)


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingParams(trees=30, depth=3)
    )
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 7:
            return model.leaf_value[tree, node - 7]
        return traverse(
            tree,
            row,
            2 * node
            + (
                1
                if row[model.feature[tree, node]] <= model.threshold[tree, node]
                else 2
            ),
        )

    margins = [
        model.base + sum(traverse(tree, row) for tree in range(30))
        for row in features[:50]
    ]
    np.testing.assert_allclose(
        model.probabilities(features[:50]),
        [1 / (1 + math.exp(-margin)) for margin in margins],
    )


def test_statistics_are_computed_independently_per_text():
    actual = text_statistics(pa.array(["go go Far.\n\ngo go Far.\n#1", None, "#1 go"]))
    expected = {
        "n_words": [7, 0, 2],
        "distinct_word_share": [3 / 7, 0, 1],
        "top_word_share": [4 / 7, 0, 1 / 2],
        "stutter_share": [2 / 7, 0, 0],
        "distinct_pair_share": [5 / 7, 0, 1],
        "distinct_line_share": [2 / 3, 0, 1],
        "finished_line_share": [2 / 3, 0, 0],
        "symbol_share": [1 / 25, 0, 1 / 5],
    }
    for name, values in expected.items():
        assert actual[name].tolist() == pytest.approx(values), name


def test_classifies_holdout_accurately_and_scores_edge_case_texts(
    spark, like_a_cluster
):
    rng = random.Random(0)
    clean_flags = [doc_id % 5 > 0 for doc_id in range(400)]
    word_lists = [generate_words(rng, rng.randint(30, 200)) for _ in clean_flags]
    texts = [
        " ".join(words if is_clean else rng.choice(TEXT_CORRUPTIONS)(words))
        for words, is_clean in zip(word_lists, clean_flags)
    ]
    stats_df = document_statistics(
        with_conflicting_columns(
            create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, "la " * 800_000])
        )
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(clean_flags[doc_id])) for doc_id in range(250)],
    )

    model = train_quality_model(stats_df, labels_df)
    scores = {
        doc_id: row.score
        for doc_id, row in collect_by_id(score_quality(stats_df, model)).items()
    }
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.7) == clean_flags[doc_id]
                for doc_id in range(250, 400)
            ]
        )
        >= 0.98
    )
    assert len(scores) == 401 + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[400] == scores[401]
    np.testing.assert_equal(
        tuple(train_quality_model(stats_df.repartition(2), labels_df)), tuple(model)
    )


@pytest.mark.parametrize(
    "labels, score",
    [([], 1 / 2), ([(1, 1), (2, None), (None, 0)], 2 / 3)],
    ids=["none", "one"],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    stats_df = document_statistics(
        create_df(spark, DOCUMENTS, [(1, "a"), (1, "a"), (2, None), (None, "b")])
    )
    model = train_quality_model(stats_df, create_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(
        score_quality(stats_df, model), [(doc_id, score) for doc_id in (1, 1, 2, None)]
    )
    assert score_quality(
        document_statistics(create_documents_df(spark, [])), model
    ).isEmpty()


def test_training_sample_is_bounded_and_deterministic(spark):
    labels_df = spark.range(5000).selectExpr(
        "id div 2 AS doc_id", "int(id % 2) AS quality"
    )
    sample = training_sample(labels_df, "quality", 40).collect()
    assert len(sample) == 40 and {row.label for row in sample} == {1}
    assert_same_rows(training_sample(labels_df.repartition(3), "quality", 40), sample)
