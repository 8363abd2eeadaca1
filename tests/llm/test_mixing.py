"""Test source mixing against a reference water-filling algorithm that uses exact fractions."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.rows import create_df
from tests.support import assert_same_rows, physical_plan
from trackloom.llm import mixing
from trackloom.llm.mixing import (
    cyclic_weights,
    document_sizes,
    apply_mix_plan,
    plan_mix,
    with_copy_counts,
)

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget_share: Fraction, max_epochs: int
) -> dict:
    targets, remaining_budget = {}, budget_share * sum(sizes.values())
    while active_weights := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        quotas = {
            source: remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped = {
            source: max_epochs * sizes[source]
            for source, quota in quotas.items()
            if quota > max_epochs * sizes[source]
        }
        targets, remaining_budget = targets | (
            capped or quotas
        ), remaining_budget - sum(capped.values())
    return targets


def test_targets_match_water_filling_and_are_met_within_half_a_document(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(mixing, "CELLS_PER_SOURCE", 64)
    rng = random.Random(0)
    sources = ["", "B", "a", "hot", "é", "\uffee", "\U0001f3b7", None]
    rows = [
        (doc_id, rng.choices(sources, [1, 4, 9, 30, 8, 3, 6, 9])[0], rng.randint(0, 90))
        for doc_id in range(1500)
    ]
    sizes_df = create_df(spark, SIZES_SCHEMA, rows)
    mixed_df = with_copy_counts(
        sizes_df,
        plan_mix(
            sizes_df,
            cyclic_weights(sizes_df, (5, 2, 1)),
            budget_share=1.5,
            max_epochs=2,
        ),
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(mixed_df))

    rows_by_source = defaultdict(list)
    for row in collect_by_id(mixed_df).values():
        rows_by_source[row.source].append(row)
    totals = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in sources
    }
    targets = compute_expected_targets(
        totals, dict(zip(sources, cycle([5, 2, 1]))), Fraction(3, 2), 2
    )
    assert (
        1
        < sum(targets[source] == 2 * totals[source] for source in sources)
        < len(sources)
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            row.source_size == totals[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 45.5
        )
        assert {
            row.copies - targets[source] // totals[source] for row in source_rows
        } <= {0, 1}
        assert max(row.copies for row in source_rows) <= 2


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    sizes_df = spark.range(400).selectExpr(
        "id AS doc_id", "'only' AS source", "1L AS size"
    )

    def sample_doc_ids(df, seed: int) -> set[int]:
        plan = plan_mix(
            df,
            create_df(spark, WEIGHTS_SCHEMA, [("only", 1.0)]),
            budget_share=0.25,
            seed=seed,
        )
        return set(collect_by_id(apply_mix_plan(df, plan)))

    baseline_ids = sample_doc_ids(sizes_df, 0)
    assert len(baseline_ids) == 100 and baseline_ids == sample_doc_ids(
        sizes_df.repartition(5), 0
    ) != sample_doc_ids(sizes_df, 1)


def test_excess_budget_repeats_rows_up_to_max_epochs_and_excludes_unweighted_sources(
    spark,
):
    rows = [
        (1, "a b", "xx", "web"),
        (1, "a b", "xx", "web"),
        (None, "c", None, None),
        (2, "d", "xx", "unweighted"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS, [*rows, (3, None, "xx", "wordless")])
    )
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1.0), (None, 3.0), ("wordless", 1.0), ("absent", 9.0), ("web", None)],
    )
    plan = plan_mix(document_sizes(docs), weights_df, budget_share=100, max_epochs=3)
    mixed_df = apply_mix_plan(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row[:4] for row in mixed_df.collect()) == {rows[0]: 6, rows[2]: 3}
    copy_counts_df = with_copy_counts(docs, plan).select("doc_id", "copies")
    assert_same_rows(copy_counts_df, [(1, 3), (1, 3), (None, 3), (2, 0), (3, 0)])


def test_document_sizes_count_words_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "la " * 300_000]
    sizes_df = document_sizes(create_documents_df(spark, texts)).select(
        "doc_id", "size"
    )
    assert_same_rows(
        sizes_df,
        [(doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)],
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_documents_df(spark, [])
    assert apply_mix_plan(
        docs, plan_mix(document_sizes(docs), cyclic_weights(docs, [1]))
    ).isEmpty()
