"""Test the license scan against a brute-force comparison of every window with every template."""

import math
import random
import re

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
from tests.support import assert_same_rows, physical_plan
from trackloom.llm.license_templates import TEMPLATES, Template
from trackloom.llm.licenses import choose_lsh_params, scan_licenses


def extract_shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text: str | None) -> dict[str, float]:
    shingles, best_scores = extract_shingles(text), {}
    for template in TEMPLATES:
        template_shingles = extract_shingles(template.text)
        stride = 2 ** math.ceil(math.log2(len(template_shingles)))
        for start in range(0, len(shingles), stride):
            containment = len(
                set(template_shingles) & set(shingles[start : start + 2 * stride])
            ) / len(set(template_shingles))
            if containment >= 0.8:
                best_scores[template.license] = max(
                    containment, best_scores.get(template.license, 0)
                )
    return best_scores


@pytest.mark.parametrize("jaccard", [0.15, 0.4, 0.5, 0.9])
def test_lsh_uses_fewest_bands_that_meet_false_negative_bound(jaccard):
    num_bands, rows_per_band = choose_lsh_params(jaccard, 1e-6)
    assert (
        (1 - jaccard**rows_per_band) ** num_bands
        <= 1e-6
        < (1 - jaccard**rows_per_band) ** (num_bands - 1)
    )


def test_license_scan_matches_brute_force(spark, like_a_cluster):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for template in TEMPLATES:
        notice = template.text.split()
        if rng.random() < 0.5:
            notice[rng.randrange(len(notice))] = "changed"
        texts.append(
            " ".join(
                [
                    *generate_words(rng, rng.randint(0, 40)),
                    *notice,
                    *generate_words(rng, rng.choice([0, 30])),
                ]
            )
        )
    rows = collect_by_id(
        scan_licenses(with_conflicting_columns(create_documents_df(spark, texts)))
    )
    actual = [
        {match.license: match.containment for match in rows[doc_id].matches}
        for doc_id in range(len(texts))
    ]
    assert actual == [brute_force_license_matches(text) for text in texts]
    assert any(
        0.8 <= containment < 1 for matches in actual for containment in matches.values()
    )


def test_distinguishes_versions_and_variants_and_reports_strictest_terms(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": (
            "GPL-3.0",
            "copyleft",
        ),
        "This work is licensed under the GNU General Public License, version 2.": (
            "GPL-2.0",
            "copyleft",
        ),
        "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": ("CC-BY-NC-4.0", "non_commercial"),
        "Licensed under CC BY 4.0.": ("CC-BY-4.0", "permissive"),
        "All rights reserved. Licensed under the Apache License, Version 2.0.": (
            "Apache-2.0",
            "proprietary",
        ),
        "word " * 200_000 + "Released under the MIT License.": ("MIT", "permissive"),
        "All the rights of the general public are reserved at MIT.": (None, None),
    }
    rows = collect_by_id(scan_licenses(create_documents_df(spark, list(expected))))
    assert [
        (rows[doc_id].license, rows[doc_id].terms) for doc_id in range(len(expected))
    ] == list(expected.values())


def test_groups_rows_by_doc_id_and_handles_empty_input(spark):
    rows = [
        (1, "All rights reserved"),
        (1, "All rights reserved"),
        (1, None),
        (None, "CC BY 4.0"),
    ]
    result_df = scan_licenses(create_df(spark, DOCUMENTS, rows))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(matches)"), [(1, 1), (None, 1)]
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            create_documents_df(spark, []),
            [Template("MIT", "permissive", "MIT License")],
        )
