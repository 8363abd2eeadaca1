"""Find licence notices anywhere in documents, with built-in SQL alone.

Texts are cut into windows that overlap by half, at one scale per size of template. The MinHash bands of a
window retrieve the templates that it resembles, and the exact share of a template's shingles in the window
decides. Texts stay in the tasks that read them; only verified matches are shuffled.
"""

import json
import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    expr,
    from_json,
    get,
    lit,
    posexplode,
)

from trackloom.llm.license_templates import TEMPLATES, TERMS, Template
from trackloom.llm.texts import bind_expressions

# The shortest notice, "All rights reserved", has no more words than this.
SHINGLE_WORDS = 3
# Bands get as many rows as fit into a signature of this length, since more rows retrieve fewer false candidates.
SIGNATURE_LENGTH = 128
# The templates are broadcast, and their shingles are part of the plan.
MAX_TEMPLATE_SHINGLES = 200_000


class WindowScale(NamedTuple):
    """Windows of twice `stride` shingles, so that any passage of up to `stride` lies wholly in one."""

    stride: int
    min_shared: int
    bands: int
    band_rows: int


def choose_lsh_params(jaccard: float, miss_probability: float) -> tuple[int, int]:
    """Bands and rows per band such that sets of this similarity share no band with at most that probability."""

    def bands(rows: int) -> int:
        return math.ceil(math.log(miss_probability) / math.log1p(-(jaccard**rows)))

    rows = 1
    while (rows + 1) * bands(rows + 1) <= SIGNATURE_LENGTH:
        rows += 1
    return bands(rows), rows


def _build_template_entry(template: Template, min_containment: float) -> dict:
    words = re.findall(r"[^\W_]+", template.text.lower())
    shingles = [
        " ".join(words[start : start + SHINGLE_WORDS])
        for start in range(len(words) - SHINGLE_WORDS + 1)
    ]
    if not shingles:
        raise ValueError(
            f"a template needs at least {SHINGLE_WORDS} words: {template.text!r}"
        )
    return {
        "license": template.license,
        "strictness": TERMS.index(template.terms),
        "shingles": sorted(set(shingles)),
        "stride": 1 << (len(shingles) - 1).bit_length(),
        "needed": math.ceil(round(min_containment * len(set(shingles)), 9)),
    }


def _build_window_scale(
    stride: int, entries: Sequence[dict], miss_probability: float
) -> WindowScale:
    """Settings for the worst match at this stride: just enough shared shingles in an otherwise foreign window."""
    sizes = [
        (entry["needed"], len(entry["shingles"]))
        for entry in entries
        if entry["stride"] == stride
    ]
    least_jaccard = min(needed / (2 * stride + size - needed) for needed, size in sizes)
    return WindowScale(
        stride,
        min(needed for needed, _ in sizes),
        *choose_lsh_params(least_jaccard, miss_probability),
    )


def _extract_windows(
    docs: DataFrame, scales: Sequence[WindowScale], known_shingles: set[str]
) -> DataFrame:
    """The `start` and the distinct `shingles` of windows, with their scale.

    A window with fewer shingles of any templates than a match needs cannot pass, so it is spared the hashing.
    """

    def listed(texts: set[str]) -> str:
        return ", ".join(f"'{text}'" for text in sorted(texts))

    shingle = f"concat_ws(' ', slice(words, place + 1, {SHINGLE_WORDS}))"
    last_place = f"size(words) - {SHINGLE_WORDS}"
    first_words = {known.split()[0] for known in known_shingles}
    is_known = f"get(words, place) IN ({listed(first_words)}) AND {shingle} IN ({listed(known_shingles)})"

    # A hit lies in two windows. One is taken if it reaches far enough to hold the next few hits as well.
    around_hit = (
        "array(hit - hit % scale.stride, hit - hit % scale.stride - scale.stride)"
    )
    holds_enough = "start >= 0 AND get(hits, nth + scale.min_shared - 1) < start + 2 * scale.stride"
    starts = f"array_distinct(flatten(transform(hits, (hit, nth) -> filter({around_hit}, start -> {holds_enough}))))"
    places = f"sequence(start, least(start + 2 * scale.stride - 1, {last_place}))"
    content = f"array_distinct(transform({places}, place -> {shingle}))"
    at_scale = f"transform({starts}, start -> named_struct('scale', scale, 'start', start, 'shingles', {content}))"
    all_scales = ", ".join(
        f"struct({', '.join(f'{value} AS {name}' for name, value in scale._asdict().items())})"
        for scale in scales
    )
    windows = bind_expressions(
        f"flatten(transform(array({all_scales}), scale -> {at_scale}))",
        words=r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0)",
        hits=f"filter(sequence(0, greatest({last_place}, 0)), place -> {is_known})",
    )
    return docs.selectExpr("doc_id", f"inline({windows})").select(
        "doc_id", "scale.*", "start", "shingles"
    )


def _explode_band_keys() -> str:
    """One row per band of a set of `shingles`: a hash of the band's least hashes."""
    least = "array_min(transform(hashes, shingle -> xxhash64(shingle, band * band_rows + line)))"
    key = f"xxhash64(stride, band, transform(sequence(1, band_rows), line -> {least}))"
    keys = bind_expressions(
        f"transform(sequence(1, bands), band -> {key})",
        hashes="transform(shingles, text -> xxhash64(text))",
    )
    return f"explode({keys}) AS band_key"


def match_templates(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Per `doc_id` and `license` found in it: `strictness`, a place in `TERMS`, and the best `window`.

    A window matches if it holds at least `min_containment` of a template's distinct shingles. Words are runs of
    letters and digits in lower case. Every match is verified, and each is missed with at most `miss_probability`.
    The window has its `containment`, the number of `shared` shingles, and `start`, in words from 0.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError("min_containment and miss_probability lie between 0 and 1")
    entries = [
        _build_template_entry(template, min_containment) for template in templates
    ]
    if (
        not 0
        < sum(len(entry["shingles"]) for entry in entries)
        <= MAX_TEMPLATE_SHINGLES
    ):
        raise ValueError(
            f"one scan takes templates with 1 to {MAX_TEMPLATE_SHINGLES} shingles in all"
        )
    scales = {
        stride: _build_window_scale(stride, entries, miss_probability)
        for stride in {entry["stride"] for entry in entries}
    }

    rows = json.dumps([entry | scales[entry["stride"]]._asdict() for entry in entries])
    fields = "license string, strictness int, shingles array<string>, needed int, stride int, bands int, band_rows int"
    numbered = posexplode(from_json(lit(rows), f"array<struct<{fields}>>")).alias(
        "template_id", "entry"
    )
    catalog = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(numbered)
        .select("template_id", "entry.*")
    )
    wordings = catalog.selectExpr(
        "template_id", "license", "strictness", "needed", "shingles AS wording"
    )

    windows = _extract_windows(
        docs,
        sorted(scales.values()),
        {shingle for entry in entries for shingle in entry["shingles"]},
    )
    verified = (
        windows.selectExpr("doc_id", "start", "shingles", _explode_band_keys())
        .join(
            broadcast(catalog.selectExpr("template_id", _explode_band_keys())),
            "band_key",
        )
        .join(broadcast(wordings), "template_id")
        .withColumn("shared", F.size(array_intersect("wording", "shingles")))
        .filter("shared >= needed")
    )
    best = expr(
        "max(struct(shared / size(wording) AS containment, shared, start)) AS window"
    )
    return verified.groupBy("doc_id", "license").agg(
        expr("max(strictness) AS strictness"), best
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Per `doc_id`: its best `license` and that one's `containment`, the strictest `terms`, and all `matches`.

    See `match_templates` for what matches. Matches are ordered by containment, then by shared shingles, start
    and name, all descending. A text without a match, such as a null or empty one, has nulls and no matches.
    Rows with the same id, null included, count as one document. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = match_templates(docs, templates, min_containment, miss_probability)
    found = found.selectExpr(
        "doc_id", "strictness", "struct(window.*, license) AS found"
    )
    per_document = (
        found.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            expr("sort_array(collect_list(found), false) AS matches"),
            expr("max(strictness) AS strictness"),
        )
    )
    best = get("matches", 0)
    return per_document.select(
        "doc_id",
        best["license"].alias("license"),
        best["containment"].alias("containment"),
        get(lit(list(TERMS)), "strictness").alias("terms"),
        "matches",
    )
