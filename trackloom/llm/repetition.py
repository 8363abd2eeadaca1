"""Quality rules that reject repetitive documents.

A word-level suffix array finds maximal repeats of every length at once, whereas n-gram rules need
a separate count for each n. Each text is processed independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackloom.llm.kernels.arrays import (
    as_lists,
    as_structs,
    lengths_to_offsets,
    find_runs,
)
from trackloom.llm.kernels.suffix_arrays import maximal_repeats
from trackloom.llm.kernels.words import Pieces, to_utf8_bytes
from trackloom.llm.texts import compute_text_metrics

# Characters that are typical of markup and decoration rather than of prose.
SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "repeat_chars bigint, n_repeats bigint, longest_repeat bigint, "
    "repeat_spans array<struct<start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for detecting repeats and rejecting documents. Lengths are in words."""

    min_repeat: int = 5
    min_words: int = 10
    max_repeat_words_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 200


def _compute_metrics(
    texts: pa.Array, min_repeat: int
) -> dict[str, np.ndarray | pa.Array]:
    words = Pieces.words(texts)
    lines = Pieces.lines(texts)
    word_chars = words.lengths()
    text_bytes, byte_counts = to_utf8_bytes(texts)
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[text_bytes])

    # Token ids are disjoint across texts, so one suffix array covers the chunk and no repeat crosses a text boundary.
    repeats = maximal_repeats(words.symbols(), min_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.text[repeats.start], repeats.length)

    starts, lengths = find_runs(words.text, repeats.covered)
    starts, lengths = starts[repeats.covered[starts]], lengths[repeats.covered[starts]]
    spans = as_structs(
        start=starts - lengths_to_offsets(words.per_text())[words.text[starts]],
        length=lengths,
    )
    return {
        "n_words": words.per_text(),
        "word_chars": words.per_text(word_chars),
        "n_symbols": np.diff(
            np.searchsorted(symbol_offsets, lengths_to_offsets(byte_counts))
        ),
        "n_dup_lines": lines.per_text() - lines.distinct_per_text(),
        "n_repeat_words": words.per_text(repeats.covered),
        "repeat_chars": words.per_text(word_chars * repeats.covered),
        "n_repeats": np.bincount(words.text[repeats.start], minlength=len(texts)),
        "longest_repeat": longest_repeat,
        "repeat_spans": as_lists(
            spans, np.bincount(words.text[starts], minlength=len(texts))
        ),
    }


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return `doc_id`, the `METRICS_SCHEMA` columns, `covered_fraction`, `base_failed` and `kept` for each row.

    Words are split on ASCII whitespace and compared exactly. `repeat_spans` is the union of all occurrences
    of the maximal repeats, including the first, as zero-based word ranges. The spans cover `n_repeat_words`
    words and `repeat_chars` code points; `covered_fraction` is `repeat_chars / word_chars`.

    `base_failed` flags texts with too few words or too many repeated words. `kept` additionally requires the
    covered fraction and the longest repeat to be within their limits (inclusive).

    Null or empty text has all-zero metrics and is not kept. Null ids and duplicate rows get no special
    handling, and columns other than `doc_id` and `text` are ignored.
    """
    metrics = compute_text_metrics(
        docs.select("doc_id", "text"),
        partial(_compute_metrics, min_repeat=rules.min_repeat),
        METRICS_SCHEMA,
    )
    too_repetitive = (
        f"100 * n_repeat_words > {rules.max_repeat_words_percent} * n_words"
    )
    within_limits = f"covered_fraction <= {rules.max_covered_fraction} AND longest_repeat <= {rules.max_longest_repeat}"
    return metrics.selectExpr(
        "*",
        "repeat_chars / greatest(word_chars, 1) AS covered_fraction",
        f"n_words < {rules.min_words} OR {too_repetitive} AS base_failed",
    ).selectExpr("*", f"NOT base_failed AND {within_limits} AS kept")
