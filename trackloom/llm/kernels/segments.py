"""Find the maximal-scoring token segments of a text and estimate their statistical significance."""

import math
import string
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackloom.llm.kernels.words import Pieces, translate_ascii

# Prefix stemming lets inflected forms share evidence. A cue is either a full token or a stem followed by STEM_MARK.
STEM_LENGTHS = (4, 5, 6)
STEM_MARK = "-"

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_UNICODE_SEPARATOR_PATTERN = r"[\p{P}\p{S}\p{Z}\x{85}]+"
# Format characters (soft hyphens, zero-width spaces, etc.) and emoji variation selectors.
_INVISIBLE_CHAR_PATTERN = r"[\p{Cf}\x{FE00}-\x{FE0F}]+"


def tokenize_texts(texts: pa.Array) -> Pieces:
    """Split texts into lowercase tokens on Unicode whitespace, punctuation and symbols.

    Invisible characters are stripped so they can't be used to obfuscate a word.
    """
    words = Pieces.words(translate_ascii(texts, _ASCII_NORMALIZATION_TABLE))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), _INVISIBLE_CHAR_PATTERN, ""
    )
    return words.respelled(
        pc.replace_substring_regex(normalized, _UNICODE_SEPARATOR_PATTERN, " ").cast(
            pa.string()
        )
    )


def cue_scores(tokens: Pieces, cues: Mapping[str, float]) -> np.ndarray:
    """Return the maximum log-odds of the cues matching each token, or 0 if none match."""
    terms = pa.array(cues.keys(), pa.string())
    log_odds = np.array([*cues.values(), 0.0])
    stems = (
        pc.utf8_slice_codeunits(tokens.vocabulary, 0, length) for length in STEM_LENGTHS
    )
    forms = [
        tokens.vocabulary,
        *(pc.binary_join_element_wise(stem, STEM_MARK, "") for stem in stems),
    ]
    indices = [
        pc.index_in(form, terms).fill_null(len(terms)).to_numpy() for form in forms
    ]
    return log_odds[np.array(indices)].max(axis=0)[tokens.ids]


class Segment(NamedTuple):
    """Token span `[start, end)`, with the cumulative score before (`low`) and after (`high`) it."""

    start: int
    end: int
    low: float
    high: float

    @property
    def score(self) -> float:
        """Sum of the segment's token scores."""
        return self.high - self.low


def maximal_segments(
    cues: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    `cues` holds (position, positive score) pairs, sorted by position. All other tokens get `background_score`.
    """
    segments: list[Segment] = []
    # Index of each segment's nearest predecessor with a smaller `low`, used to skip the segments in between.
    back_links: list[int] = []
    total, end = 0.0, 0
    for position, score in cues:
        low = total + (position - end) * background_score
        start = position
        total = low + score
        end = position + 1
        prev = len(segments) - 1
        while True:
            while prev >= 0 and segments[prev].low >= low:
                prev = back_links[prev]
            if prev < 0 or segments[prev].high >= total:
                break
            start = segments[prev].start
            low = segments[prev].low
            merge_from = prev
            prev = back_links[prev]
            del segments[merge_from:], back_links[merge_from:]
        segments.append(Segment(start, end, low, total))
        back_links.append(prev)
    return segments


class ExtremeValueParams(NamedTuple):
    """Null model in which clean text has `exp(log_rate - decay * s)` segments per token scoring at least s."""

    decay: float = 1.0
    log_rate: float = 0.0

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return -log(E), where E is the expected number of segments reaching `score` in clean text of this length."""
        return self.decay * score - self.log_rate - math.log(n_tokens)


def log_p_value(normalized_scores: Sequence[float]) -> float:
    """Return the log p-value of the segments' normalized scores (negative log E-values) under the null model.

    The top score follows a Gumbel distribution, and the sum of the top few follows the sum statistic of Karlin and
    Altschul (1993). The most significant segment count is used, with a factor-of-two penalty per extra segment.
    """
    log_p, total = 0.0, 0.0
    for count, score in enumerate(sorted(normalized_scores, reverse=True), 1):
        total += score
        if count == 1:
            log_p = (
                -total
                if total > 30
                else math.log(-math.expm1(-math.exp(min(-total, 30))))
            )
        elif score > 1:
            log_tail = (
                (count - 1) * math.log(2 * total)
                - total
                - math.lgamma(count + 1)
                - math.lgamma(count)
            )
            log_p = min(log_p, log_tail)
    return log_p
