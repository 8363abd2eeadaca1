"""Language-agnostic statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackloom.llm.kernels.arrays import run_start_mask, find_runs
from trackloom.llm.kernels.words import Pieces, to_utf8_bytes

BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "lower_case_share": string.ascii_lowercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}

STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    content, lengths = to_utf8_bytes(texts)
    counts = np.bincount(
        np.repeat(256 * np.arange(len(texts)), lengths) + content,
        minlength=256 * len(texts),
    )
    freqs = _safe_ratio(counts.reshape(-1, 256), lengths[:, None])
    entropy = -(freqs * np.log2(freqs, where=freqs > 0, out=np.zeros_like(freqs))).sum(
        axis=1
    )
    class_freqs = {
        name: freqs[:, list(codes)].sum(axis=1) for name, codes in BYTE_CLASSES.items()
    }
    return class_freqs | {"byte_entropy": entropy}


def _compute_word_and_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Pieces.words(texts)
    lines = Pieces.lines(texts)
    n_words = words.per_text()
    n_lines = lines.per_text()
    lengths = words.lengths()
    symbols = words.symbols()
    run_starts, word_counts = find_runs(np.sort(symbols))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, words.text[run_starts], word_counts)
    prev_word_ids = np.where(run_start_mask(words.text), 0, np.roll(words.ids, 1) + 1)
    bigrams = np.sort(symbols * (len(words.vocabulary) + 1) + prev_word_ids)
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    has_terminal_punct = pc.is_in(
        last_chars, pa.array(list('.?"”。'), last_chars.type)
    ).to_numpy(zero_copy_only=False)
    return {
        "n_words": n_words,
        "mean_word_length": _safe_ratio(words.per_text(lengths), n_words),
        "short_word_share": _safe_ratio(
            words.per_text((lengths >= 2) & (lengths <= 3)), n_words
        ),
        "long_word_share": _safe_ratio(words.per_text(lengths > 20), n_words),
        "distinct_word_share": _safe_ratio(
            np.bincount(words.text[run_starts], minlength=len(texts)), n_words
        ),
        "top_word_share": _safe_ratio(top_word_counts, n_words),
        "stutter_share": _safe_ratio(words.per_text(~run_start_mask(symbols)), n_words),
        "distinct_pair_share": _safe_ratio(
            words.per_text(run_start_mask(bigrams)), n_words
        ),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "distinct_line_share": _safe_ratio(lines.distinct_per_text(), n_lines),
        "finished_line_share": _safe_ratio(
            lines.per_text(has_terminal_punct[lines.ids]), n_lines
        ),
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text. All values are zero for a null or empty text."""
    stats = _compute_byte_statistics(texts) | _compute_word_and_line_statistics(texts)
    return {name: stats[name].astype(np.float32) for name in STATISTICS}
