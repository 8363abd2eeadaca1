"""Hash word shingles and order them from rare to common."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from trackloom.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from trackloom.llm.kernels.words import Pieces

# A shingle is encoded as a positive long with its frequency level above the hash bits, so rare shingles sort first.
HASH_BITS = 57
TOP_LEVEL = 63
LEVELS_PER_DOUBLING = 2

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: Pieces, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every window of `shingle_words` consecutive words, and the shingle count per text.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    n_words = words.per_text()
    padded_lengths = np.maximum(n_words, shingle_words)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64
    )[words.ids]

    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes ^= hashes >> 29
        hashes += padded[shift : shift + len(hashes)]
        hashes *= ODD_MULTIPLIER
    counts = np.where(n_words > 0, padded_lengths - shingle_words + 1, 0)
    return (hashes[concat_ranges(offsets[:-1], counts)] >> 64 - HASH_BITS).view(
        np.int64
    ), counts


def add_frequency_level(hashes: np.ndarray, doc_frequencies: np.ndarray) -> np.ndarray:
    """Pack the log-scaled document frequency into the high bits of each shingle hash."""
    levels = np.minimum(
        LEVELS_PER_DOUBLING * np.log2(doc_frequencies), TOP_LEVEL
    ).astype(np.int64)
    return levels << HASH_BITS | hashes
