"""Tokenize batches of texts into little-endian uint32 token ids."""

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trackloom.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from trackloom.llm.kernels.words import Pieces, to_utf8_bytes

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 600_000
WORDS_PER_CALL = 256

# Latin letters with optional trailing punctuation.
_PLAIN_WORD_PATTERN = r"\A([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)\z"
_PROBE_TEXT = " One  TWO,\nÉclair\t4 five... SIX?! it's (Seven): Straße; eight: "

# The concatenated token ids of a batch, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


def _concat_word_token_ids(
    words: Pieces, ids: np.ndarray, counts: np.ndarray
) -> Encoded:
    """Assemble each text's token ids from the token ids of the vocabulary words."""
    return ids[
        concat_ranges(lengths_to_offsets(counts)[words.ids], counts[words.ids])
    ], words.per_text(counts[words.ids])


def _word_end_token_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return mask


class Encoder:
    """A tokenizer wrapper for use within a single Spark task.

    Many tokenizers are case-insensitive and split on whitespace and punctuation. If a probe confirms this behavior,
    each distinct word is encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self._word_ends = _word_end_token_mask(self._tokenizer)
        probe = pa.array(
            [
                _PROBE_TEXT,
                *[
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ],
            ]
        )
        self._by_words = all(
            map(np.array_equal, self._encode_by_words(probe), self._encode_whole(probe))
        )

    def __call__(self, texts: pa.Array) -> Encoded:
        """Encode the texts without special tokens. A null text produces no ids."""
        return (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, ID_TYPE), np.fromiter(map(len, encodings), np.int64)

    def _encode_by_words(self, texts: pa.Array) -> Encoded:
        words = Pieces.words(texts)
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN, r"\1 \2")
        )
        parts = Pieces.words(
            pc.if_else(
                pc.match_substring(normalized, " "), normalized, words.vocabulary
            )
        )
        id_bytes, byte_lengths = to_utf8_bytes(
            self._look_up(parts.vocabulary.to_numpy(zero_copy_only=False).tolist())
        )
        return _concat_word_token_ids(
            words,
            *_concat_word_token_ids(
                parts, id_bytes.view(ID_TYPE), byte_lengths // ID_TYPE.itemsize
            ),
        )

    def _look_up(self, words: list[str]) -> pa.Array:
        if len(self._remembered) > MAX_REMEMBERED_WORDS:
            self._remembered.clear()
        uncached = sorted(
            (word for word in words if word not in self._remembered), key=str.isalpha
        )
        for start in range(0, len(uncached), WORDS_PER_CALL):
            batch = uncached[start : start + WORDS_PER_CALL]
            ids, end_offsets = self._encode_new(batch)
            id_bytes, byte_offsets = ids.tobytes(), [
                0,
                *(end_offsets * ID_TYPE.itemsize).tolist(),
            ]
            self._remembered.update(
                zip(
                    batch,
                    [id_bytes[begin:end] for begin, end in pairwise(byte_offsets)],
                )
            )
        return pa.array(list(map(self._remembered.get, words)), pa.binary())

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the end offset of each word."""
        if self._word_ends.any() and all(map(str.isalpha, words)):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            # Every alphabetic word has an end-of-word token. If there are no extras, they mark the word boundaries.
            if len(end_offsets := np.flatnonzero(self._word_ends[ids]) + 1) == len(
                words
            ):
                return ids, end_offsets
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.searchsorted(
            encoding.word_ids, np.arange(len(words)), "right"
        )
