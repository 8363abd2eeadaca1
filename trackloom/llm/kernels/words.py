"""Split batches of texts into dictionary-encoded words and lines."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackloom.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from trackloom.llm.kernels.memory import release_memory

# Bytes of text processed at a time. A kernel needs about 20 times this much memory.
CHUNK_BYTES = 2 * 2**20


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about `CHUNK_BYTES` in the `text` column. A text is never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start_row, row_count in zip(*find_runs(byte_offsets // CHUNK_BYTES)):
            yield batch.slice(start_row, row_count)
    release_memory()


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each text. Nulls are treated as empty."""
    _, offsets, data = pa.concat_arrays(
        [texts.fill_null("").cast(pa.large_binary())]
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def translate_ascii(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace ASCII characters in the texts using a `bytes.maketrans` translation table."""
    data, lengths = to_utf8_bytes(texts)
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(lengths), data.tobytes().translate(table))
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


class Pieces(NamedTuple):
    """The words or lines of a batch, in order, each stored as a text index and an index into `vocabulary`."""

    text: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        """Split the texts into words on ASCII whitespace."""
        return cls._without_blanks(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        """Split the texts into lines, dropping blank ones."""
        return cls._without_blanks(pc.split_pattern(texts.fill_null(""), "\n"))

    @classmethod
    def _without_blanks(cls, lists: pa.ListArray) -> "Pieces":
        encoded = lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(lists)), lists.value_lengths().to_numpy()
        )
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[ids]
        return cls(
            text_indices[non_blank], ids[non_blank], encoded.dictionary, len(lists)
        )

    def respelled(self, replacements: pa.Array) -> "Pieces":
        """Replace each piece with the zero or more words in `replacements` at its vocabulary index."""
        parts = Pieces.words(replacements)
        counts = parts.per_text()
        ids = parts.ids[
            concat_ranges(lengths_to_offsets(counts)[self.ids], counts[self.ids])
        ]
        return Pieces(
            self.text.repeat(counts[self.ids]), ids, parts.vocabulary, self.n_texts
        )

    def symbols(self) -> np.ndarray:
        """Encode each piece's (text index, vocabulary id) pair as an integer key that sorts by text first."""
        return self.text * len(self.vocabulary) + self.ids

    def lengths(self) -> np.ndarray:
        """Return the length of each piece in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum `values` over the pieces of each text, or count the pieces if `values` is omitted."""
        return np.bincount(self.text, values, self.n_texts).astype(np.int64)

    def distinct_per_text(self) -> np.ndarray:
        """Count the distinct pieces in each text."""
        return self.per_text(run_start_mask(np.sort(self.symbols())))
