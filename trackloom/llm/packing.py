"""Pack documents into training sequences that need no padding and never cross a document boundary.

Implements dataset decomposition (Pouransari et al., 2024). Each document is split into pieces whose lengths
are powers of two. Each piece is a sequence, and each batch is sampled from one bucket of equal-length sequences.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, shiftleft, shiftrightunsigned

from trackloom.llm.kernels.arrays import as_binaries, lengths_to_offsets
from trackloom.llm.kernels.memory import release_memory
from trackloom.llm.kernels.token_ids import Encoder
from trackloom.llm.kernels.words import chunks
from trackloom.llm.texts import with_small_arrow_batches

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Sequence id layout, from high to low bits: bucket, cell (a hash partition of the bucket), position in the cell.
CELL_BITS = 26
POSITION_BITS = 32


def binary_decompose_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length: `max_length` pieces, then one per set bit of the remainder."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    return np.arange(len(counts)).repeat(counts.sum(axis=1)), np.tile(
        lengths, len(counts)
    ).repeat(counts.ravel())


def decompose(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into power-of-two pieces, returning one `PIECES_SCHEMA` row per piece.

    Each `text` is encoded in full without special tokens, and `eos_token_id` is appended, giving `doc_tokens` tokens.
    Every token belongs to exactly one piece; `ids` holds the `length` token ids from offset `start` as little-endian
    uint32. `tokenizer_path` is a `tokenizers` JSON file that only needs to exist on the driver.

    A null or empty text yields one piece containing only `eos_token_id`. Rows with a null or duplicate `doc_id` are
    processed normally, so a document sampled twice is packed twice. Other columns are ignored. No shuffle is needed.
    """
    if not 0 < max_length <= 2**24 or max_length.bit_count() != 1:
        raise ValueError("max_length is a power of two, up to 2**24")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, counts = encoder(chunk["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_token_id)
            doc_tokens = counts + 1
            doc_indices, lengths = binary_decompose_lengths(doc_tokens, max_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": lengths_to_offsets(lengths)[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": as_binaries(ids, lengths),
                }
            )
        del encoder
        release_memory()

    return (
        with_small_arrow_batches(docs)
        .selectExpr("bigint(doc_id) AS doc_id", "text")
        .mapInArrow(tokenize_and_split, PIECES_SCHEMA)
    )


def assign_length_buckets(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add `bucket` (log2 of the length) and a unique `sequence_id` to each piece.

    Sequence ids sort by bucket, then in a seeded random order within each bucket. They are not consecutive and don't
    depend on input partitioning. Rows are numbered within small hash partitions (cells), so no task has to process
    an entire bucket. All columns are shuffled once; existing `bucket` and `sequence_id` columns are overwritten.
    """
    pieces = pieces.drop("bucket", "sequence_id")
    hashed_pieces = pieces.selectExpr(
        "struct(*) AS piece",
        f"xxhash64({seed}, *) AS draw",
        "bit_count(length - 1) AS bucket",
    )
    hashed_pieces = hashed_pieces.withColumn(
        "cell", shiftrightunsigned("draw", 64 - CELL_BITS)
    )
    position = (
        row_number().over(Window.partitionBy("cell", "bucket").orderBy("draw", "piece"))
        - 1
    )
    cell_base_id = shiftleft(
        shiftleft(col("bucket").cast("bigint"), CELL_BITS) + col("cell"), POSITION_BITS
    )
    return hashed_pieces.select(
        "piece.*", "bucket", (cell_base_id + position).alias("sequence_id")
    )


def write_buckets(sequences: DataFrame, output_path: str) -> None:
    """Write the sequences to a new Parquet dataset with one `bucket=<n>` partition per sequence length."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.partitionBy(
        "bucket"
    ).parquet(output_path)
