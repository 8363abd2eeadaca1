"""Build per-document shingle sets in a global rare-to-common order, omitting shingles unique to one document.

Most shingles occur only once in the corpus; they count towards a set's size but never towards an overlap.
Counting takes one shuffle of about nine bytes per shingle; the texts are not needed after that.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from trackloom.llm.kernels.arrays import (
    as_binaries,
    as_lists,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
)
from trackloom.llm.kernels.memory import release_memory
from trackloom.llm.kernels.shingles import (
    ODD_MULTIPLIER,
    shingle_hashes,
    add_frequency_level,
)
from trackloom.llm.kernels.words import Pieces, to_utf8_bytes, chunks
from trackloom.llm.texts import with_small_arrow_batches
from trackloom.operators.skew import shuffle_partitions
from trackloom.sources.scratch import release_materialized, materialize_and_measure

# A task counts one bucket at a time, using about 50 bytes of memory per shingle.
SHINGLES_PER_BUCKET = 1_500_000
# A shingle is a hot key if it alone exceeds this fraction of a bucket, so there are at most 1 / fraction per bucket.
HOT_SHINGLE_FRACTION = 1 / 16

# Sampling for bucket sizing: target documents per shuffle partition, with a minimum rate of 1 / SAMPLE_ONE_IN.
SAMPLED_DOCUMENTS_PER_PARTITION = 16
SAMPLE_ONE_IN = 1_000
MIN_SAMPLED_OCCURRENCES = 4

# A packed batch holds parallel arrays of entries and their document ids, encoded as longs.
_PACKED_BATCH_SCHEMA = "bucket int, entries binary, doc_ids binary"


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the text index of each hash."""
    hashes, counts = shingle_hashes(Pieces.words(pc.ascii_lower(texts)), width)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_indices = np.arange(len(counts)).repeat(counts)
    is_first = run_start_mask(text_indices, hashes)
    return hashes[is_first], text_indices[is_first]


def _plan_buckets(docs: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Estimate the bucket count and the sorted hot shingle hashes from a sample. Neither affects correctness."""

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, counts = np.unique(
                _distinct_shingles(chunk["text"], width)[0], return_counts=True
            )
            yield pa.record_batch({"hash": hashes, "uses": counts})

    n_partitions = shuffle_partitions(docs)
    sample_modulus = min(
        max(1, docs.count() // (SAMPLED_DOCUMENTS_PER_PARTITION * n_partitions)),
        SAMPLE_ONE_IN,
    )
    sample = docs.filter(f"pmod(xxhash64(doc_id), {sample_modulus}) = 0").mapInArrow(
        count_hashes, "hash bigint, uses bigint"
    )
    totals, n_sampled = materialize_and_measure(
        sample.groupBy("hash").agg(F.sum("uses").alias("uses")), "sum(uses)"
    )
    n_sampled = n_sampled or 1
    n_buckets = n_partitions * math.ceil(
        n_sampled * sample_modulus / (n_partitions * SHINGLES_PER_BUCKET)
    )
    hot_shingles = totals.filter(
        col("uses")
        > max(MIN_SAMPLED_OCCURRENCES, HOT_SHINGLE_FRACTION * n_sampled / n_buckets)
    ).toArrow()
    release_materialized(totals)
    return n_buckets, np.sort(hot_shingles["hash"].to_numpy())


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return np.append(sorted_hashes, -1)[sorted_hashes.searchsorted(hashes)] == hashes


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Return non-negative hashes of the ids, regardless of how the ids are distributed."""
    return (doc_ids.view(np.uint64) * ODD_MULTIPLIER >> 24).view(np.int64)


def _pack_entries(
    partition_keys: np.ndarray, n_buckets: int, entries: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack entries and document ids into one `_PACKED_BATCH_SCHEMA` row per bucket to avoid per-row overhead."""
    bucket_ids = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, counts = find_runs(bucket_ids[order])
    packed = {
        "entries": as_binaries(entries[order], counts),
        "doc_ids": as_binaries(doc_ids[order], counts),
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **packed}
    )


def _unpack_entries(parcels: pa.Table) -> list[np.ndarray]:
    return [
        to_utf8_bytes(parcels[name].combine_chunks())[0].view(np.int64)
        for name in ("entries", "doc_ids")
    ]


def _partition_shingles(
    chunk: pa.RecordBatch, width: int, n_buckets: int, hot_hashes: np.ndarray
) -> pa.RecordBatch:
    """Partition shingles by hash so that all occurrences of a shingle land in the same bucket.

    Hot shingles need no counting, so they are partitioned by document. Set sizes are encoded as negative entries.
    """
    hashes, text_indices = _distinct_shingles(chunk["text"], width)
    entries = np.concatenate([~np.bincount(text_indices, minlength=len(chunk)), hashes])
    doc_ids = chunk["doc_id"].to_numpy()[
        np.concatenate([np.arange(len(chunk)), text_indices])
    ]
    partition_by_doc = (entries < 0) | _isin_sorted(entries, hot_hashes)
    return _pack_entries(
        np.where(partition_by_doc, _hash_doc_ids(doc_ids), entries),
        n_buckets,
        entries,
        doc_ids,
    )


def _count_bucket_shingles(
    parcels: pa.Table, n_buckets: int, hot_hashes: np.ndarray
) -> pa.Table:
    """Count a bucket's shingles, then rebucket the shared shingles and the set sizes by document id."""
    entries, doc_ids = _unpack_entries(parcels)
    order = np.argsort(entries)
    entries = entries[order]
    is_hot = _isin_sorted(entries, hot_hashes)
    is_run_start = run_start_mask(entries)
    keep_mask = (
        is_hot | (entries < 0) | ~(is_run_start & np.append(is_run_start[1:], True))
    )
    entries = entries[keep_mask]
    doc_ids = doc_ids[order[keep_mask]]

    _, counts = find_runs(entries)
    entries = np.where(
        entries < 0,
        entries,
        add_frequency_level(
            entries, np.where(is_hot[keep_mask], np.inf, counts.repeat(counts))
        ),
    )
    # Sort by document id, since runs of equal ids compress very well.
    order = np.argsort(doc_ids)
    return pa.table(
        _pack_entries(
            _hash_doc_ids(doc_ids[order]), n_buckets, entries[order], doc_ids[order]
        )
    )


def _assemble_shingle_sets(parcels: pa.Table) -> pa.Table:
    """Return the set size and shared shingles of each document in a bucket."""
    entries, doc_ids = _unpack_entries(parcels)
    order = np.argsort(doc_ids)
    entries, (starts, counts) = entries[order], find_runs(doc_ids[order])
    shingles = as_lists(entries[entries >= 0], counts - 1)
    return pa.table(
        {
            "doc_id": doc_ids[order[starts]],
            "size": ~entries[entries < 0],
            "shingles": shingles,
        }
    )


def _apply_per_bucket(
    parcels: DataFrame, bucket_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        result = bucket_fn(bucket)
        release_memory()
        return result

    return (
        parcels.repartitionById(shuffle_partitions(parcels), "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def count_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return packed batches with each document's set size and shared shingles. Document ids must be unique."""
    docs = with_small_arrow_batches(docs).selectExpr("bigint(doc_id) AS doc_id", "text")
    n_buckets, hot_hashes = _plan_buckets(docs, width)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_shingles(chunk, width, n_buckets, hot_hashes)
            for chunk in chunks(batches)
        )

    return _apply_per_bucket(
        docs.mapInArrow(partition_batches, _PACKED_BATCH_SCHEMA),
        lambda bucket: _count_bucket_shingles(bucket, n_buckets, hot_hashes),
        _PACKED_BATCH_SCHEMA,
    )


def build_sorted_shingle_sets(packed_batches: DataFrame) -> DataFrame:
    """Return the set `size` and sorted shared `shingles` for each `doc_id` in the output of `count_shingles`."""
    shingle_sets = _apply_per_bucket(
        packed_batches,
        _assemble_shingle_sets,
        "doc_id bigint, size bigint, shingles array<bigint>",
    )
    return shingle_sets.withColumn("shingles", sort_array("shingles"))
