"""Select labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, expr, lit, pmod, xxhash64

from trackloom.sources.scratch import materialize

SAMPLING_HASH_RANGE = 2**53


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to `fold`. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def training_sample(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows of `doc_id` and `label` by hashing the id.

    Rows with a null id or a label other than 0 or 1 are dropped. An id with both labels is labelled 1.
    """
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(expr("int(max(label)) AS label"))
    sampling_hash = pmod(xxhash64("doc_id"), lit(SAMPLING_HASH_RANGE))
    # Downsample first so that the task applying the limit doesn't receive `max_rows` rows per partition.
    fraction = min(1.0, (2 * max_rows + 100) / max(valid_labels.count(), 1))
    return materialize(
        valid_labels.filter(sampling_hash < int(fraction * SAMPLING_HASH_RANGE))
        .orderBy(sampling_hash, "doc_id")
        .limit(max_rows)
    )
