"""Write pages to a sharded, byte-for-byte reproducible WARC archive, and read it back.

Shards are page id ranges of roughly equal payload size. Their bounds come from exact running totals, because
Spark's range partitioning uses a sample that varies between runs. Payloads are shuffled only once, to the task
that streams their shard to files. The manifest is written last and commits the archive.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackloom.llm.kernels.warc_files import ArchiveFile, read_file, write_shard
from trackloom.llm.kernels.warc_records import Page
from trackloom.operators.running_totals import with_running_totals
from trackloom.operators.skew import skew_join
from trackloom.sources.filesystem import exists, make_folder, qualify_path, rename
from trackloom.sources.scratch import (
    freeing_its_steps,
    materialize,
    materialize_and_measure,
)

MANIFEST_SCHEMA = "file_name string, records bigint, file_bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
WARC_RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, file_name string"
)

# Approximate header overhead per record.
HEADER_BYTES = 500
BYTES_PER_READ_BATCH = 4 * 2**20
FILE_BYTES_PER_READ_TASK = 64 * 2**20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and record settings for an archive.

    `shards` is a target count, subject to the shard size limits in uncompressed bytes. A compressed file is at most
    `max_file_bytes`, unless it holds a single larger record. Pages have no timestamp, so every record uses `date`.
    """

    shards: int = 64
    min_shard_bytes: int = 2**20
    max_shard_bytes: int = 2**31
    max_file_bytes: int = 2**27
    min_revisit_bytes: int = 1000
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(map(tuple, rows), pa.struct(schema))
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` and `digest` of each revisit record, with the page it `refers_to`."""
    eligible = index.where(f"payload_bytes >= {min_bytes}")
    responses = eligible.groupBy("digest").agg(
        expr("max(struct(page_id, url)) AS refers_to"), expr("count(*) AS n")
    )
    responses = materialize(
        responses.where("n > 1 AND refers_to.page_id IS NOT NULL").drop("n")
    )
    duplicates = skew_join(eligible.select("page_id", "digest"), responses, ["digest"])
    return duplicates.where("page_id IS DISTINCT FROM refers_to.page_id")


def _compute_shard_bounds(index: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the first page id of every shard but the first. Collects eight bytes per shard to the driver."""
    sizes = index.groupBy("page_id").agg(
        expr(f"sum(payload_bytes + {HEADER_BYTES}) AS size")
    )
    totals = with_running_totals(
        sizes.where("page_id IS NOT NULL"), [], ["page_id"], reached="size"
    )
    shard_starts = totals.groupBy(expr(f"(reached - size) div {shard_bytes}")).agg(
        F.min("page_id").alias("page_id")
    )
    return np.sort(shard_starts.select("page_id").toArrow()["page_id"].to_numpy())[1:]


def _build_sorted_shards(
    pages: DataFrame, revisits: DataFrame, bounds: np.ndarray
) -> DataFrame:
    """Return `shard` followed by the `Page` fields, with one sorted partition per shard.

    The few revisit rows are unioned with the pages, because a join would shuffle the payloads again.
    """

    @arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            bounds.searchsorted(page_ids.fill_null(-(2**63)).to_numpy(), "right"),
            pa.int32(),
        )

    page_window = Window.partitionBy("shard", "page_id", "digest").orderBy("url")
    page_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        pages.unionByName(revisits, allowMissingColumns=True)
        .withColumn("shard", assign_shard("page_id"))
        .repartitionById(len(bounds) + 1, "shard")
        .withColumn("refers_to", F.max("refers_to").over(page_window))
        .where("payload IS NOT NULL")
        .sortWithinPartitions("shard", "page_id", "digest", "url")
        .selectExpr(
            "shard",
            "page_id",
            "url",
            "payload",
            "refers_to.page_id AS to_id",
            "refers_to.url AS to_url",
        )
    )


@freeing_its_steps
def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to `folder`, and return the manifest.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least `layout.min_revisit_bytes`
    are deduplicated: the highest page id gets the response record and the others get revisit records. Null ids sort
    first and compare lowest. Duplicate rows each get a record with its own record id. Empty URLs are treated as null,
    and characters that are invalid in a header are percent-encoded. Other columns are ignored. Empty input produces
    an empty manifest.

    `folder` must be on a file system that executors share and PyArrow can open. A failed write can be retried with
    the same folder, since files not listed in a manifest are ignored. A committed archive is never overwritten.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a committed archive")
    make_folder(spark, folder)

    columns = (
        "bigint(page_id) AS page_id",
        "nullif(url, '') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    pages = pages.selectExpr(*columns).withColumn("digest", unhex(sha2("payload", 256)))
    index = pages.selectExpr(
        "page_id", "url", "digest", "bigint(length(payload)) AS payload_bytes"
    )
    index, total_bytes = materialize_and_measure(
        index, f"sum(payload_bytes + {HEADER_BYTES})"
    )
    shard_bytes = min(
        max(math.ceil((total_bytes or 0) / layout.shards), layout.min_shard_bytes),
        layout.max_shard_bytes,
    )
    shards = _build_sorted_shards(
        pages,
        _find_revisits(index, layout.min_revisit_bytes),
        _compute_shard_bounds(index, shard_bytes),
    )
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
            settings = layout.date, layout.max_file_bytes, layout.compression_level
            yield _to_record_batch(
                write_shard(
                    (Page(*row[1:]) for row in shard_rows), folder, shard, *settings
                ),
                schema,
            )

    staging_path = f"{folder}/_manifest.{uuid4().hex}.open"
    shards.mapInArrow(write_partition, MANIFEST_SCHEMA).repartition(
        1
    ).sortWithinPartitions("file_name").write.json(staging_path)
    rename(spark, staging_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one `MANIFEST_SCHEMA` row per file."""
    if not exists(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by `write_warc`, with one `WARC_RECORD_SCHEMA` row per page.

    Files are verified against the manifest and records against their digests; any corruption fails the job.
    A revisit record has a null `payload`, the size and digest of the original payload, and the page it `refers_to`.
    """
    folder = qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(WARC_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for archive_file in (
            ArchiveFile(**row) for batch in batches for row in batch.to_pylist()
        ):
            for record in read_file(folder, archive_file):
                buffer.append((*record, archive_file.file_name))
                buffer_bytes += HEADER_BYTES + len(record.payload or b"")
                if buffer_bytes >= BYTES_PER_READ_BATCH:
                    yield _to_record_batch(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield _to_record_batch(buffer, schema)

    total_bytes = manifest.agg(F.sum("file_bytes")).first()[0] or 0
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / FILE_BYTES_PER_READ_TASK),
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, WARC_RECORD_SCHEMA
    )
