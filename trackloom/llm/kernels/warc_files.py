"""Streaming reader and writer for WARC archive files, with one gzip member per record."""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from hashlib import file_digest, sha256
from itertools import count, groupby
from typing import NamedTuple
from uuid import uuid4

from pyarrow import fs

from trackloom.llm.kernels.warc_records import (
    Page,
    Record,
    build_info_record,
    build_page_record,
    read_records,
)

# This wbits value makes zlib write a gzip header without a timestamp or file name.
GZIP_WINDOW = 16 + zlib.MAX_WBITS


class ArchiveFile(NamedTuple):
    """A row of the manifest."""

    file_name: str
    records: int
    file_bytes: int
    sha256: str
    first_page_id: int | None
    last_page_id: int | None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_shard(
    pages: Iterable[Page],
    archive_uri: str,
    shard: int,
    date: str,
    max_file_bytes: int,
    compression_level: int,
) -> Iterator[ArchiveFile]:
    """Write sorted pages, rolling over to a new file when the next record would push it past `max_file_bytes`.

    Each file is written to a temporary path and renamed when complete. Every attempt uses its own temporary paths
    and writes identical bytes, so a retried or speculative task can safely overwrite a file.
    """
    filesystem, root = _resolve_filesystem(archive_uri)
    members = (
        (
            page.page_id,
            zlib.compress(
                build_page_record(page, date, duplicate_index),
                compression_level,
                GZIP_WINDOW,
            ),
        )
        for _, duplicates in groupby(pages)
        for duplicate_index, page in enumerate(duplicates)
    )
    page_id, member = next(members, (None, b""))
    for part in count():
        if not member:
            return
        file_name = f"pages-{shard:06d}-{part:05d}.warc.gz"
        temp_path = f"{root}/_{file_name}.{uuid4().hex}.open"
        info_member = zlib.compress(
            build_info_record(file_name, date), compression_level, GZIP_WINDOW
        )
        record_count = 0
        file_bytes = len(info_member)
        checksum = sha256(info_member)
        first_page_id = page_id
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(info_member)
            while member and (
                not record_count or file_bytes + len(member) <= max_file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                record_count, file_bytes, last_page_id = (
                    record_count + 1,
                    file_bytes + len(member),
                    page_id,
                )
                page_id, member = next(members, (None, b""))
        filesystem.move(temp_path, f"{root}/{file_name}")
        yield ArchiveFile(
            file_name,
            record_count,
            file_bytes,
            checksum.hexdigest(),
            first_page_id,
            last_page_id,
        )


def read_file(archive_uri: str, manifest_entry: ArchiveFile) -> Iterator[Record]:
    """Yield the page records in one file. Raise `ValueError` if its checksum doesn't match the manifest."""
    filesystem, root = _resolve_filesystem(archive_uri)
    with filesystem.open_input_file(f"{root}/{manifest_entry.file_name}") as stream:
        if file_digest(stream, "sha256").hexdigest() != manifest_entry.sha256:
            raise ValueError(f"{manifest_entry.file_name} doesn't match the manifest")
        stream.seek(0)
        yield from read_records(gzip.GzipFile(fileobj=stream, mode="rb"))
