"""Tests for WARC round trips, byte-for-byte reproducibility and atomic commits."""

import gzip
import random
import re
import zlib
from hashlib import sha1
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import create_df
from tests.support import Stopped, assert_same_rows
from trackloom.llm import warc
from trackloom.llm.kernels.warc_files import write_shard
from trackloom.llm.kernels.warc_records import Page, read_records
from trackloom.llm.tables import CORPUS_TABLES
from trackloom.llm.warc import ArchiveLayout, read_manifest, read_warc, write_warc

PAGES = CORPUS_TABLES["pages"]
SMALL_FILES_LAYOUT = ArchiveLayout(shards=5, min_shard_bytes=1, max_file_bytes=6000)


def generate_pages() -> list[tuple]:
    rng = random.Random(0)
    bodies = [
        " ".join(generate_words(rng, rng.randint(0, 400))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    bodies += (
        ["é" * 500] * 40
        + ["x" * 999] * 2
        + ["\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"]
    )
    bodies.append(" ".join(generate_words(rng, 8000)))
    return [
        (i - 20, f"http://example.com/{i}", body)
        for i, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def read_archive_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    write_warc(
        create_df(spark, PAGES, generate_pages()), str(archive_dir), SMALL_FILES_LAYOUT
    )
    return archive_dir


def test_pages_round_trip_and_large_duplicate_payloads_refer_to_max_page_id(
    spark, archive
):
    records = collect_by_id(read_warc(spark, str(archive)), "page_id")
    pages = generate_pages()
    assert len(records) == len(pages)
    for page_id, url, html in pages:
        record = records[page_id]
        payload = (html or "").encode()
        canonical_id = (
            max(other_id for other_id, _, body in pages if body == html)
            if len(payload) >= 1000
            else page_id
        )
        expected = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            sha1(payload).hexdigest(),
        )
        assert record.url == url


def test_files_contain_sorted_id_ranges_and_roll_over_at_max_compressed_size(
    spark, archive
):
    files = read_archive_bytes(archive)
    manifest = collect_by_id(read_manifest(spark, str(archive)), "file_name")
    assert {name: len(content) for name, content in files.items()} == {
        name: row.file_bytes for name, row in manifest.items()
    }
    assert all(row.file_bytes <= 6000 or row.records == 1 for row in manifest.values())
    assert 2 < len({name[:12] for name in files}) < len(files) and not list(
        archive.glob("*.open")
    )

    members, remaining = [], b"".join(files.values())
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    decompressed = b"".join(members)
    assert len(members) == len(files) + len(generate_pages())
    assert list(map(int, re.findall(rb"\nX-Page-ID: (\S+)", decompressed))) == [
        page[0] for page in generate_pages()
    ]
    assert (
        set()
        < set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
        < set(re.findall(rb"WARC-Record-ID: (\S+)", decompressed))
    )


def test_interrupted_write_commits_nothing_and_retry_is_byte_identical(
    spark, archive, tmp_path, like_a_cluster, monkeypatch
):
    def simulate_crash(*_):
        raise Stopped

    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, generate_pages()[::-1]).repartition(4)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(warc, "rename", simulate_crash)
        write_warc(pages_df, str(tmp_path), SMALL_FILES_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert_same_rows(
        write_warc(pages_df, str(tmp_path), SMALL_FILES_LAYOUT),
        read_manifest(spark, str(archive)).collect(),
    )
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_failed_task_leaves_no_finalized_files(tmp_path):
    def yield_page_then_fail():
        yield Page(1, "http://example.com", b"body", None, None)
        raise Stopped

    with pytest.raises(Stopped):
        list(
            write_shard(
                yield_page_then_fail(),
                f"file:{tmp_path}",
                0,
                "2024-01-01T00:00:00Z",
                10**6,
                6,
            )
        )
    assert read_archive_bytes(tmp_path) == {}


def test_writes_null_ids_duplicates_and_unsafe_urls_and_detects_corruption(
    spark, tmp_path
):
    large_body = "y" * 1000
    rows = [
        (None, None, large_body),
        (7, "", large_body),
        (7, "", large_body),
        (8, "http://example.com/é \r\nX: 1", None),
    ]
    write_warc(create_df(spark, PAGES, rows), str(tmp_path))
    records = read_warc(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == 4
    assert_same_rows(
        [(record.page_id, record.url, record.refers_to) for record in records],
        [
            (None, None, 7),
            (7, None, None),
            (7, None, None),
            (8, "http://example.com/%C3%A9%20%0D%0AX:%201", None),
        ],
    )

    # Deliberately corrupt the file to trigger the integrity checks.
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"yyyy", b"yyyz", 1))
    )
    with pytest.raises(Exception, match="doesn't match the manifest"):
        read_warc(spark, str(tmp_path)).collect()
    with gzip.open(path) as stream, pytest.raises(ValueError, match="digest"):
        list(read_records(stream))


def test_empty_input_commits_empty_archive(spark, tmp_path):
    assert write_warc(create_df(spark, PAGES, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
