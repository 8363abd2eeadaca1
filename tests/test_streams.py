"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import EdgeCaseTables
from tests.rows import (
    append_input_tables,
    make_playlist_item,
    make_timestamp,
    make_playlist_page,
    make_feature_record,
)
from tests.stated_queries import UNCHECKED_COLUMNS, REFERENCE_QUERIES
from tests.support import Stopped, assert_matches_sql, assert_same_rows
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.sources.tables import BATCH_BYTES_SETTING, stream_table
from trackloom.sources.versioned import VersionedTable
from trackloom.streaming.crawl import build_hourly_crawl_counts_job, stream_new_tracks
from trackloom.streaming.live_genres import build_genre_counts_job

STREAMING_QUERIES = [
    query for query in REFERENCE_QUERIES if query.__name__.startswith("stream_")
]
STREAM_SOURCE_TABLES = (
    "playlist_pages",
    "feature_responses",
    "feature_files",
    "audio_features",
)


def delete_last_commit(workspace: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commit_file = max(
        workspace.glob("streams/*/checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run the selected streams concurrently on three input files, with a simulated crash after the second."""
    edge_cases = EdgeCaseTables(seed=2)
    tables = {name: getattr(edge_cases, name)() for name in TABLE_SCHEMAS}

    def compare_after_restart(stream, run_dir: Path) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        session.conf.set(BATCH_BYTES_SETTING, "1")
        stream(session, str(run_dir / "data"), str(run_dir / "workspace"))
        delete_last_commit(run_dir / "workspace")
        for path in run_dir.glob("later/*/*.parquet"):
            path.rename(run_dir / "data" / path.relative_to(run_dir / "later"))
        result_df = stream(session, str(run_dir / "data"), str(run_dir / "workspace"))
        assert_matches_sql(
            result_df.drop(*UNCHECKED_COLUMNS.get(stream, [])),
            str(run_dir / "data"),
            REFERENCE_QUERIES[stream],
        )
        assert (
            len(list(run_dir.glob("workspace/streams/*/checkpoint/commits/[0-9]*")))
            == 3
        )

    def prepare_run_dir() -> Path:
        run_dir = tmp_path_factory.mktemp("stream")
        append_input_tables(
            run_dir / "data",
            **{
                name: rows
                for name, rows in tables.items()
                if name not in STREAM_SOURCE_TABLES
            },
        )
        for file_index, subdir in enumerate(["data", "data", "later"]):
            append_input_tables(
                run_dir / subdir,
                **{name: tables[name][file_index::3] for name in STREAM_SOURCE_TABLES},
            )
        return run_dir

    cases = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    selected_streams = [case.callspec.params["stream"] for case in cases]
    with ThreadPoolExecutor(4) as pool:
        yield {
            stream: pool.submit(compare_after_restart, stream, prepare_run_dir())
            for stream in selected_streams
        }


@pytest.mark.parametrize(
    "stream", STREAMING_QUERIES, ids=lambda stream: stream.__name__
)
def test_stream_matches_batch_result_after_replay_and_late_files(
    interrupted_runs, stream
):
    interrupted_runs[stream].result()


def test_queued_track_keeps_first_ingested_page(spark, tmp_path, workspace):
    first_page = make_playlist_page(
        1,
        "first",
        make_timestamp(5),
        [make_playlist_item("new"), make_playlist_item("known")],
    )
    data_dir = append_input_tables(
        tmp_path, track_titles=[("known", None)], playlist_pages=[first_page]
    )
    stream_new_tracks(spark, data_dir, workspace.root)
    append_input_tables(
        tmp_path,
        playlist_pages=[
            make_playlist_page(
                2,
                "very late",
                make_timestamp(-400),
                [make_playlist_item("new"), make_playlist_item("newer")],
            )
        ],
    )
    queue_df = stream_new_tracks(spark, data_dir, workspace.root)
    assert_same_rows(
        queue_df,
        [
            ("new", "first", make_timestamp(5)),
            ("newer", "very late", make_timestamp(-400)),
        ],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_failure_before_commit_does_not_double_count_genre_changes(
    spark, tmp_path, stump, monkeypatch
):
    data_dir = append_input_tables(
        tmp_path,
        audio_features=[
            make_feature_record(1, "a", energy=0.1),
            make_feature_record(2, "b", energy=0.1),
        ],
    )
    job = build_genre_counts_job(
        stream_table(spark, data_dir, "audio_features"), stump, str(tmp_path / "job")
    )
    assert_same_rows(job.run(), [("classical", 2)])
    append_input_tables(
        tmp_path,
        audio_features=[
            make_feature_record(3, "a", 1, energy=0.9),
            make_feature_record(4, "b", -1, energy=0.9),
        ],
    )

    def add_then_fail(table, changes, once_as, original_add=VersionedTable.add):
        original_add(table, changes, once_as)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(VersionedTable, "add", add_then_fail)
        job.run()
    assert_same_rows(job.run(), [("classical", 1), ("metal", 1)])


def test_genre_counts_use_native_state_operator_with_one_row_per_track(
    spark, tmp_path, stump
):
    records = [make_feature_record(i, f"t{i % 10}", energy=i / 30) for i in range(30)]
    data_dir = append_input_tables(tmp_path, audio_features=records)
    job = build_genre_counts_job(
        stream_table(spark, data_dir, "audio_features"), stump, str(tmp_path / "job")
    )
    query = job.start()
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (state_operator.operatorName, state_operator.numRowsTotal) == (
        "stateStoreSave",
        10,
    )
    assert_same_rows(job.result(), [("metal", 10)])


def test_each_reclassification_decrements_previous_genre_count(spark, tmp_path, stump):
    def append_and_run(*records: dict):
        data_dir = append_input_tables(tmp_path, audio_features=list(records))
        return build_genre_counts_job(
            stream_table(spark, data_dir, "audio_features"),
            stump,
            str(tmp_path / "job"),
        ).run()

    first_df = append_and_run(
        make_feature_record(1, "a", energy=0.1),
        make_feature_record(2, "a", energy=0.9),
        make_feature_record(3, "b", energy=0.1),
    )
    assert_same_rows(first_df, [("classical", 1), ("metal", 1)])
    second_df = append_and_run(
        make_feature_record(4, "a", 1, energy=None),
        make_feature_record(5, "b", 5, energy=0.2),
    )
    assert_same_rows(second_df, [("classical", 1), ("unknown", 1)])
    third_df = append_and_run(
        make_feature_record(6, "a", 2, energy=0.1),
        make_feature_record(7, "b", 4, energy=0.9),
    )
    assert_same_rows(third_df, [("classical", 2)])
    fourth_df = append_and_run(
        make_feature_record(2, "a", energy=0.9),
        make_feature_record(8, "b", 5, energy=None),
    )
    assert_same_rows(fourth_df, [("classical", 1), ("unknown", 1)])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        playlist_pages=[
            make_playlist_page(1, "p", make_timestamp(0), [make_playlist_item("a")])
        ],
    )
    job = build_hourly_crawl_counts_job(
        stream_table(spark, data_dir, "playlist_pages"), str(tmp_path / "job")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_same_rows(job.result(), [(make_timestamp(0), 1, 0, 1, 0)])
        append_input_tables(
            tmp_path,
            playlist_pages=[
                make_playlist_page(
                    2, "p", make_timestamp(0, 0.5), None, landed_at=make_timestamp(3)
                )
            ],
        )
        query.processAllAvailable()
        assert_same_rows(job.result(), [(make_timestamp(0), 2, 1, 1, 1)])
    finally:
        query.stop()
