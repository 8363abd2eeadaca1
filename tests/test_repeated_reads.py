"""Pipelines avoid redundant scans and still produce correct results for edge-case rows."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, udf

from tests.rows import (
    day,
    append_input_tables,
    make_energy_stump,
    make_features,
    create_df,
    make_playlist_item,
    make_timestamp,
    make_playlist_page,
    make_feature_response,
)
from tests.support import (
    assert_same_rows,
    with_injected_failure,
    physical_plan,
    settings,
)
from trackloom.models.forest import save_model
from trackloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    repartition_small_scan,
)
from trackloom.plans import daily_runs, steps
from trackloom.plans.catalog_run import genre_catalog_end_to_end
from trackloom.plans.daily_runs import daily_ingest, summarize_runs
from trackloom.plans.ingest import land_answers
from trackloom.plans.stages import Stage, read_ledger, run_stages
from trackloom.plans.steps import convert_keyed_folders, publish_keyed_folders
from trackloom.sources.dated_folders import DatePartitionedTable
from trackloom.sources.keyed_files import read_numbered_files
from trackloom.workspace import Workspace


@pytest.fixture
def samples(spark, monkeypatch):
    """Record the result of every hot-key sample, with automatic broadcast joins disabled."""

    def sample_spy(*args):
        recorded_samples.append(original_sample(*args))
        return recorded_samples[-1]

    recorded_samples = []
    original_sample = HotKeys._sample
    monkeypatch.setattr(HotKeys, "_sample", sample_spy)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 10}
    ):
        yield recorded_samples


@pytest.fixture
def odd_crawl(spark, tmp_path) -> str:
    """Write a crawl with no tracks on the first day, then null and empty values, duplicates and relinked responses."""
    duplicate_page = make_playlist_page(
        2,
        "p",
        make_timestamp(1),
        [
            make_playlist_item("a", "A"),
            make_playlist_item("a", None),
            make_playlist_item("", "E"),
            None,
            make_playlist_item(None, "no id"),
        ],
    )
    relinked_response = make_feature_response(
        2, "", make_timestamp(1), [make_features(energy=0.9) | {"id": "a"}]
    )
    return append_input_tables(
        tmp_path / "data",
        crawl_lists=[(1, '{"p": "Playlist"}')],
        playlist_pages=[
            make_playlist_page(1, "p", make_timestamp(0), None),
            duplicate_page,
            duplicate_page,
            make_playlist_page(
                3,
                "p",
                make_timestamp(2),
                [make_playlist_item("b"), make_playlist_item("c")],
            ),
        ],
        feature_responses=[
            make_feature_response(1, "a", make_timestamp(2), [make_features()]),
            relinked_response,
            relinked_response,
            make_feature_response(
                3, "b", make_timestamp(0), [make_features() | {"id": "elsewhere"}]
            ),
            make_feature_response(4, "c", make_timestamp(2), [None]),
        ],
        forest_nodes=make_energy_stump(),
    )


def write_keyed_files(folder: Path, *bodies: str) -> str:
    folder.mkdir()
    for file_number, body in enumerate(bodies, 1):
        (folder / f"{file_number}.json").write_text(body)
    return str(folder)


def test_repartition_small_scan_does_not_evaluate_shuffled_input(spark):
    cores = spark.sparkContext.defaultParallelism
    shuffled_df = with_injected_failure(spark.range(10)).groupBy(expr("id % 2")).count()
    with settings(spark, {"spark.sql.shuffle.partitions": cores + 1}):
        assert repartition_small_scan(shuffled_df) is shuffled_df
    assert (
        repartition_small_scan(spark.range(10, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )


def test_title_files_are_read_once_and_rejects_scan_each_source_once(
    spark, workspace, tmp_path, monkeypatch
):
    @udf("string")
    def count_read(body):
        read_count.add(1)
        return body

    def read_files_spy(spark, path):
        return read_numbered_files(spark, path).withColumn(
            "body", count_read.asNondeterministic()("body")
        )

    def quarantine_spy(workspace, rejects, step):
        plans.append(physical_plan(rejects))
        original_quarantine(workspace, rejects, step)

    read_count = spark.sparkContext.accumulator(0)
    plans = []
    original_quarantine = Workspace.quarantine
    monkeypatch.setattr(steps, "read_numbered_files", read_files_spy)
    monkeypatch.setattr(Workspace, "quarantine", quarantine_spy)
    titles_dir = write_keyed_files(tmp_path / "titles", '{"a": "A"}', "[]")
    convert_keyed_folders(
        spark,
        titles_dir,
        write_keyed_files(tmp_path / "features", '{"a": {}}'),
        workspace.root,
    )
    assert read_count.value == 3
    assert [plan.count("ReadSchema") for plan in plans] == [2]


def test_edge_case_keyed_files_are_published_or_rejected_with_one_hot_key_sample(
    spark, workspace, tmp_path, samples
):
    relinked_entries = {
        f"alias {i}": make_features() | {"id": "hit"} for i in range(30)
    }
    unmatched_entries = {
        f"lost {i}": make_features() | {"id": "nowhere"} for i in range(30)
    }
    entries_json = json.dumps(
        relinked_entries
        | unmatched_entries
        | {"": make_features(), "twice": make_features()}
    )
    # The malformed files are synthetic test data.
    titles_dir = write_keyed_files(
        tmp_path / "titles", '{"hit": "H", "": "E", "hit": null}', "", "{", "{", "{}"
    )
    bodies = (
        '{"": null}',
        "{",
        "{",
        "",
        "{}",
        "{}",
        entries_json,
        '{"twice": {}, "twice": null}',
    )
    save_model(
        create_df(spark, "forest_nodes", make_energy_stump()), workspace.model_path
    )

    features_dir = write_keyed_files(tmp_path / "features", *bodies)
    published_df = publish_keyed_folders(
        spark, titles_dir, features_dir, workspace.root, "from_odd_files"
    )
    assert_same_rows(
        published_df, [("", "E", "classical"), *[("hit", None, "classical")] * 30]
    )
    assert_same_rows(
        workspace.rejects("clean"),
        [
            *[
                ("title_files", file_number, "", "bad_file", body)
                for file_number, body in enumerate(["", "{", "{"], 2)
            ],
            *[
                ("feature_files", file_number, "", "bad_file", body)
                for file_number, body in enumerate(["{", "{", ""], 2)
            ],
            ("feature_files", 8, "twice", "null_entry", "null"),
        ],
    )
    assert_same_rows(
        workspace.rejects("titles").select("source_id", "entry_key"),
        [(7, key) for key in unmatched_entries],
    )
    assert [hot_keys.pieces.count() for hot_keys in samples] == [2]


def test_empty_keyed_folders_publish_empty_table(spark, workspace, tmp_path):
    save_model(
        create_df(spark, "forest_nodes", make_energy_stump()), workspace.model_path
    )
    input_dirs = write_keyed_files(tmp_path / "titles"), write_keyed_files(
        tmp_path / "features"
    )
    assert publish_keyed_folders(
        spark, *input_dirs, workspace.root, "from_no_files"
    ).isEmpty()
    assert workspace.rejects("clean").isEmpty()


def test_daily_ingest_counts_on_write_and_rereads_only_earlier_partitions(
    spark, workspace, odd_crawl
):
    expected = [
        ("20240308", 0, 0, 0, 0),
        ("20240309", 2, 2, 1, 1),
        ("20240310", 4, 2, 3, 1),
    ]
    assert_same_rows(daily_ingest(spark, odd_crawl, workspace.root), expected)
    assert_same_rows(summarize_runs(workspace), expected)

    summary_df = daily_ingest(spark, odd_crawl, workspace.root, day(2))
    for path in Path(workspace.landed_answers.root, "ds=20240310").glob("*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_text("not Parquet")
    assert_same_rows(summary_df, expected)


def test_rejects_for_all_days_are_written_in_one_pass(
    spark, workspace, odd_crawl, tmp_path, monkeypatch
):
    def replace_day_spy(table, df, run_date):
        partition_writes.append((table.root, run_date))
        original_replace_day(table, df, run_date)

    rejects_table = workspace.ingest_rejects
    partition_writes = []
    original_replace_day = DatePartitionedTable.replace_day
    monkeypatch.setattr(DatePartitionedTable, "replace_day", replace_day_spy)
    daily_ingest(spark, odd_crawl, workspace.root)
    expected_reasons = [
        ("20240308", "failed_call"),
        ("20240309", "null_track"),
        ("20240309", "null_id"),
    ]
    assert_same_rows(rejects_table.read().select("ds", "reason"), expected_reasons)
    assert rejects_table.finished_days() == {day(0), day(1), day(2)}
    assert [
        run_date for root, run_date in partition_writes if root == rejects_table.root
    ] == [day(2)]

    corrected_tables = {
        "crawl_lists": [(1, '{"p": ""}')],
        "playlist_pages": [
            make_playlist_page(2, "p", make_timestamp(1), [make_playlist_item("a")])
        ],
    }
    daily_ingest(
        spark,
        append_input_tables(
            tmp_path / "corrected", **corrected_tables, feature_responses=[]
        ),
        workspace.root,
        day(1),
    )
    assert_same_rows(rejects_table.read().select("ds", "reason"), expected_reasons[:1])


def test_landing_scan_prunes_responses_from_other_days(
    spark, workspace, tmp_path, monkeypatch
):
    def land_answers_spy(workspace, responses_df, run_date):
        execution = responses_df._jdf.queryExecution()
        execution.toRdd().count()
        scanned_row_counts.append(
            execution.executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )
        return land_answers(workspace, responses_df, run_date)

    scanned_row_counts, track_count = [], 3_000
    data_dir = append_input_tables(
        tmp_path / "data",
        crawl_lists=[],
        track_titles=[(f"t{i}", None) for i in range(track_count)],
        playlist_pages=[
            make_playlist_page(i, "p", make_timestamp(i), []) for i in range(3)
        ],
        feature_responses=[
            make_feature_response(
                i, f"t{i % track_count}", make_timestamp(i // track_count), None
            )
            for i in range(3 * track_count)
        ],
    )
    monkeypatch.setattr(daily_runs, "land_answers", land_answers_spy)
    assert [
        row.tracks for row in daily_ingest(spark, data_dir, workspace.root).collect()
    ] == [track_count] * 3
    assert all(
        track_count <= row_count < 2 * track_count for row_count in scanned_row_counts
    )


def read_ledger_counts(workspace: Workspace, run_id: str):
    return read_ledger(workspace.spark, workspace.path(f"runs/{run_id}")).select(
        "stage", "rows_in", "rows_out"
    )


def test_end_to_end_pipeline_samples_once_and_counts_on_write(
    spark, workspace, odd_crawl, samples, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "count",
            lambda _: pytest.fail("rows were read just to count them"),
        )
        published_df = genre_catalog_end_to_end(
            spark, odd_crawl, workspace.root, run_id="all"
        )
    assert [hot_keys.keys for hot_keys in samples] == [("playlist_id",), ("id",)]
    assert_same_rows(published_df, [("a", None, "classical"), ("a", None, "metal")])
    rejects_df = workspace.rejects("clean").select("entry_key", "reason")
    assert_same_rows(rejects_df, [("b", "not_in_state"), ("c", "no_answer")])
    assert_same_rows(
        read_ledger_counts(workspace, "all"),
        [("ingest", 4, 4), ("clean", 4, 2), ("score", 2, 2), ("publish", 2, 2)],
    )


def test_ledger_records_counts_for_single_day_and_empty_runs(
    spark, workspace, odd_crawl, empty_data
):
    genre_catalog_end_to_end(spark, empty_data, workspace.root, run_id="none")
    assert_same_rows(
        read_ledger_counts(workspace, "none"),
        [(name, 0, 0) for name in ("ingest", "clean", "score", "publish")],
    )
    genre_catalog_end_to_end(spark, odd_crawl, workspace.root, day(1), "one")
    assert_same_rows(
        read_ledger_counts(workspace, "one"),
        [("ingest", 2, 2), ("clean", 2, 1), ("score", 1, 1), ("publish", 1, 1)],
    )


def test_output_is_counted_when_stage_reports_no_row_count(spark, workspace):
    even_stage = Stage(
        "even",
        lambda df, path: df.filter("id % 2 = 0").write.parquet(path),
        spark.read.parquet,
    )
    run_stages(spark.range(5), [even_stage], workspace.path("runs/plain"))
    assert_same_rows(read_ledger_counts(workspace, "plain"), [("even", 5, 3)])
