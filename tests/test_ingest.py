"""Tests for title state and daily ingestion: merge precedence, idempotency and failure recovery."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    day,
    append_input_tables,
    make_features,
    create_df,
    make_playlist_item,
    make_timestamp,
    make_playlist_page,
    make_feature_response,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    physical_plan,
)
from trackloom.plans import daily_runs
from trackloom.plans.daily_runs import daily_ingest, ingest_day, get_pending_days
from trackloom.plans.ingest import Crawl, crawl_track_titles, land_answers
from trackloom.plans.sql import CRAWLED_TITLE_STATE_SQL, INGEST_RUNS_SQL
from trackloom.plans.title_state import (
    extract_crawled_titles,
    read_title_state,
    export_keyed_titles,
    title_state_changes,
    update_title_state,
)
from trackloom.sources.scratch import materialize
from trackloom.workspace import Workspace


@pytest.fixture
def three_days(spark, tmp_path) -> str:
    return append_input_tables(
        tmp_path / "data",
        crawl_lists=[(1, '{"first": "", "second": ""}')],
        playlist_pages=[
            make_playlist_page(
                1,
                "second",
                make_timestamp(0, 1),
                [make_playlist_item("a", "listed later")],
            ),
            make_playlist_page(
                2,
                "first",
                make_timestamp(0, 9),
                [make_playlist_item("a", "crawled later"), None],
            ),
            make_playlist_page(
                3,
                "first",
                make_timestamp(1),
                [make_playlist_item("b", "B"), make_playlist_item(None, "no id")],
            ),
            make_playlist_page(
                4, "unlisted", make_timestamp(2), [make_playlist_item("c", "C"), None]
            ),
        ],
        feature_responses=[
            make_feature_response(
                1, "a", make_timestamp(1, 23.99), [make_features(energy=0.1)]
            ),
            make_feature_response(2, "a", make_timestamp(2), None),
            make_feature_response(
                3, "b", make_timestamp(-5), [make_features(energy=0.2)]
            ),
            make_feature_response(
                4, "b", make_timestamp(3), [make_features(energy=0.3)]
            ),
        ],
    )


def test_initial_crawl_needs_no_state_and_ignores_unlisted_playlists(
    spark, three_days, workspace
):
    assert_same_rows(
        crawl_track_titles(spark, three_days, workspace.root),
        [("a", "listed later"), ("b", "B")],
    )
    rejects_df = workspace.ingest_rejects.read().select("ds", "source_id", "reason")
    assert_same_rows(
        rejects_df, [("20240308", 2, "null_track"), ("20240309", 3, "null_id")]
    )


def test_upsert_applies_null_title_but_ignores_stale_title(spark, workspace):
    def upsert_titles(day_offset: int, *items: dict):
        pages_df = create_df(
            spark,
            "playlist_pages",
            [make_playlist_page(1, "p", make_timestamp(day_offset), list(items))],
        )
        return update_title_state(workspace, extract_crawled_titles(pages_df)).select(
            "id", "title", "added_on"
        )

    upsert_titles(1, make_playlist_item("a", "A"), make_playlist_item("b", "B"))
    upsert_titles(2, make_playlist_item("b", None), make_playlist_item("c", "C"))
    assert_same_rows(
        upsert_titles(0, make_playlist_item("b", "stale")),
        [("a", "A", day(1)), ("b", None, day(0)), ("c", "C", day(2))],
    )


def test_title_merge_is_idempotent(spark, odd_data, workspace):
    first_changes = title_state_changes(spark, odd_data, workspace.root).collect()
    second_changes = title_state_changes(spark, odd_data, workspace.root).collect()
    assert {"insert", "update"} <= {row.outcome for row in first_changes}
    assert {row.outcome for row in second_changes} == {"same", "keep"}
    assert_same_rows(
        workspace.title_state.read().select("id", "title"),
        [(row.id, row.new_title) for row in first_changes],
    )


def test_daily_run_lands_end_of_day_snapshot(spark, three_days, workspace):
    daily_ingest(spark, three_days, workspace.root)
    assert_same_rows(
        workspace.landed_answers.read().select("ds", "id", "answer.energy"),
        [
            ("20240308", "a", None),
            ("20240309", "a", 0.1),
            ("20240309", "b", 0.2),
            ("20240310", "a", None),
            ("20240310", "b", 0.2),
        ],
    )


def test_rerun_overwrites_only_its_own_partition(spark, three_days, workspace):
    counts = daily_ingest(spark, three_days, workspace.root).collect()
    initial_mtimes = get_file_mtimes(workspace.landed_answers.root)
    assert_same_rows(
        daily_ingest(spark, three_days, workspace.root, run_date=day(0)), counts
    )
    changed_files = (
        initial_mtimes.items() ^ get_file_mtimes(workspace.landed_answers.root).items()
    )
    assert changed_files and all("ds=20240308" in path for path, _ in changed_files)


def test_backfill_matches_individual_daily_runs(spark, odd_data, workspace, tmp_path):
    daily_ingest(spark, odd_data, workspace.root)
    daily_workspace = Workspace(spark, str(tmp_path / "scheduled"))
    crawl = Crawl.read(spark, odd_data)
    for run_date in crawl.days():
        landed_df = ingest_day(daily_workspace, crawl, run_date)
        assert_same_rows(
            workspace.landed_answers.read_day(run_date), landed_df.collect()
        )
    assert_same_rows(
        workspace.title_state.read(), daily_workspace.title_state.read().collect()
    )
    assert_same_rows(
        workspace.ingest_rejects.read(), daily_workspace.ingest_rejects.read().collect()
    )
    assert_matches_sql(
        daily_workspace.title_state.read().select("id", "title"),
        odd_data,
        CRAWLED_TITLE_STATE_SQL,
    )


def test_incremental_runs_store_only_new_records_and_land_without_shuffle(
    spark, three_days, workspace, monkeypatch
):
    def land_answers_spy(workspace, responses_df, run_date):
        plans.append(physical_plan(responses_df))
        land_answers(workspace, responses_df, run_date)

    def read_stored_ids(state_table):
        return spark.read.parquet(f"{state_table.root}/*/*").select("id")

    plans = []
    append_input_tables(
        Path(three_days),
        track_titles=[("old", "Old")],
        feature_responses=[make_feature_response(5, "old", make_timestamp(-1), None)],
    )
    monkeypatch.setattr(daily_runs, "land_answers", land_answers_spy)
    assert_matches_sql(
        daily_ingest(spark, three_days, workspace.root), three_days, INGEST_RUNS_SQL
    )
    assert_same_rows(read_stored_ids(workspace.title_state), [("old",), ("a",), ("b",)])
    assert_same_rows(
        read_stored_ids(workspace.answer_state), [("old",), ("a",), ("a",), ("b",)]
    )
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("max_changes", [3, 16])
def test_merge_on_read_of_title_batches_matches_sequential_upserts(
    spark, workspace, tmp_path, max_changes
):
    upsert_workspace = Workspace(spark, str(tmp_path / "other"))
    appended_table = replace(workspace.title_state, max_changes=max_changes)
    seed_df = create_df(spark, "track_titles", [("a", "A"), ("kept", "K")])
    appended_table.replace(read_title_state(workspace, seed_df))
    for day_offset, title in [(1, "first"), (2, "z"), (2, None), (0, "stale")]:
        pages_df = create_df(
            spark,
            "playlist_pages",
            [
                make_playlist_page(
                    1,
                    "p",
                    make_timestamp(day_offset),
                    [make_playlist_item("a", title), make_playlist_item("b", title)],
                )
            ],
        )
        appended_table.add(extract_crawled_titles(pages_df))
        assert_same_rows(
            appended_table.read(),
            update_title_state(
                upsert_workspace, extract_crawled_titles(pages_df), seed_df
            ).collect(),
        )
    expected = [
        ("a", None, None, day(2)),
        ("b", None, day(0), day(2)),
        ("kept", "K", None, None),
    ]
    assert_same_rows(appended_table.read(), expected)


def test_restart_processes_only_pending_days(spark, odd_data, workspace, monkeypatch):
    def fail_on_day_two(workspace, responses_df, run_date):
        if run_date >= day(2):
            raise Stopped
        land_answers(workspace, responses_df, run_date)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(daily_runs, "land_answers", fail_on_day_two)
        daily_ingest(spark, odd_data, workspace.root)
    assert get_pending_days(workspace, Crawl.read(spark, odd_data))[0] == day(2)
    assert workspace.title_state.read().selectExpr("max(titled_on)").first()[0] <= day(
        2
    )
    assert workspace.answer_state.read().selectExpr("max(fetched_at)").first()[
        0
    ] < make_timestamp(3)

    landed_mtimes = get_file_mtimes(workspace.landed_answers.root)
    assert_matches_sql(
        daily_ingest(spark, odd_data, workspace.root), odd_data, INGEST_RUNS_SQL
    )
    assert (
        landed_mtimes.items() < get_file_mtimes(workspace.landed_answers.root).items()
    )


def test_run_reads_only_new_responses_and_rerun_ingests_late_arrivals(
    spark, three_days, workspace, monkeypatch
):
    def ingest_and_select_energy(day_offset: int):
        return ingest_day(
            workspace, Crawl.read(spark, three_days), day(day_offset)
        ).select("id", "answer.energy")

    def materialize_spy(df, partition_by):
        captured_dfs.append(df)
        return materialize(df, partition_by)

    captured_dfs = []
    ingest_and_select_energy(0)
    append_input_tables(
        Path(three_days),
        feature_responses=[
            make_feature_response(
                5, "b", make_timestamp(0), [make_features(energy=0.7)]
            )
        ],
    )
    monkeypatch.setattr(daily_runs, "materialize", materialize_spy)
    assert_same_rows(ingest_and_select_energy(1), [("a", 0.1), ("b", 0.2)])
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at,2024-03-09",
        "".join(map(physical_plan, captured_dfs)),
    )

    assert_same_rows(ingest_and_select_energy(0), [("a", None)])
    assert_same_rows(ingest_and_select_energy(2), [("a", None), ("b", 0.7)])


def test_recrawling_a_day_with_valid_data_clears_its_rejects(
    spark, three_days, workspace, tmp_path
):
    crawl_track_titles(spark, three_days, workspace.root)
    corrected_page = make_playlist_page(
        3, "first", make_timestamp(1), [make_playlist_item("b", "B")]
    )
    data_dir = append_input_tables(
        tmp_path / "corrected",
        crawl_lists=[(1, '{"first": ""}')],
        playlist_pages=[corrected_page],
    )
    crawl_track_titles(spark, data_dir, workspace.root)
    assert_same_rows(
        workspace.ingest_rejects.read().select("ds", "reason"),
        [("20240308", "null_track")],
    )


def test_mistyped_data_dir_does_not_delete_keyed_export(spark, workspace, tmp_path):
    export_keyed_titles(
        spark,
        append_input_tables(tmp_path / "data", track_titles=[("a", "A")]),
        workspace.root,
    )
    export_mtimes = get_file_mtimes(workspace.root)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        export_keyed_titles(spark, str(tmp_path / "dada"), workspace.root)
    assert get_file_mtimes(workspace.root) == export_mtimes
