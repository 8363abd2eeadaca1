"""Tests for the cleaning, scoring and publishing jobs, including side outputs and recovery after a failure."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    day,
    append_input_tables,
    make_energy_stump,
    make_features,
    create_df,
    make_playlist_item,
    make_keyed_file,
    make_leaf_node,
    make_timestamp,
    make_playlist_page,
    make_feature_record,
    make_feature_response,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    with_injected_failure,
    get_file_mtimes,
)
from trackloom.models.forest import save_model
from trackloom.plans import score
from trackloom.plans.catalog_run import genre_catalog_end_to_end, build_refresh_stages
from trackloom.plans.clean import (
    clean_inferred_records,
    clean_record_files,
    clean_records,
)
from trackloom.plans.daily_merge import (
    merge_genre_table_daily,
    get_merge_reject_folders,
)
from trackloom.plans.landing import clean_dated_landing, land_feature_records
from trackloom.plans.publish import (
    GENRE_TABLE,
    validate_table,
    preview_table,
    render_preview_html,
    publish_genre_table,
)
from trackloom.plans.score import predict_genres
from trackloom.plans.sql import CLEANED_KEYED_FILES_SQL, MERGED_GENRE_TABLE_SQL
from trackloom.plans.stages import read_ledger, run_stages
from trackloom.plans.steps import publish_keyed_folders
from trackloom.schemas import FEATURES, RESULT_SCHEMA, TITLE_SCHEMA
from trackloom.sources.files import read_csv, write_csv

TRACK_TITLES = [
    ("calm", "Calm"),
    ("loud", None),
    ("spoiled", "Spoiled"),
    ("never looked up", "N"),
]
RECORDS = [
    make_feature_record(1, "calm", 0, energy=0.9),
    make_feature_record(2, "calm", 1, energy=0.5),
    make_feature_record(3, "loud", 0, energy=7.0),
    make_feature_record(4, "spoiled", 0),
    make_feature_record(5, "spoiled", 1, tempo=None),
    make_feature_record(6, "Calm", 1),
    make_feature_record(7, None, 1),
]
GENRES = [("calm", "Calm", "classical"), ("loud", None, "metal")]


@pytest.fixture
def catalog(spark, tmp_path) -> str:
    return append_input_tables(
        tmp_path / "data",
        track_titles=TRACK_TITLES,
        audio_features=RECORDS,
        forest_nodes=make_energy_stump(),
    )


def test_cleaning_keeps_records_matching_titles_regardless_of_link_fields(spark):
    titles_df = create_df(spark, TITLE_SCHEMA, [*TRACK_TITLES, (None, "no id")])
    records_df = create_df(spark, "audio_features", RECORDS)
    cleaned_df = clean_records(titles_df, records_df)
    assert cleaned_df.columns == ["id", "title", "record_id", "run_date", *FEATURES]
    assert sorted(row.record_id for row in cleaned_df.collect()) == [1, 2, 3, 4, 5]
    assert_same_rows(
        clean_records(titles_df, records_df.drop("uri")), cleaned_df.collect()
    )


@pytest.mark.parametrize("tables", ["odd_data", "empty_data"])
def test_schema_inference_leaves_known_fields_unchanged(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    known_fields_df = clean_inferred_records(spark, data_dir).select(
        "ds", "id", "title", *FEATURES
    )
    assert_matches_sql(known_fields_df, data_dir, CLEANED_KEYED_FILES_SQL)


def test_schema_inference_preserves_unknown_fields_of_any_type(spark, tmp_path):
    entries = {
        "a": {"gain": 1, "peak.db": [0.5], "uri": "u"},
        "b": {"gain": 0.5, "meta": {"v": 2}, "Tempo": 9},
    }
    title_file = make_keyed_file(1, '{"a": "A", "b": "B"}')
    feature_file = make_keyed_file(1, json.dumps(entries))
    cleaned_df = clean_inferred_records(
        spark,
        append_input_tables(
            tmp_path, title_files=[title_file], feature_files=[feature_file]
        ),
    )
    assert "uri" not in cleaned_df.columns
    actual_df = cleaned_df.select("id", "gain", "`peak.db`", "meta.v", "tempo")
    assert_same_rows(
        actual_df, [("a", 1.0, [0.5], None, None), ("b", 0.5, None, 2, None)]
    )


def test_schema_inference_preserves_unknown_fields_with_mixed_types_or_name_collisions(
    spark, tmp_path
):
    entries = {
        "a": {
            "gain": 1,
            "Title": "x",
            "title": "y",
            "record_id": 7,
            "ds": 1,
            "deep": {"k": 1, "K": 2},
            "": True,
        },
        "b": {
            "gain": "",
            "Gain": 2,
            "Tempo": 9,
            "URI": "u",
            "none": None,
            "o`dd": {"OBJECT<a b": [1, "2"]},
        },
    }
    title_file = make_keyed_file(1, '{"a": "A", "b": "B"}')
    feature_file = make_keyed_file(1, json.dumps(entries))
    cleaned_df = clean_inferred_records(
        spark,
        append_input_tables(
            tmp_path, title_files=[title_file], feature_files=[feature_file]
        ),
    )
    extra_columns = {
        "_": (True, None),
        "Gain": (None, 2),
        "Tempo_": (None, 9),
        "Title_": ("x", None),
        "URI_": (None, "u"),
        "deep": ('{"K":2,"k":1}', None),
        "ds_": (1, None),
        "gain_": ("1", ""),
        "none": (None, None),
        "o`dd": (None, (["1", "2"],)),
        "record_id": (7, None),
        "title__": ("y", None),
    }
    assert cleaned_df.columns == ["ds", "id", "title", *FEATURES, *extra_columns]
    assert [
        row[-len(extra_columns) :] for row in cleaned_df.orderBy("id").collect()
    ] == list(zip(*extra_columns.values()))


def test_cleaning_fails_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        clean_record_files(spark, str(tmp_path))


def test_tracks_are_scored_in_both_formats_or_quarantined(spark, catalog, workspace):
    assert_same_rows(predict_genres(spark, catalog, workspace.root), GENRES)
    assert_same_rows(
        read_csv(spark, f"{workspace.results.current().folder}/csv", RESULT_SCHEMA),
        GENRES,
    )
    (reject,) = workspace.rejects("score").collect()
    assert (
        reject[1:4] == (5, "spoiled", "null_feature")
        and '"tempo":null' in reject.raw_text
    )


def test_workspace_model_overrides_pretrained_model(spark, catalog, workspace):
    save_model(
        create_df(
            spark, "forest_nodes", [make_leaf_node(1, 1, {5: 1.0}, is_root=True)]
        ),
        workspace.model_path,
    )
    assert {
        row.genre for row in predict_genres(spark, catalog, workspace.root).collect()
    } == {"jazz"}


def test_daily_merge_is_idempotent_and_order_independent(spark, catalog, workspace):
    for day_offset in (1, 0, 1):
        merged_df = merge_genre_table_daily(
            spark, catalog, workspace.root, day(day_offset)
        )
    assert_matches_sql(merged_df, catalog, MERGED_GENRE_TABLE_SQL)
    assert_same_rows(
        get_merge_reject_folders(workspace).read().select("ds", "entry_key"),
        [("20240309", "spoiled")],
    )

    append_input_tables(
        Path(catalog), audio_features=[make_feature_record(8, "spoiled", 1)]
    )
    merge_genre_table_daily(spark, catalog, workspace.root, day(1))
    assert get_merge_reject_folders(workspace).read().isEmpty()


def test_failed_publish_preserves_live_table(spark, catalog, workspace, monkeypatch):
    publish_genre_table(spark, catalog, workspace.root)
    monkeypatch.setattr(
        score, "write_csv", lambda df, path: write_csv(with_injected_failure(df), path)
    )
    with pytest.raises(Exception, match="stopped in partition"):
        publish_genre_table(spark, catalog, workspace.root)
    spark.catalog.refreshTable(GENRE_TABLE)
    assert_same_rows(spark.table(GENRE_TABLE), GENRES)


def test_daily_cleaning_reads_only_its_own_landing_partition(
    spark, catalog, workspace, tmp_path
):
    def clean(data_dir: str, run_date=None):
        return clean_dated_landing(spark, data_dir, workspace.root, run_date).select(
            "ds", "record_id"
        )

    second_day_rows = [("20240309", 2), ("20240309", 5)]
    assert_same_rows(
        clean(catalog),
        [("20240308", 1), ("20240308", 3), ("20240308", 4), *second_day_rows],
    )
    assert all(
        "ds=20240308" in path
        for path in workspace.landed_records.read_day(day(0)).inputFiles()
    )

    # This file is corrupt on purpose.
    Path(workspace.landed_records.root, "ds=20240309/broken.parquet").write_text(
        "not Parquet"
    )
    assert_same_rows(
        clean(append_input_tables(tmp_path / "untitled", track_titles=[]), day(0)),
        second_day_rows,
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        clean(catalog, day(5))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        clean(catalog, day(1))


def test_every_feature_key_in_keyed_folders_is_published_or_quarantined(
    spark, workspace, tmp_path
):
    low_energy = make_features(energy=0.1)
    high_energy = make_features(energy=0.9)
    files = {
        "titles/run 1.json": json.dumps(
            {"a": "old", "b": None, "gone": "G", "spoiled": "S"}
        ),
        "titles/run 2.json": json.dumps({"a": "A"}),
        "features/1.json": json.dumps(
            {
                "a": None,
                "gone": low_energy,
                "b": high_energy,
                "stray": low_energy,
                "text": "no",
            }
        ),
        "features/2.json": json.dumps(
            {
                "a": low_energy,
                "gone": None,
                "alias": high_energy | {"id": "a"},
                "spoiled": {},
            }
        ),
        "features/3.json": "",
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    save_model(
        create_df(spark, "forest_nodes", make_energy_stump()), workspace.model_path
    )

    published_df = publish_keyed_folders(
        spark,
        f"{tmp_path}/titles",
        f"{tmp_path}/features",
        workspace.root,
        "from_folders",
    )
    assert_same_rows(
        published_df,
        [("a", "A", "classical"), ("a", "A", "metal"), ("b", None, "metal")],
    )
    rejects = [
        row[2:4]
        for step in ("clean", "titles", "score")
        for row in workspace.rejects(step).collect()
    ]
    expected_reasons = {
        "": "bad_file",
        "gone": "null_entry",
        "text": "not_object",
        "stray": "not_in_state",
    }
    assert_same_rows(rejects, [*expected_reasons.items(), ("spoiled", "null_feature")])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish_keyed_folders(
            spark, f"{tmp_path}/tittles", f"{tmp_path}/features", workspace.root
        )


def test_every_track_in_title_state_is_published_or_quarantined(
    spark, tmp_path, workspace
):
    responses = {
        "good": [make_features()],
        "unknown": [None],
        "spoiled": [make_features(tempo=None) | {"id": "good"}],
    }
    responses["relinked"] = [make_features() | {"id": "elsewhere"}]
    data_dir = append_input_tables(
        tmp_path / "data",
        crawl_lists=[(1, '{"p": "Playlist"}')],
        playlist_pages=[
            make_playlist_page(
                1,
                "p",
                make_timestamp(0),
                [
                    make_playlist_item(track_id)
                    for track_id in (*responses, "never asked")
                ],
            )
        ],
        feature_responses=[
            make_feature_response(
                index, track_id, make_timestamp(0), responses[track_id]
            )
            for index, track_id in enumerate(responses)
        ],
        forest_nodes=make_energy_stump(),
    )
    assert_same_rows(
        genre_catalog_end_to_end(spark, data_dir, workspace.root),
        [("good", None, "classical")],
    )
    rejects_df = (
        workspace.rejects("clean")
        .union(workspace.rejects("score"))
        .select("entry_key", "reason")
    )
    expected_reasons = {
        "unknown": "no_answer",
        "never asked": "no_answer",
        "relinked": "not_in_state",
    }
    assert_same_rows(
        rejects_df, [*expected_reasons.items(), ("spoiled", "null_feature")]
    )


def test_rerunning_a_date_lands_its_late_arriving_records(
    spark, catalog, workspace, tmp_path
):
    land_feature_records(spark, catalog, workspace.root)
    append_input_tables(
        tmp_path / "data",
        audio_features=[
            make_feature_record(8, "late", 0),
            make_feature_record(9, "late", 1),
        ],
    )
    counts_df = land_feature_records(spark, catalog, workspace.root, day(0))
    assert_same_rows(counts_df, [("20240308", 4, 4, 0), ("20240309", 4, 3, 1)])


@pytest.mark.parametrize("stopped", [0, 1, 2], ids=["clean", "score", "publish"])
def test_failed_run_publishes_nothing_and_resumes_from_failed_stage(
    spark, workspace, stump, stopped
):
    records_df = create_df(spark, "audio_features", RECORDS)
    table_name = f"resumed_{stopped}"
    spark.sql(f"CREATE VIEW {table_name} AS SELECT 'yesterday' AS id")
    stages = build_refresh_stages(
        workspace, create_df(spark, TITLE_SCHEMA, TRACK_TITLES), stump, table_name
    )

    def fail_after_partial_write(df, folder):
        stages[stopped].write(df.filter("id = 'calm'"), folder)
        raise Stopped

    with pytest.raises(Stopped):
        run_stages(
            records_df,
            [
                *stages[:stopped],
                replace(stages[stopped], write=fail_after_partial_write),
            ],
            workspace.path("run"),
        )
    assert_same_rows(spark.table(table_name), [("yesterday",)])
    first_attempt_mtimes = get_file_mtimes(workspace.path("run"))

    run_stages(records_df, stages, workspace.path("run"))
    assert_same_rows(spark.table(table_name), GENRES)
    assert first_attempt_mtimes.items() < get_file_mtimes(workspace.path("run")).items()
    stage_counts = [("clean", 7, 3, 4), ("score", 3, 2, 1), ("publish", 2, 2, 0)]
    expected_ledger = [
        (name, 1 if index < stopped else 2, *counts)
        for index, (name, *counts) in enumerate(stage_counts)
    ]
    assert_same_rows(read_ledger(spark, workspace.path("run")), expected_ledger)


def test_daily_end_to_end_runs_reuse_persisted_state(spark, tmp_path, workspace):
    data_dir = append_input_tables(
        tmp_path / "data",
        crawl_lists=[(1, '{"p": "Playlist"}')],
        playlist_pages=[
            make_playlist_page(
                1, "p", make_timestamp(0), [make_playlist_item("a", "A")]
            ),
            make_playlist_page(
                2, "p", make_timestamp(1), [make_playlist_item("b", "B")]
            ),
        ],
        feature_responses=[
            make_feature_response(
                1, "a", make_timestamp(0), [make_features(energy=0.1)]
            ),
            make_feature_response(
                2, "b", make_timestamp(1), [make_features(energy=0.9) | {"id": "a"}]
            ),
        ],
        forest_nodes=make_energy_stump(),
    )
    assert_same_rows(
        genre_catalog_end_to_end(spark, data_dir, workspace.root, day(0)),
        [("a", "A", "classical")],
    )
    relinked_rows = [("a", "A", "classical"), ("a", "A", "metal")]
    assert_same_rows(
        genre_catalog_end_to_end(spark, data_dir, workspace.root, day(1)), relinked_rows
    )

    spark.sql(f"DROP TABLE {GENRE_TABLE}")
    state_mtimes = get_file_mtimes(workspace.title_state.root)
    genre_catalog_end_to_end(spark, data_dir, workspace.root, day(1))
    assert_same_rows(spark.table(GENRE_TABLE), relinked_rows)
    assert get_file_mtimes(workspace.title_state.root) == state_mtimes

    for run_id in (None, "redone"):
        assert_same_rows(
            genre_catalog_end_to_end(spark, data_dir, workspace.root, day(0), run_id),
            relinked_rows,
        )


def test_preview_shows_first_rows_in_order_and_escapes_html(spark):
    rows = [
        (f"t{number:02}", "<b>Bold</b>" if number else None, "r&b")
        for number in reversed(range(12))
    ]
    create_df(spark, RESULT_SCHEMA, rows).createOrReplaceTempView("twelve")
    assert [row[:2] for row in preview_table(spark, "twelve", rows=2).collect()] == [
        (1, "t00"),
        (2, "t01"),
    ]
    html = render_preview_html(spark, "twelve")
    assert (
        "<tr><td>t00<td><td>r&amp;b\n<tr><td>t01<td>&lt;b&gt;Bold&lt;/b&gt;<td>r&amp;b\n"
        in html
    )
    assert "t09" in html and "t10" not in html


def test_table_validation_fails_on_incomplete_rows(spark):
    create_df(spark, RESULT_SCHEMA, [("a", "A", None)]).createOrReplaceTempView(
        "without_genre"
    )
    with pytest.raises(ValueError, match="incomplete"):
        validate_table(spark, "without_genre")
