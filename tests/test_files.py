"""Tests for file and table I/O: lossless round trips and overwrite semantics."""

import csv
import json
import os
import random
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tests.rows import EDGE_CASE_TEXTS, day, create_df
from tests.support import (
    assert_same_rows,
    with_injected_failure,
    get_file_mtimes,
    settings,
)
from trackloom.operators.ranking import latest_by
from trackloom.schemas import RESULT_SCHEMA, TITLE_SCHEMA
from trackloom.sources import open_json, versioned
from trackloom.sources.catalog import replace_csv_table
from trackloom.sources.dated_folders import DatePartitionedTable
from trackloom.sources.files import read_csv, read_json, write_csv, write_json
from trackloom.sources.filesystem import write_text_atomically, read_text
from trackloom.sources.keyed_files import write_keyed_files
from trackloom.sources.scratch import release_materialized, materialize
from trackloom.sources.tables import read_table
from trackloom.sources.versioned import VersionedTable


def generate_csv_edge_case_rows() -> list[tuple]:
    """Return rows with each edge-case string in every column, plus random combinations of CSV special characters."""
    rng = random.Random(0)
    random_strings = [
        "".join(rng.choices('",\\\n\r aN\x00', k=rng.randint(0, 6)))
        for _ in range(3_000)
    ]
    return [(text,) * 3 for text in EDGE_CASE_TEXTS] + [
        tuple(rng.choices([*random_strings, *[None] * 500], k=3))
        for _ in random_strings
    ]


@pytest.mark.parametrize(
    "write, read", [(write_json, read_json), (write_csv, read_csv)], ids=["json", "csv"]
)
def test_round_trip_preserves_text_and_overwrites_existing_output(
    spark, tmp_path, write, read
):
    write(create_df(spark, RESULT_SCHEMA, [("old", "old", "old")]), str(tmp_path))
    write(create_df(spark, RESULT_SCHEMA, generate_csv_edge_case_rows()), str(tmp_path))
    assert_same_rows(
        read(spark, str(tmp_path), RESULT_SCHEMA), generate_csv_edge_case_rows()
    )


def test_csv_is_readable_by_other_tools_and_has_no_header(spark, tmp_path):
    rows = [("a", 'say "hi",\nthen\\', "pop"), ("b", " pad ", "r&b")]
    write_csv(create_df(spark, RESULT_SCHEMA, rows).coalesce(1), str(tmp_path))
    with next(tmp_path.glob("part-*")).open(newline="") as csv_file:
        assert_same_rows(csv.reader(csv_file), rows)


def test_read_json_accepts_top_level_array_and_infers_schema(spark, tmp_path):
    (tmp_path / "records.json").write_text(
        '[{"id": "a", "plays": 3}, {"id": "b", "gain": 0.5}]'
    )
    records_df = read_json(spark, str(tmp_path))
    assert records_df.dtypes == [
        ("gain", "double"),
        ("id", "string"),
        ("plays", "bigint"),
    ]
    assert_same_rows(records_df, [(None, "a", 3), (0.5, "b", None)])


def test_read_json_fails_on_malformed_line(spark, tmp_path):
    # The second line is truncated on purpose.
    (tmp_path / "records.json").write_text('{"id": "a"}\n{"id": "b", "tit')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_json(spark, str(tmp_path), TITLE_SCHEMA).collect()


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "track_titles", missing_ok=True).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "track_titles")


def test_keyed_files_are_valid_json_objects_of_balanced_size(spark, tmp_path):
    titles = {
        f"t{number}": EDGE_CASE_TEXTS[number % len(EDGE_CASE_TEXTS)]
        for number in range(1_000)
    }
    titles_df = create_df(spark, TITLE_SCHEMA, list(titles.items()))
    write_keyed_files(
        titles_df,
        "id",
        "title",
        str(tmp_path),
        entries=len(titles),
        entries_per_file=200,
    )
    json_objects = [json.loads(path.read_bytes()) for path in tmp_path.glob("part-*")]
    assert len(json_objects) == 5 and all(
        150 < len(entries) < 250 for entries in json_objects
    )
    assert_same_rows(
        [entry for entries in json_objects for entry in entries.items()], titles.items()
    )


@pytest.mark.parametrize("earlier", ["external", "managed", "view", "temporary view"])
def test_csv_table_replaces_existing_table_or_view_without_deleting_files(
    spark, tmp_path, earlier
):
    table_name = f"was_{earlier.replace(' ', '_')}"
    old_df = create_df(spark, RESULT_SCHEMA, [("old", "old", "old")])
    if earlier.endswith("view"):
        spark.sql(f"CREATE {earlier} {table_name} AS SELECT 'old' AS id")
    else:
        old_df.write.saveAsTable(
            table_name,
            **({"path": str(tmp_path / "old")} if earlier == "external" else {}),
        )
    old_files = spark.table(table_name).inputFiles()

    write_csv(
        create_df(spark, RESULT_SCHEMA, generate_csv_edge_case_rows()),
        str(tmp_path / "new"),
    )
    replace_csv_table(spark, table_name, str(tmp_path / "new"), RESULT_SCHEMA)
    assert_same_rows(
        spark.sql(f"SELECT * FROM {table_name}"), generate_csv_edge_case_rows()
    )
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    if old_files:
        assert_same_rows(spark.read.parquet(*old_files), old_df.collect())


def test_csv_table_resolves_relative_path(spark, tmp_path):
    path = os.path.relpath(tmp_path / "with space")
    write_csv(create_df(spark, RESULT_SCHEMA, [("a", "A", "pop")]), path)
    assert_same_rows(
        replace_csv_table(spark, "relative", path, RESULT_SCHEMA), [("a", "A", "pop")]
    )


def test_partition_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    schema = "number int, run_date date"
    table = DatePartitionedTable(spark, str(tmp_path / "days"), schema)
    assert table.read().isEmpty()
    table.replace_days(
        create_df(spark, schema, [(1, day(0)), (2, day(1)), (3, day(2))]), "run_date"
    )
    first_day_mtimes = get_file_mtimes(tmp_path / "days/ds=20240308")

    table.replace_days(create_df(spark, schema, [(9, day(1))]), "run_date")
    table.replace_day(create_df(spark, schema, []), day(2))
    assert_same_rows(
        table.read().select("number", "ds"), [(1, "20240308"), (9, "20240309")]
    )
    assert get_file_mtimes(tmp_path / "days/ds=20240308") == first_day_mtimes != {}


@pytest.fixture
def scores(spark, tmp_path) -> VersionedTable:
    keep_highest_score = partial(latest_by, keys=["id"], order=["score"])
    return VersionedTable(
        spark,
        str(tmp_path / "scores"),
        "id string, score int",
        keep_highest_score,
        max_changes=3,
    )


def test_versioned_table_can_be_overwritten_from_its_own_snapshot(spark, scores):
    assert not scores.exists() and scores.read().isEmpty()
    scores.replace(create_df(spark, scores.schema, [("a", 1)]))
    snapshot_df = scores.read()
    scores.replace(snapshot_df.selectExpr("id", "score + 1 AS score"))
    assert_same_rows(scores.read(), [("a", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])


@pytest.mark.parametrize(
    "update", [VersionedTable.replace, VersionedTable.add], ids=["replace", "add"]
)
def test_failed_update_preserves_previous_version(spark, scores, update):
    scores.replace(create_df(spark, scores.schema, [("a", 1)]))
    with pytest.raises(Exception, match="stopped in partition"):
        update(scores, with_injected_failure(scores.read()))
    assert_same_rows(scores.read(), [("a", 1)])
    update(scores, create_df(spark, scores.schema, [("a", 5)]))
    assert_same_rows(scores.read(), [("a", 5)])


def test_changes_are_compacted_and_labeled_batches_are_idempotent(spark, scores):
    for batch_id, rows in enumerate(
        [[("a", 3)], [("a", 1), ("b", 1)], [("b", 2)], [("c", 0)]]
    ):
        scores.add(create_df(spark, scores.schema, rows), once_as=f"batch-{batch_id}")
        scores.add(
            create_df(spark, scores.schema, [("a", 99)]), once_as=f"batch-{batch_id}"
        )
    assert_same_rows(scores.read(), [("a", 3), ("b", 2), ("c", 0)])
    assert len({path.rpartition("/")[0] for path in scores.read().inputFiles()}) == 2


def test_append_only_table_limits_directory_count_and_retains_directories_from_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_SHELF", 8)
    VersionedTable(spark, str(tmp_path), "id bigint").add(spark.range(1))
    (previous_run_dir,), table = tmp_path.glob("*/*"), VersionedTable(
        spark, str(tmp_path), "id bigint", max_changes=4
    )
    for batch_id in range(1, 50):
        table.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            once_as=f"batch-{batch_id}",
        )
        assert table.last_label() == f"batch-{batch_id}"
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(50)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 5
    assert len(list(tmp_path.glob("*/*"))) < 16 and previous_run_dir.exists()


def test_less_frequent_fields_beyond_column_limit_are_stored_as_json(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(open_json, "MAX_FIELD_COLUMNS", 1)
    (tmp_path / "records.json").write_text(
        '[{"id": "a", "n": 1, "x": true}, {"id": "b", "n": 2}]\n\n{"y": [1]}\n'
    )
    records_df = open_json.read_json_with_extra_fields(
        spark, str(tmp_path), "id string"
    )
    assert records_df.columns == ["id", "n", "other_fields"]
    assert_same_rows(
        records_df, [("a", 1, '{"x":true}'), ("b", 2, "{}"), (None, None, '{"y":[1]}')]
    )


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    write_text_atomically(spark, str(tmp_path / "ledger.json"), "first é")
    with pytest.raises(FileExistsError):
        write_text_atomically(spark, str(tmp_path / "ledger.json"), "second")
    assert read_text(spark, str(tmp_path / "ledger.json")) == "first é"


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )
    release_materialized(materialized_df)
    assert get_file_mtimes(tmp_path) == {}
