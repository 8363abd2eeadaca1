"""Tests for the CLI and for running individual pipeline steps against a shared workspace."""

import json
from pathlib import Path

import pytest

from tests.rows import day, append_input_tables, make_energy_stump, make_features
from tests.support import assert_same_rows
from trackloom.cli import build_parser, main
from trackloom.jobs import JOBS
from trackloom.sources.files import read_json


def test_options_match_job_parameters():
    options = build_parser().parse_args(
        "daily_ingest --data-dir in --run-date 20240308 --conf a=b=c".split()
    )
    assert (options.data_dir, options.out_dir, options.run_date, options.conf) == (
        "in",
        None,
        day(0),
        [("a", "b=c")],
    )


@pytest.mark.parametrize(
    "arguments",
    ["no_such_job", "daily_ingest", "title_history --data-dir in --every 1"],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_steps_publish_table_and_html_preview_from_raw_keyed_files(
    spark, tmp_path, workspace, capsys
):
    (tmp_path / "titles.json").write_text(
        json.dumps({"a": "Calm, <quiet>", "b": "Loud", "c": "C", "d": "D"}, indent=2)
    )
    (tmp_path / "features").mkdir()
    (tmp_path / "features/1.json").write_text(
        json.dumps(
            {"a": make_features(gain=3, uri="u"), "b": make_features(), "c": None}
        )
    )
    (tmp_path / "features/2.json").write_text(
        json.dumps({"b": make_features(energy=0.9), "d": make_features(tempo="fast")})
    )
    # Simulate an HTTP error page saved in place of a JSON response.
    (tmp_path / "features/3.json").write_text("<html>503</html>")

    def run_job(job: str, *arguments: str) -> None:
        main([job, "--out-dir", workspace.root, *arguments])

    run_job(
        "import_forest_model",
        "--data-dir",
        append_input_tables(tmp_path, forest_nodes=make_energy_stump()),
    )
    run_job(
        "convert_keyed_folders",
        f"--titles-dir={tmp_path}/titles.json",
        f"--features-dir={tmp_path}/features",
    )
    run_job("clean_landed_records", "--infer-schema")
    run_job("score_cleaned_records", f"--save={tmp_path}/saved")
    run_job("publish_scored_results", "--table", "from_steps")

    expected = [("a", "Calm, <quiet>", "classical"), ("b", "Loud", "metal")]
    assert_same_rows(spark.table("from_steps"), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/saved"), expected)
    assert "Calm, <quiet>|classical" in capsys.readouterr().out
    assert "Calm, &lt;quiet&gt;" in Path(workspace.path("final/index.html")).read_text()

    cleaned_columns = read_json(spark, workspace.path("records/cleaned")).columns
    assert "gain" in cleaned_columns and "uri" not in cleaned_columns
    assert_same_rows(
        workspace.rejects("clean").select("source_id", "reason"),
        [(1, "null_entry"), (3, "bad_file")],
    )
    assert_same_rows(
        workspace.rejects("score").select("entry_key", "reason"),
        [("d", "null_feature")],
    )
