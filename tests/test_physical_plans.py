"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from tests.rows import day
from tests.support import physical_plan, settings, get_shared_data_dir
from trackloom.models import evaluation
from trackloom.models.scoring import genre_confidence, genre_explanations
from trackloom.plans.ingest import Crawl
from trackloom.plans.publish import preview_table
from trackloom.records import keyed
from trackloom.reports import crawl_health, estimates, history, lookups
from trackloom.sources.tables import read_table


def get_query_plan(spark, query) -> str:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        return physical_plan(query(spark, get_shared_data_dir("sf0.001")))


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting at the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_scoring_deduplicates_before_single_shuffle_and_evaluates_forest_once(spark):
    plan = get_query_plan(spark, genre_confidence)
    expensive_ops = [
        op
        for op in get_plan_operators(plan)
        if op in ("WindowGroupLimit", "Exchange", "ArrowEvalPython")
    ]
    assert expensive_ops == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "ArrowEvalPython",
    ]
    assert "uri" not in get_scanned_columns(plan)


@pytest.mark.parametrize(
    "query", [evaluation.forest_confusion_matrix, evaluation.forest_input_importance]
)
def test_inferred_filters_do_not_reevaluate_forest_udf(spark, query):
    assert (
        get_plan_operators(get_query_plan(spark, query)).count("ArrowEvalPython") == 1
    )


def test_genre_and_explanation_share_one_udf_call(spark):
    assert get_query_plan(spark, genre_explanations).count("walk_forest(") == 1


@pytest.mark.parametrize(
    "query", [keyed.keyed_titles_to_records, keyed.keyed_file_shape_check]
)
def test_keyed_files_are_flattened_without_shuffle_or_python_udf(spark, query):
    assert not [
        op
        for op in get_plan_operators(get_query_plan(spark, query))
        if op == "Exchange" or "Python" in op
    ]


@pytest.mark.parametrize(
    "query", [keyed.keyed_titles_to_records, keyed.keyed_features_to_records]
)
def test_json_body_is_parsed_once(spark, query):
    assert get_query_plan(spark, query).count("from_json(ArrayType") == 1


@pytest.mark.parametrize(
    "query",
    [
        crawl_health.crawl_completeness,
        estimates.approx_distinct_tracks,
        history.playlist_churn,
        history.playlist_sound_as_of,
        lookups.catalog_coverage,
    ],
)
def test_id_reports_prune_nested_item_names(spark, query):
    scanned_columns = get_scanned_columns(get_query_plan(spark, query))
    assert "items" in scanned_columns and "name" not in scanned_columns


def test_daily_run_pushes_down_date_filters(spark):
    crawl = Crawl.read(spark, get_shared_data_dir("sf0.001")).during([day(0)])
    range_filter_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(crawled_at.*LessThan\(crawled_at"
    )
    assert re.search(range_filter_pattern, physical_plan(crawl.pages))
    assert re.search(
        r"PushedFilters: .*LessThan\(fetched_at", physical_plan(crawl.responses)
    )


def test_preview_avoids_global_sort(spark):
    titles_df = read_table(spark, get_shared_data_dir("sf0.001"), "track_titles")
    titles_df.selectExpr("*", "'pop' AS genre").createOrReplaceTempView("all_pop")
    operators = get_plan_operators(physical_plan(preview_table(spark, "all_pop")))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators
