"""Check the reports and graph jobs against hand-computed results for a tiny crawl."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.rows import (
    day,
    append_input_tables,
    make_energy_stump,
    make_features,
    make_playlist_item,
    make_keyed_file,
    make_timestamp,
    make_playlist_page,
    make_feature_record,
    make_feature_response,
)
from tests.support import assert_same_rows
from trackloom.jobs import JOBS

CRAWL_LIST = '{"p": "P", "q": "Q", "r": "R"}'
DUPLICATE_PAGE = make_playlist_page(
    4,
    "q",
    make_timestamp(2, 1),
    [make_playlist_item("c", "C"), make_playlist_item("d", "D")],
)

TINY_CRAWL = {
    "crawl_lists": [(1, CRAWL_LIST), (2, CRAWL_LIST)],
    "playlist_pages": [
        make_playlist_page(
            1,
            "p",
            make_timestamp(0),
            [make_playlist_item("a", "A"), make_playlist_item("b", "B")],
        ),
        make_playlist_page(
            2,
            "p",
            make_timestamp(2),
            [make_playlist_item("c", "C"), make_playlist_item("a", "A2")],
            total_items=3,
            landed_at=make_timestamp(3),
        ),
        make_playlist_page(3, "q", make_timestamp(1), None),
        DUPLICATE_PAGE,
        DUPLICATE_PAGE,
    ],
    "track_titles": [("a", "A"), ("b", "B"), ("c", "C"), ("e", "E")],
    "audio_features": [
        make_feature_record(1, "a", 0, energy=0.25),
        make_feature_record(2, "a", 2, energy=0.75),
        make_feature_record(3, "c", 1, energy=0.25),
        make_feature_record(4, " B", 1, energy=0.5),
        make_feature_record(5, "b", 0, energy=0.25),
        make_feature_record(6, "b", 2, energy=None),
    ],
    "feature_responses": [
        make_feature_response(1, "a", make_timestamp(0), [make_features()]),
        make_feature_response(
            2, "a", make_timestamp(1), [make_features() | {"id": "c"}]
        ),
        make_feature_response(3, "b", make_timestamp(0), None),
        make_feature_response(4, "c", make_timestamp(1), [None]),
    ],
    "labeled_tracks": [
        make_features(sample_id=1, id="a", genre_code=7, energy=0.25),
        make_features(sample_id=2, id="x", genre_code=3, energy=0.0),
    ],
    "title_files": [make_keyed_file(1, "{}")],
    "feature_files": [],
    "forest_nodes": make_energy_stump(),
}

D0, D1, D2 = map(day, range(3))

# For reports with per-feature rows, only the energy rows are listed.
EXPECTED = {
    "crawl_completeness": [
        ("p", make_timestamp(0), 1, 2, 2, True),
        ("p", make_timestamp(2), 1, 2, 3, False),
        ("q", make_timestamp(1), 0, 0, None, False),
        ("q", make_timestamp(2, 1), 1, 2, 2, True),
    ],
    "missed_crawl_days": [("p", D1, D1, 1), ("q", D0, D1, 2), ("r", D0, D2, 3)],
    "crawl_list_yield": [("p", "P", 2, 2, 1), ("q", "Q", 2, 2, 1), ("r", "R", 0, 0, 0)],
    "landing_delays": [
        ("playlist_pages", 0, 3, 0.75),
        ("playlist_pages", 1, 1, 1.0),
        ("title_files", 0, 1, 1.0),
    ],
    "repeated_keyed_files": [("crawl_lists", 2, 1, 30)],
    "feature_quality_daily": [
        (D0, "energy", 2, 0, 0.25, 0.25, 0.25, 0.0),
        (D1, "energy", 2, 0, 0.25, 0.5, 0.375, 0.125),
        (D2, "energy", 2, 1, 0.75, 0.75, 0.75, 0.0),
    ],
    "feature_revisions": [
        ("a", D2, "energy", D0, 0.25, 0.75),
        ("b", D2, "energy", D0, 0.25, None),
    ],
    "feature_drift": [("energy", 2, 3, 0.125, 0.5, 2 / 3)],
    "genre_feature_profile": [
        ("classical", "energy", 2, 0.375, 0.125, 0.25, 0.5),
        ("metal", "energy", 1, 0.75, 0.0, 0.75, 0.75),
    ],
    "playlist_genre_mix": [
        ("p", "classical", 1, 0.5, 1),
        ("p", "metal", 1, 0.5, 2),
        ("q", "classical", 1, 0.5, 1),
        ("q", "unknown", 1, 0.5, 2),
    ],
    "daily_genre_share": [
        (D0, "metal", 1, 1, 0.5),
        (D0, "unknown", 1, 1, 0.5),
        (D2, "classical", 2, 1, 0.5),
        (D2, "metal", 1, 1, 0.25),
        (D2, "unknown", 1, 1, 0.25),
    ],
    "top_tracks_per_genre": [("classical", 1, "c", "C", 2), ("metal", 1, "a", "A", 1)],
    "genre_transitions": [("classical", "metal", 1, 1)],
    "genre_table_changes": [
        ("a", "A", "classical", "metal", "moved"),
        ("b", "B", "classical", None, "dropped"),
    ],
    "playlist_churn": [
        ("p", D0, None, 2, 2, 0),
        ("p", D2, D0, 2, 1, 1),
        ("q", D2, None, 2, 2, 0),
    ],
    "playlist_track_stints": [
        ("p", "a", D0, D2, 2, 0, True),
        ("p", "b", D0, D0, 1, 1, False),
        ("p", "c", D2, D2, 1, 0, True),
        ("q", "c", D2, D2, 1, 0, True),
        ("q", "d", D2, D2, 1, 1, True),
    ],
    "playlist_sound_as_of": [
        ("p", D0, 2, 2, 0.5, 0.25, 0.5, 0.5),
        ("p", D2, 2, 2, 0.5, 0.5, 0.5, 0.5),
        ("q", D2, 2, 1, 0.5, 0.25, 0.5, 0.5),
    ],
    "title_history": [
        ("a", 1, "A", D0, D2),
        ("a", 2, "A2", D2, None),
        ("b", 1, "B", D0, None),
        ("c", 1, "C", D2, None),
        ("d", 1, "D", D2, None),
    ],
    "lookup_outcomes_daily": [(D0, 2, 1, 0, 1, 0, 0), (D1, 2, 0, 1, 1, 1, 1)],
    "feature_lookup_backlog": [
        ("b", 1, make_timestamp(0), "calls_failed"),
        ("c", 1, make_timestamp(1), "unknown_track"),
        ("d", 0, None, "never_asked"),
        ("e", 0, None, "never_asked"),
    ],
    "lookup_request_batches": [
        (1, 1, "d", 0, 1),
        (1, 2, "e", 0, 0),
        (1, 3, "c", 1, 2),
        (1, 4, "b", 1, 0),
    ],
    "recoverable_track_ids": [(" B", "b", D1)],
    "catalog_coverage": [
        ("a", True, True, True, "ready"),
        ("b", True, True, True, "null_feature"),
        ("c", True, True, True, "ready"),
        ("d", True, False, False, "not_in_state"),
        ("e", False, True, False, "no_features"),
        (" B", False, False, True, "not_in_state"),
    ],
    "relinked_track_groups": [("a", "a", 2), ("c", "a", 2)],
    "propagate_genre_labels": [("a", 7, 0), ("c", 7, 1), ("d", 7, 2)],
    # Each playlist always receives half of the total score and sends a quarter to each of its two tracks.
    "track_centrality": [
        ("a", 1, 0.05 + 0.85 / 4),
        ("c", 2, 0.05 + 0.85 / 2),
        ("d", 1, 0.05 + 0.85 / 4),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Run all reports concurrently and yield their futures, keyed by job name."""
    data_dir = append_input_tables(tmp_path_factory.mktemp("tiny"), **TINY_CRAWL)

    def collect_report(name: str) -> list:
        report_df = JOBS[name](spark, data_dir)
        return (
            report_df.filter("feature = 'energy'")
            if "feature" in report_df.columns
            else report_df
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(collect_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])
