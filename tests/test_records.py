"""Tests for flattening keyed files and playlist pages. The malformed inputs are synthetic."""

import json
import random

from tests.rows import (
    create_df,
    make_playlist_item,
    make_keyed_file,
    make_timestamp,
    make_playlist_page,
)
from tests.support import assert_same_rows
from trackloom.records.crawl_lists import rank_playlists_by_crawl_order
from trackloom.records.keyed import (
    parse_feature_entries,
    filter_feature_records,
    classify_file_shapes,
    parse_title_records,
)
from trackloom.records.playlists import (
    get_current_members,
    extract_occurrences_with_position,
)
from trackloom.records.rejects import get_feature_entry_rejects, get_page_rejects


def create_feature_files_df(spark, *bodies: str):
    rows = [make_keyed_file(file_id, body) for file_id, body in enumerate(bodies)]
    return create_df(spark, "feature_files", rows).select("file_id", "body")


def test_title_parsing_keeps_last_value_per_key_and_preserves_nulls(spark):
    files_df = create_feature_files_df(
        spark,
        '{"a": "One", "b": null, "c": "x, y", "\\u0061": "Two \\ud83c\\udfb7"}',
        "{}",
        '{"d": "cut',
    )
    assert_same_rows(
        parse_title_records(files_df),
        [(0, "a", "Two \U0001f3b7"), (0, "b", None), (0, "c", "x, y")],
    )


def test_every_feature_entry_becomes_a_record_or_a_reject(spark):
    entries_df = parse_feature_entries(
        create_feature_files_df(
            spark,
            '{"a": {"id": "a", "energy": 0.5, "music_key": 3, "uri": "u"}}',
            '{"a": null, "b": {"energy": 1}}',
            '{"k": {"id": "relinked", "energy": 1e-05}, "n": {"id": null}, "m": {"id": 7}}',
            '{"k": {"energy": 3}, "k": {"energy": 4}, "gone": {"energy": 3}, "gone": null}',
            '{"a": "{\\"energy\\": 1}", "b": 5, "c": [1], "d": {"energy": "0.5", "music_key": 2}}',
            '{"a": {"extra": {"energy": 1, "energy": 2}, "Energy": 3, "music_key": true}}',
            "{}",
            '[{"energy": 1}]',
        )
    )
    assert_same_rows(
        filter_feature_records(entries_df).select(
            "file_id", "id", "energy", "music_key"
        ),
        [
            (0, "a", 0.5, 3),
            (1, "b", 1.0, None),
            (2, "relinked", 1e-05, None),
            (2, "n", None, None),
            (2, "m", None, None),
            (3, "k", 4.0, None),
            (4, "d", None, 2),
            (5, "a", None, None),
        ],
    )
    assert_same_rows(
        get_feature_entry_rejects(entries_df).drop("source"),
        [
            (1, "a", "null_entry", "null"),
            (3, "gone", "null_entry", "null"),
            (4, "a", "not_object", '"{\\"energy\\": 1}"'),
            (4, "b", "not_object", "5"),
            (4, "c", "not_object", "[1]"),
            (7, "", "bad_file", '[{"energy": 1}]'),
        ],
    )


def test_doubles_are_parsed_without_precision_loss(spark):
    rng = random.Random(0)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 22) for _ in range(2_000)] + [
        5e-324,
        1.7e308,
        2**70,
    ]
    body = json.dumps({str(i): {"tempo": value} for i, value in enumerate(values)})
    parsed = dict(
        filter_feature_records(
            parse_feature_entries(create_feature_files_df(spark, body))
        )
        .select("id", "tempo")
        .collect()
    )
    assert [parsed[str(i)] for i in range(len(values))] == values


def classify_json_strictly(text: str) -> tuple[str, int | None]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    if not text.strip(" \t\r\n"):
        return "empty", None
    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    if isinstance(value, dict):
        return "object", len(value)
    return (
        "null" if value is None else "array" if isinstance(value, list) else "scalar"
    ), None


def test_file_shapes_match_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(0)
    seed_texts = [
        '{"a": "x", "b": null, "a": {"c": [1, 2.5e3]}}',
        '[{"a": 1}, true]',
        "{}",
        "null",
        '"text"',
        "-12",
        " ",
    ]
    fragments = [
        *"{}[],:\"\\ \n'0-",
        "null",
        "NaN",
        "{}",
        ",{}",
        '"k":1',
        "/**/",
        "\x00",
        "﻿",
        " ",
    ]

    def mutate(text: str) -> str:
        pos = rng.randint(0, len(text))
        return (
            text[:pos]
            + rng.choice(["", *fragments])
            + text[pos + rng.choice([0, 0, 1, 50]) :]
        )

    texts = (
        seed_texts
        + [mutate(text) for text in seed_texts * 200]
        + [mutate(mutate(text)) for text in seed_texts * 200]
    )
    shapes = {
        texts[row.file_id]: (row.shape, row.entries)
        for row in classify_file_shapes(
            create_feature_files_df(spark, *texts)
        ).collect()
    }
    assert shapes == {text: classify_json_strictly(text) for text in texts}


def test_playlists_are_ranked_by_first_occurrence_and_use_latest_name(spark):
    crawl_lists_df = create_feature_files_df(
        spark,
        '{"p2": "Charts", "p1": "Old", "p2": "Hits"}',
        "oops",
        '{"p3": "New", "p1": null}',
    )
    assert_same_rows(
        rank_playlists_by_crawl_order(crawl_lists_df),
        [("p2", "Hits", 1, 2), ("p1", None, 2, 2), ("p3", "New", 3, 1)],
    )


def test_every_playlist_item_becomes_an_occurrence_or_a_reject(spark):
    mixed_page = make_playlist_page(
        1,
        "p",
        make_timestamp(0),
        [
            None,
            make_playlist_item("a", "A"),
            {"track": None},
            make_playlist_item(None, "n"),
            make_playlist_item("a"),
        ],
        page_offset=50,
    )
    pages_df = create_df(
        spark,
        "playlist_pages",
        [
            mixed_page,
            mixed_page,
            make_playlist_page(2, "p", make_timestamp(0), None),
            make_playlist_page(3, "q", make_timestamp(0), []),
        ],
    )
    assert_same_rows(
        extract_occurrences_with_position(pages_df).select(
            "playlist_position", "id", "title"
        ),
        [(51, "a", "A"), (54, "a", None)],
    )
    assert_same_rows(
        get_page_rejects(pages_df).select("source_id", "entry_key", "reason"),
        [
            (1, "0", "null_track"),
            (1, "2", "null_track"),
            (1, "3", "null_id"),
            (2, "", "failed_call"),
        ],
    )


def test_failed_crawl_preserves_members_and_empty_crawl_clears_them(spark):
    rows = [
        make_playlist_page(
            1,
            "failed later",
            make_timestamp(0),
            [make_playlist_item("a"), make_playlist_item("a")],
        ),
        make_playlist_page(2, "failed later", make_timestamp(1), None),
        make_playlist_page(3, "emptied", make_timestamp(0), [make_playlist_item("b")]),
        make_playlist_page(4, "emptied", make_timestamp(1), []),
    ]
    assert_same_rows(
        get_current_members(create_df(spark, "playlist_pages", rows)),
        [("failed later", "a")],
    )
