"""Small synthetic input tables with many ties, nulls, duplicates and malformed files."""

import json
import random
from collections import Counter
from itertools import count

from tests.rows import (
    EDGE_CASE_TEXTS,
    make_playlist_item,
    make_keyed_file,
    make_leaf_node,
    make_timestamp,
    make_playlist_page,
    make_feature_record,
    make_feature_response,
)
from trackloom.models.inputs import GENRE_INPUTS
from trackloom.schemas import FEATURE_TYPES, FEATURES

# The last two IDs sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = ["", " t1", "T1", "null", 'q"', "\uff5e", "\U0001f3b7"]
TRACKS = [f"t{i}" for i in range(30)] + EDGE_CASE_IDS
PLAYLISTS = [f"p{i}" for i in range(12)] + ["", "P1", "\uff5e", "\U0001f3b7"]

# The days include a one-day gap, and 02:30 on day 2 does not exist in New York because of DST.
DAYS = [0, 1, 2, 4, 9]
HOURS = [0, 2.5, 2.5 + 1 / 3.6e9, 24 - 1 / 3.6e9]

INVALID_BODIES = [
    "",
    " \r\n\t",
    "null",
    "503",
    '"text"',
    "true",
    "[{}]",
    '{"t1": "cut',
    '{"t1": null} x',
    "<html>",
]


class EdgeCaseTables:
    """Seeded test data generator. Each public method returns rows for the input table of the same name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def crawl_lists(self) -> list[dict]:
        return self._files(
            8, lambda: self.pick(PLAYLISTS[2:] + ["never crawled"]), self._title
        )

    def title_files(self) -> list[dict]:
        return self._files(40, self._track, self._title)

    def feature_files(self) -> list[dict]:
        return self._files(40, self._track, self._feature_entry)

    def track_titles(self) -> list[tuple]:
        return [
            (track_id, self.pick(EDGE_CASE_TEXTS))
            for track_id in ["hot", "only titled", *TRACKS[8:]]
        ]

    def playlist_pages(self) -> list[dict]:
        pages = []
        for page_id in self._labels(260):
            items = [self._item() for _ in range(self.random.randint(0, 14))]
            crawled_at = make_timestamp(self.pick(DAYS), self.pick(HOURS))
            row = make_playlist_page(
                page_id,
                self.pick(PLAYLISTS + ["p3"] * 8),
                crawled_at,
                self.pick([items] * 6 + [None]),
            )
            delay = make_timestamp(
                0, self.pick([0, 1, 1 + 1 / 3.6e9, 72])
            ) - make_timestamp(0)
            pages.append(
                row
                | {
                    "page_offset": self.pick([0, 0, 50, 2**31 - 1]),
                    "landed_at": crawled_at + delay,
                }
            )
        for page_id, size in enumerate([8, 8, 8, 4, 4, 6, 1, 2], start=1_000):
            pages.append(
                make_playlist_page(
                    page_id,
                    f"copy{page_id}",
                    make_timestamp(9),
                    [make_playlist_item(track_id) for track_id in TRACKS[:size]],
                )
            )
        return self._repeated(
            pages + [make_playlist_page(2_000, "p0", make_timestamp(12), None)]
        )

    def feature_responses(self) -> list[dict]:
        responses = []
        for response_id in self._labels(200):
            track_id = self._track()
            result = self._features() | {
                "id": self.pick([track_id] * 12 + [None, "hot", self._track()])
            }
            results = self.pick(
                [[result]] * 10
                + [None, [], [None, result], [result, {"id": "stray"}], [{}]]
            )
            responses.append(
                make_feature_response(
                    response_id,
                    track_id,
                    make_timestamp(self.pick(DAYS), self.pick(HOURS)),
                    results,
                )
            )
        return self._repeated(responses)

    def audio_features(self) -> list[dict]:
        track_ids = [None, "only looked up"] * 3 + [self._track() for _ in range(250)]
        id_pairs = zip(self._labels(len(track_ids)), track_ids)
        return self._repeated(
            [
                make_feature_record(
                    record_id, track_id, self.pick(DAYS), **self._features()
                )
                for record_id, track_id in id_pairs
            ]
        )

    def labeled_tracks(self) -> list[dict]:
        invalid_overrides = [{}] * 12 + [
            {"tempo": float("nan")},
            {"energy": float("-inf")},
            {"popularity": None},
        ]
        return [
            {
                "sample_id": sample_id,
                "id": self.pick(TRACKS[:6] + [None]),
                "title": self.pick(EDGE_CASE_TEXTS),
            }
            | {
                "genre_code": self.pick([0, 1, 1, 3, 5, 9, 9, None, -1, 10]),
                "popularity": self.pick([0, 43, 44, 90]),
            }
            | self._features()
            | self.pick(invalid_overrides)
            for sample_id in self._labels(120)
        ]

    def forest_nodes(self) -> list[dict]:
        nodes, node_ids = [], count(2**40, -7)

        def build_subtree(tree_id: int, depth: int, is_root: bool = False) -> int:
            class_counts = Counter(self.random.choices([0, 1, 3, 5, 9], k=4))
            node = make_leaf_node(
                next(node_ids),
                tree_id,
                {code: n / 4 for code, n in class_counts.items()},
                is_root,
            )
            if depth:
                feature = self.pick(GENRE_INPUTS[1:])
                threshold = (
                    43.0 if feature == "popularity" else self.pick([0.0, 0.5, 1.0])
                )
                children = {
                    "left_id": build_subtree(tree_id, depth - 1),
                    "right_id": build_subtree(tree_id, depth // 3),
                }
                node |= {
                    "is_leaf": False,
                    "feature": feature,
                    "threshold": threshold,
                } | children
            nodes.append(node)
            return node["node_id"]

        for tree_id, depth in [(-5, 0), (7, 1), (8, 5), (2**35, 12)]:
            build_subtree(tree_id, depth, is_root=True)
        return self.random.sample(nodes, len(nodes))

    def _labels(self, num_ids: int) -> list[int]:
        return self.random.sample(range(-100, 900), num_ids)

    def _repeated(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return self.random.sample(rows, len(rows))

    def _track(self) -> str:
        return "hot" if self.random.random() < 1 / 3 else self.pick(TRACKS)

    def _title(self) -> str:
        return json.dumps(
            self.pick(EDGE_CASE_TEXTS), ensure_ascii=self.pick([True, False])
        )

    def _item(self) -> dict | None:
        valid_item = make_playlist_item(self._track(), self.pick(EDGE_CASE_TEXTS))
        return self.pick(
            [valid_item] * 12 + [None, {"track": None}, make_playlist_item(None, "x")]
        )

    def _features(self) -> dict:
        doubles = [0.0, -0.0, 0.5, 0.75, 1.0, 1e-05, -73.125]
        integers = [-1, 0, 1, 4]
        values = {
            name: self.pick(doubles if dtype == "double" else integers)
            for name, dtype in FEATURE_TYPES.items()
        }
        return values | (
            {self.pick(FEATURES): None} if self.random.random() < 0.2 else {}
        )

    def _feature_entry(self) -> str:
        wrong_type_field = {
            self.pick(FEATURES[:4]): self.pick(
                ["0.5", "NaN", "", True, [1], {"energy": 1}]
            )
        }
        unknown_fields = [
            {"gain": 1},
            {"peak": 1.0},
            {"peak": 2},
            {"huge": 2**63},
            {"tags": []},
            {"ok": True},
            {"Tempo": 3},
        ]
        fields = self._features() | self.pick(
            [{}, {}, {"id": None}, {"id": 5}, {"id": self._track()}]
        )
        fields |= self.pick([{}, {}, wrong_type_field]) | self.pick(
            [{}, {"none": None}, *unknown_fields]
        )
        entry_json = json.dumps(fields, indent=self.pick([None, 2]))
        edge_cases = [
            "null",
            "5",
            "true",
            "[1]",
            "{}",
            json.dumps(entry_json),
            '{"extra": {"k": 1, "k": 2}, "tempo": 0}',
        ]
        return self.pick([entry_json] * 20 + edge_cases)

    def _files(self, num_files: int, key_fn, value_fn) -> list[dict]:
        def generate_body() -> str:
            keys = [
                json.dumps(key_fn(), ensure_ascii=self.pick([True, False]))
                for _ in range(self.random.randint(1, 12))
            ]
            return (
                self.pick(["", "\n "])
                + "{"
                + ",\n".join(f"{key}: {value_fn()}" for key in keys)
                + "}\n"
            )

        bodies = INVALID_BODIES + ["{}"] + [generate_body() for _ in range(num_files)]
        return [
            make_keyed_file(file_id, body, self.pick(DAYS))
            for file_id, body in zip(self._labels(len(bodies)), bodies)
        ]
