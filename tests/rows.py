"""Row builders for the input tables. All IDs, titles and malformed files in the tests are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackloom.schemas import FEATURE_TYPES, TABLE_SCHEMAS

FIRST_DAY = date(2024, 3, 8)

EDGE_CASE_TEXTS = [
    None,
    "",
    " pad ",
    "a, b",
    'q "z"',
    '"',
    "x\ny",
    "x\r\ny",
    "x\r",
    "tab\there",
    "back\\slash",
    "end\\",
    'a\\"b',
    "\\N",
    "null",
    "0417",
    '{"id": 1}',
    "#1",
    "\ufeffmark",
    'nul\x00"',
    "\u2028",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f3b7 <b>",
    "long " * 5_000,
]


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def make_timestamp(day_offset: int, hours: float = 0) -> datetime:
    return datetime.combine(day(day_offset), datetime.min.time()) + timedelta(
        hours=hours
    )


def make_features(**overrides) -> dict:
    return {
        name: 0.5 if dtype == "double" else 1 for name, dtype in FEATURE_TYPES.items()
    } | overrides


def make_playlist_item(track_id: str | None, name: str | None = None) -> dict:
    return {"track": {"id": track_id, "name": name}}


def make_playlist_page(
    page_id: int,
    playlist_id: str,
    crawled_at: datetime,
    items: list | None,
    **overrides,
) -> dict:
    defaults = {
        "landed_at": crawled_at,
        "page_offset": 0,
        "total_items": None if items is None else len(items),
    }
    return (
        {
            "page_id": page_id,
            "playlist_id": playlist_id,
            "crawled_at": crawled_at,
            "items": items,
        }
        | defaults
        | overrides
    )


def make_feature_response(
    response_id: int, track_id: str, fetched_at: datetime, results: list | None
) -> dict:
    return {
        "response_id": response_id,
        "track_id": track_id,
        "fetched_at": fetched_at,
        "results": results,
    }


def make_feature_record(
    record_id: int, track_id: str | None, day_offset: int = 0, **overrides
) -> dict:
    return {
        "record_id": record_id,
        "id": track_id,
        "run_date": day(day_offset),
    } | make_features(**overrides)


def make_keyed_file(file_id: int, body: str, day_offset: int = 0) -> dict:
    return {
        "file_id": file_id,
        "body": body,
        "run_date": day(day_offset),
        "landed_at": make_timestamp(day_offset),
    }


def make_leaf_node(
    node_id: int, tree_id: int, class_shares: dict[int, float], is_root: bool = False
) -> dict:
    return {
        "node_id": node_id,
        "tree_id": tree_id,
        "is_root": is_root,
        "is_leaf": True,
        "feature": "",
        "threshold": 0.0,
        "left_id": node_id,
        "right_id": node_id,
        "class_shares": [class_shares.get(code, 0.0) for code in range(10)],
    }


def make_energy_stump() -> list[dict]:
    """Build a decision stump that predicts classical for energy <= 0.5 and metal otherwise."""
    split = {
        "is_leaf": False,
        "feature": "energy",
        "threshold": 0.5,
        "left_id": 2,
        "right_id": 3,
    }
    return [
        make_leaf_node(1, 1, {1: 0.5, 6: 0.5}, is_root=True) | split,
        make_leaf_node(2, 1, {1: 1.0}),
        make_leaf_node(3, 1, {6: 1.0}),
    ]


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def append_input_tables(data_dir: Path, **tables: list) -> str:
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(data_dir)
