"""Helpers for building small test corpora. All texts, insults and PII in these tests are synthetic."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.rows import create_df
from trackloom.llm.tables import CORPUS_TABLES

DOCUMENTS = CORPUS_TABLES["documents"]
SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zü é".split()
INSULTS = "grobnik", "snarflet", "wuzzock"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\n two  words \n",
    "no\u00a0break\u2003space\x1cor\x85line",
    "nul\x00inside",
    "CAFÉ café cafe\u0301 İ ß ΣΟΦΟΣ \U0001f3b7",
    "# * $ % & | < >",
    "x" * 70_000,
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc value digits numbers words hits size score label copies target draw seed weight bucket place shingles "
    "kinds found start length ids component_id source_key _salt a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate words with a realistic frequency distribution, some of which end a sentence or a line."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    ]
    return [
        word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0] for word in words
    ]


def insert_insults(rng: random.Random, words: list[str], count: int) -> list[str]:
    words = list(words)
    for _ in range(count):
        words.insert(
            rng.randrange(len(words) + 1),
            rng.choice(INSULTS) + rng.choice(["", "s", "ish"]),
        )
    return words


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame from `texts`, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "xx", f"source {doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflict-prone names to `df`, typed as maps because Spark can neither hash nor sort maps."""
    map_col = create_map(lit("kept"), lit(1))
    return df.select(
        "*",
        *[
            map_col.alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list) -> str:
    for name, schema in CORPUS_TABLES.items():
        create_df(spark, schema, tables.get(name, [])).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)
