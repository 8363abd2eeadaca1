"""Shared helpers for operators that process document text."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from trackloom.llm.kernels.words import CHUNK_BYTES, chunks
from trackloom.session import configure_existing_session

TextMetricsFn = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]

WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to about one chunk, unless a size is already configured, and return `df`.

    Spark's default batch size is costly because each batch is held three times: twice off-heap and once in Python.
    """
    configure_existing_session(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)},
    )
    return df


def compute_text_metrics(
    df: DataFrame, metrics_fn: TextMetricsFn, schema: str
) -> DataFrame:
    """Replace the `text` column with the columns of `schema`, which `metrics_fn` computes for each chunk of texts."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in passthrough_cols},
                    **metrics_fn(chunk["text"]),
                }
            )

    return with_small_arrow_batches(df).mapInArrow(
        process_batches, StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    )


def bind_expressions(body: str, /, **bindings: str) -> str:
    """Return SQL that evaluates `body` with named expressions in scope. Each binding may reference earlier ones.

    Every expression is evaluated once. If it were a column, the optimizer could inline it into a lambda
    that uses it and re-evaluate it for every element. Bindings shadow columns of the same name.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
