"""Run checkpointed stages in order, so that a restart skips completed stages and never reads partial output."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from trackloom.sources.files import read_json
from trackloom.sources.filesystem import write_text_atomically, exists, read_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. `write` processes the previous stage's rows into a folder, and `read` loads that output.

    If `write` returns the number of rows written, no extra scan is needed to count them for the ledger.
    """

    name: str
    write: Callable[[DataFrame, str], object]
    read: Callable[[str], DataFrame]


def write_and_count(
    write: Callable[[DataFrame, str], object], rows: DataFrame, folder: str
) -> int:
    """Write all of `rows` to `folder` using `write` and return the row count, observed in the same pass."""
    observation = Observation()
    write(rows.observe(observation, expr("count(*) AS rows")), folder)
    return observation.get["rows"]


def run_stages(
    rows: DataFrame,
    stages: Sequence[Stage],
    run_folder: str,
    row_count: int | None = None,
) -> DataFrame:
    """Run one attempt of the pipeline on `rows` and return the final stage's output.

    Each attempt writes to its own folders. A stage is recorded in the run's ledger only after it
    completes, and output is located only through the ledger. An error in a stage aborts the attempt.
    Pass `row_count` if `rows` has already been counted.
    """
    spark = rows.sparkSession
    attempt = next(
        number
        for number in count(1)
        if not exists(spark, f"{run_folder}/attempt-{number}")
    )
    write_text_atomically(
        spark,
        f"{run_folder}/attempt-{attempt}/_STARTED",
        spark.sparkContext.applicationId,
    )

    for stage in stages:
        ledger_file = f"{run_folder}/ledger/{stage.name}.json"
        if exists(spark, ledger_file):
            entry = json.loads(read_text(spark, ledger_file))
            rows = stage.read(f"{run_folder}/attempt-{entry['attempt']}/{stage.name}")
        else:
            rows_in = rows.count() if row_count is None else row_count
            folder = f"{run_folder}/attempt-{attempt}/{stage.name}"
            write_result = stage.write(rows, folder)
            rows = stage.read(folder)
            rows_out = write_result if isinstance(write_result, int) else rows.count()
            entry = {
                "stage": stage.name,
                "attempt": attempt,
                "rows_in": rows_in,
                "rows_out": rows_out,
            }
            write_text_atomically(spark, ledger_file, json.dumps(entry))
        log.info(
            "stage %(stage)s, finished by attempt %(attempt)d: %(rows_in)d rows in, %(rows_out)d out",
            entry,
        )
        row_count = entry["rows_out"]
    return rows


def read_ledger(spark: SparkSession, run_folder: str) -> DataFrame:
    """Return one row per completed stage, with its attempt number and input, output and dropped row counts."""
    ledger = read_json(
        spark,
        f"{run_folder}/ledger",
        "stage string, attempt int, rows_in bigint, rows_out bigint",
    )
    return ledger.selectExpr("*", "rows_in - rows_out AS rows_dropped")
