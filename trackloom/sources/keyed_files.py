"""Read and write keyed files, the crawler format in which each file is one JSON object mapping IDs to values."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.operators.running_totals import with_running_totals

# Each keyed file is built and parsed entirely in memory, so large outputs are split across many files.
ENTRIES_PER_FILE = 5_000


def write_keyed_files(
    df: DataFrame,
    key: str,
    value: str,
    path: str,
    entries: int,
    entries_per_file: int = ENTRIES_PER_FILE,
) -> None:
    """Write approximately `entries` rows with unique keys as keyed files, overwriting any existing output.

    Keys are hash-partitioned to balance file sizes. Null values are written as JSON nulls.
    """
    if entries == 0:
        bodies_df = df.sparkSession.sql("SELECT '{}' AS body")
    else:
        num_files = -(-entries // entries_per_file)
        bodies_df = (
            df.groupBy(expr(f"pmod(xxhash64({key}), {num_files}) AS file_no"))
            .agg(
                expr(
                    f"map_from_entries(collect_list(struct({key}, {value}))) AS entries"
                )
            )
            .selectExpr("to_json(entries, map('ignoreNullFields', 'false')) AS body")
        )
    bodies_df.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def read_keyed_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its `file_name` and its full text as `body`."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name", "value AS body"
    )


def read_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its `body` and a 1-based `file_id` assigned in file name order."""
    raw_df = spark.read.text(path, wholetext=True)
    # Spark lists empty files but returns no rows for them, so take the names from the file listing.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(raw_df.inputFiles(), pa.string())})
    )
    names_df = paths_df.selectExpr("substring_index(path, '/', -1) AS name")
    bodies_df = raw_df.selectExpr(
        "substring_index(_metadata.file_path, '/', -1) AS name", "value"
    )
    numbered_df = with_running_totals(names_df, [], ["name"], file_id="1")
    return numbered_df.join(bodies_df, "name", "left").selectExpr(
        "file_id", "coalesce(value, '') AS body"
    )
