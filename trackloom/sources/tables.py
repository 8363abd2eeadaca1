"""Readers for the input tables, each stored in the data directory as a `<name>.parquet` file or folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from trackloom.schemas import TABLE_SCHEMAS
from trackloom.sources.filesystem import exists

# Maximum input bytes per micro-batch. Remaining files are deferred to the next batch.
BATCH_BYTES_SETTING = "spark.trackloom.stream.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter("false")


def create_values_df(
    spark: SparkSession, values: Sequence, column: str, data_type: str = "string"
) -> DataFrame:
    """Create a DataFrame with one row per value. Reports join to it to include values that have no data."""
    values_array = lit(list(values)).cast(f"array<{data_type}>")
    return spark.range(1, numPartitions=1).select(explode(values_array).alias(column))


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. A missing table raises, or is read as empty if `missing_ok`."""
    path = f"{data_dir}/{name}.parquet"
    if missing_ok and not exists(spark, path):
        return create_empty_df(spark, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default the file source silently skips files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single-file table only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
