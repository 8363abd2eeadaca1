"""JSON Lines and headerless CSV readers and writers that round-trip data losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Values may contain newlines, so CSV files are not splittable and their size must be capped.
ROWS_PER_CSV_FILE = 2_000_000

# By default Spark omits null fields and truncates timestamps to milliseconds.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines, overwriting any existing output."""
    rows.write.options(**JSON_WRITE_OPTIONS).json(path, mode="overwrite")


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON with one record or array of records per line. Fail on malformed lines.

    Without a `schema` Spark infers one, which costs an extra pass over the files.
    """
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV files, overwriting any existing output.

    Values are always quoted and nulls are unquoted empty fields, so no string has to be reserved
    as a null sentinel. Spark's CSV writer cannot do both at once, so the lines are built manually.
    """
    fields_sql = ", ".join(
        f"""coalesce('"' || replace(`{name}`, '"', '""') || '"', '')"""
        for name in rows.columns
    )
    lines_df = rows.selectExpr(f"concat_ws(',', {fields_sql}) AS line")
    lines_df.write.mode("overwrite").option(
        "maxRecordsPerFile", ROWS_PER_CSV_FILE
    ).text(path)


def csv_read_options() -> dict[str, str]:
    """Return the Spark CSV reader options for files written by `write_csv`."""
    return {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        # The reader maps unquoted empty fields to this sentinel; a random one won't collide with real values.
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    return spark.read.options(**csv_read_options()).csv(path, schema=schema)
