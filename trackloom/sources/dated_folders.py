"""Parquet or JSON Lines tables with daily `ds=yyyyMMdd` partitions."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql.functions import expr, lit

from trackloom.functions.dates import day_token
from trackloom.sources.files import JSON_WRITE_OPTIONS
from trackloom.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    list_child_names,
    exists,
    iter_committed_folders,
    write_text,
)
from trackloom.sources.tables import create_empty_df


def _parse_partition_date(name: str) -> date:
    return datetime.strptime(name, "ds=%Y%m%d").date()


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table with `schema` under `root`. Writes overwrite only the affected partitions."""

    spark: SparkSession
    root: str
    schema: str
    file_format: str = "parquet"

    def replace_day(self, df: DataFrame, day: date) -> None:
        """Overwrite the partition for `day` with `df`, even if `df` is empty."""
        self._writer(df).options(**SUCCESS_MARKER_OPTIONS).save(self._folder(day))

    def replace_days(
        self, df: DataFrame, day_column: str, taken_from: DataFrame | None = None
    ) -> None:
        """Overwrite every partition present in `df`. There is no shuffle, so date skew adds no cost.

        `taken_from` is the optional source of `df` and must have the same day column.
        Partitions present in the source but absent from `df` are truncated.
        """
        if taken_from is not None and exists(self.spark, self.root):
            source_days_df, output_days_df = (
                table.select(day_column).distinct() for table in (taken_from, df)
            )
            for (day,) in source_days_df.subtract(output_days_df).collect():
                self.replace_day(df.limit(0), day)
        self._replace_partitions(df, ds=day_token(day_column))

    def replace_each_day(
        self, df: DataFrame, day_column: str, days: Collection[date]
    ) -> None:
        """Like `replace_day` for each of `days`, but in a single pass. `df` must not contain any other dates."""
        observation = Observation()
        self.replace_days(
            df.observe(observation, expr(f"collect_set(string({day_column})) AS days")),
            day_column,
        )
        written_days = set(observation.get["days"])
        for day in days:
            if day.isoformat() in written_days:
                write_text(self.spark, f"{self._folder(day)}/_SUCCESS", "")
            else:
                self.replace_day(df.limit(0), day)

    def add_batch(self, df: DataFrame, day_column: str, name: str) -> None:
        """Add `df` to its date partitions under the batch subpartition `name`. Replaying a batch overwrites it."""
        self._replace_partitions(df, ds=day_token(day_column), batch=lit(name))

    def days(self) -> list[date]:
        """Return the dates of all existing partitions in ascending order."""
        return sorted(
            map(_parse_partition_date, list_child_names(self.spark, self.root, "ds=*"))
        )

    def finished_days(self) -> set[date]:
        """Return the dates of partitions with a `_SUCCESS` marker, as written by `replace_day`."""
        return set(
            map(_parse_partition_date, iter_committed_folders(self.spark, self.root))
        )

    def read_day(self, day: date) -> DataFrame:
        """Read one partition without listing or scanning the others. Fail if it is missing or unreadable."""
        return self._reader(self.schema).load(self._folder(day))

    def read(self) -> DataFrame:
        """Read all partitions, with `ds` as a string column."""
        schema = f"{self.schema}, ds string"
        if not exists(self.spark, self.root):
            return create_empty_df(self.spark, schema)
        return self._reader(schema).load(self.root)

    def _replace_partitions(self, df: DataFrame, **partition_columns: Column) -> None:
        writer = self._writer(df.withColumns(partition_columns)).partitionBy(
            *partition_columns
        )
        writer.option("partitionOverwriteMode", "dynamic").save(self.root)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .options(**JSON_WRITE_OPTIONS)
            .mode("overwrite")
        )

    def _reader(self, schema: str) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format).schema(schema)
        return reader.options(mode="FAILFAST", ignoreCorruptFiles=False)

    def _folder(self, day: date) -> str:
        return f"{self.root}/ds={day.isoformat().replace('-', '')}"
